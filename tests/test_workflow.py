"""The sales workflow on small rows made up for the test: its log, its target, and restarts after a failure."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import workflow
from tallyspark.schema import RAW_SALES_SCHEMA
from tallyspark.sources.csv_upload import parse_lines
from tallyspark.sources.folder import order_feed, order_rows, upload_lines
from tallyspark.sources.tables import fresh_database, published_state

DAY = dt.date(2024, 1, 15)
HEADER = "order_id,order_date,customer_id,product_name,category,quantity,price,country"


def _order(order_id, quantity, price, country="Chile"):
    return (order_id, DAY, 7, "Lamp", "Home", quantity, None if price is None else Decimal(price), country)


@pytest.fixture(scope="module")
def inputs(spark):
    orders = spark.createDataFrame(
        [_order(1, 1, "10.00"), _order(1, 1, "10.00"), _order(2, 2, "5.00"), _order(None, 1, "1.00"), _order(3, None, None)], RAW_SALES_SCHEMA
    )
    texts = [HEADER, "4,2024-01-15,7,Lamp,Home,3,2.00,Peru", "1,2024-01-15,7,Lamp,Home,1,10.00,Peru", "5,15/01/2024,7,Lamp,Home,1,1.00,Peru"]
    lines = spark.createDataFrame([("a.csv", i, text) for i, text in enumerate(texts, 1)], "file_name string, line_no int, line string")
    early, late = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 2)
    delivered = [
        (1, late, *_order(1, 9, "9.00")), (2, early, *_order(1, 1, "7.00")), (2, early, *_order(1, 2, "4.00")),  # 8.00 beats 7.00
        (3, late, *_order(2, None, "1.00")),  # set aside, so order 2 stays as it is
        (3, late, *_order(6, 1, "100.00")),
    ]
    feed = spark.createDataFrame(delivered, "batch_id long, arrived_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SALES_SCHEMA))
    return orders, lines, feed


EXPECTED = [
    ("source", 5, 2, 3, Decimal("30.00")), ("uploads", 3, 1, 5, Decimal("46.00")),
    ("feed", 5, 1, 4, Decimal("124.00")), ("reports", 4, 0, 4, Decimal("124.00")),
]


def _figures(log):
    return [tuple(row)[:5] for row in log.collect()]


def test_log_target_quarantine_and_reports(spark, inputs):
    database = fresh_database(spark)
    log = workflow.run_workflow(spark, *inputs, database)
    assert _figures(log) == EXPECTED
    assert all(row.started_at <= row.finished_at for row in log.collect())
    target = spark.table(f"{database}.sales_enriched")
    assert sorted(map(tuple, target.select("order_id", "quantity").collect())) == [(1, 2), (2, 2), (4, 3), (6, 1)]
    reasons = sorted(row.reasons for row in spark.table(f"{database}.sales_quarantine").collect())
    assert reasons == [["order_date"], ["order_id"], ["quantity"], ["quantity", "price"]]
    countries = spark.table(f"{database}.sales_enriched__sales_by_country").select("country", "total_sales")
    assert set(map(tuple, countries.collect())) == {("Chile", Decimal("118.00")), ("Peru", Decimal("6.00"))}


def test_goes_on_after_a_failed_task(spark, inputs):
    orders, lines, feed = inputs
    database = fresh_database(spark)
    broken = feed.withColumn("country", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        workflow.run_workflow(spark, orders, lines, broken, database, "nightly-1")
    before = workflow.task_log(spark, database, "nightly-1").collect()
    assert [row.task for row in before] == ["source", "uploads"]
    after = workflow.run_workflow(spark, *inputs, database, "nightly-1")
    assert _figures(after) == EXPECTED and after.collect()[:2] == before


@pytest.mark.parametrize("stopped", ["source", "uploads", "feed", "reports"])
def test_a_task_stopped_before_its_log_row_is_repeated_without_doubling_rows(spark, inputs, monkeypatch, stopped):
    database, log_task = fresh_database(spark), workflow.log_task

    def stop(spark, database, row):
        if row[1] == stopped:
            raise RuntimeError("stopped")
        log_task(spark, database, row)

    monkeypatch.setattr(workflow, "log_task", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        workflow.run_workflow(spark, *inputs, database, "r")
    monkeypatch.setattr(workflow, "log_task", log_task)
    assert _figures(workflow.run_workflow(spark, *inputs, database, "r")) == EXPECTED
    assert spark.table(f"{database}.sales_quarantine").count() == 4
    assert published_state(spark, f"{database}.sales_enriched")[1] == 4


def test_empty_inputs(spark, inputs):
    log = workflow.run_workflow(spark, *[frame.limit(0) for frame in inputs], fresh_database(spark))
    assert _figures(log) == [(task, 0, 0, 0, None) for task in ("source", "uploads", "feed", "reports")]


WORKFLOW_SQL = """
WITH source AS (SELECT order_id, quantity * price AS amount FROM orders WHERE {complete}),
uploads AS (SELECT order_id, quantity * price AS amount FROM uploaded WHERE {complete}),
feed AS (SELECT order_id, batch_id, arrived_at, quantity * price AS amount FROM delivered WHERE {complete}),
latest AS (SELECT order_id, max(row(batch_id, arrived_at, amount)) AS v FROM feed GROUP BY order_id),
loaded AS (SELECT * FROM source UNION ALL SELECT * FROM uploads),
merged AS (
  SELECT amount FROM loaded WHERE order_id NOT IN (SELECT order_id FROM latest)
  UNION ALL SELECT f.amount FROM latest JOIN (SELECT DISTINCT * FROM feed) f
    ON f.order_id = latest.order_id AND row(f.batch_id, f.arrived_at, f.amount) = latest.v
)
SELECT 'source', (SELECT count(*) FROM orders), count(*), sum(amount) FROM source
UNION ALL SELECT 'uploads', (SELECT count(*) FROM uploaded), count(*), sum(amount) FROM loaded
UNION ALL SELECT 'feed', (SELECT count(*) FROM delivered), count(*), sum(amount) FROM merged
UNION ALL SELECT 'reports', count(*), count(*), sum(amount) FROM merged
""".format(complete="order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_whole_tables_against_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as db:
        db.register("orders", order_rows(spark, folder).toArrow())
        db.register("uploaded", parse_lines(upload_lines(spark, folder)).toArrow())
        db.register("delivered", order_feed(spark, folder).toArrow())
        expected = db.execute(WORKFLOW_SQL).fetchall()
    log = workflow.sales_workflow_job(spark, folder).select("task", "rows_read", "target_rows", "total_sales")
    assert [tuple(row) for row in log.collect()] == expected
