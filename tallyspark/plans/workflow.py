"""The whole sales workflow as one restartable run: source, uploads, feed, reports.

Each task sets aside the rows that miss a field the reports need, changes the one target
table, and then logs itself.  A task counts as finished once its log row exists.  Every
task gives the same result when it is repeated, so a run that stopped anywhere, even between
a task's last write and its log row, goes on with the same run id where it left off:

* ``source`` replaces the target, ``reports`` replace their tables;
* ``uploads`` and the quarantine first take back what an unfinished attempt added;
* ``feed`` merges by order id, and merging the same rows again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.sales import total_amount
from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import replace_orders
from tallyspark.operators.quality import passing_rows, quarantined_rows
from tallyspark.operators.reports import sales_by_category, sales_by_country
from tallyspark.schema import DELIVERY_COLUMNS, ENRICHED_COLUMNS, RAW_COLUMNS
from tallyspark.session import stored
from tallyspark.sources.csv_upload import parse_lines
from tallyspark.sources.folder import order_feed, order_rows, upload_lines
from tallyspark.sources.tables import LOAD_COLUMN, fresh_database, put_load, read_table, write_table, write_tables

LOG_SCHEMA = (
    "run_id string, task string, rows_read long, rows_set_aside long, target_rows long, total_sales decimal(33,2), "
    "started_at timestamp, finished_at timestamp"
)


def latest_by_amount(feed: DataFrame) -> DataFrame:
    """The latest delivered row of each order; of several delivered at one instant, the one with the largest amount."""
    version = F.struct(*DELIVERY_COLUMNS, total_amount().alias("amount"), *RAW_COLUMNS)
    latest = feed.groupBy(F.col("order_id").alias("id")).agg(F.max(version).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in DELIVERY_COLUMNS + RAW_COLUMNS])


def task_log(spark: SparkSession, database: str, run_id: str) -> DataFrame:
    """The finished tasks of a run, in order."""
    log = f"{database}.workflow_log"
    rows = spark.table(log) if spark.catalog.tableExists(log) else spark.createDataFrame([], LOG_SCHEMA)
    return rows.where(F.col("run_id") == run_id).drop("run_id").orderBy("started_at")


def log_task(spark: SparkSession, database: str, row: tuple) -> None:
    """Append one row to the log of finished tasks."""
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{database}.workflow_log")


def run_workflow(
    spark: SparkSession, orders: DataFrame, lines: DataFrame, feed: DataFrame, database: str, run_id: str | None = None
) -> DataFrame:
    """Load ``orders``, then uploaded CSV ``lines``, then the ``feed`` into ``<database>.sales_enriched`` and refresh its reports.

    Returns the log of the run: per task the rows it was given, those set aside, the target's rows
    and sales after it, and when it began and ended.  Rows set aside are in ``sales_quarantine``, with
    reasons.  A task that fails ends the run; call again with the same ``run_id`` (letters, digits, ``_``
    and ``-``) to go on from there.  Without one, a new run begins.
    """
    run_id = run_id or uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
        raise ValueError("a run id has only letters, digits, _ and -")
    target = f"{database}.sales_enriched"

    def set_aside(rows: DataFrame, task: str) -> int:
        bad = quarantined_rows(rows).select(*RAW_COLUMNS, "reasons")
        return put_load(bad, f"{database}.sales_quarantine", f"{run_id}-{task}").rows_written

    def enriched(rows: DataFrame) -> DataFrame:
        return enrich(passing_rows(rows).select(*RAW_COLUMNS)).select(*ENRICHED_COLUMNS)

    def load_source() -> tuple[int, int]:
        rows = enriched(orders).withColumn(LOAD_COLUMN, F.lit(f"{run_id}-source"))
        write_table(rows, target, partition_by=[LOAD_COLUMN])
        return orders.count(), set_aside(orders, "source")

    def load_uploads() -> tuple[int, int]:
        rows = stored(parse_lines(lines), "parsed-uploads")
        put_load(enriched(rows), target, f"{run_id}-uploads")
        return rows.count(), set_aside(rows, "uploads")

    def merge_feed() -> tuple[int, int]:
        latest = stored(latest_by_amount(passing_rows(feed)).select(*RAW_COLUMNS), "latest-orders")
        write_table(replace_orders(read_table(spark, target), latest), target, operation="MERGE")
        return feed.count(), set_aside(feed, "feed")

    def refresh_reports() -> tuple[int, int]:
        rows = read_table(spark, target)
        write_tables({f"{target}__sales_by_country": sales_by_country(rows), f"{target}__sales_by_category": sales_by_category(rows)})
        return rows.count(), 0

    tasks: dict[str, Callable[[], tuple[int, int]]] = {
        "source": load_source, "uploads": load_uploads, "feed": merge_feed, "reports": refresh_reports,
    }
    finished = {row["task"] for row in task_log(spark, database, run_id).collect()}
    for task, work in tasks.items():
        if task in finished:
            continue
        started_at = dt.datetime.now(dt.timezone.utc)
        rows_read, rows_set_aside = work()
        after = read_table(spark, target).agg(F.count(F.lit(1)), F.sum("total_amount").cast("decimal(33,2)")).first()
        log_task(spark, database, (run_id, task, rows_read, rows_set_aside, *after, started_at, dt.datetime.now(dt.timezone.utc)))
    return task_log(spark, database, run_id)


def sales_workflow_job(spark: SparkSession, folder: str) -> DataFrame:
    """One run over the tables of ``folder`` into a new target: its task log."""
    return run_workflow(spark, order_rows(spark, folder), upload_lines(spark, folder), order_feed(spark, folder), fresh_database(spark))
