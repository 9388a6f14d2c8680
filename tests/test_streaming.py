"""Streaming jobs survive a stop and restart: every arriving row lands exactly once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark.operators.enrich import enrich
from tallyspark.operators.reports import sales_by_country
from tallyspark.schema import FEED_SCHEMA
from tallyspark.sources.csv_upload import parse_lines
from tallyspark.sources.folder import order_feed, order_rows, upload_lines
from tallyspark.sources.tables import fresh_database, published_loads, read_table, write_table
from tallyspark.streaming import csv_stream
from tallyspark.streaming.csv_stream import start_csv_ingest
from tallyspark.streaming.feed_stream import (
    append_new_deliveries,
    read_country_totals,
    read_deliveries,
    start_country_totals,
    start_feed_dedup,
    start_feed_enrichment,
)
from tallyspark.streaming.upsert_stream import changes_table_for, merge_changes, start_feed_upsert, store_changes
from tests.compare import assert_same_rows


def _landing_waves(spark, small_dir, landing):
    feed = order_feed(spark, small_dir)
    middle = feed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    first, second = feed.where(F.col("batch_id") <= middle), feed.where(F.col("batch_id") > middle)
    return feed, [
        lambda: first.repartition(3).write.parquet(f"{landing}/part=0"),
        lambda: second.repartition(3).write.parquet(f"{landing}/part=1"),
    ]


def test_feed_enrichment_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, progress = (os.path.join(root, p) for p in ("landing", "out", "progress"))
    feed, waves = _landing_waves(spark, small_dir, landing)
    for wave in waves:
        wave()
        start_feed_enrichment(spark, landing, out, progress, max_files_per_trigger=2).awaitTermination()
    result = spark.read.parquet(out)
    assert result.columns[:2] == ["batch_id", "arrived_at"] and len(result.columns) == 17
    assert result.drop(*result.columns[10:]).exceptAll(feed).count() == 0
    assert feed.exceptAll(result.drop(*result.columns[10:])).count() == 0


def test_each_delivery_is_kept_once_across_a_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, progress = (os.path.join(root, p) for p in ("landing", "out", "progress"))
    feed = order_feed(spark, small_dir)
    middle = feed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    # The second wave delivers the middle batch again.
    for wave in (feed.where(F.col("batch_id") <= middle), feed.where(F.col("batch_id") >= middle)):
        wave.repartition(3).write.mode("append").parquet(landing)
        start_feed_dedup(spark, landing, out, progress).awaitTermination()
    result = read_deliveries(spark, out)
    assert result.columns == feed.columns
    assert result.count() == feed.distinct().count() < feed.count()
    assert feed.exceptAll(result).distinct().exceptAll(result).count() == 0 and result.exceptAll(feed).count() == 0


def test_batches_may_arrive_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, progress = (os.path.join(root, p) for p in ("landing", "out", "progress"))
    at = dt.datetime(2026, 1, 1)

    def deliver(batch: int) -> None:
        rows = [(batch, at, order, None, None, None, None, None, None, None) for order in (1, 2, None)]
        spark.createDataFrame(rows * 2, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    for batches in ((500_000, 501_000), (1_000, 2_000, 500_000)):
        for batch in batches:
            deliver(batch)
        start_feed_dedup(spark, landing, out, progress, max_files_per_trigger=1).awaitTermination()
    got = read_deliveries(spark, out)
    assert got.count() == got.distinct().count() == 12
    # A micro-batch repeated after a crash adds nothing.
    append_new_deliveries(got, out)
    assert read_deliveries(spark, out).count() == 12


MERGED_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (batch_id, arrived_at) FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, arrived_at DESC, order_date DESC NULLS LAST,
    customer_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST,
    price DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT * FROM order_rows o WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id)
UNION ALL SELECT * FROM latest
UNION ALL SELECT * EXCLUDE (batch_id, arrived_at) FROM order_feed WHERE order_id IS NULL
"""


def test_orders_end_up_with_their_latest_version(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, progress = (os.path.join(root, p) for p in ("landing", "progress"))
    target = f"{fresh_database(spark)}.orders"
    orders, feed = order_rows(spark, odd_dir), order_feed(spark, odd_dir).checkpoint()
    write_table(enrich(orders), target)
    middle = feed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for wave in (feed.where(F.col("batch_id") > middle), feed.where(F.col("batch_id") <= middle)):  # newer batches first
        wave.repartition(3).write.mode("append").parquet(landing)
        start_feed_upsert(spark, landing, target, progress, max_files_per_trigger=2, merge_every=2).awaitTermination()
    merge_changes(spark, target)
    assert merge_changes(spark, target) is None
    # A load that is stored again after a crash counts once.
    load = next(load for load in published_loads(spark, changes_table_for(spark, target)) if load.endswith("-0"))
    store_changes(feed, target, load)
    assert merge_changes(spark, target) is None
    assert read_table(spark, target).columns == enrich(orders).columns
    assert_same_rows(read_table(spark, target).select(*orders.columns), odd_dir, MERGED_SQL)


def test_country_totals_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, progress = (os.path.join(root, p) for p in ("landing", "progress"))
    out = f"{fresh_database(spark)}.country_totals"
    feed, waves = _landing_waves(spark, small_dir, landing)
    for wave in waves:
        wave()
        start_country_totals(spark, landing, out, progress, max_files_per_trigger=2).awaitTermination()
    got = sorted((tuple(r) for r in read_country_totals(spark, out).collect()), key=repr)
    expected = sorted((tuple(r) for r in sales_by_country(feed).collect()), key=repr)
    assert got == expected


def test_csv_ingest_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    uploads, out, progress = (os.path.join(root, p) for p in ("uploads", "out", "progress"))
    os.makedirs(uploads)
    lines = upload_lines(spark, small_dir)
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    names = sorted(files)
    for batch in (names[: len(names) // 2], names[len(names) // 2 :]):
        for name in batch:
            with open(os.path.join(uploads, name), "w", encoding="utf-8", newline="") as f:
                f.write("\n".join(files[name]))
        start_csv_ingest(spark, uploads, out, progress, max_files_per_trigger=1).awaitTermination()
    loaded = spark.read.parquet(out)
    expected = parse_lines(lines)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_streams_read_old_files_and_plain_subfolders(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, progress = (os.path.join(root, p) for p in ("landing", "out", "progress"))
    table = f"{fresh_database(spark)}.country_totals"
    feed = order_feed(spark, small_dir).limit(30).checkpoint()
    for folder, age in ((landing, 0), (f"{landing}/2026-01", 400 * 86400)):
        feed.coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if age and name.endswith(".parquet"):
                written = os.stat(os.path.join(folder, name)).st_mtime
                os.utime(os.path.join(folder, name), (written - age, written - age))
        start_feed_enrichment(spark, landing, out, progress).awaitTermination()
        start_country_totals(spark, landing, table, f"{progress}-totals").awaitTermination()
    assert spark.read.parquet(out).count() == 60
    assert read_country_totals(spark, table).agg(F.sum("num_orders")).first()[0] == 2 * feed.where("order_id is not null").count()


def test_csv_stream_reads_old_files_and_plain_subfolders(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    uploads, out, progress = (os.path.join(root, p) for p in ("uploads", "out", "progress"))
    header = "order_id,order_date,customer_id,product_name,category,quantity,price,country"
    for folder, age in ((uploads, 0), (f"{uploads}/january", 400 * 86400)):
        os.makedirs(folder)
        path = os.path.join(folder, f"{age}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(f"{header}\n1,2026-01-01,7,P,C,1,2.00,Peru\n")
        os.utime(path, (os.stat(path).st_mtime - age,) * 2)
        start_csv_ingest(spark, uploads, out, progress).awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_csv_micro_batches_are_limited_by_bytes(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-")
    uploads, out, progress = (os.path.join(root, p) for p in ("uploads", "out", "progress"))
    os.makedirs(uploads)
    header = "order_id,order_date,customer_id,product_name,category,quantity,price,country"
    for i in range(6):
        with open(os.path.join(uploads, f"{i}.csv"), "w", encoding="utf-8") as f:
            f.write(f"{header}\n{i},2026-01-01,7,P,C,1,2.00,Peru\n")
    monkeypatch.setattr(csv_stream, "BYTES_PER_TRIGGER", 250)  # two files
    start_csv_ingest(spark, uploads, out, progress).awaitTermination()
    assert sorted(row.order_id for row in spark.read.parquet(out).collect()) == list(range(6))
    assert len([name for name in os.listdir(f"{progress}/offsets") if name.isdigit()]) == 3
