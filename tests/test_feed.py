"""Feed operators and incremental loads against brute-force answers on hand-built rows."""

from __future__ import annotations

import re
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import batch_profile, latest_versions, order_history, replace_orders, split_by_ids, upsert_orders
from tallyspark.plans.incremental import append_feed, merge_feed
from tallyspark.schema import FEED_SCHEMA, RAW_COLUMNS
from tallyspark.session import stored
from tallyspark.sources import tables as T
from tallyspark.sources.folder import order_feed, order_rows
from tests.fixtures import sample

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def feed_rows():
    """Deliveries made up for the test: corrections, re-deliveries, a late row and null ids."""

    def row(batch, minutes, oid, qty, price, country="Peru", date="2026-01-01"):
        return (
            batch, T0 + dt.timedelta(minutes=minutes), oid, dt.date.fromisoformat(date), 7, "P", "C",
            qty, None if price is None else Decimal(price), country,
        )

    return [
        row(1, 5, 1, 3, "10.00"),            # replaces both sample rows with id 1? only one exists
        row(1, 6, 11, 1, "5.00"),            # new order
        row(1, 6, 11, 1, "5.00"),            # exact re-delivery
        row(2, 70, 11, 2, "5.00"),           # correction in a later batch wins
        row(2, 65, 12, None, "9.99"),
        row(2, 80, 12, 4, None, "Chile"),    # same batch, later arrival wins
        row(3, 24 * 60 * 40, 2, 1, "1.00", date="2023-01-01"),  # late row, next month
        row(3, 24 * 60 * 40, None, 1, "2.00"),
        row(3, 24 * 60 * 40 + 1, None, 1, "2.00"),
    ]


def test_latest_versions(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    got = {r["order_id"]: (r["batch_id"], r["quantity"], r["price"]) for r in latest_versions(feed).collect()}
    assert got == {1: (1, 3, Decimal("10.00")), 11: (2, 2, Decimal("5.00")), 12: (2, 4, None), 2: (3, 1, Decimal("1.00"))}


def brute_force_upsert(target_rows, feed):
    latest = {}
    for r in feed:
        if r[2] is None:
            continue
        if r[2] not in latest or (r[0], r[1]) > (latest[r[2]][0], latest[r[2]][1]):
            latest[r[2]] = r
    kept = [t for t in target_rows if t[0] is None or t[0] not in latest]
    return sorted(map(repr, kept + [r[2:] for r in latest.values()] + [r[2:] for r in feed if r[2] is None]))


def test_upsert_matches_brute_force(spark):
    feed_list = feed_rows()
    target = enrich(sample(spark).union(sample(spark).where("order_id = 2")))
    merged = upsert_orders(target, spark.createDataFrame(feed_list, FEED_SCHEMA))
    got = sorted(repr(tuple(r)) for r in merged.select(*RAW_COLUMNS).collect())
    expected = brute_force_upsert([tuple(r) for r in target.select(*RAW_COLUMNS).collect()], feed_list)
    assert got == expected
    assert merged.where(F.col("order_id") == 2).count() == 1


def test_append_and_merge_are_not_applied_twice(spark):
    database = T.fresh_database(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    appended, merged = f"{database}.appended", f"{database}.merged"
    for target in (appended, merged):
        T.write_table(enrich(sample(spark)), target)

    loads = append_feed(spark, feed, appended, load_period="month")
    assert [r.operation for r in loads] == ["APPEND", "APPEND"]
    assert append_feed(spark, feed, appended, load_period="month") == []
    assert spark.table(appended).count() == 10 + len(feed_rows())

    first = merge_feed(spark, feed, merged)
    assert len(first) == 1 and merge_feed(spark, feed, merged) == []
    back = spark.table(merged)
    expected = brute_force_upsert([tuple(r) for r in sample(spark).collect()], feed_rows())
    assert sorted(repr(tuple(r)) for r in back.select(*RAW_COLUMNS).collect()) == expected
    history = T.load_history(spark, merged).collect()
    assert [r["operation"] for r in history] == ["MERGE", "WRITE"]


def test_a_merge_stopped_before_its_switch_is_applied_again(spark):
    import tallyspark.plans.incremental as inc

    database = T.fresh_database(spark)
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    target = f"{database}.merged"
    T.write_table(enrich(sample(spark)), target)

    plain_write = inc.write_table

    def stop_before_switch(df, table, **kwargs):
        def log_then_stop(version, location):
            kwargs["before_switch"](version, location)
            raise RuntimeError("run stopped, made up for the test")

        return plain_write(df, table, **{**kwargs, "before_switch": log_then_stop})

    inc.write_table = stop_before_switch
    try:
        try:
            merge_feed(spark, feed, target)
        except RuntimeError:
            pass
    finally:
        inc.write_table = plain_write
    assert spark.table(target).count() == 10
    assert T.load_history(spark, target).count() == 1

    assert len(merge_feed(spark, feed, target)) == 1
    assert merge_feed(spark, feed, target) == []
    expected = brute_force_upsert([tuple(r) for r in sample(spark).collect()], feed_rows())
    assert sorted(repr(tuple(r)) for r in spark.table(target).select(*RAW_COLUMNS).collect()) == expected


def loaded(spark, name="orders"):
    database = T.fresh_database(spark)
    T.write_table(enrich(sample(spark)), f"{database}.{name}")
    return f"{database}.{name}", spark.createDataFrame(feed_rows(), FEED_SCHEMA)


def raw_rows(spark, table):
    return sorted(repr(tuple(r)) for r in spark.table(table).select(*RAW_COLUMNS).collect())


def test_a_full_reload_makes_all_batches_pending_again(spark):
    target, feed = loaded(spark)
    append_feed(spark, feed, target)
    both = raw_rows(spark, target)
    assert len(both) == 10 + len(feed_rows())
    T.write_table(enrich(sample(spark)), target)
    assert len(append_feed(spark, feed, target)) == 1
    assert raw_rows(spark, target) == both


def test_an_append_that_left_part_of_its_files_is_repeated_in_full(spark, monkeypatch):
    target, feed = loaded(spark)
    append_feed(spark, feed.where("batch_id = 1"), target)

    def stop(*_):
        raise RuntimeError("run stopped, made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(T, "record_loads", stop)  # the files are there, the partition isn't
        with pytest.raises(RuntimeError):
            append_feed(spark, feed, target)
    assert spark.table(target).count() == 13
    append_feed(spark, feed, target)
    assert append_feed(spark, feed, target) == []
    assert spark.table(target).count() == 10 + len(feed_rows())


def test_a_late_batch_never_replaces_a_later_one(spark):
    in_order, feed = loaded(spark)
    late, _ = loaded(spark)
    for batch in (1, 2, 3):
        merge_feed(spark, feed.where(f"batch_id = {batch}"), in_order)
    for batch in (2, 3, 1):
        merge_feed(spark, feed.where(f"batch_id = {batch}"), late)
    assert raw_rows(spark, late) == raw_rows(spark, in_order)


def test_merges_and_appends_can_take_turns(spark):
    target, feed = loaded(spark)
    merge_feed(spark, feed.where("batch_id = 1"), target)
    append_feed(spark, feed.where("batch_id <= 2"), target)
    merge_feed(spark, feed, target)
    assert merge_feed(spark, feed, target) == [] and append_feed(spark, feed, target) == []


def test_batch_profile_counts_orders_once(spark):
    rows = feed_rows()
    known = sample(spark).where("order_id <= 2")
    profile = [tuple(r)[2:7] for r in batch_profile(spark.createDataFrame(rows, FEED_SCHEMA), known).collect()]
    # rows, new orders, corrections, missing ids, re-deliveries
    assert profile == [(3, 1, 1, 0, 1), (3, 1, 1, 0, 0), (3, 0, 1, 2, 0)]


def test_rows_without_a_known_id_are_set_apart_without_a_shuffle(spark):
    rows = spark.range(50_000).selectExpr("if(id % 100 = 0, null, id) as order_id", "id as place")
    ids = spark.range(7, 50_000, 500).withColumnRenamed("id", "known_id")
    others, touched = split_by_ids(rows, ids)
    found = {row.order_id for row in touched.collect()}
    assert found >= set(range(7, 50_000, 500)) and len(found) < 150 and None not in found
    assert others.count() + touched.count() == 50_000
    assert "hashpartitioning(piece" not in others._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_history_shuffles_deliveries_by_order_id_only(spark, small_dir):
    assert "product_name" not in "".join(re.findall(r"hashpartitioning\(.*", _plan(order_history(order_rows(spark, small_dir), order_feed(spark, small_dir)))))


def test_stored_latest_orders_are_merged_without_another_aggregation(spark, small_dir):
    target, feed = enrich(order_rows(spark, small_dir)).drop("processed_at"), order_feed(spark, small_dir)
    target = target.withColumn("processed_at", F.lit(None).cast("timestamp"))
    latest = stored(latest_versions(feed).unionByName(feed.where("order_id is null")), "latest-orders")
    got, expected = (rows.drop("processed_at") for rows in (replace_orders(target, latest), upsert_orders(target, feed)))
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert "max(struct" not in _plan(got)
