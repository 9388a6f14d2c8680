"""Merges into a table stored by ranges of order ids; the orders are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import upsert_orders
from tallyspark.plans.incremental import merge_feed
from tallyspark.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_SALES_SCHEMA
from tallyspark.sources.ranges import RANGE_COLUMN, fitting_width, range_of, range_width, write_ranges
from tallyspark.sources.tables import fresh_database, load_history, published_state

DAY = dt.date(2024, 1, 15)


def _order(order_id, quantity=1):
    return (order_id, DAY, 7, "Lamp", "Home", quantity, Decimal("2.00"), "Chile")


def _feed(spark, *rows):
    return spark.createDataFrame([(batch, dt.datetime(2026, 1, 1), *order) for batch, order in rows], FEED_SCHEMA)


def _rows(frame):
    return sorted(map(repr, map(tuple, frame.select(*RAW_COLUMNS).collect())))


def _files(table):
    return {(row[0], row[1]) for row in table.select(RANGE_COLUMN, F.input_file_name()).distinct().collect()}


def test_a_merge_rewrites_only_the_ranges_it_touches(spark):
    target = f"{fresh_database(spark)}.sales"
    orders = spark.createDataFrame([_order(i) for i in [*range(-5, 95), 7, None, None]], RAW_SALES_SCHEMA)
    write_ranges(enrich(orders), target, "order_id", 10)
    before = _files(spark.table(target))
    assert {name for name, _ in before} == {"-1", *map(str, range(10)), "none"} and range_width(spark, target) == 10

    one = _feed(spark, (1, _order(7, 5)))
    assert merge_feed(spark, one, target)[0].rows_written == 10  # the range 0 to 9, its repeated order replaced once
    after = _files(spark.table(target))
    assert {name for name, _ in before ^ after} == {"0"}
    assert _rows(spark.table(target)) == _rows(upsert_orders(enrich(orders), one))
    assert published_state(spark, target) == (1, 102) and merge_feed(spark, one, target) == []

    # New ids open a new range, and rows without an id are added to the others.
    more = one.unionByName(_feed(spark, (2, _order(500)), (2, _order(None, 3)), (3, _order(501))))
    merge_feed(spark, more, target)
    assert {name for name, _ in after - _files(spark.table(target))} == set()
    assert _rows(spark.table(target)) == _rows(upsert_orders(enrich(orders), more))
    assert merge_feed(spark, more, target) == [] and spark.table(target).count() == published_state(spark, target)[1] == 105
    assert [row.operation for row in load_history(spark, target).collect()] == ["MERGE", "MERGE", "WRITE"]


def test_a_merge_stopped_before_its_switch_leaves_the_table(spark, monkeypatch):
    target = f"{fresh_database(spark)}.sales"
    write_ranges(enrich(spark.createDataFrame([_order(1), _order(20)], RAW_SALES_SCHEMA)), target, "order_id", 10)
    feed = _feed(spark, (1, _order(1, 9)))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("tallyspark.sources.ranges.replace_entry", stop)
        try:
            merge_feed(spark, feed, target)
        except RuntimeError:
            pass
    assert sorted(row.quantity for row in spark.table(target).collect()) == [1, 1]
    assert len(merge_feed(spark, feed, target)) == 1
    assert sorted(row.quantity for row in spark.table(target).collect()) == [1, 9]


def test_empty_table_and_empty_merge(spark):
    target = f"{fresh_database(spark)}.sales"
    write_ranges(enrich(spark.createDataFrame([], RAW_SALES_SCHEMA)), target, "order_id", 10)
    assert spark.table(target).count() == 0 and merge_feed(spark, _feed(spark), target) == []
    merge_feed(spark, _feed(spark, (1, _order(None))), target)
    assert spark.table(target).count() == 1


def test_ranges_of_very_large_and_negative_keys(spark):
    top = 2**63 - 1
    keys = [top, top - top % 10, top - top % 10 - 1, -1, -10, -11, 0, None, 10 - 2**63, -(2**63)]
    rows = spark.createDataFrame([(key,) for key in keys], "k long")
    assert [row[0] for row in rows.select(range_of("k", 10)).collect()] == [str(k // 10) if k is not None else "none" for k in keys]
    assert fitting_width(rows.where("k between -20 and 20"), "k") == 1_000_000 and fitting_width(rows, "k") >= 2**64 // 1000 - 1
