"""Incremental loads of the sales feed into a published target table.

The feed delivers rows in numbered batches.  A run takes every batch not yet
applied to the target, in ``batch_id`` order, and either appends its enriched
rows (:func:`append_feed`) or merges them by order id (:func:`merge_feed`).

Every load has an id of its own, and a ledger table names the batches of each.  The
ledger is written before the load becomes visible, which happens in one catalog
step: an append adds its folder as a partition of the target, named after the load; a
merge switches the table to a new folder, named after the load too.  Batches count as
applied only while the target shows their load.  So a load that stops anywhere before that
step leaves no rows and is repeated in full, and after a full reload of the target all
batches are pending again.  One writer per table is assumed.

Merges also record which version of each order they applied, so that a batch that comes
late never replaces rows of a later one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import upsert_orders, without_outdated
from tallyspark.schema import ENRICHED_COLUMNS, RAW_COLUMNS
from tallyspark.session import checkpoint_root
from tallyspark.sources.ranges import RANGE_COLUMN, by_range, range_width, touched_ranges, write_ranges
from tallyspark.sources.tables import (
    LOAD_COLUMN,
    WriteResult,
    add_load,
    database_and_table,
    history_name,
    published_loads,
    qualified_name,
    quote_ident,
    read_table,
    write_table,
)

LEDGER_TABLE_NAME = "tallyspark_feed_ledger"
ORDERS_TABLE_NAME = "tallyspark_merged_orders"
FIRST_LOAD = "initial"


def ledger_table_for(spark: SparkSession, table: str) -> str:
    """The ledger of feed loads kept in the target table's database."""
    database, _ = database_and_table(spark, table)
    return f"{quote_ident(database)}.{quote_ident(LEDGER_TABLE_NAME)}"


def merged_orders_for(spark: SparkSession, table: str) -> str:
    """The table of merged order versions kept in the target table's database."""
    database, _ = database_and_table(spark, table)
    return f"{quote_ident(database)}.{quote_ident(ORDERS_TABLE_NAME)}"


def shown_rows(spark: SparkSession, log: str, table: str, schema: str = "") -> DataFrame:
    """Rows of a log table that belong to loads which ``table`` shows; none, of the given ``schema``, before the first load."""
    if not spark.catalog.tableExists(log) or not spark.catalog.tableExists(qualified_name(table)):
        return spark.createDataFrame([], schema)
    shown = F.col("load_id").isin(published_loads(spark, table))
    return spark.table(log).where((F.col("table_name") == history_name(spark, table)) & shown).drop("table_name", "load_id")


def applied_batches(spark: SparkSession, table: str, ledger: str | None = None) -> DataFrame:
    """``batch_id`` of every feed batch whose load ``table`` shows."""
    return shown_rows(spark, ledger or ledger_table_for(spark, table), table, "batch_id long").select("batch_id").distinct()


def pending_batches(spark: SparkSession, feed: DataFrame, table: str, ledger: str | None = None) -> DataFrame:
    """``batch_id, first_arrival`` of every feed batch not yet applied to ``table``."""
    batches = feed.groupBy("batch_id").agg(F.min("arrived_at").alias("first_arrival"))
    return batches.join(applied_batches(spark, table, ledger), "batch_id", "left_anti")


def record_load(rows: DataFrame, table: str, load_id: str, into: str) -> None:
    """Append rows to the log table ``into`` under the id of a load."""
    name = history_name(rows.sparkSession, table)
    rows.select(F.lit(name).alias("table_name"), F.lit(load_id).alias("load_id"), "*").write.mode("append").format("parquet").saveAsTable(into)


def _run_loads(spark: SparkSession, feed: DataFrame, table: str, load_period: str | None, ledger: str, apply) -> list[WriteResult]:
    """Apply the pending batches load by load, smaller batch ids first.

    With ``load_period`` a new load begins where the arrivals reach the next
    calendar period; otherwise all are one load.
    """
    period = F.date_trunc(load_period, "first_arrival") if load_period else F.lit(None).cast("timestamp")
    # One row per pending batch, written to the shared checkpoint folder; the running
    # maximum keeps each load a range of batch ids even where a batch arrived late.
    checkpoint_root(spark)
    pending = pending_batches(spark, feed, table, ledger).withColumn("period", period)
    pending = pending.withColumn("period", F.expr("max(period) over (order by batch_id)")).select("batch_id", "period").checkpoint()
    results = []
    loads = pending.groupBy("period").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).orderBy("period")
    for row in loads.collect():
        group = pending.where(F.col("period").eqNullSafe(F.lit(row["period"]))).select("batch_id")
        # A load reads and shuffles only the batches from its first to its last.
        results.append(apply(feed.where(F.col("batch_id").between(row["first"], row["last"])).join(group, "batch_id", "left_semi"), group))
    return results


def with_load_column(rows: DataFrame) -> DataFrame:
    """Rows of a target's first load, for a table that :func:`append_feed` adds to (partitioned by load)."""
    return rows.withColumn(LOAD_COLUMN, F.lit(FIRST_LOAD))


def append_feed(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    config: TierConfig = DEFAULT_TIERS,
    load_period: str | None = None,
    ledger: str | None = None,
    history_table: str | None = None,
) -> list[WriteResult]:
    """Append every pending feed batch, enriched, to ``table``; returns one result per load.

    The table is partitioned by ``load_id``; one that isn't is rewritten that way once.
    """
    ledger = ledger or ledger_table_for(spark, table)
    current = spark.table(qualified_name(table))
    if LOAD_COLUMN not in current.columns:
        applied = applied_batches(spark, table, ledger)
        write_table(
            with_load_column(current), table, history_table=history_table, partition_by=[LOAD_COLUMN],
            before_switch=lambda _, location: record_load(applied, table, location.rsplit("/", 1)[-1], ledger),
        )

    def apply(rows: DataFrame, batches: DataFrame) -> WriteResult:
        load_id = uuid.uuid4().hex
        enriched = enrich(rows.select(*RAW_COLUMNS), config).select(*ENRICHED_COLUMNS)
        return add_load(enriched, table, load_id, history_table, lambda: record_load(batches, table, load_id, ledger))

    return _run_loads(spark, feed, table, load_period, ledger, apply)


def merge_feed(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    config: TierConfig = DEFAULT_TIERS,
    load_period: str | None = None,
    ledger: str | None = None,
    history_table: str | None = None,
) -> list[WriteResult]:
    """Upsert every pending feed batch into ``table`` by order id; one result per merge.

    Each merge publishes a new version of the table, and the previous one stays readable until
    the new one is complete.  A table made by :func:`tallyspark.sources.ranges.write_ranges` has only the ranges
    of order ids rewritten that the feed touches; any other table is rewritten as a whole.
    """
    ledger, orders = ledger or ledger_table_for(spark, table), merged_orders_for(spark, table)

    def apply(rows: DataFrame, batches: DataFrame) -> WriteResult:
        applied = applied_batches(spark, table, ledger)
        if spark.catalog.tableExists(orders):
            # Versions recorded by a merge that never became visible belong to batches not applied.
            merged = spark.table(orders).where(F.col("table_name") == history_name(spark, table))
            rows = without_outdated(rows, merged.join(applied, "batch_id", "left_semi"))
        current = read_table(spark, table)
        width, at = range_width(spark, table), _dt.datetime.now(_dt.timezone.utc)
        if width is None:
            result = upsert_orders(current, rows, config, at)
        else:
            touched = touched_ranges(rows, "order_id", width)
            current = current.where(F.col(RANGE_COLUMN).isin(touched))
            result = upsert_orders(current, rows, config, at, lambda moved: by_range(moved, "order_id", width))

        def log(_: int, location: str) -> None:
            load_id = location.rsplit("/", 1)[-1]
            latest = rows.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct("batch_id", "arrived_at")).alias("v"))
            record_load(latest.select("order_id", "v.*"), table, load_id, orders)
            record_load(applied.unionByName(batches).distinct(), table, load_id, ledger)

        if width is not None:
            return write_ranges(result, table, "order_id", width, touched, "MERGE", history_table, log, placed=True)
        return write_table(result, table, operation="MERGE", history_table=history_table, before_switch=log)

    return _run_loads(spark, feed, table, load_period, ledger, apply)


def reload_period(
    spark: SparkSession, orders: DataFrame, table: str, first_day: _dt.date, last_day: _dt.date,
    config: TierConfig = DEFAULT_TIERS, history_table: str | None = None,
) -> WriteResult:
    """Replace the rows of ``table`` dated in a period, both days included, by those of the raw ``orders`` dated in it.

    All other rows stay as they are, undated ones included.  The result is published as a new version, so a
    reload that fails leaves the table unchanged.
    """
    dated = F.coalesce(F.col("order_date").between(first_day, last_day), F.lit(False))
    kept = spark.table(qualified_name(table)).where(~dated)
    corrected = enrich(orders.where(dated).select(*RAW_COLUMNS), config, _dt.datetime.now(_dt.timezone.utc))
    return write_table(kept.unionByName(corrected.select(*kept.columns)), table, operation="RELOAD", history_table=history_table)
