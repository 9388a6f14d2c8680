"""Keep a published sales table current from a feed whose deliveries come in any order.

Every micro-batch is stored once, as a partition of a table of changes beside the target; this costs as
much as the micro-batch is long.  From time to time the changes are merged into the target.  As
all delivered versions are at hand, each order ends up with its latest one, whatever order they came in.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.operators.feed import FEED_COLUMNS, replace_orders
from tallyspark.plans.incremental import record_load, shown_rows, with_load_column
from tallyspark.schema import FEED_SCHEMA, RAW_COLUMNS
from tallyspark.session import stored
from tallyspark.sources.folder import ANY_AGE
from tallyspark.sources.tables import (
    LOAD_COLUMN, WriteResult, add_load, database_and_table, published_loads, read_table, restore_interrupted, write_table,
)
from tallyspark.streaming.feed_stream import read_feed_stream

MERGE_EVERY = 100  # micro-batches
LEDGER_TABLE_NAME = "tallyspark_merged_changes"


def _beside(spark: SparkSession, table: str, name: str) -> str:
    database, short = database_and_table(spark, table)
    return f"`{database}`.`{name.format(short)}`"


def changes_table_for(spark: SparkSession, table: str) -> str:
    """The table of delivered changes beside ``table``."""
    return _beside(spark, table, "{}_changes")


def store_changes(rows: DataFrame, table: str, load_id: str) -> None:
    """Store the feed ``rows`` of one load for ``table``; a load that is already there is not stored again."""
    spark = rows.sparkSession
    changes = changes_table_for(spark, table)
    restore_interrupted(spark, changes)
    if not spark.catalog.tableExists(changes):
        write_table(with_load_column(spark.createDataFrame([], FEED_SCHEMA)), changes, partition_by=[LOAD_COLUMN])
    if load_id not in published_loads(spark, changes):
        add_load(rows.select(*FEED_COLUMNS), changes, load_id)


def merge_changes(spark: SparkSession, table: str, config: TierConfig = DEFAULT_TIERS) -> WriteResult | None:
    """Publish ``table`` with the latest delivered version of every order; None if no changes came since the last merge.

    Rows without an order id can't replace others, so a ledger names the loads whose rows the
    published version already has.
    """
    changes = changes_table_for(spark, table)
    if not spark.catalog.tableExists(changes):
        return None
    ledger = _beside(spark, table, LEDGER_TABLE_NAME)
    delivered = read_table(spark, changes)
    merged = shown_rows(spark, ledger, table, "change_load string").withColumnRenamed("change_load", LOAD_COLUMN)
    marked = delivered.join(merged.distinct().withColumn("merged", F.lit(True)), LOAD_COLUMN, "left").withColumn("new", F.col("merged").isNull())
    if marked.where("new").isEmpty():
        return None
    # Only orders that came again are replaced, each by the latest of all its versions.
    versions = marked.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct(*FEED_COLUMNS)).alias("latest"), F.bool_or("new").alias("again"))
    nameless = marked.where("order_id is null and new").select(*RAW_COLUMNS)
    rows = stored(versions.where("again").select(*[f"latest.{c}" for c in RAW_COLUMNS]).unionByName(nameless), "latest-orders")
    result = replace_orders(read_table(spark, table), rows, config, _dt.datetime.now(_dt.timezone.utc))
    loads = delivered.select(F.col(LOAD_COLUMN).alias("change_load")).distinct()
    return write_table(
        result, table, operation="STREAM MERGE",
        before_switch=lambda _, location: record_load(loads, table, location.rsplit("/", 1)[-1], ledger),
    )


def start_feed_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    config: TierConfig = DEFAULT_TIERS,
    merge_every: int = MERGE_EVERY,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Stream the feed into the changes of ``table`` and merge them after every ``merge_every`` micro-batches.

    Call :func:`merge_changes` for what is left when the stream has stopped.  A micro-batch that is repeated after a restart is
    stored under the same load id and so counts once.
    """
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def apply(rows: DataFrame, number: int) -> None:
        store_changes(rows, table, f"{stream_id}-{number}")
        if (number + 1) % merge_every == 0:
            merge_changes(spark, table, config)

    stream = read_feed_stream(spark, source, max_files_per_trigger, max_file_age)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
