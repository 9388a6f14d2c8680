"""Streaming jobs over the sales feed.

The feed arrives as Parquet files under a landing folder (subfolders are
discovered as they appear).  All jobs keep their progress in a checkpoint
folder, so a stopped query restarts where it left off: no file is read twice
and none is skipped.

* :func:`start_feed_enrichment` enriches every row and appends it to a Parquet
  folder through Spark's file sink, whose commit log makes the output
  exactly-once across restarts.
* :func:`start_feed_dedup` appends each delivered row once, without its re-deliveries.
* :func:`start_country_totals` keeps running sales per country in streaming
  state (one small row per country, however many rows arrive) and publishes
  the whole current report at every micro-batch as a new version of a catalog
  table; :func:`read_country_totals` reads it.  No watermark is set, so late
  rows count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import FEED_COLUMNS
from tallyspark.schema import FEED_SCHEMA
from tallyspark.functions.sales import total_amount
from tallyspark.sources.folder import ANY_AGE
from tallyspark.sources.tables import publish_table, read_table


BATCHES_TOGETHER = 100_000  # batch ids whose rows lie in one partition of a folder without re-deliveries
BATCH_RANGE = "batch_range"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def read_feed_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """The feed landing folder as a stream with the declared ten-column schema.

    Files in subfolders of any name are read too, and files with old timestamps
    like any other.  A smaller ``max_file_age`` makes Spark skip files that much
    older than the newest it has seen and forget their names sooner.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).options(recursiveFileLookup="true", maxFileAge=max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*FEED_COLUMNS)


def start_feed_enrichment(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    config: TierConfig = DEFAULT_TIERS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Stream the feed, enrich each row and append it (delivery columns first) to ``target``.

    ``trigger`` takes :meth:`DataStreamWriter.trigger` arguments; the default
    processes everything available and stops.
    """
    stream = enrich(read_feed_stream(spark, source, max_files_per_trigger, max_file_age), config)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger).start(target)


def append_new_deliveries(rows: DataFrame, target: str, batches_together: int = BATCHES_TOGETHER) -> None:
    """Append the distinct rows that ``target`` doesn't hold yet, compared in all ten columns.

    Copies share a batch, so only the part of the target with the same range of batch ids is read.
    Running this twice adds nothing, and after a crash it adds what was missing.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn(BATCH_RANGE, F.coalesce(F.floor(F.col("batch_id") / batches_together), F.lit(-1)))
    ranges = [row[0] for row in keyed.select(BATCH_RANGE).distinct().collect()]
    known = spark.read.schema(keyed.schema).parquet(target).where(F.col(BATCH_RANGE).isin(ranges))
    both = keyed.withColumn("known", F.lit(0)).unionByName(known.withColumn("known", F.lit(1)))
    new = both.groupBy(*keyed.columns).agg(F.max("known").alias("known")).where("known = 0").drop("known")
    new.write.mode("append").partitionBy(BATCH_RANGE).parquet(target)


def read_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """The deliveries that :func:`start_feed_dedup` has appended to ``target``."""
    return spark.read.parquet(target).select(*FEED_COLUMNS)


def start_feed_dedup(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    batches_together: int = BATCHES_TOGETHER,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Stream the feed and append each delivered row once to the Parquet folder ``target``.

    Batches may come in any order and in any number of portions.  The stream itself remembers no rows: it looks
    them up in the target, which is partitioned by ranges of ``batches_together`` batch ids.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger, max_file_age)
    ranged = StructType([*FEED_SCHEMA.fields, StructField(BATCH_RANGE, LongType())])
    spark.createDataFrame([], ranged).write.mode("append").partitionBy(BATCH_RANGE).parquet(target)
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(lambda rows, _: append_new_deliveries(rows, target, batches_together)), trigger).start()


def country_totals(stream: DataFrame) -> DataFrame:
    """Running totals per exact country value: orders, exact sales and the count of amounts."""
    return (
        stream.withColumn("total_amount", total_amount())
        .groupBy("country")
        .agg(
            F.count("order_id").alias("num_orders"),
            F.sum("total_amount").alias("total_sales"),
            F.count("total_amount").alias("amounts"),
        )
    )


def start_country_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Keep sales by country up to date, as catalog table ``table``, while feed files arrive.

    Each micro-batch publishes the complete current report as a new version of
    ``table`` (see :func:`tallyspark.sources.tables.publish_table`): readers
    always see a whole report, and a micro-batch replayed after a restart
    publishes the same rows again.

    ``state_partitions`` sets how many partitions hold the running state (one
    small row per country); Spark fixes it when the query first starts and
    keeps it in the checkpoint, so restarts reuse it.  By default the
    session's shuffle partition count is used.
    """

    def publish(report: DataFrame, epoch_id: int) -> None:
        publish_table(report, table, operation=f"STREAM BATCH {epoch_id}")

    totals = country_totals(read_feed_stream(spark, source, max_files_per_trigger, max_file_age))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = _trigger(writer, trigger)
    if state_partitions is None:
        return writer.start()
    # The stream copies the session's settings when it starts; the caller's value is put back at once.
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_country_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest published country report, highest sales first."""
    return (
        read_table(spark, table)
        .select(
            "country",
            "num_orders",
            "total_sales",
            F.try_divide(F.col("total_sales").cast("double"), F.col("amounts")).alias("avg_order_value"),
        )
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("country"))
    )
