"""Tables stored by ranges of a key, so that a merge rewrites only the ranges it touches.

Such a table has two partition columns behind its own: ``id_range`` (the key divided by the range's
width) and ``load_id`` (the write that made the files).  Every write adds folders of its own under
one root.  Which folders the table shows is said by the partitions of its catalog entry, so a new version
is a new entry that lists the kept partitions and the new ones, exchanged as in any other overwrite.

Rows without a key lie in the range ``none``.  A merge only ever adds to that range.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import (
    LOAD_COLUMN,
    LOAD_PROPERTY,
    ROWS_PROPERTY,
    VERSION_PROPERTY,
    WriteResult,
    database_and_table,
    database_location,
    open_files,
    published_state,
    qualified_name,
    quote_ident,
    record_loads,
    replace_entry,
    restore_interrupted,
    sql_literal,
    table_info,
    utc_now,
)

RANGE_COLUMN = "id_range"
WIDTH_PROPERTY = "tallyspark.range_width"
NO_KEY = "none"
IDS_PER_RANGE = 1_000_000  # at least
MOST_RANGES = 1_000  # of a table's first write
PARTITIONS_A_STATEMENT = 500
FILES_A_RANGE = 4


def range_of(key: str, width: int) -> Column:
    """The range that a row lies in, as text."""
    # Whole-number arithmetic: a double would misplace very large keys.
    number = F.expr(f"{quote_ident(key)} div {width}") - F.when(F.col(key) % width < 0, 1).otherwise(0)
    return F.coalesce(number.cast("string"), F.lit(NO_KEY))


def fitting_width(df: DataFrame, key: str) -> int:
    """A width that cuts the keys of ``df`` into at most about a thousand ranges, none under a million keys wide."""
    ends = df.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    return IDS_PER_RANGE if ends.low is None else max(IDS_PER_RANGE, -(-(ends.high - ends.low + 1) // MOST_RANGES))


def touched_ranges(rows: DataFrame, key: str, width: int) -> list[str]:
    """The ranges that hold a key of ``rows``: at most one value per stored or new range reaches the driver."""
    found = rows.where(F.col(key).isNotNull()).select(range_of(key, width).alias("r")).distinct()
    return sorted(row.r for row in found.collect())


def range_width(spark: SparkSession, table: str) -> int | None:
    """How many keys a range of ``table`` covers; None if it isn't stored by ranges."""
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified_name(table)}").collect()}
    return int(properties[WIDTH_PROPERTY]) if WIDTH_PROPERTY in properties else None


def by_range(rows: DataFrame, key: str, width: int) -> DataFrame:
    """``rows`` with those of a range in few tasks; Spark splits a range that is much larger than the others."""
    return rows.withColumn(RANGE_COLUMN, range_of(key, width)).hint("rebalance", RANGE_COLUMN).drop(RANGE_COLUMN)


def lies_by_range(rows: DataFrame, key: str, width: int) -> bool:
    """Whether most tasks that read ``rows`` meet few ranges, as where a table was filled in the order of its keys."""
    met = rows.select(range_of(key, width).alias("r"), F.spark_partition_id().alias("task")).where(F.col("r") != NO_KEY).distinct()
    found = met.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("r").alias("ranges"), F.count_distinct("task").alias("tasks")).first()
    return found.files <= FILES_A_RANGE * (found.ranges + found.tasks)


def write_ranges(
    df: DataFrame, table: str, key: str, width: int | None = None, replaced: Collection[str] | None = None,
    operation: str = "WRITE", history_table: str | None = None, before_switch: Callable[[int, str], None] | None = None,
    placed: bool = False,
) -> WriteResult:
    """Write ``df`` as the new content of the ranges ``replaced`` of ``table``; None replaces or creates the whole table.

    A new table's ``width`` is chosen by :func:`fitting_width` unless given; a merge passes the table's own.
    All other ranges, and rows without a key, stay in the files they are in.  ``df`` may add rows without a key.
    ``before_switch(version, location)`` runs after the rows are written and before the table shows them; the
    location ends with the load's id.  Rows are shuffled by range unless they lie so already, which ``placed`` asserts.
    """
    spark, name, width = df.sparkSession, qualified_name(table), width or fitting_width(df, key)
    restore_interrupted(spark, table)
    exists = spark.catalog.tableExists(name)
    info = table_info(spark, name) if exists else {}
    state = published_state(spark, table, history_table)
    version = 0 if state is None else state[0] + 1
    database, short = database_and_table(spark, table)
    load_id = f"v{version:06d}-{uuid.uuid4().hex[:8]}"

    kept, kept_rows = [], 0
    if replaced is None:
        root = f"{database_location(spark, database)}/{short}__ranges/{load_id}"
    else:
        root = info["Location"].rstrip("/")
        shown = [dict(part.split("=", 1) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        kept = [part for part in shown if part[RANGE_COLUMN] not in replaced]
        # Parquet answers this count from the footers of the replaced files.
        old_rows = spark.table(name).where(F.col(RANGE_COLUMN).isin(list(replaced))).count()
        kept_rows = None if state is None or state[1] is None else state[1] - old_rows

    observation = Observation(f"rows_written_{load_id}")
    rows = df.drop(RANGE_COLUMN, LOAD_COLUMN)
    if not placed and not lies_by_range(rows, key, width):
        rows = by_range(rows, key, width)
    ranged = rows.withColumn(RANGE_COLUMN, range_of(key, width)).withColumn(LOAD_COLUMN, F.lit(load_id))
    spread = ranged.observe(observation, F.count(F.lit(1)).alias("rows"))
    with open_files(spark):
        spread.write.partitionBy(RANGE_COLUMN, LOAD_COLUMN).mode("append").parquet(root)
    written = int(observation.get["rows"])
    if before_switch is not None:
        before_switch(version, f"{root}/{load_id}")
    total = None if kept_rows is None else kept_rows + written
    result = WriteResult(table, version, root, written, total, len(df.columns), utc_now(), operation)
    record_loads(spark, [result], history_table)

    partitions = list(kept)
    if written:
        new = spark.read.option("basePath", root).parquet(f"{root}/{RANGE_COLUMN}=*/{LOAD_COLUMN}={load_id}")
        ranges = new.select(F.col(RANGE_COLUMN).cast("string")).distinct().collect()
        partitions += [{RANGE_COLUMN: row[0], LOAD_COLUMN: load_id} for row in ranges]
    properties = {
        WIDTH_PROPERTY: width, LOAD_PROPERTY: load_id, VERSION_PROPERTY: version, ROWS_PROPERTY: "" if total is None else total,
    }

    def create(entry: str) -> None:
        columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in ranged.schema.fields)
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(
            f"CREATE TABLE {entry} ({columns}) USING parquet PARTITIONED BY ({RANGE_COLUMN}, {LOAD_COLUMN}) "
            f"LOCATION '{root}' TBLPROPERTIES ({listed})"
        )
        for i in range(0, len(partitions), PARTITIONS_A_STATEMENT):
            specs = (
                "PARTITION (" + ", ".join(f"{k} = {sql_literal(v)}" for k, v in part.items()) + ")"
                for part in partitions[i : i + PARTITIONS_A_STATEMENT]
            )
            spark.sql(f"ALTER TABLE {entry} ADD {' '.join(specs)}")

    if exists:
        replace_entry(spark, table, info.get("Type", "").upper() == "MANAGED", version, create)
    else:
        create(name)
    spark.catalog.refreshTable(name)
    return result
