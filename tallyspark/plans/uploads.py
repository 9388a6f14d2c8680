"""The upload job: check uploaded CSV lines, set the bad ones aside, load the rest, and keep totals per file.

A run takes the files not loaded yet.  Its accepted rows become one load of the target;
control totals and rejected lines go to two log tables under the load's id first.  They
count only while the target shows that load, so a run that stops half-way leaves
nothing behind and is repeated in full, and a second run over the same files adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.functions.sales import total_amount
from tallyspark.operators.enrich import enrich
from tallyspark.plans.incremental import record_load, shown_rows
from tallyspark.schema import ENRICHED_COLUMNS, RAW_COLUMNS
from tallyspark.session import work_folder
from tallyspark.sources.csv_upload import checked_lines
from tallyspark.sources.folder import upload_lines
from tallyspark.sources.tables import (
    LOAD_COLUMN,
    WriteResult,
    add_load,
    fresh_database,
    qualified_name,
    write_table,
)


def file_totals(files: DataFrame, checked: DataFrame) -> DataFrame:
    """Control totals of each of ``files`` (``file_name``) from its checked lines; files without data lines count 0."""
    loaded = F.col("accepted")
    totals = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(loaded).alias("loaded_rows"), F.count_if(~loaded).alias("rejected_lines"),
        F.sum(F.when(loaded, F.col("quantity"))).cast("long").alias("total_units"),
        F.sum(F.when(loaded, total_amount())).cast("decimal(33,2)").alias("total_amount"),
    )
    return files.join(totals, "file_name", "left").na.fill(0, ["data_lines", "loaded_rows", "rejected_lines"])


def load_uploads(
    spark: SparkSession, lines: DataFrame, table: str, totals: str, rejects: str, config: TierConfig = DEFAULT_TIERS
) -> WriteResult | None:
    """Load the files of ``lines`` (``file_name, line_no, line``) that ``table`` doesn't hold yet; None if there are none.

    ``table`` is created by the first load and partitioned by load.  ``totals`` and ``rejects`` name the
    log tables; read them with :func:`tallyspark.plans.incremental.shown_rows`.
    """
    new = lines.join(shown_rows(spark, totals, table, "file_name string"), "file_name", "left_anti")
    names, data = work_folder(spark, "upload-files"), work_folder(spark, "checked-lines")
    new.select("file_name").distinct().write.parquet(names)
    files = spark.read.parquet(names)
    if files.isEmpty():
        return None
    checked_lines(new).write.parquet(data)
    checked = spark.read.parquet(data)
    rows = enrich(checked.where("accepted").select(*RAW_COLUMNS), config).select(*ENRICHED_COLUMNS)

    def log(load_id: str) -> None:
        record_load(checked.where("not accepted").select("file_name", "line_no", "field_count", "bad_fields"), table, load_id, rejects)
        record_load(file_totals(files, checked), table, load_id, totals)

    load_id = uuid.uuid4().hex
    if spark.catalog.tableExists(qualified_name(table)):
        return add_load(rows, table, load_id, before_switch=lambda: log(load_id))
    return write_table(
        rows.withColumn(LOAD_COLUMN, F.lit(load_id)), table, partition_by=[LOAD_COLUMN],
        before_switch=lambda _, location: log(location.rsplit("/", 1)[-1]),
    )


def upload_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploaded files into a new target, run the load again (which adds nothing), and report the totals per file."""
    database = fresh_database(spark)
    table, totals, rejects = (f"{database}.{name}" for name in ("sales_enriched", "uploaded_files", "rejected_lines"))
    for _ in range(2):
        load_uploads(spark, upload_lines(spark, folder), table, totals, rejects)
    return shown_rows(spark, totals, table).orderBy("file_name")
