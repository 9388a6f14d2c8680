"""Streaming ingest of uploaded CSV files into the raw sales table.

The query watches an upload folder (subfolders included as they appear) and
appends each new file's rows, typed by the strict upload rules of
:mod:`tallyspark.sources.csv_upload`, to a Parquet folder through Spark's
file sink.  The checkpoint records which files were read and the sink's log
which output files were committed, so a stop and restart loads every file
exactly once.  Register the folder as a table with
:func:`tallyspark.sources.tables.register_table` to read it by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.csv_upload import CSV_OPTIONS, TEXT_SCHEMA, typed_sales
from tallyspark.sources.folder import ANY_AGE


BYTES_PER_TRIGGER = 2**30


def read_upload_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """New CSV files under ``folder`` as a stream of typed raw sales rows.

    Files in subfolders of any name are read too, and files with old timestamps
    (copies that keep their dates) like any other.  A smaller ``max_file_age`` makes Spark
    skip files that much older than the newest it has seen.

    A micro-batch takes files up to 1 GiB in all, so that many small uploads don't need as many micro-batches;
    ``max_files_per_trigger`` limits their number instead.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA).options(**CSV_OPTIONS)
    reader = reader.options(recursiveFileLookup="true", maxFileAge=max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return typed_sales(reader.csv(folder))


def start_csv_ingest(
    spark: SparkSession,
    uploads: str,
    table_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Append the rows of every new upload file to the raw table folder."""
    writer = (
        read_upload_stream(spark, uploads, max_files_per_trigger, max_file_age)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(table_folder)
