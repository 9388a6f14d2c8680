"""Tables stored as ``<folder>/<name>.parquet``.

A folder of Parquet tables is the simplest hand-over format between jobs: each
table is read lazily, so Catalyst prunes columns and pushes filters into the
Parquet scan of only the tables a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# File age limit of a stream that must not skip any file; Spark's own default is 7 days.
ANY_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales table."""
    return read_folder_table(spark, folder, "order_rows")


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows delivered after the initial load, with ``batch_id`` and ``arrived_at``."""
    return read_folder_table(spark, folder, "order_feed")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files, one row per line: ``file_name, line_no, line``."""
    return read_folder_table(spark, folder, "upload_lines")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded writes to enriched target tables."""
    return read_folder_table(spark, folder, "load_audit")
