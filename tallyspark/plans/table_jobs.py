"""Table jobs over a folder of Parquet tables: scan by name, overwrite, read back, history,
deduplicated and quarantined loads.

Each job that writes creates its own database under the shared work folder,
registers the raw Parquet table there by name (no copy), and publishes its
targets with :func:`tallyspark.sources.tables.write_table`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import quality
from tallyspark.operators.changes import merged_orders
from tallyspark.operators.feed import order_history
from tallyspark.operators.reports import sales_by_country
from tallyspark.operators.enrich import enrich, order_lines
from tallyspark.plans.etl_job import run_pipeline
from tallyspark.plans.incremental import append_feed, merge_feed, reload_period, with_load_column
from tallyspark.schema import ENRICHED_COLUMNS
from tallyspark.sources import csv_upload
from tallyspark.sources.clustering import clustered
from tallyspark.sources.folder import load_audit, order_feed, order_rows, table_path, upload_lines
from tallyspark.sources.ranges import write_ranges
from tallyspark.sources.tables import (
    LOAD_COLUMN,
    describe_table,
    fresh_database,
    latest_loads,
    read_table,
    register_table,
    write_table,
)


def register_raw_table(spark: SparkSession, folder: str, database: str | None = None) -> str:
    """Register ``order_rows`` of ``folder`` as ``<database>.order_rows``; returns the database."""
    database = database or fresh_database(spark)
    register_table(spark, f"{database}.order_rows", table_path(folder, "order_rows"))
    return database


def table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table back by its fully qualified catalog name."""
    database = register_raw_table(spark, folder)
    return read_table(spark, "order_rows", schema=database, catalog="spark_catalog")


def table_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the enriched raw table as a new target and read it back."""
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_enriched"
    write_table(enrich(read_table(spark, f"{database}.order_rows")), target)
    return read_table(spark, target)


CLUSTERED_BY = ("country", "order_date", "customer_id")


def clustered_write_job(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Publish the enriched raw table clustered by country, date and customer; read it back with each row's file."""
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_clustered"
    write_table(enrich(clustered(read_table(spark, f"{database}.order_rows"), CLUSTERED_BY, files)), target)
    return read_table(spark, target).select("*", F.col("_metadata.file_name").alias("file_name"))


def schema_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the enriched target with its seven-column order-line view (amount as double)."""
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_enriched"
    raw = read_table(spark, f"{database}.order_rows")
    write_table(enrich(raw), target)
    lines = order_lines(enrich(raw)).withColumn("total_amount", F.col("total_amount").cast("double"))
    write_table(lines, target)
    return read_table(spark, target)


def table_readback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the enriched raw table, then describe it as freshly opened."""
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_enriched"
    write_table(enrich(read_table(spark, f"{database}.order_rows")), target)
    return describe_table(spark, target)


def load_history_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five latest recorded writes of every table in the audit log."""
    return latest_loads(load_audit(spark, folder), n)


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw table without repeated uploads (one row per distinct row, with copies)."""
    database = register_raw_table(spark, folder)
    target = f"{database}.order_rows_distinct"
    write_table(quality.distinct_rows(read_table(spark, f"{database}.order_rows")), target)
    return read_table(spark, target)


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rows that have every required field; set the others aside with reasons.

    Returns the quarantine table as published.
    """
    database = register_raw_table(spark, folder)
    raw = read_table(spark, f"{database}.order_rows")
    write_table(quality.passing_rows(raw), f"{database}.order_rows_clean")
    write_table(quality.quarantined_rows(raw), f"{database}.order_rows_quarantine")
    return read_table(spark, f"{database}.order_rows_quarantine")


def etl_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One full run of the batch job from the raw table to a new target: its summary row."""
    database = register_raw_table(spark, folder)
    result = run_pipeline(spark, f"{database}.order_rows", f"{database}.sales_enriched", publish_reports=True)
    return result.summary


def etl_rerun_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two full runs on the same source and target: the target holds one copy of the rows."""
    database = register_raw_table(spark, folder)
    source, target = f"{database}.order_rows", f"{database}.sales_enriched"
    run_pipeline(spark, source, target)
    run_pipeline(spark, source, target)
    return read_table(spark, target)


# Expected results as DuckDB SQL, for tests -------------------------------------------------

LATEST_LOADS_SQL = """
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, version
                               ORDER BY loaded_at DESC, operation DESC, row_count DESC NULLS LAST,
                                        column_count DESC) AS pick
  FROM load_audit
),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY version DESC) AS rank FROM w WHERE pick = 1)
SELECT table_name, version, loaded_at, operation, row_count, column_count
FROM r WHERE rank <= 5
ORDER BY table_name, version DESC
"""


def feed_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load, then the feed's batches appended in a load per quarter; a second pass adds nothing."""
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_enriched"
    write_table(with_load_column(enrich(read_table(spark, f"{database}.order_rows"))), target, partition_by=[LOAD_COLUMN])
    feed = order_feed(spark, folder)
    append_feed(spark, feed, target, load_period="quarter")
    append_feed(spark, feed, target, load_period="quarter")
    return read_table(spark, target).drop(LOAD_COLUMN)


def _merged_target(spark: SparkSession, folder: str) -> str:
    database = register_raw_table(spark, folder)
    target = f"{database}.sales_enriched"
    write_ranges(enrich(read_table(spark, f"{database}.order_rows")), target, "order_id")
    merge_feed(spark, order_feed(spark, folder), target)
    return target


def feed_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load by ranges of order ids, then all waiting feed batches merged into the ranges they touch."""
    return read_table(spark, _merged_target(spark, folder)).select(*ENRICHED_COLUMNS)


def merged_sales_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by country over the target after the feed has been merged into it."""
    return sales_by_country(read_table(spark, _merged_target(spark, folder)))


RELOADED_PERIOD = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def period_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load, then one quarter replaced by its orders as the feed has corrected them."""
    target = f"{fresh_database(spark)}.sales_enriched"
    orders = order_rows(spark, folder)
    write_table(enrich(orders), target)
    reload_period(spark, merged_orders(orders, order_feed(spark, folder)), target, *RELOADED_PERIOD)
    return read_table(spark, target)


def order_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each order with the feed batches between which it held."""
    target = f"{fresh_database(spark)}.order_history"
    write_table(order_history(order_rows(spark, folder), order_feed(spark, folder)), target)
    return read_table(spark, target)


def rejected_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the uploaded CSV lines and publish the rejected ones to a quarantine table."""
    from_lines = csv_upload.rejected_lines(upload_lines(spark, folder))
    target = f"{fresh_database(spark)}.upload_rejects"
    write_table(from_lines, target)
    return read_table(spark, target)

TABLE_SCAN_SQL = "SELECT * FROM order_rows"

ORDER_LINES_AS_DOUBLE_SQL = """
SELECT order_id, product_name, quantity, price,
       CAST(quantity * price AS DOUBLE) AS total_amount,
       CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
       CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category
FROM order_rows
"""

# The latest feed row per order id, ties broken by the remaining columns (largest first).
_LATEST_FEED = """
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY batch_id DESC, arrived_at DESC, order_date DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_name DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST,
               price DESC NULLS LAST, country DESC NULLS LAST) AS pick
  FROM order_feed WHERE order_id IS NOT NULL
) WHERE pick = 1
"""

LATEST_FEED_VERSIONS_SQL = f"""
SELECT batch_id, arrived_at, order_id, order_date, customer_id, product_name, category, quantity, price, country
FROM ({_LATEST_FEED})
"""

MERGED_SALES_BY_COUNTRY_SQL = f"""
WITH latest AS ({_LATEST_FEED}),
merged AS (
  SELECT country, order_id, quantity * price AS amount FROM order_rows
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest)
  UNION ALL SELECT country, order_id, quantity * price FROM latest
  UNION ALL SELECT country, order_id, quantity * price FROM order_feed WHERE order_id IS NULL
)
SELECT country,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order_value
FROM merged GROUP BY country
ORDER BY total_sales DESC NULLS LAST, country ASC NULLS LAST
"""
