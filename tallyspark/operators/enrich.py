"""Enrichment: the seven derived columns of every sales row.

:func:`enrich` keeps every input row and column and appends, in order,
``total_amount, year, month, day_of_week, order_size, price_category,
processed_at``.  It is one projection over the input, so it needs no shuffle
and fuses with the scan in one code-generated stage; readers that use only a
few derived columns make Catalyst drop the rest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.functions import sales as fn
from tallyspark.schema import ORDER_LINE_COLUMNS
from tallyspark.sources.folder import order_rows


def derived_columns(config: TierConfig = DEFAULT_TIERS, at: _dt.datetime | None = None) -> dict:
    """The seven derived columns, in output order."""
    return {
        "total_amount": fn.total_amount(),
        **fn.date_parts("order_date"),
        "order_size": fn.order_size("quantity", config),
        "price_category": fn.price_category("price", config),
        "processed_at": fn.processed_at(at),
    }


def enrich(df: DataFrame, config: TierConfig = DEFAULT_TIERS, at: _dt.datetime | None = None) -> DataFrame:
    """Append the derived columns to ``df``.

    An existing column with a derived name (any case) is replaced where it
    stands; other extra columns pass through unchanged.
    """
    return df.withColumns(derived_columns(config, at))


def order_lines(enriched: DataFrame) -> DataFrame:
    """The order-line view: id, product, quantity, price, amount and both tiers."""
    return enriched.select(*ORDER_LINE_COLUMNS)


def with_amount(df: DataFrame) -> DataFrame:
    """``df`` with ``total_amount`` added unless it is already there."""
    if "total_amount" in df.columns:
        return df
    return df.withColumn("total_amount", fn.total_amount())


def with_tiers(df: DataFrame, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """``df`` with the size and price tiers added unless they are already there."""
    extra = {}
    if "order_size" not in df.columns:
        extra["order_size"] = fn.order_size("quantity", config)
    if "price_category" not in df.columns:
        extra["price_category"] = fn.price_category("price", config)
    return df.withColumns(extra) if extra else df


# Jobs over a folder of Parquet tables ------------------------------------------------------


def line_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and inputs with its exact line amount."""
    return order_rows(spark, folder).select("order_id", "quantity", "price", fn.total_amount().alias("total_amount"))


def order_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and order date with its calendar year."""
    return order_rows(spark, folder).select("order_id", "order_date", fn.date_parts()["year"].alias("year"))


def order_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and order date with its month (1 to 12)."""
    return order_rows(spark, folder).select("order_id", "order_date", fn.date_parts()["month"].alias("month"))


def order_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and order date with its weekday (1 = Sunday to 7 = Saturday)."""
    return order_rows(spark, folder).select(
        "order_id", "order_date", fn.date_parts()["day_of_week"].alias("day_of_week")
    )


def order_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and quantity with its size tier."""
    return order_rows(spark, folder).select("order_id", "quantity", fn.order_size().alias("order_size"))


def price_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's id and unit price with its price tier."""
    return order_rows(spark, folder).select("order_id", "price", fn.price_category().alias("price_category"))


def processed_at_job(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Every raw row's id stamped with the run's processing instant (or ``at``)."""
    return order_rows(spark, folder).select("order_id", fn.processed_at(at).alias("processed_at"))


def enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with the seven derived columns appended."""
    return enrich(order_rows(spark, folder))


def order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line view of the enriched raw table."""
    return order_lines(enrich(order_rows(spark, folder)))


# Expected results as DuckDB SQL over the raw table, for tests ---------------------------

LINE_AMOUNT_SQL = """
SELECT order_id, quantity, price, CAST(quantity * price AS DECIMAL(23,2)) AS total_amount
FROM order_rows
"""

ORDER_YEAR_SQL = "SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year FROM order_rows"

ORDER_MONTH_SQL = "SELECT order_id, order_date, CAST(month(order_date) AS INTEGER) AS month FROM order_rows"

# DuckDB numbers Sunday 0; the job numbers it 1.
ORDER_WEEKDAY_SQL = """
SELECT order_id, order_date, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week FROM order_rows
"""

ORDER_SIZE_SQL = """
SELECT order_id, quantity,
       CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size
FROM order_rows
"""

PRICE_CATEGORY_SQL = """
SELECT order_id, price,
       CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category
FROM order_rows
"""

ORDER_LINES_SQL = """
SELECT order_id, product_name, quantity, price,
       CAST(quantity * price AS DECIMAL(23,2)) AS total_amount,
       CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
       CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category
FROM order_rows
"""

# The enriched rows without the processing stamp, which differs per run.
ENRICHED_WITHOUT_STAMP_SQL = """
SELECT *,
       CAST(quantity * price AS DECIMAL(23,2)) AS total_amount,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
       CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category
FROM order_rows
"""
