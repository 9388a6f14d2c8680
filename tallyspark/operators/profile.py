"""Profiles of a table: row count, null counts, date range, value counts, top value, preview.

Each profile is one aggregation.  Global aggregates run as a partial
aggregate per input partition followed by a one-row final step, and grouped
ones combine on the map side before the shuffle, so a value that holds a large
share of the rows never lands on one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.folder import order_rows


def quoted(name: str) -> str:
    """Backtick-quoted column name, so names with dots or spaces resolve as one column."""
    return "`" + name.replace("`", "``") + "`"


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, all rows including repeats and nulls (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row with the null count of every column, under the column's own name.

    Empty strings and NaN are values, not nulls.  An empty table gives zeros.
    """
    return df.agg(*[F.count_if(F.col(quoted(c)).isNull()).alias(c) for c in df.columns])


def date_range(df: DataFrame, date: str = "order_date") -> DataFrame:
    """One row: earliest and latest non-null date (both null when there is none)."""
    d = F.col(quoted(date))
    return df.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def value_counts(df: DataFrame, by: str = "category") -> DataFrame:
    """Rows per exact value of ``by``, most frequent first, ties by value with null last."""
    return (
        df.groupBy(F.col(quoted(by)).alias(by))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(by))
    )


def top_value_share(df: DataFrame, by: str = "category") -> DataFrame:
    """The most frequent value of ``by`` with its row count and share of all rows.

    Ties go to the smallest value, null last; an empty table gives no row.
    The winner and the total come from one global aggregate over the value
    counts: the minimum of ``(-count, value is null, value)`` is the top value.
    """
    counts = df.groupBy(F.col(quoted(by)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNull().alias("is_null"), F.col("value"))).alias(
            "best"
        ),
        F.sum("n").alias("total"),
    )
    return best.where(F.col("total") > 0).select(
        F.col("best.value").alias(by),
        (-F.col("best.neg_n")).alias("num_orders"),
        ((-F.col("best.neg_n")) / F.col("total")).alias("order_share"),
    )


def top_category(df: DataFrame) -> DataFrame:
    """The most frequent category and its share of all rows."""
    return top_value_share(df, "category")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows for inspection.

    Without ``order_by`` any ``n`` rows are returned and Spark stops reading
    once it has them; with it, the first ``n`` in that order (a per-partition
    top-n merged once, never a full sort).
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


# Jobs over a folder of Parquet tables ------------------------------------------------------


def row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw table."""
    return row_count(order_rows(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of the raw table."""
    return null_counts(order_rows(spark, folder))


def date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest order date of the raw table."""
    return date_range(order_rows(spark, folder))


def category_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category of the raw table, most frequent first."""
    return value_counts(order_rows(spark, folder), "category")


def top_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent category of the raw table and its share of all rows."""
    return top_category(order_rows(spark, folder))


def preview_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few rows of the raw table for inspection (five by default)."""
    return preview(order_rows(spark, folder), n)


# Expected results as DuckDB SQL over the raw table, for tests ---------------------------

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM order_rows"

NULL_COUNTS_SQL = """
SELECT CAST(count(*) - count(order_id) AS BIGINT) AS order_id,
       CAST(count(*) - count(order_date) AS BIGINT) AS order_date,
       CAST(count(*) - count(customer_id) AS BIGINT) AS customer_id,
       CAST(count(*) - count(product_name) AS BIGINT) AS product_name,
       CAST(count(*) - count(category) AS BIGINT) AS category,
       CAST(count(*) - count(quantity) AS BIGINT) AS quantity,
       CAST(count(*) - count(price) AS BIGINT) AS price,
       CAST(count(*) - count(country) AS BIGINT) AS country
FROM order_rows
"""

DATE_RANGE_SQL = "SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM order_rows"

CATEGORY_COUNTS_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS count
FROM order_rows GROUP BY category
ORDER BY count DESC, category ASC NULLS LAST
"""

TOP_CATEGORY_SQL = """
WITH c AS (SELECT category, count(*) AS n FROM order_rows GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS num_orders, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS order_share
FROM c ORDER BY n DESC, category ASC NULLS LAST LIMIT 1
"""
