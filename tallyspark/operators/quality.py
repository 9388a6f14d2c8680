"""Validation of raw sales rows: repeated uploads, conflicting versions and missing fields,
split spellings and outlying prices.

All checks are aggregations or per-row expressions.  Grouping by whole rows
combines on the map side first, so a row uploaded many times costs one
partial row per input partition; conflicting versions are counted in two
steps (distinct rows, then per order id) so even an order id carried by a
large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.operators.feed import split_by_ids
from tallyspark.schema import RAW_COLUMNS
from tallyspark.session import checkpoint_root
from tallyspark.sources.folder import order_rows

# Fields the revenue reports cannot do without, in the order reasons are listed.
REQUIRED_FIELDS: tuple[str, ...] = ("order_id", "order_date", "quantity", "price")


def distinct_rows(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` (null equals null), with its ``copies``.

    Only rows whose hash comes more than once are shuffled whole; the others can't have a copy.
    """
    marked = df.select(*columns, F.xxhash64(*columns).alias("_mark"))
    single, several = split_by_ids(marked, _repeated(marked, "_mark"), "_mark")
    counted = several.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return single.select(*columns, F.lit(1).cast("long").alias("copies")).unionByName(counted)


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` on two or more rows, as ``known_id``."""
    return df.groupBy(F.col(key).alias("known_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("known_id")


def conflicting_order_ids(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Order ids carried by two or more differing rows.

    ``row_count`` counts the id's rows with repeats; ``versions`` its distinct rows.  Only rows of
    ids that come more than once are compared.
    """
    named = df.where(F.col("order_id").isNotNull())
    _, several = split_by_ids(named, _repeated(named, "order_id"))
    versions = several.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("order_id")
        .agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def missing_field_reasons(required: Sequence[str] = REQUIRED_FIELDS):
    """Names of the required fields that are null, in the given order (empty if none)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def passing_rows(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows with every required field present; the null checks reach the Parquet scan."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def quarantined_rows(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows missing a required field, unchanged, with the ``reasons`` they were set aside."""
    cond = None
    for c in required:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond).withColumn("reasons", missing_field_reasons(required))


# All characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = re.compile("[\\t-\\r \\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def shared_spelling(value: str) -> str:
    """A text in folded case and composed Unicode, trimmed, each run of white space as one space."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", value).casefold())
    return UNICODE_WHITE_SPACE.sub(" ", folded).strip(" ")


def text_variants(df: DataFrame, columns: Sequence[str] = ("category", "country")) -> DataFrame:
    """Per distinct value of each column its rows, its shared spelling and how many values share that.

    More than one variant means that reports split one group.  The table is
    reduced to its distinct values before their spellings are worked out.
    """

    @F.pandas_udf("string")
    def spelling(values: pd.Series) -> pd.Series:
        return values.map(shared_spelling)

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counted = df.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("column_name", "value")
    spelled = counted.agg(F.count(F.lit(1)).alias("row_count")).withColumn("spelling", spelling("value"))
    return spelled.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("column_name", "spelling")))


def similar_spellings(df: DataFrame, columns: Sequence[str] = ("product_name", "category", "country")) -> DataFrame:
    """Pairs of shared spellings in a column that are one character apart: added, removed or replaced.

    Two texts are that close if they become equal when one character is taken out of both at the
    same place, or of the longer one.  So texts meet in a join on hashes of themselves and of their shortened
    forms, never all with all.  ``rows_a`` and ``rows_b`` count the rows of each spelling.
    """
    checkpoint_root(df.sparkSession)
    spelled = text_variants(df, columns).groupBy("column_name", "spelling").agg(F.sum("row_count").alias("rows"))
    spelled = spelled.withColumn("id", F.xxhash64("spelling")).checkpoint()
    text, length = F.col("spelling"), F.length("spelling")
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    # Only hashes are multiplied and joined; long texts stay behind.
    shortened = spelled.select("column_name", "id", F.posexplode(without).alias("place", "key"))
    other = shortened.withColumnRenamed("id", "other")
    replaced = shortened.join(other, ["column_name", "place", "key"]).where("id < other").select("column_name", "id", "other")
    longer = shortened.select("column_name", "id", F.col("key").alias("other")).distinct()
    removed = longer.join(spelled.select("column_name", F.col("id").alias("other")), ["column_name", "other"], "left_semi")
    pairs = replaced.unionByName(removed).distinct()
    for key, side in (("id", "one"), ("other", "two")):
        sides = spelled.select("column_name", F.col("id").alias(key), F.struct("spelling", "rows").alias(side))
        pairs = pairs.join(sides, ["column_name", key])
    near = pairs.where(F.levenshtein("one.spelling", "two.spelling", 1) == 1)
    near = near.select("column_name", F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))
    return near.select(
        "column_name", F.col("a.spelling").alias("spelling_a"), F.col("b.spelling").alias("spelling_b"),
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"),
    )


PRICE_FACTOR = 10


def usual_prices(df: DataFrame) -> DataFrame:
    """``product_name, usual_price``: each product's median, the smallest price that at least half of its prices do not exceed.

    It is found on the counts per product and price.
    """
    prices = df.where("price is not null and product_name is not null").groupBy("product_name", "price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_name")
    running = prices.withColumn("up_to", F.sum("n").over(product.orderBy("price"))).withColumn("all", F.sum("n").over(product))
    return running.where("2 * up_to >= all").groupBy("product_name").agg(F.min("price").alias("usual_price"))


def far_from_usual(factor: int = PRICE_FACTOR) -> Column:
    """Whether ``price`` is more than ``factor`` times above or below ``usual_price``."""
    return (F.col("price") > factor * F.col("usual_price")) | (F.col("price") * factor < F.col("usual_price"))


def price_outliers(df: DataFrame, factor: int = PRICE_FACTOR) -> DataFrame:
    """Rows whose unit price is more than ``factor`` times above or below the product's usual price."""
    return df.join(usual_prices(df), "product_name").where(far_from_usual(factor)).select(*df.columns, "usual_price")


def without_price_outliers(df: DataFrame, factor: int = PRICE_FACTOR) -> DataFrame:
    """The rows that :func:`price_outliers` doesn't list."""
    kept = df.join(usual_prices(df), "product_name", "left").where(~F.coalesce(far_from_usual(factor), F.lit(False)))
    return kept.select(*df.columns)


# Jobs over a folder of Parquet tables ------------------------------------------------------


def conflicting_order_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids of the raw table carried by differing rows."""
    return conflicting_order_ids(order_rows(spark, folder))


def text_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which spellings split a category or country of the raw table."""
    return text_variants(order_rows(spark, folder))


def price_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw table priced far from their product's usual price."""
    return price_outliers(order_rows(spark, folder))


def similar_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product, category and country spellings of the raw table that are one character apart."""
    return similar_spellings(order_rows(spark, folder))


# Expected results as DuckDB SQL over the raw table, for tests ---------------------------

DISTINCT_ROWS_SQL = """
SELECT order_id, order_date, customer_id, product_name, category, quantity, price, country,
       CAST(count(*) AS BIGINT) AS copies
FROM order_rows
GROUP BY ALL
"""

CONFLICTING_ORDER_IDS_SQL = """
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM (
  SELECT order_id, order_date, customer_id, product_name, category, quantity, price, country, count(*) AS copies
  FROM order_rows WHERE order_id IS NOT NULL GROUP BY ALL
)
GROUP BY order_id HAVING count(*) >= 2
"""

QUARANTINED_ROWS_SQL = """
SELECT *,
       list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
                    CASE WHEN order_date IS NULL THEN 'order_date' END,
                    CASE WHEN quantity IS NULL THEN 'quantity' END,
                    CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS reasons
FROM order_rows
WHERE order_id IS NULL OR order_date IS NULL OR quantity IS NULL OR price IS NULL
"""

PRICE_OUTLIERS_SQL = """
SELECT o.*, usual_price
FROM order_rows o
JOIN (SELECT product_name, quantile_disc(price, 0.5) AS usual_price FROM order_rows
      WHERE price IS NOT NULL AND product_name IS NOT NULL GROUP BY product_name) u ON o.product_name = u.product_name
WHERE price > 10 * usual_price OR price * 10 < usual_price
"""
