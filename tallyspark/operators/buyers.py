"""How accounts buy: runs of consecutive days, active buyers per period, products bought together."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.sales import total_amount
from tallyspark.session import work_folder
from tallyspark.sources.folder import order_rows
from tallyspark.sources.tables import fresh_database, read_table, write_table

WALK_IN_ACCOUNT = 1000  # stands for all buyers without an account
SKETCH_SIZE = 14  # binary logarithm of a sketch's registers; standard error about 0.8 percent
LEAST_SHARE = Fraction(1, 5000)
ROWS_A_TASK = 500_000  # of the raw table, when it is reduced to buying days


def buying_streaks(orders: DataFrame) -> DataFrame:
    """Longest runs of consecutive days on which an account bought, with their length and sales.

    Returns and rows without a quantity are no purchases.  An account is first reduced to one row per day, so
    even the busiest has only as many rows as the calendar has days.  The number of tasks follows the number of rows, so
    a task needs the same memory however long the table is.
    """
    tasks = 1 + orders.count() // ROWS_A_TASK  # Parquet answers this count from file footers
    bought = orders.where("customer_id is not null and order_date is not null and quantity > 0").repartition(tasks, "customer_id", "order_date")
    days = bought.groupBy("customer_id", "order_date").agg(F.sum(total_amount()).alias("sales")).repartition(tasks, "customer_id")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    # Within a run, date and place grow together.
    runs = days.withColumn("run", F.date_sub("order_date", place)).groupBy("customer_id", "run").agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("sales").cast("decimal(33,2)").alias("total_sales"),
    )
    return runs.drop("run")


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """One mergeable sketch of the active buyers per calendar month: ``month, buyers``."""
    active = orders.where("customer_id is not null and order_date is not null")
    return active.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


def buyers_by_period(months: DataFrame) -> DataFrame:
    """Estimated active buyers per month, quarter, year and overall, from the sketches of :func:`monthly_buyers` alone."""
    periods = [F.struct(F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")) for grain in ("month", "quarter", "year")]
    overall = F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start"))
    rows = months.select(F.explode(F.array(*periods, overall)).alias("p"), "buyers")
    merged = rows.groupBy("p.grain", "p.period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
    return merged.select("grain", "period_start", "buyers")


def frequent_product_sets(orders: DataFrame, least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """Sets of products that at least ``least_share`` of all baskets hold, with their number and share.

    A basket is what one account buys in a calendar month.  The walk-in account is many buyers and unknown buyers
    or dates can't be told apart, so each of their rows is a basket of its own.  Such baskets hold one product
    and are only counted; sets of several are searched among the others.
    """
    named = orders.where("product_name is not null")
    alone = F.coalesce(F.col("customer_id") == WALK_IN_ACCOUNT, F.lit(True)) | F.col("order_date").isNull()
    month = F.trunc("order_date", "month")
    basket = ["customer_id", month.alias("month")]
    shared = _stored(named.where(~alone).groupBy(*basket).agg(F.collect_set("product_name").alias("items")))
    products = named.where(alone).select("product_name").unionByName(shared.select(F.explode("items").alias("product_name")))
    singles = products.groupBy("product_name").agg(F.count(F.lit(1)).alias("baskets"))
    total = named.where(alone).count() + shared.count()
    least = max(1, -(-total * least_share.numerator // least_share.denominator))
    frequent = _stored(singles.where(F.col("baskets") >= least))
    found = frequent.select(F.array("product_name").alias("products"), "baskets")
    # A set is at most as frequent as each of its products, so the others can be left out of the search.
    several = shared.where(F.size("items") > 1).select("customer_id", "month", F.explode("items").alias("product_name"))
    searched = several.join(frequent.select("product_name"), "product_name", "left_semi").groupBy("customer_id", "month")
    baskets = searched.agg(F.array_sort(F.collect_list("product_name")).alias("items")).where(F.size("items") > 1).select("items")
    for sets in larger_sets(baskets, least):
        found = found.unionByName(sets.select(F.array_append("others", F.col("last")).alias("products"), "baskets"))
    return found.withColumn("share", F.col("baskets") / F.lit(total))


def larger_sets(baskets: DataFrame, least: int) -> Iterator[DataFrame]:
    """The sets of two, three and more products that at least ``least`` baskets hold: ``others, last, baskets``, size by size.

    ``baskets`` has the sorted, distinct ``items`` of each.  A basket is followed as one row for each frequent set in it, with the products
    that may follow that set.  So the sets of each size are counted in an aggregation that combines before the shuffle and can spill, and no
    task builds a structure over many baskets.
    """
    rows = _stored(baskets.select(F.array().cast("array<string>").alias("others"), F.col("items").alias("next")))
    while True:
        places = rows.select("others", "next", F.posexplode("next").alias("place", "last")).where(F.col("place") + 1 < F.size("next"))
        places = places.select(
            F.array_append("others", F.col("last")).alias("others"), F.slice("next", F.col("place") + 2, F.size("next")).alias("next")
        )
        counted = places.select("others", F.explode("next").alias("last")).groupBy("others", "last").agg(F.count(F.lit(1)).alias("baskets"))
        sets = _stored(counted.where(F.col("baskets") >= least))
        if sets.isEmpty():
            return
        yield sets
        # A set can only grow by products that are frequent together with all but its last one.
        follow = sets.groupBy("others").agg(F.collect_list("last").alias("frequent"))
        kept = places.join(follow, "others").select("others", F.array_intersect("next", "frequent").alias("next"))
        rows = _stored(kept.where(F.size("next") > 1))


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read from the shared work folder."""
    path = work_folder(rows.sparkSession, "product-sets")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Jobs over a folder of Parquet tables ------------------------------------------------------


def buying_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive buying days per account of the raw table."""
    return buying_streaks(order_rows(spark, folder))


def distinct_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of the buyers of each month, then answer all periods from the stored sketches."""
    target = f"{fresh_database(spark)}.monthly_buyers"
    write_table(monthly_buyers(order_rows(spark, folder)), target)
    return buyers_by_period(read_table(spark, target))


def frequent_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the raw table that are often bought together within a month."""
    return frequent_product_sets(order_rows(spark, folder))


# Expected result as DuckDB SQL, for tests ----------------------------------------------------

BUYING_STREAKS_SQL = """
WITH days AS (
  SELECT customer_id, order_date, sum(quantity * price) AS sales FROM order_rows
  WHERE customer_id IS NOT NULL AND quantity > 0 AND order_date IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(order_date - lag(order_date) OVER w <> 1, true) AS starts FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY order_date) AS run FROM marked)
SELECT customer_id, min(order_date) AS first_day, max(order_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(sales) AS DECIMAL(33,2)) AS total_sales
FROM numbered GROUP BY customer_id, run
"""
