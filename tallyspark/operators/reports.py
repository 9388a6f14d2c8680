"""Revenue reports over the sales rows.

Every report takes the raw or the enriched table: a missing ``total_amount``
or tier column is derived on the fly and Catalyst keeps only the columns the
report reads.  Grouped reports combine on the map side before the shuffle, so
a hot key (the walk-in account, a popular country) costs one partial row per
input partition, not a skewed task.  Sums of amounts are exact decimals; means
are that exact sum divided once by the count of non-null amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.functions import sales as fn
from tallyspark.operators.enrich import with_amount, with_tiers
from tallyspark.session import checkpoint_root
from tallyspark.sources.folder import order_rows


def _num_orders() -> Column:
    """Rows with a non-null order id, repeats included."""
    return F.count("order_id").alias("num_orders")


def _total_sales() -> Column:
    return F.sum("total_amount").alias("total_sales")


def _total_units() -> Column:
    """Sum of non-null quantities, rows with a null price included."""
    return F.sum("quantity").cast("bigint").alias("total_units")


def amount_stats(df: DataFrame) -> DataFrame:
    """One row: min, max, mean and exact total of the non-null line amounts."""
    d = with_amount(df)
    return d.agg(
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        fn.exact_mean("total_amount").alias("avg_amount"),
        F.sum("total_amount").alias("total_revenue"),
    )


def sales_by_country(df: DataFrame) -> DataFrame:
    """Per exact country value: orders, total sales and mean line amount, highest sales first."""
    return (
        with_amount(df)
        .groupBy("country")
        .agg(_num_orders(), _total_sales(), fn.exact_mean("total_amount").alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("country"))
    )


def sales_by_category(df: DataFrame) -> DataFrame:
    """Per exact category value: orders, total sales and units, highest sales first."""
    return (
        with_amount(df)
        .groupBy("category")
        .agg(_num_orders(), _total_sales(), _total_units())
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category"))
    )


def tier_distribution(df: DataFrame, tier_column: str, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Rows per tier label, sorted by label; tiers without rows are absent."""
    return (
        with_tiers(df, config)
        .groupBy(tier_column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc(tier_column))
    )


def size_distribution(df: DataFrame, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Rows per size tier: Large, Medium, Small."""
    return tier_distribution(df, "order_size", config)


def price_distribution(df: DataFrame, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Rows per price tier: Budget, Premium, Standard."""
    return tier_distribution(df, "price_category", config)


def size_price_matrix(df: DataFrame, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Rows and revenue per (size tier, price tier) pair that has rows."""
    return (
        with_amount(with_tiers(df, config))
        .groupBy("order_size", "price_category")
        .agg(F.count(F.lit(1)).alias("count"), _total_sales())
        .orderBy("order_size", "price_category")
    )


def sales_by_month(df: DataFrame) -> DataFrame:
    """Per (year, month) of the order date: orders, total sales and units."""
    d = with_amount(df)
    parts = fn.date_parts("order_date")
    keys = [
        (F.col("year") if "year" in d.columns else parts["year"]).alias("year"),
        (F.col("month") if "month" in d.columns else parts["month"]).alias("month"),
    ]
    return (
        d.groupBy(*keys)
        .agg(_num_orders(), _total_sales(), _total_units())
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def sales_by_day_of_week(df: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday to 7 = Saturday): orders, total sales and mean line amount."""
    d = with_amount(df)
    key = F.col("day_of_week") if "day_of_week" in d.columns else fn.date_parts("order_date")["day_of_week"]
    return (
        d.groupBy(key.alias("day_of_week"))
        .agg(_num_orders(), _total_sales(), fn.exact_mean("total_amount").alias("avg_order_value"))
        .orderBy(F.asc_nulls_last("day_of_week"))
    )


def sales_by_country_category(df: DataFrame) -> DataFrame:
    """Per (country, category) pair: orders, total sales and units."""
    return (
        with_amount(df)
        .groupBy("country", "category")
        .agg(_num_orders(), _total_sales(), _total_units())
        .orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("category"))
    )


def _key_totals(df: DataFrame, key: str, count: Column) -> DataFrame:
    return (
        with_amount(df)
        .groupBy(key)
        .agg(
            count,
            F.sum("total_amount").alias("total_amount" if key == "order_id" else "total_sales"),
            _total_units(),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def order_totals(df: DataFrame) -> DataFrame:
    """One row per non-null order id: its rows, amount, units and first and last dates."""
    return _key_totals(df.where(F.col("order_id").isNotNull()), "order_id", F.count(F.lit(1)).alias("row_count"))


def customer_totals(df: DataFrame) -> DataFrame:
    """One row per customer (null ones together): orders, sales, units, first and last dates."""
    return _key_totals(df, "customer_id", _num_orders())



def returns_by_category(df: DataFrame) -> DataFrame:
    """Per category with at least one return (a negative quantity): return lines,
    units and refund amount (both positive), and the share of the category's rows
    that are returns.  Largest refunds first."""
    d = with_amount(df)
    is_return = F.col("quantity") < 0
    per_category = d.groupBy("category").agg(
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("quantity"))).cast("bigint").alias("units_returned"),
        F.sum(F.when(is_return, -F.col("total_amount"))).alias("refund_amount"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (
        per_category.where(F.col("return_lines") > 0)
        .select(
            "category",
            "return_lines",
            "units_returned",
            "refund_amount",
            (F.col("return_lines") / F.col("rows")).alias("return_rate"),
        )
        .orderBy(F.desc_nulls_last("refund_amount"), F.asc_nulls_last("category"))
    )


def category_month_growth(df: DataFrame) -> DataFrame:
    """Monthly sales per category with the previous month's sales and the change.

    Rows without an order date are left out.  Both are null where the category has
    no rows in the month just before.  The window runs over the monthly totals, which
    are small: one row per category and month.
    """
    d = with_amount(df).where(F.col("order_date").isNotNull())
    monthly = d.groupBy(
        "category", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum("total_amount").alias("total_sales"))
    by_month = Window.partitionBy("category").orderBy("year", "month")
    months = F.col("year") * 12 + F.col("month")
    previous = F.when(months - F.lag(months).over(by_month) == 1, F.lag("total_sales").over(by_month))
    return (
        monthly.withColumn("prev_total_sales", previous)
        .withColumn("sales_change", F.col("total_sales") - F.col("prev_total_sales"))
        .orderBy(F.asc_nulls_last("category"), "year", "month")
    )


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Buyers by the month of their first order, with what they bought in that month.

    One row per first-order month: ``new_customers``, their ``first_month_orders``
    (rows with an order id) and exact ``first_month_revenue``.  Rows without a
    customer id or an order date are left out.  Built from aggregations only:
    totals per customer and month, then each customer's earliest month (a
    minimum over a struct), then per month; every step combines on the map
    side, so one account holding a large share of the rows stays cheap.
    """
    d = with_amount(df).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_month = d.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    first = per_month.groupBy("customer_id").agg(F.min(F.struct("month", "orders", "revenue")).alias("f"))
    return (
        first.groupBy(F.col("f.month").alias("first_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.sum("f.orders").cast("bigint").alias("first_month_orders"),
            F.sum("f.revenue").cast("decimal(33,2)").alias("first_month_revenue"),
        )
        .orderBy("first_month")
    )

# grouping_id() of each grouping set over (order_size, price_category, country, category):
# a bit is set for every column the set does not group by.
_BY_SIZE, _BY_PRICE, _BY_COUNTRY, _BY_CATEGORY, _ALL_ROWS = 0b0111, 0b1011, 0b1101, 0b1110, 0b1111


def reconcile_reports(df: DataFrame, config: TierConfig = DEFAULT_TIERS) -> DataFrame:
    """Check that the reports agree, in one scan.

    The rows are first summed up per tier pair, country and category.  From that much
    smaller result the size-tier, price-tier, country and category reports and the overall
    total are computed together as grouping sets, then each report's rows are
    summed.  ``balanced`` is true when both tier reports count every row and
    the country and category sales both add up to the total revenue (all-null
    sums count as equal).
    """
    d = with_amount(with_tiers(df, config)).select(
        "order_size", "price_category", "country", "category", "total_amount"
    )
    cells = d.groupBy("order_size", "price_category", "country", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("sales")
    )
    per_group = cells.groupingSets(
        [["order_size"], ["price_category"], ["country"], ["category"], []],
        "order_size",
        "price_category",
        "country",
        "category",
    ).agg(
        F.sum("n").alias("n"),
        F.sum("sales").alias("sales"),
        F.grouping_id().alias("gid"),
    )

    def part(gid: int, value: str) -> Column:
        return F.sum(F.when(F.col("gid") == gid, F.col(value)))

    money = "decimal(33,2)"
    totals = per_group.agg(
        F.coalesce(part(_ALL_ROWS, "n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(part(_BY_SIZE, "n"), F.lit(0)).cast("bigint").alias("size_rows"),
        F.coalesce(part(_BY_PRICE, "n"), F.lit(0)).cast("bigint").alias("price_rows"),
        part(_ALL_ROWS, "sales").cast(money).alias("total_revenue"),
        part(_BY_COUNTRY, "sales").cast(money).alias("country_sales"),
        part(_BY_CATEGORY, "sales").cast(money).alias("category_sales"),
    )
    return totals.withColumn(
        "balanced",
        (F.col("size_rows") == F.col("row_count"))
        & (F.col("price_rows") == F.col("row_count"))
        & F.col("country_sales").eqNullSafe(F.col("total_revenue"))
        & F.col("category_sales").eqNullSafe(F.col("total_revenue")),
    )



# grouping_id() of each grouping set over (country, category, order_size).
_IN_COUNTRY, _IN_CATEGORY, _IN_SIZE, _IN_TOTAL = 0b011, 0b101, 0b110, 0b111


def report_bundle(df: DataFrame, config: TierConfig = DEFAULT_TIERS, materialize: bool = False) -> dict[str, DataFrame]:
    """The job's standard reports from one scan of ``df``.

    Category counts, amount statistics, the size-tier distribution and sales
    by country and by category all come from one aggregate per country, category
    and size tier, so a large table is read once instead of once per report; only the
    rows of that small result are copied into grouping sets.
    With ``materialize`` the small aggregated result is checkpointed to the
    shared checkpoint folder first, and every report is read from it.
    """
    d = with_amount(with_tiers(df, config)).select(
        "country", "category", "order_size", "order_id", "quantity", "total_amount"
    )
    cells = d.groupBy("country", "category", "order_size").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("num_orders"),
        F.sum("total_amount").alias("total_sales"),
        F.count("total_amount").alias("amounts"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )
    groups = cells.groupingSets([["country"], ["category"], ["order_size"], []], "country", "category", "order_size").agg(
        *[F.sum(c).alias(c) for c in ("rows", "num_orders", "amounts", "total_units")],
        F.sum("total_sales").cast("decimal(33,2)").alias("total_sales"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.grouping_id().alias("gid"),
    )
    if materialize:
        checkpoint_root(df.sparkSession)
        groups = groups.checkpoint()

    def part(gid: int) -> DataFrame:
        return groups.where(F.col("gid") == gid)

    mean = F.try_divide(F.col("total_sales").cast("double"), F.col("amounts"))
    return {
        "category_counts": part(_IN_CATEGORY)
        .select("category", F.col("rows").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("category")),
        # One row even for an empty table: a global aggregate over the (at most one) total row.
        "amount_stats": part(_IN_TOTAL).agg(
            F.max("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.max(mean).alias("avg_amount"),
            F.max("total_sales").alias("total_revenue"),
        ),
        "order_size_distribution": part(_IN_SIZE)
        .select("order_size", F.col("rows").alias("count"))
        .orderBy("order_size"),
        "sales_by_country": part(_IN_COUNTRY)
        .select("country", "num_orders", "total_sales", mean.alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("country")),
        "sales_by_category": part(_IN_CATEGORY)
        .select("category", "num_orders", "total_sales", "total_units")
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category")),
    }

# Jobs over a folder of Parquet tables ------------------------------------------------------


def amount_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, mean and total line amount of the raw table."""
    return amount_stats(order_rows(spark, folder))


def sales_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country of the raw table, highest sales first."""
    return sales_by_country(order_rows(spark, folder))


def sales_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per category of the raw table, highest sales first."""
    return sales_by_category(order_rows(spark, folder))


def size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per size tier of the raw table."""
    return size_distribution(order_rows(spark, folder))


def price_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per price tier of the raw table."""
    return price_distribution(order_rows(spark, folder))


def size_price_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue per size and price tier pair of the raw table."""
    return size_price_matrix(order_rows(spark, folder))


def sales_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per year and month of the raw table."""
    return sales_by_month(order_rows(spark, folder))


def sales_by_day_of_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per weekday of the raw table."""
    return sales_by_day_of_week(order_rows(spark, folder))


def sales_by_country_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per country and category pair of the raw table."""
    return sales_by_country_category(order_rows(spark, folder))


def order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, amount, units and first and last date per order id of the raw table."""
    return order_totals(order_rows(spark, folder))


def customer_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, units and first and last date per buyer account."""
    return customer_totals(order_rows(spark, folder))


def reconcile_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the tier, country and category reports of the raw table add up."""
    return reconcile_reports(order_rows(spark, folder))



def returns_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per category of the raw table."""
    return returns_by_category(order_rows(spark, folder))


def category_month_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per category of the raw table with the change from the month before."""
    return category_month_growth(order_rows(spark, folder))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of the raw table by the month of their first order."""
    return customer_cohorts(order_rows(spark, folder))

# Expected results as DuckDB SQL over the raw table, for tests ---------------------------

_AMOUNTS = "(SELECT *, quantity * price AS amount FROM order_rows)"

AMOUNT_STATS_SQL = f"""
SELECT CAST(min(amount) AS DECIMAL(23,2)) AS min_amount,
       CAST(max(amount) AS DECIMAL(23,2)) AS max_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_revenue
FROM {_AMOUNTS}
"""

SALES_BY_COUNTRY_SQL = f"""
SELECT country,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order_value
FROM {_AMOUNTS}
GROUP BY country
ORDER BY total_sales DESC NULLS LAST, country ASC NULLS LAST
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM {_AMOUNTS}
GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

SIZE_DISTRIBUTION_SQL = """
SELECT CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
       CAST(count(*) AS BIGINT) AS count
FROM order_rows GROUP BY 1 ORDER BY 1
"""

PRICE_DISTRIBUTION_SQL = """
SELECT CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category,
       CAST(count(*) AS BIGINT) AS count
FROM order_rows GROUP BY 1 ORDER BY 1
"""

SIZE_PRICE_MATRIX_SQL = f"""
SELECT CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
       CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category,
       CAST(count(*) AS BIGINT) AS count,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales
FROM {_AMOUNTS} GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM {_AMOUNTS} GROUP BY 1, 2
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""

SALES_BY_DAY_OF_WEEK_SQL = f"""
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_order_value
FROM {_AMOUNTS} GROUP BY 1
ORDER BY day_of_week ASC NULLS LAST
"""

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
SELECT country, category,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM {_AMOUNTS} GROUP BY country, category
ORDER BY country ASC NULLS LAST, category ASC NULLS LAST
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       min(order_date) AS first_date,
       max(order_date) AS last_date
FROM {_AMOUNTS} WHERE order_id IS NOT NULL GROUP BY order_id
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       min(order_date) AS first_date,
       max(order_date) AS last_date
FROM {_AMOUNTS} GROUP BY customer_id
"""

RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT *,
         CASE WHEN quantity >= 10 THEN 'Large' WHEN quantity >= 5 THEN 'Medium' ELSE 'Small' END AS order_size,
         CASE WHEN price >= 500 THEN 'Premium' WHEN price >= 100 THEN 'Standard' ELSE 'Budget' END AS price_category
  FROM {_AMOUNTS}
),
r AS (
  SELECT CAST((SELECT count(*) FROM t) AS BIGINT) AS row_count,
         CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM t GROUP BY order_size)), 0) AS BIGINT) AS size_rows,
         CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM t GROUP BY price_category)), 0) AS BIGINT) AS price_rows,
         CAST((SELECT sum(amount) FROM t) AS DECIMAL(33,2)) AS total_revenue,
         CAST((SELECT sum(s) FROM (SELECT sum(amount) AS s FROM t GROUP BY country)) AS DECIMAL(33,2)) AS country_sales,
         CAST((SELECT sum(s) FROM (SELECT sum(amount) AS s FROM t GROUP BY category)) AS DECIMAL(33,2)) AS category_sales
)
SELECT *,
       size_rows = row_count AND price_rows = row_count
       AND country_sales IS NOT DISTINCT FROM total_revenue
       AND category_sales IS NOT DISTINCT FROM total_revenue AS balanced
FROM r
"""

RETURNS_BY_CATEGORY_SQL = f"""
SELECT category,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_lines,
       CAST(sum(-quantity) FILTER (WHERE quantity < 0) AS BIGINT) AS units_returned,
       CAST(sum(-amount) FILTER (WHERE quantity < 0) AS DECIMAL(33,2)) AS refund_amount,
       CAST(count(*) FILTER (WHERE quantity < 0) AS DOUBLE) / count(*) AS return_rate
FROM {_AMOUNTS} GROUP BY category
HAVING count(*) FILTER (WHERE quantity < 0) > 0
ORDER BY refund_amount DESC NULLS LAST, category ASC NULLS LAST
"""

CATEGORY_MONTH_GROWTH_SQL = f"""
WITH m AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(amount) AS DECIMAL(33,2)) AS total_sales
  FROM {_AMOUNTS} WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.*, p.total_sales AS prev_total_sales, m.total_sales - p.total_sales AS sales_change
FROM m LEFT JOIN m AS p
  ON m.category IS NOT DISTINCT FROM p.category AND m.year * 12 + m.month = p.year * 12 + p.month + 1
ORDER BY m.category ASC NULLS LAST, m.year, m.month
"""

CUSTOMER_COHORTS_SQL = f"""
WITH m AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
         count(order_id) AS orders, sum(amount) AS revenue
  FROM {_AMOUNTS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month) AS k FROM m)
SELECT month AS first_month, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(sum(orders) AS BIGINT) AS first_month_orders,
       CAST(sum(revenue) AS DECIMAL(33,2)) AS first_month_revenue
FROM f WHERE k = 1 GROUP BY month ORDER BY month
"""
