"""Feed operators: the latest delivered version of each order and its upsert into a table.

A feed row carries ``batch_id`` and ``arrived_at`` in front of the eight sales
columns.  The latest version of an order is the row with the largest
``batch_id``, then the latest ``arrived_at``.  It is picked with a maximum over
a struct led by those two fields, an aggregate Spark combines on the map side,
so re-deliveries and hot ids shrink before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.functions.sales import total_amount
from tallyspark.operators.enrich import enrich
from tallyspark.schema import DELIVERY_COLUMNS, ENRICHED_COLUMNS, RAW_COLUMNS
from tallyspark.sources.folder import order_feed, order_rows

FEED_COLUMNS: tuple[str, ...] = DELIVERY_COLUMNS + RAW_COLUMNS
SIEVE_BITS = 2**28
PIECE_BITS = 1024  # of one row of a sieve


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per non-null order id: its latest delivered row, all columns unchanged.

    Rows tied on ``(batch_id, arrived_at)`` are broken by the remaining
    columns, so the pick is repeatable.
    """
    keyed = feed.where(F.col("order_id").isNotNull())
    latest = keyed.groupBy("order_id").agg(F.max(F.struct(*FEED_COLUMNS)).alias("latest"))
    return latest.select(*[F.col(f"latest.{c}").alias(c) for c in FEED_COLUMNS])


def id_sieve(ids: DataFrame) -> DataFrame:
    """A set of bits, ``piece, words``, in which each ``known_id`` of ``ids`` sets one: at most 32 MB, however many ids there are."""
    bit = F.pmod(F.xxhash64("known_id"), F.lit(SIEVE_BITS))
    bits = ids.select(F.floor(bit / PIECE_BITS).alias("piece"), F.floor(bit % PIECE_BITS / 64).alias("word"), F.expr("1L").alias("one"), (bit % 64).cast("int").alias("at"))
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == i, F.expr("shiftleft(one, at)"))), F.lit(0).cast("long")) for i in range(PIECE_BITS // 64)]
    return bits.groupBy("piece").agg(F.array(*words).alias("words"))


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` certainly isn't a ``known_id`` of ``ids``, and the others, which may have one.

    No row is shuffled for this.  Rows without a key are among the first.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    piece = F.when(F.col(key).isNotNull(), F.floor(bit / PIECE_BITS))
    marked = rows.withColumn("piece", piece).join(F.broadcast(id_sieve(ids)), "piece", "left")
    word = F.get("words", F.floor(bit % PIECE_BITS / 64).cast("int"))
    known = F.coalesce(F.getbit(word, (bit % 64).cast("int")) == 1, F.lit(False))
    return marked.where(~known).select(*rows.columns), marked.where(known).select(*rows.columns)


def with_order_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with ``ids`` (one row per ``known_id``) by order id: ``inner``, ``left`` or ``left_anti``.

    Only rows that may have a known id are shuffled, so the join costs as much as the ids and the rows they touch.
    """
    others, touched = split_by_ids(rows, ids)
    joined = touched.join(ids, F.col("order_id") == F.col("known_id"), how)
    return joined if how == "inner" else others.unionByName(joined, allowMissingColumns=True)


def upsert_orders(
    target: DataFrame,
    feed: DataFrame,
    config: TierConfig = DEFAULT_TIERS,
    at: _dt.datetime | None = None,
    deal: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The enriched ``target`` after merging ``feed`` into it by order id.

    For each non-null order id of the feed, its latest version replaces every
    target row with that id (or is inserted); target rows of other ids stay
    as they are, repeats included; feed rows without an order id are inserted
    one by one.  Most target rows stay in the tasks that read them; ``deal`` may place the
    rows that had to be shuffled.
    """
    ids = feed.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("known_id")).distinct()
    arrivals = latest_versions(feed).select(*RAW_COLUMNS).unionByName(feed.where(F.col("order_id").isNull()).select(*RAW_COLUMNS))
    return _replaced(target, ids, arrivals, config, at, deal)


def replace_orders(target: DataFrame, arrivals: DataFrame, config: TierConfig = DEFAULT_TIERS, at: _dt.datetime | None = None) -> DataFrame:
    """:func:`upsert_orders` for ``arrivals`` that already have one row per order id.

    They are read several times, so pass stored rows rather than an aggregation of the feed.
    """
    ids = arrivals.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("known_id"))
    return _replaced(target, ids, arrivals.select(*RAW_COLUMNS), config, at, lambda rows: rows)


def _replaced(target: DataFrame, ids: DataFrame, arrivals: DataFrame, config: TierConfig, at: _dt.datetime | None, deal) -> DataFrame:
    others, touched = split_by_ids(target, ids)
    kept = touched.join(ids, F.col("order_id") == F.col("known_id"), "left_anti")
    moved = kept.select(*ENRICHED_COLUMNS).unionByName(enrich(arrivals, config, at).select(*ENRICHED_COLUMNS))
    return others.select(*ENRICHED_COLUMNS).unionByName(deal(moved))


def without_outdated(feed: DataFrame, merged: DataFrame) -> DataFrame:
    """The feed without orders of which ``merged`` (``order_id, batch_id, arrived_at``) has a later version."""
    winners = merged.groupBy("order_id").agg(F.max(F.struct("batch_id", "arrived_at")).alias("merged"))
    latest = feed.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct("batch_id", "arrived_at")).alias("latest"))
    outdated = latest.join(winners, "order_id").where("merged > latest").select("order_id")
    return feed.join(outdated, "order_id", "left_anti").select(feed.columns)


def restated_sales_by_month(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Sales per month of the order date before and after ``feed`` is merged into ``orders``.

    The merge is that of :func:`upsert_orders`; of rows delivered at one instant the one with the
    latest date, then the largest amount, counts.  A month is listed if it has a row before
    or after.  Sums are null where no row has an amount; the change takes them as 0.
    """
    amount = total_amount().alias("amount")
    version = F.struct("batch_id", "arrived_at", "order_date", amount)
    latest = feed.where("order_id is not null").groupBy("order_id").agg(F.max(version).alias("v"))
    before = with_order_ids(orders, latest.select(F.col("order_id").alias("known_id")), "left").select(
        "order_date", amount, F.lit(True).alias("reported"), F.col("known_id").isNull().alias("restated")
    )
    arrived = latest.select("v.order_date", "v.amount").unionByName(feed.where("order_id is null").select("order_date", amount))
    rows = before.unionByName(arrived.withColumns({"reported": F.lit(False), "restated": F.lit(True)}))
    months = rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(*[
        F.sum(F.when(F.col(side), F.col("amount"))).cast("decimal(33,2)").alias(f"{side}_sales") for side in ("reported", "restated")
    ])
    none = F.lit(0).cast("decimal(33,2)")
    change = F.coalesce("restated_sales", none) - F.coalesce("reported_sales", none)
    return months.withColumn("sales_change", change.cast("decimal(34,2)")).orderBy("year", "month")


def order_history(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each order, with the feed batches from and until which it held.

    ``orders`` are the versions before the feed (``from_batch`` null), repeats included.  Each
    batch that carries an order id adds its latest delivery of that order: exact copies
    once, differing rows delivered at the same instant all.  A version ends
    (``to_batch``) with the next batch that carries its id.  Rows without an id never end.

    So the rows with ``from_batch`` null or at most b, and ``to_batch`` null or above b, are the
    orders as they stood after batch b.
    """
    keyed = feed.where("order_id is not null")
    # The feed is shuffled once, by order id; both windows and the removal of copies work on that.
    later = Window.partitionBy("order_id").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    latest = F.rank().over(Window.partitionBy("order_id", "batch_id").orderBy(F.desc("arrived_at")))
    delivered = (
        keyed.withColumn("to_batch", F.min("batch_id").over(later)).withColumn("place", latest).where("place = 1")
        .select(*RAW_COLUMNS, F.col("batch_id").alias("from_batch"), "to_batch").distinct()
    )
    first = keyed.groupBy(F.col("order_id").alias("known_id")).agg(F.min("batch_id").alias("to_batch"))
    before = with_order_ids(orders, first, "left").select(*RAW_COLUMNS, F.lit(None).cast("long").alias("from_batch"), "to_batch")
    nameless = feed.where("order_id is null").select(
        *RAW_COLUMNS, F.col("batch_id").alias("from_batch"), F.lit(None).cast("long").alias("to_batch")
    )
    return before.unionByName(delivered).unionByName(nameless)


def batch_profile(feed: DataFrame, known_orders: DataFrame, late_days: int = 30) -> DataFrame:
    """What each delivered batch brings, one row per ``batch_id``.

    ``new_orders`` and ``corrections`` count different order ids: a new order is
    neither in ``known_orders`` (the loaded sales rows) nor in a batch with a smaller id,
    a correction is in one of them.  ``missing_ids`` are rows without an order id,
    ``redeliveries`` rows that exactly repeat another row of the same batch, and
    ``late_rows`` rows dated ``late_days`` or more days before their arrival day (UTC).

    Of the known orders only those that the feed has too are kept before they are
    reduced to one row per id.
    """
    orders = feed.where("order_id is not null").select("batch_id", "order_id").distinct()
    first = orders.groupBy("order_id").agg(F.min("batch_id").alias("first_batch"))
    known = known_orders.select("order_id").join(first, "order_id", "left_semi").distinct().withColumn("known", F.lit(True))
    is_new = F.col("known").isNull() & (F.col("batch_id") == F.col("first_batch"))
    per_order = orders.join(first.join(known, "order_id", "left"), "order_id").groupBy("batch_id").agg(
        F.count_if(is_new).alias("new_orders"), F.count_if(~is_new).alias("corrections")
    )
    arrival_day = F.floor(F.unix_seconds("arrived_at") / 86400)
    per_batch = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).groupBy("batch_id").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.sum("copies").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("copies"))), F.lit(0)).alias("missing_ids"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
        F.coalesce(F.sum(F.when(arrival_day - F.unix_date("order_date") >= late_days, F.col("copies"))), F.lit(0)).alias("late_rows"),
    )
    return per_batch.join(per_order, "batch_id", "left").select(
        "batch_id", "first_arrival", "rows", F.coalesce("new_orders", F.lit(0)).alias("new_orders"),
        F.coalesce("corrections", F.lit(0)).alias("corrections"), "missing_ids", "redeliveries", "late_rows",
    ).orderBy("batch_id")


# Jobs over a folder of Parquet tables ------------------------------------------------------


def batch_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each feed batch brings, measured against the loaded raw table."""
    return batch_profile(order_feed(spark, folder), order_rows(spark, folder))


def restated_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the feed's corrections and late orders change the sales per month."""
    return restated_sales_by_month(order_rows(spark, folder), order_feed(spark, folder))


def latest_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feed collapsed to the latest delivered version of each order."""
    return latest_versions(order_feed(spark, folder))


# Expected results as DuckDB SQL, for tests ---------------------------------------------------

RESTATED_SALES_SQL = """
WITH latest AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, arrived_at DESC,
                             order_date DESC NULLS LAST, quantity * price DESC NULLS LAST) = 1
),
merged AS (
  SELECT order_date, quantity * price AS a FROM order_rows o WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id)
  UNION ALL SELECT order_date, quantity * price FROM latest
  UNION ALL SELECT order_date, quantity * price FROM order_feed WHERE order_id IS NULL
),
sides AS (
  SELECT order_date, quantity * price AS before, NULL AS after FROM order_rows
  UNION ALL SELECT order_date, NULL, a FROM merged
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(before) AS DECIMAL(33,2)) AS reported_sales, CAST(sum(after) AS DECIMAL(33,2)) AS restated_sales,
       CAST(coalesce(sum(after), 0) - coalesce(sum(before), 0) AS DECIMAL(34,2)) AS sales_change
FROM sides GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

ORDER_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT order_id, batch_id FROM order_feed WHERE order_id IS NOT NULL),
versions AS (
  SELECT *, NULL AS from_batch FROM order_rows
  UNION ALL
  SELECT * FROM (
    SELECT DISTINCT * EXCLUDE (batch_id, arrived_at), batch_id AS from_batch FROM (
      SELECT * FROM order_feed WHERE order_id IS NOT NULL
      QUALIFY rank() OVER (PARTITION BY order_id, batch_id ORDER BY arrived_at DESC) = 1))
  UNION ALL
  SELECT * EXCLUDE (batch_id, arrived_at), batch_id FROM order_feed WHERE order_id IS NULL
)
SELECT *, (SELECT min(batch_id) FROM b WHERE b.order_id = v.order_id AND (from_batch IS NULL OR b.batch_id > from_batch)) AS to_batch
FROM versions v
"""

BATCH_PROFILE_SQL = """
WITH o AS (
  SELECT DISTINCT batch_id, order_id,
         order_id IN (SELECT order_id FROM order_rows WHERE order_id IS NOT NULL)
         OR EXISTS (SELECT 1 FROM order_feed e WHERE e.order_id = f.order_id AND e.batch_id < f.batch_id) AS seen
  FROM order_feed f WHERE order_id IS NOT NULL
),
per_order AS (
  SELECT batch_id, count(*) FILTER (WHERE NOT seen) AS new_orders, count(*) FILTER (WHERE seen) AS corrections
  FROM o GROUP BY batch_id
)
SELECT f.batch_id, min(arrived_at) AS first_arrival, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(max(new_orders), 0) AS BIGINT) AS new_orders,
       CAST(coalesce(max(corrections), 0) AS BIGINT) AS corrections,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_ids,
       CAST(count(*) - count(DISTINCT f) AS BIGINT) AS redeliveries,
       CAST(count(*) FILTER (WHERE floor(epoch(arrived_at) / 86400) - (order_date - DATE '1970-01-01') >= 30) AS BIGINT) AS late_rows
FROM order_feed f LEFT JOIN per_order p ON f.batch_id = p.batch_id
GROUP BY f.batch_id ORDER BY f.batch_id
"""
