"""Exact top-k inner-product search over integer vectors, pruned a block at a time.

Vectors are cut into ranges of a fixed number of rows, and each range into
blocks.  A block knows the largest and smallest value of each component (the
*term* maxima), so the sum over a query's components bounds every score in it.
For each query the blocks of a range are taken in order of that bound and scored
through the block's own rows until the bound falls below the k-th score so far;
the bests of all ranges are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.folder import read_folder_table

NEIGHBOURS = 5
QUERY_EVERY = 50
LEVELS = 256  # components become floor(LEVELS * x)
RANGE_ROWS = 8192
BATCH_QUERIES = 8192
BLOCK_ROWS = 256


def integer_vectors(frame: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, components``: every component x as floor(256 * x).

    Rows whose vector is null or holds a null or non-finite component, and rows
    without an id, are left out.
    """
    usable = F.expr(
        f"{vector_column} is not null and not exists({vector_column}, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    )
    scaled = F.transform(vector_column, lambda x: F.floor(F.lit(float(LEVELS)) * x.cast("double")))
    return frame.where(F.col(id_column).isNotNull()).where(usable).select(F.col(id_column).alias("vec_id"), scaled.alias("components"))


def _matrix(columns: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled with zeros.  Floats hold the integers exactly up to 2^53."""
    matrix = np.zeros((len(columns), width))
    for i, values in enumerate(columns):
        matrix[i, : len(values)] = values
    return matrix


def best_in_range(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """The k best rows for each query: arrays of query position, row id and score.

    Ties go to the smaller id.  ``rows`` must be ordered so that neighbours are alike for the bounds to prune.
    """
    starts = range(0, len(ids), BLOCK_ROWS)
    high = np.array([rows[s : s + BLOCK_ROWS].max(axis=0) for s in starts])
    low = np.array([rows[s : s + BLOCK_ROWS].min(axis=0) for s in starts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    # The n-th step scores, for every query still open, the block with its n-th largest bound.
    order = np.argsort(-bounds, axis=1, kind="stable")
    for step in range(order.shape[1]):
        block_of = order[:, step]
        open_queries = bounds[np.arange(len(queries)), block_of] >= best_scores[:, -1]
        if not open_queries.any():
            break
        for block in np.unique(block_of[open_queries]):
            who = np.flatnonzero(open_queries & (block_of == block))
            own = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            scores = queries[who] @ rows[own].T
            scores[query_ids[who, None] == ids[None, own]] = -np.inf
            scores = np.concatenate((best_scores[who], scores), axis=1)
            candidates = np.concatenate((best_ids[who], np.broadcast_to(ids[own], (len(who), len(ids[own])))), axis=1)
            top = np.lexsort((candidates, -scores), axis=1)[:, :k]
            best_scores[who] = np.take_along_axis(scores, top, axis=1)
            best_ids[who] = np.take_along_axis(candidates, top, axis=1)
    query, place = np.nonzero(best_scores > -np.inf)
    return query, best_ids[query, place], best_scores[query, place]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query with all other vectors.

    Both sides have ``vec_id`` (an integer) and ``components``, as :func:`integer_vectors`
    makes them.  A query never meets a row with its own id.  With fewer than k
    other vectors all are returned; an empty side gives an empty result.

    Ranges of vectors meet batches of queries; neither is ever larger than a
    fixed number of rows, so memory does not depend on the tables' sizes.
    Equal vectors are spread by id over as many ranges as they need.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("components")).alias("width")).first()
    n_queries = queries.count()
    width = size.width or 0
    ranges, batches = math.ceil(size.n / RANGE_ROWS) or 1, math.ceil(n_queries / BATCH_QUERIES) or 1
    # Vectors led by the same component lie in the same ranges, which tightens the blocks' maxima.
    leading = F.expr("coalesce(array_position(transform(components, x -> abs(x)), array_max(transform(components, x -> abs(x)))), 0)")
    sign = F.when(leading > 0, F.signum(F.get("components", (leading - 1).cast("int")))).otherwise(0)
    placed = (
        vectors.withColumn("lead", leading * sign).repartitionByRange(ranges, "lead", "vec_id")
        .withColumn("part", F.spark_partition_id())
        .select(F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "part", "lead", "vec_id", "components")
    )
    asked = queries.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch"),
        F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("part"), "vec_id", "components",
    )

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows = rows.sort_values(["lead", "vec_id"])
        query_ids = wanted["vec_id"].to_numpy()
        query, ids, scores = best_in_range(
            rows["vec_id"].to_numpy(), _matrix(rows["components"], width), query_ids, _matrix(wanted["components"], width), k
        )
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": scores.astype("int64")})

    found = (
        placed.groupBy("batch", "part").cogroup(asked.groupBy("batch", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    ranked = found.distinct().withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, against all embeddings."""
    vectors = integer_vectors(read_folder_table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
