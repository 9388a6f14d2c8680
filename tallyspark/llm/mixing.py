"""Mix document sources to target word totals by entropy balancing.

Each document gets a rate: how often the mix should take it.  Among all rates that
meet their source's word total and keep its mean document length, entropy balancing
picks those nearest to 1 in relative entropy.  They have the form
``exp(a + b * size)``, with (a, b) the minimum of a convex dual that Newton steps find.
The dual separates by source and needs only counts per source and size, so Spark
first aggregates the documents to these counts and then solves every source in its
own task.  Rates are rounded into whole copies, the error of each size carried on to
the next smaller one, so a source ends within about one small document of its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import written
from tallyspark.sources.folder import read_folder_table

MAX_COPIES = 3
WEIGHT_CYCLE = (1, 2, 3)
NEWTON_STEPS = 50
RANKED_TOGETHER = 10_000  # documents of one source and size that one task ranks


def word_count(text: str) -> F.Column:
    """Words of a text column, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_COPIES) -> np.ndarray:
    """Split the total size by weight; whoever would get more than ``most`` times their size stops there.

    What they leave over is shared out by weight among the others, until none is above.
    """
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool), float(sizes.sum())
    while free.any():
        shares = left * weights / weights[free].sum()
        above = free & (shares > most * sizes)
        if not above.any():
            targets[free] = shares[free]
            break
        targets[above] = most * sizes[above]
        left -= targets[above].sum()
        free &= ~above
    return targets


def tilted_rates(sizes: np.ndarray, counts: np.ndarray, ratio: float) -> np.ndarray:
    """Rates ``exp(a + b x)``, x = size / mean size, for which both the documents and their words add up to ``ratio`` times their number."""
    share = counts / counts.sum()
    x = sizes / (share @ sizes)
    moments = np.stack([np.ones_like(x), x])
    wanted, dual = np.array([ratio, ratio]), np.zeros(2)

    def loss(point: np.ndarray) -> float:
        return share @ np.exp(np.minimum(point @ moments, 700)) - point @ wanted

    for _ in range(NEWTON_STEPS):
        rates = np.exp(dual @ moments)
        gradient = moments @ (share * rates) - wanted
        if np.abs(gradient).max() < 1e-12 * max(1.0, ratio):
            break
        # The least-squares step also serves a source whose documents all have one size.
        step = np.linalg.lstsq((moments * (share * rates)) @ moments.T, gradient, rcond=1e-12)[0]
        scale = 1.0
        while loss(dual - scale * step) > loss(dual) and scale > 1e-6:
            scale /= 2
        dual = dual - scale * step
    return np.exp(dual @ moments)


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, most: int = MAX_COPIES) -> np.ndarray:
    """Copies to take of all documents of each size together; sizes must fall.

    Every document's own number is its rate rounded down or up.
    """
    copies, owed = np.zeros(len(sizes), dtype=np.int64), 0.0
    for i, (size, count, rate) in enumerate(zip(sizes, counts, rates)):
        owed += size * count * rate
        copies[i] = min(count * min(most, math.ceil(rate - 1e-9)), max(count * math.floor(rate + 1e-9), round(owed / size)))
        owed -= copies[i] * size
    return copies


def mix(docs: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` of every row of ``doc_id, source, size``.

    Sources in code point order (null last) weigh 1, 2, 3, 1, ... and share the
    total size; none gets more than ``most`` times its own.  A document is taken 0
    to ``most`` times.  Which documents of equal source and size get one copy more is
    decided by a hash of their id, so reruns agree.  Documents without words are taken
    once.  Repeated rows count each.  An empty table gives an empty result.

    One row per source reaches the driver.  A source or size with a large share of
    all documents is ranked in parts of about 10,000 rows.
    """
    base = docs.select("doc_id", "source", F.col("size").cast("long").alias("size"))
    base = written(base, "document-sizes")
    cells = written(base.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")).collect()
    sources.sort(key=lambda row: (row.source is None, row.source or ""))
    words = np.array([row.words for row in sources], dtype=float)
    weights = np.resize(np.array(WEIGHT_CYCLE, dtype=float), len(sources))
    plan = {row.source: (row.words, target) for row, target in zip(sources, capped_targets(words, weights, most))}

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        total, target = plan[None if pd.isna(source) else source]
        group = group.sort_values("size", ascending=False)
        group["copies"] = group["n"]
        some = (group["size"] > 0).to_numpy()
        if total > 0:
            sizes, counts = group["size"].to_numpy()[some], group["n"].to_numpy()[some]
            rates = tilted_rates(sizes, counts, target / total) if target > 0 else np.zeros(len(sizes))
            group.loc[some, "copies"] = whole_copies(sizes, counts, rates, most)
        return group.assign(source_size=total, target=target)

    solved = cells.groupBy("source").applyInPandas(
        solve, "source string, size long, n long, copies long, source_size long, target double"
    )
    key, cell = F.xxhash64("doc_id"), solved.withColumnRenamed("source", "cell_source").withColumnRenamed("size", "cell_size")
    placed = base.join(cell, base["source"].eqNullSafe(cell["cell_source"]) & (base["size"] == cell["cell_size"]))
    placed = placed.withColumn("part", F.pmod(key, F.ceil(F.col("n") / RANKED_TOGETHER))).withColumn("h", key)
    ranked = placed.selectExpr(
        "doc_id", "size", "source_size", "target", "copies", "n",
        "row_number() over (partition by source, size, part order by h, doc_id) as place",
        "count(*) over (partition by source, size, part) as part_rows",
    )
    # Each part takes its share of the copies that are left after an equal number for every document.
    more = F.col("place") <= F.round((F.col("copies") % F.col("n")) * F.col("part_rows") / F.col("n"))
    copies = F.floor(F.col("copies") / F.col("n")) + more.cast("long")
    return ranked.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_folder_table(spark, folder, "documents")
    mixed = mix(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
