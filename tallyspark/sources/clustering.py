"""Clustered tables: rows stored so that a lookup by any of several columns needs few files.

The table is cut in two at the middle value of one column, each half at its own middle value of the next
column, and so on in turn.  Every part becomes a file that is narrow in all of the columns, and
readers skip the others by the smallest and largest values that Parquet keeps.  Equal values stay on one side of
a cut, so a lookup follows one side of every cut in its column.  Parts are numbered along the cuts, which
makes neighbouring files hold similar rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_ROWS = 200_000


def middle_cut(codes: np.ndarray) -> int | None:
    """The value after which to cut so that the halves differ least; None if all values are equal."""
    values, counts = np.unique(codes, return_counts=True)
    if len(values) < 2:
        return None
    below = counts.cumsum()[:-1]
    return int(values[np.abs(2 * below - len(codes)).argmin()])


def find_cuts(sample: pd.DataFrame, levels: int) -> list[list]:
    """For each level, the cut of every part there, in the level's column; columns take turns.

    Nulls are smaller than any value.  None means that the part isn't cut.
    """
    codes, values = {}, {}
    for name in sample:
        codes[name], values[name] = pd.factorize(sample[name], sort=True)
    parts, cuts = [np.arange(len(sample))], []
    for level in range(levels):
        name = sample.columns[level % len(sample.columns)]
        found, halves = [], []
        for part in parts:
            own = codes[name][part]
            cut = middle_cut(own)
            found.append(None if cut is None or cut < 0 else values[name][cut])
            left = own <= cut if cut is not None else np.ones(len(part), dtype=bool)
            halves += [part[left], part[~left]]
        parts = halves
        cuts.append(found)
    return cuts


def part_number(df: DataFrame, columns: Sequence[str], cuts: list[list]) -> Column:
    """The number of the part that a row belongs to."""
    number = F.lit(0)
    for level, found in enumerate(cuts):
        name = columns[level % len(columns)]
        limits = F.array(*[F.lit(cut).cast(df.schema[name].dataType) for cut in found])
        above = F.coalesce(F.col(name) > F.get(limits, number), F.lit(False))
        number = 2 * number + above.cast("int")
    return number


def clustered(df: DataFrame, columns: Sequence[str], files: int = 64, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """``df`` arranged so that writing it gives about ``files`` files, each narrow in all of ``columns``.

    The number of files is rounded to a power of two.  The cuts come from a random sample of about ``sampled_rows`` rows (of a
    smaller table, all), of which only ``columns`` reach the driver.  The rows are shuffled once.
    """
    levels = max(0, round(math.log2(max(1, files))))
    values = df.select(*columns)
    share = sampled_rows / max(1, values.count())
    sample = (values if share >= 1 else values.sample(share, seed=1)).collect()
    cuts = find_cuts(pd.DataFrame(sample, columns=list(columns), dtype=object), levels)
    return df.repartitionById(2**levels, part_number(df, columns, cuts))
