"""Intermediate results as tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import work_folder


def within_share(share: Column, *key: str) -> Column:
    """Whether a row is in the share (0 to 1) of the keys with the lowest hashes.

    Unlike a limit per task, this leaves as many rows however many tasks there are.
    """
    return F.xxhash64(*key) <= F.lit(-(2.0**63)) + share * F.lit(2.0**64)


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet and read again.

    The result survives lost executors, isn't computed again by later steps, and its size is
    known to the planner, which then broadcasts it in joins only if it is small.
    """
    path = work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
