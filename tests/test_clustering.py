"""A lookup in a clustered table needs few of its files, whatever the rows look like."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.plans.table_jobs import CLUSTERED_BY, clustered_write_job
from tallyspark.sources.clustering import clustered
from tallyspark.sources.folder import order_rows


def share_read(rows: pd.DataFrame, column: str) -> float:
    """The share of all rows in the files that a lookup of a row's value reads, averaged over the rows."""
    present = rows[rows[column].notna()]
    files = present.groupby("file")[column].agg(["min", "max"]).join(rows.groupby("file").size().rename("n"))
    total = 0.0
    for value, count in present[column].value_counts().items():
        total += count * files.n[(files["min"] <= value) & (value <= files["max"])].sum()
    return total / len(present) / len(rows)


def placed(df) -> pd.DataFrame:
    return pd.DataFrame(df.withColumn("file", F.spark_partition_id()).collect(), columns=[*df.columns, "file"])


DAY = dt.date(2024, 1, 1)
SHAPES = {
    "even": lambda r, i: (f"c{r.randrange(50)}", DAY + dt.timedelta(r.randrange(900)), r.randrange(10_000)),
    "few values": lambda r, i: (r.choice("abcde"), DAY + dt.timedelta(r.randrange(4)), r.randrange(5)),
    "large values": lambda r, i: tuple(
        common if r.random() < 0.24 else other
        for common, other in (("x", f"c{r.randrange(9)}"), (DAY, DAY + dt.timedelta(r.randrange(1, 700))), (1000, r.randrange(99_999)))
    ),
    "tied columns": lambda r, i: (f"c{i // 250:02d}", DAY + dt.timedelta(i // 200), i // 300),
    "sorted": lambda r, i: (None if i % 9 == 0 else f"c{i % 7}", DAY + dt.timedelta(i // 3), None if i % 5 == 0 else i),
    "crossed": lambda r, i: (f"c{i % 8}", DAY + dt.timedelta((i % 8) * 100 + r.randrange(3)), (i * 7919) % 8 * 1000 + r.randrange(2)),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_lookups_read_few_files(spark, shape):
    source = random.Random(4)
    rows = [SHAPES[shape](source, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "country string, order_date date, customer_id long")
    got = placed(clustered(df, CLUSTERED_BY))
    assert len(got) == len(rows) and got["file"].nunique() <= 64
    for column in CLUSTERED_BY:
        assert share_read(got, column) < 0.6, column


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [("a", DAY, 1)] * 5])
def test_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "country string, order_date date, customer_id long")
    assert [tuple(row) for row in clustered(df, CLUSTERED_BY).collect()] == rows


def test_the_sample_is_enough(spark, small_dir):
    got = placed(clustered(order_rows(spark, small_dir).select(*CLUSTERED_BY), CLUSTERED_BY, sampled_rows=1000))
    assert all(share_read(got, column) < 0.5 for column in CLUSTERED_BY)


def test_clustered_table_holds_all_rows(spark, small_dir):
    written = clustered_write_job(spark, small_dir)
    rows = order_rows(spark, small_dir)
    assert written.select(*rows.columns).exceptAll(rows).count() == 0 == rows.exceptAll(written.select(*rows.columns)).count()
    got = pd.DataFrame(written.select(*CLUSTERED_BY, "file_name").collect(), columns=[*CLUSTERED_BY, "file"])
    assert 32 < got["file"].nunique() <= 64
    for column in CLUSTERED_BY:
        assert share_read(got, column) < 0.5
