"""Publishing tables: overwrite, schema change, failed writes, read-back and the load history."""

from __future__ import annotations

import os
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.enrich import enrich, order_lines
from tallyspark.plans.etl_job import run_pipeline
from tallyspark.sources import tables as T
from tests.fixtures import edge, empty, sample


@pytest.fixture()
def database(spark):
    return T.fresh_database(spark)


def test_first_write_and_rerun_replace_rows(spark, database):
    target = f"{database}.sales"
    first = T.write_table(enrich(sample(spark)), target)
    second = T.write_table(enrich(sample(spark)), target)
    assert (first.version, second.version) == (0, 1)
    assert first.rows_written == second.rows_written == 10
    assert spark.table(target).count() == 10
    assert [r["version"] for r in T.load_history(spark, target).collect()] == [1, 0]


def test_schema_change_and_history_cap(spark, database):
    target = f"{database}.sales"
    for _ in range(6):
        T.write_table(enrich(sample(spark)), target)
    lines = order_lines(enrich(edge(spark))).withColumn("total_amount", F.col("total_amount").cast("double"))
    T.write_table(lines, target)
    back = spark.table(target)
    assert back.columns == lines.columns and dict(back.dtypes)["total_amount"] == "double"
    assert back.count() == 7
    history = T.load_history(spark, target).collect()
    assert [r["version"] for r in history] == [6, 5, 4, 3, 2]
    assert history[0]["column_count"] == 7 and history[1]["column_count"] == 15


def test_failed_write_keeps_previous_table_and_history(spark, database):
    target = f"{database}.sales"
    T.write_table(enrich(sample(spark)), target)
    boom = F.when(F.col("order_id") == 7, F.raise_error(F.lit("failure made up for the test")))
    with pytest.raises(Exception):
        T.write_table(enrich(sample(spark)).where(boom.otherwise(F.lit(True))), target)
    assert spark.table(target).count() == 10
    assert T.load_history(spark, target).count() == 1
    T.write_table(enrich(edge(spark)), target)
    assert spark.table(target).count() == 7


def test_self_overwrite_and_empty_input(spark, database):
    target = f"{database}.sales"
    T.write_table(enrich(sample(spark)), target)
    T.write_table(spark.table(target).where(F.col("order_id") <= 3), target)
    assert spark.table(target).count() == 3
    T.write_table(enrich(empty(spark)), target)
    assert spark.table(target).count() == 0
    assert len(spark.table(target).columns) == 15


def test_describe_append_and_qualified_read(spark, database):
    target = f"{database}.sales"
    T.write_table(enrich(sample(spark)), target)
    info = T.describe_table(spark, target).first()
    assert (info["row_count"], info["column_count"]) == (10, 15)
    assert info["schema_ddl"].startswith("order_id BIGINT, order_date DATE")
    assert "total_amount DECIMAL(23,2)" in info["schema_ddl"]
    appended = T.append_table(enrich(edge(spark)), target)
    assert appended.rows_written == 7 and spark.table(target).count() == 17
    last = T.load_history(spark, target).first()
    assert (last["operation"], last["row_count"]) == ("APPEND", 17)
    assert T.read_table(spark, "sales", schema=database, catalog="spark_catalog").count() == 17


def test_latest_loads_dedups_retries(spark):
    import datetime as dt

    from tallyspark.schema import LOAD_HISTORY_SCHEMA

    t0 = dt.datetime(2024, 1, 1)
    rows = [("db.a", v, t0 + dt.timedelta(days=v), "WRITE", 10 * v, 15) for v in range(8)]
    rows += [("db.a", 7, t0 + dt.timedelta(days=9), "MERGE", None, 15), ("db.b", 0, t0, "WRITE", 1, 3)]
    out = T.latest_loads(spark.createDataFrame(rows, LOAD_HISTORY_SCHEMA), 5).collect()
    assert [(r["table_name"], r["version"]) for r in out] == [
        ("db.a", 7), ("db.a", 6), ("db.a", 5), ("db.a", 4), ("db.a", 3), ("db.b", 0)
    ]
    assert out[0]["operation"] == "MERGE" and out[0]["row_count"] is None


def test_pipeline_run_and_rerun(spark, database):
    source = f"{database}.raw"
    T.write_table(sample(spark), source)
    target = f"{database}.sales"
    first = run_pipeline(spark, source, target, publish_reports=True)
    summary = first.summary.first()
    assert (summary["source_rows"], summary["target_rows"]) == (10, 10)
    assert summary["started_at"] <= summary["finished_at"]
    assert first.null_counts == {c: 0 for c in sample(spark).columns}
    assert spark.table(f"{target}__sales_by_country").count() == 3
    first_stamps = {r["processed_at"] for r in spark.table(target).select("processed_at").distinct().collect()}
    second = run_pipeline(spark, source, target)
    back = spark.table(target)
    assert back.count() == 10
    stamps = {r["processed_at"] for r in back.select("processed_at").distinct().collect()}
    assert len(first_stamps) == 1 and len(stamps) == 1
    assert min(stamps) > max(first_stamps)
    assert summary["started_at"] <= max(first_stamps) <= summary["finished_at"]
    history = T.load_history(spark, target).collect()
    assert [r["version"] for r in history] == [1, 0] and all(r["row_count"] == 10 for r in history)
    assert second.write.version == 1


def test_bucketed_table_keeps_its_buckets(spark, database):
    target = f"{database}.sales"
    T.write_table(enrich(sample(spark)), target, bucket_by=(4, ["order_id"]))
    T.write_table(enrich(edge(spark)), target)
    info = T.table_info(spark, T.qualified_name(target))
    assert T._bucket_spec(info) == (4, ("order_id",))
    T.append_table(enrich(sample(spark)), target)
    assert spark.table(target).count() == 17
    assert T.load_history(spark, target).count() == 3


def test_delta_needs_its_package(spark, database):
    import importlib.util

    if importlib.util.find_spec("delta") is not None:
        pytest.skip("Delta is installed")
    with pytest.raises(RuntimeError, match="delta-spark"):
        T.write_table(enrich(sample(spark)), f"{database}.sales", fmt="delta")
    assert not spark.catalog.tableExists(f"{database}.sales")


def test_write_stopped_after_logging_leaves_no_visible_trace(spark, database):
    target = f"{database}.sales"
    T.write_table(enrich(sample(spark)), target)
    plain_record = T.record_loads

    def record_then_stop(*args, **kwargs):
        plain_record(*args, **kwargs)
        raise RuntimeError("run stopped, made up for the test")

    T.record_loads = record_then_stop
    try:
        with pytest.raises(RuntimeError):
            T.write_table(enrich(edge(spark)), target)
    finally:
        T.record_loads = plain_record
    assert spark.table(target).count() == 10
    assert [r["version"] for r in T.load_history(spark, target).collect()] == [0]
    T.write_table(enrich(edge(spark)), target)
    assert spark.table(target).count() == 7
    history = T.load_history(spark, target).collect()
    assert [r["version"] for r in history] == [1, 0] and history[0]["row_count"] == 7


def test_overwrites_of_other_formats_managed_and_partitioned_tables(spark):
    database = T.fresh_database(spark)
    rows = sample(spark)
    T.write_table(rows, f"{database}.orc_table", fmt="orc")
    T.write_table(rows.limit(3), f"{database}.orc_table")  # keeps its format
    assert spark.table(f"{database}.orc_table").count() == 3
    T.write_table(rows, f"{database}.orc_table", fmt="parquet")
    assert spark.table(f"{database}.orc_table").count() == 10

    rows.write.saveAsTable(f"{database}.managed")
    T.write_table(rows.select("order_id"), f"{database}.managed")
    assert spark.table(f"{database}.managed").columns == ["order_id"] and spark.table(f"{database}.managed").count() == 10
    kept = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("managed__before")]
    assert len(kept) == 1 and spark.table(f"{database}.{kept[0]}").count() == 10

    for part in (rows, rows.limit(7)):
        T.write_table(part, f"{database}.parts", partition_by=["country"])
        assert spark.table(f"{database}.parts").count() == part.count()
    T.write_table(rows.limit(2), f"{database}.parts")
    assert spark.table(f"{database}.parts").count() == 2


def test_a_table_set_aside_by_a_killed_overwrite_comes_back(spark):
    database = T.fresh_database(spark)
    for managed in (False, True):
        target = f"{database}.{'managed' if managed else 'published'}"
        if managed:
            sample(spark).write.saveAsTable(target)
        else:
            T.write_table(sample(spark), target)
        # What a process leaves that is killed before it creates the new entry.
        spark.sql(f"ALTER TABLE {target} RENAME TO {target}__before_v000001_0123abcd")
        assert T.read_table(spark, target).count() == 10
        spark.sql(f"ALTER TABLE {target} RENAME TO {target}__before_v000001_0123abcd")
        T.write_table(sample(spark).select("order_id").limit(4), target)
        assert T.read_table(spark, target).count() == 4 and T.read_table(spark, target).columns == ["order_id"]
        # A table that was dropped stays away, though the managed one it replaced is still there.
        spark.sql(f"DROP TABLE {target}")
        assert not T.restore_interrupted(spark, target)


def test_a_failed_change_of_schema_keeps_the_old_table(spark, monkeypatch):
    target = f"{T.fresh_database(spark)}.orders"
    T.write_table(sample(spark), target)

    def fail(*_):
        raise RuntimeError("catalog failure, made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(T, "_create_table", fail)
        with pytest.raises(RuntimeError):
            T.write_table(sample(spark).select("order_id"), target)
    assert spark.table(target).count() == 10 and len(spark.table(target).columns) == 8


def test_instants_are_stored_as_64_bits(spark):
    table = f"{T.fresh_database(spark)}.loads"
    rows = spark.sql("SELECT TIMESTAMP'2026-01-02T03:04:05.123456Z' AS at")
    location = T.write_table(rows, table).location.removeprefix("file:")
    (name,) = [name for name in os.listdir(location) if name.endswith(".parquet")]
    assert pq.ParquetFile(os.path.join(location, name)).schema.column(0).physical_type == "INT64"
    assert spark.table(table).exceptAll(rows).isEmpty()
