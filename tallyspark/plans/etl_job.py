"""The batch sales job: read, profile, enrich, publish, read back, report and log.

:func:`run_pipeline` is the one entry point.  It reads the source once:

* the profile (row count, every column's null count, the date range) is
  observed while the enriched rows are written, in the same pass;
* the write is published atomically (see
  :func:`tallyspark.sources.tables.write_table`);
* the read-back counts the published table (answered from file metadata), and
  the standard reports (category counts, amount statistics, size tiers, sales
  by country and by category) come from one grouping-sets aggregate over the
  published table, so they describe exactly what was loaded.

Reports are returned as DataFrames; with ``publish_reports`` each one is also
written as a table beside the target, named ``<target>__<report>``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.config import DEFAULT_TIERS, TierConfig
from tallyspark.operators import profile, reports
from tallyspark.operators.enrich import enrich
from tallyspark.sources.tables import (
    WriteResult,
    describe_table,
    qualified_name,
    read_table,
    write_table,
    write_tables,
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


@dataclass
class PipelineResult:
    """What one run produced."""

    summary: DataFrame
    source_rows: int
    null_counts: dict[str, int]
    min_date: object
    max_date: object
    write: WriteResult
    target_rows: int
    target_columns: int
    reports: dict[str, DataFrame] = field(default_factory=dict)


def profile_metrics(raw: DataFrame, date: str = "order_date") -> list[Column]:
    """Aggregates of the source profile: row count, null count per column, date range."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(F.col(profile.quoted(c)).isNull()).alias(f"__null_{i}") for i, c in enumerate(raw.columns)]
    if date in raw.columns:
        exprs += [F.min(profile.quoted(date)).alias("__min"), F.max(profile.quoted(date)).alias("__max")]
    return exprs


def read_profile(raw: DataFrame, values: dict, date: str = "order_date") -> dict:
    """The profile values observed during a write, by column name."""
    return {
        "rows": int(values["__rows"]),
        "nulls": {c: int(values[f"__null_{i}"]) for i, c in enumerate(raw.columns)},
        "min_date": values.get("__min") if date in raw.columns else None,
        "max_date": values.get("__max") if date in raw.columns else None,
    }


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def run_pipeline(
    spark: SparkSession,
    source: str,
    target: str,
    config: TierConfig = DEFAULT_TIERS,
    at: _dt.datetime | None = None,
    fmt: str = "parquet",
    history_table: str | None = None,
    publish_reports: bool = True,
) -> PipelineResult:
    """Run the whole job from table ``source`` to table ``target``.

    ``target`` is replaced, schema included, and one load-history row is
    appended.  The reports are published as tables beside the target unless
    ``publish_reports`` is off; then they are only defined.  If any step before the publish fails, the previous target and
    its history stay as they were.
    """
    started_at = _now()
    raw = read_table(spark, source)
    observation = Observation(f"source_profile_{uuid.uuid4().hex[:8]}")
    profiled = raw.observe(observation, *profile_metrics(raw))

    result = write_table(
        enrich(profiled, config, at), target, fmt=fmt, operation="WRITE", history_table=history_table
    )
    prof = read_profile(raw, observation.get)

    published = spark.table(qualified_name(target))
    readback = describe_table(spark, target).first()
    report_frames = reports.report_bundle(published, config, materialize=publish_reports)
    if publish_reports:
        write_tables(
            {f"{target}__{name}": frame for name, frame in report_frames.items()},
            fmt=fmt,
            history_table=history_table,
        )
    finished_at = _now()

    summary = spark.createDataFrame(
        [(source, target, prof["rows"], int(readback["row_count"]), started_at, finished_at)], SUMMARY_SCHEMA
    )
    return PipelineResult(
        summary=summary,
        source_rows=prof["rows"],
        null_counts=prof["nulls"],
        min_date=prof["min_date"],
        max_date=prof["max_date"],
        write=result,
        target_rows=int(readback["row_count"]),
        target_columns=int(readback["column_count"]),
        reports=report_frames,
    )
