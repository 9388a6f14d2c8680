"""tallyspark: batch and streaming sales analytics on Spark.

The library profiles a raw sales table, enriches every row with its line
amount, calendar parts, size and price tiers and a processing stamp, builds
revenue reports, and publishes the enriched table with a load history.  Every
operator is a plain ``DataFrame -> DataFrame`` (or ``Column``) function so
Catalyst can prune, push down and fuse the work; table writes and streams are
kept apart in :mod:`tallyspark.sources`, :mod:`tallyspark.plans` and
:mod:`tallyspark.streaming`.

The most used entry points are importable from here::

    from tallyspark import enrich, run_pipeline, write_table, load_history
"""

from tallyspark.config import TierConfig
from tallyspark.operators.enrich import enrich, order_lines
from tallyspark.plans.etl_job import run_pipeline
from tallyspark.plans.incremental import append_feed, merge_feed
from tallyspark.schema import ENRICHED_COLUMNS, RAW_COLUMNS, RAW_SALES_SCHEMA
from tallyspark.sources.tables import describe_table, load_history, read_table, write_table

__all__ = [
    "ENRICHED_COLUMNS",
    "RAW_COLUMNS",
    "RAW_SALES_SCHEMA",
    "TierConfig",
    "append_feed",
    "describe_table",
    "enrich",
    "load_history",
    "merge_feed",
    "order_lines",
    "read_table",
    "run_pipeline",
    "write_table",
]
