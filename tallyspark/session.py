"""Spark session and shared work folders.

:func:`build_session` gives a session tuned for the sales jobs when the caller
does not bring one.  :func:`work_folder` hands out fresh folders for tables,
stream progress and staged files under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so executors on every host see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, app_name: str = "tallyspark", conf: dict[str, str] | None = None
) -> SparkSession:
    """Session with adaptive execution on: AQE coalesces small shuffle partitions,
    splits skewed ones and re-plans joins at run time.  ``conf`` entries
    override the defaults.  An existing session is returned as it is."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered for ``checkpoint()``.

    When it is unset and Spark runs in local mode (a test or a laptop), a
    fresh local folder is used instead; on a cluster an unset value is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tallyspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyspark/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, computed once and read from a new folder under the shared checkpoint folder."""
    path = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
