"""Catalog tables: read by name, publish safely, describe, and keep a load history.

Publishing (:func:`write_table`) never writes into the folder a table is
being read from.  Each write goes to a new version folder beside the table's
earlier versions; only after Spark has committed every file is the catalog
entry pointed at the new folder.  A write that fails or is stopped therefore
leaves the previous table and its history untouched and readable, a table can
be rewritten from its own rows (a merge), and reruns replace rows instead of
adding them.  Earlier version folders are kept, so an operator can still read
them by path; retention is left to the storage's own lifecycle rules.  An
append (:func:`append_table`) adds its files to the current version folder.

Each write appends one row to a load-history table with the same columns as
a recorded audit log: ``table_name, version, loaded_at, operation, row_count,
column_count``.  Versions count from 0 per table.  The row is written just
before the catalog switch, and :func:`load_history` shows only versions up to
the table's published one, so a write stopped between the two leaves no
visible trace; its retry logs the same version again and the latest entry of
a version wins, as in an audit log of retried writes.  Writers are assumed to
take turns on a table (one run at a time), as the job is scheduled.
"""

from __future__ import annotations

import datetime as _dt
import importlib.util
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.schema import LOAD_HISTORY_SCHEMA, schema_ddl
from tallyspark.session import work_folder

HISTORY_TABLE_NAME = "tallyspark_load_history"


def quote_ident(part: str) -> str:
    """A backtick-quoted identifier."""
    return "`" + part.replace("`", "``") + "`"


def split_name(name: str) -> list[str]:
    """Parts of a dotted name; backticked parts may hold dots."""
    parts, buf, in_quote, i = [], [], False, 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if in_quote and i + 1 < len(name) and name[i + 1] == "`":
                buf.append("`")
                i += 1
            else:
                in_quote = not in_quote
        elif ch == "." and not in_quote:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    parts.append("".join(buf))
    return parts


def qualified_name(table: str, schema: str | None = None, catalog: str | None = None) -> str:
    """``catalog.schema.table`` with every part quoted; missing qualifiers are left out."""
    parts = [p for p in (catalog, schema) if p] + split_name(table)
    return ".".join(quote_ident(p) for p in parts)


def read_table(spark: SparkSession, table: str, schema: str | None = None, catalog: str | None = None) -> DataFrame:
    """Every row of a catalog table, with the schema the catalog holds.

    If an overwrite stopped while it exchanged the table's entry, the old entry is put back first.
    """
    name = qualified_name(table, schema, catalog)
    restore_interrupted(spark, name)
    return spark.table(name)


def fresh_database(spark: SparkSession, prefix: str = "tallyspark") -> str:
    """Create a new database whose folder lies under the shared work folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = work_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {quote_ident(name)} LOCATION '{location}'")
    return name


def register_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> str:
    """Register existing files as an external catalog table (no data is copied)."""
    name = qualified_name(table)
    spark.catalog.createTable(name, path=path, source=fmt)
    return name


def database_and_table(spark: SparkSession, table: str) -> tuple[str, str]:
    """``(database, table)`` of a possibly qualified name; the current database when unqualified."""
    parts = split_name(table)
    if len(parts) == 1:
        return spark.catalog.currentDatabase(), parts[0]
    return parts[-2], parts[-1]


def table_info(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"]}


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one published write."""

    table: str
    version: int
    location: str
    rows_written: int
    row_count: int | None
    column_count: int
    loaded_at: _dt.datetime
    operation: str


def history_table_for(spark: SparkSession, table: str) -> str:
    """The load-history table kept in the target table's database."""
    database, _ = database_and_table(spark, table)
    return f"{quote_ident(database)}.{quote_ident(HISTORY_TABLE_NAME)}"


def history_name(spark: SparkSession, table: str) -> str:
    """The name a table is recorded under in the load history: ``database.table``."""
    database, name = database_and_table(spark, table)
    return f"{database}.{name}"


def last_load(spark: SparkSession, table: str, history_table: str | None = None) -> tuple[int, int | None] | None:
    """``(version, row_count)`` of the latest recorded write of ``table``, or None."""
    history = history_table or history_table_for(spark, table)
    if not spark.catalog.tableExists(history):
        return None
    last = (
        spark.table(history)
        .where(F.col("table_name") == history_name(spark, table))
        .agg(F.max(F.struct("version", "loaded_at", "row_count")).alias("last"))
        .first()["last"]
    )
    return None if last is None else (int(last["version"]), last["row_count"])


def sql_literal(value) -> str:
    """A Spark SQL literal for a history value: string, integer, UTC instant or NULL."""
    if value is None:
        return "NULL"
    if isinstance(value, _dt.datetime):
        instant = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
        return f"TIMESTAMP'{instant.astimezone(_dt.timezone.utc).isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


# Inserts into one history table from concurrent publishes must not commit into its folder at once.
_HISTORY_LOCK = threading.Lock()


def record_loads(spark: SparkSession, results: Sequence[WriteResult], history_table: str | None = None) -> None:
    """Append one load-history row per result: one small insert per history table.

    The rows are inserted as SQL literals, so the append is a single small
    Spark job with no data passing through Python.
    """
    by_history: dict[str, list[WriteResult]] = {}
    for r in results:
        by_history.setdefault(history_table or history_table_for(spark, r.table), []).append(r)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOAD_HISTORY_SCHEMA.fields)
    for history, group in by_history.items():
        with _HISTORY_LOCK:
            _insert_history(spark, history, columns, group)


def _insert_history(spark: SparkSession, history: str, columns: str, group: Sequence[WriteResult]) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {history} ({columns}) USING parquet")
    values = ", ".join(
        "("
        + ", ".join(
            sql_literal(v)
            for v in (history_name(spark, r.table), r.version, r.loaded_at, r.operation, r.row_count, r.column_count)
        )
        + ")"
        for r in group
    )
    spark.sql(f"INSERT INTO {history} VALUES {values}")


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


# Table properties holding the latest published version and the rows after it, so a
# write finds its version number from the catalog without reading the history.
VERSION_PROPERTY = "tallyspark.version"
ROWS_PROPERTY = "tallyspark.row_count"


def _published_state(
    spark: SparkSession, table: str, name: str, exists: bool, history_table: str | None
) -> tuple[int, int | None] | None:
    """``(version, rows)`` of the latest write of ``table``, or None before the first one."""
    if exists:
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if VERSION_PROPERTY in props:
            rows = props.get(ROWS_PROPERTY, "")
            return int(props[VERSION_PROPERTY]), int(rows) if rows.isdigit() else None
    return last_load(spark, table, history_table)


def published_state(spark: SparkSession, table: str, history_table: str | None = None) -> tuple[int, int | None] | None:
    """``(version, rows)`` of the latest publish of ``table``, or None if it was never published."""
    name = qualified_name(table)
    return _published_state(spark, table, name, spark.catalog.tableExists(name), history_table)


def published_version(spark: SparkSession, table: str, history_table: str | None = None) -> int | None:
    """The latest published version of ``table``, or None if it was never published."""
    state = published_state(spark, table, history_table)
    return None if state is None else state[0]


# Partition column of tables that take appends load by load.
LOAD_COLUMN = "load_id"


# Table property naming the load that published a table whose folder stays the same from load to load.
LOAD_PROPERTY = "tallyspark.load"


def published_loads(spark: SparkSession, table: str) -> list[str]:
    """Ids of the loads that ``table`` shows: its version folder's name, its latest merge and its load partitions."""
    name = qualified_name(table)
    loads = [table_info(spark, name)["Location"].rstrip("/").rsplit("/", 1)[-1]]
    loads += [row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if row["key"] == LOAD_PROPERTY]
    if LOAD_COLUMN in spark.table(name).columns:
        loads += {row[0].rsplit(f"{LOAD_COLUMN}=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    return loads


def add_load(
    df: DataFrame, table: str, load_id: str, history_table: str | None = None, before_switch: Callable[[], None] | None = None
) -> WriteResult:
    """Add ``df`` to a table partitioned by load, as the partition ``load_id``.

    The rows are written to a folder of their own that the table doesn't show until the
    partition is added, one catalog step after all files are complete.
    """
    spark = df.sparkSession
    name = qualified_name(table)
    info = table_info(spark, name)
    state = _published_state(spark, table, name, True, history_table)
    version = 0 if state is None else state[0] + 1
    # A folder of its own for every attempt: a stopped one may have left files.
    location = f"{info['Location'].rstrip('/')}-loads/{load_id}-{uuid.uuid4().hex[:8]}"
    observation = Observation(f"rows_appended_{load_id[:8]}")
    rows = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    rows.write.format(info["Provider"]).mode("errorifexists").save(location)
    appended = int(observation.get["rows"])
    if before_switch is not None:
        before_switch()
    total = None if state is None or state[1] is None else state[1] + appended
    result = WriteResult(table, version, location, appended, total, len(df.columns), utc_now(), "APPEND")
    record_loads(spark, [result], history_table)
    spark.sql(f"ALTER TABLE {name} ADD PARTITION ({LOAD_COLUMN} = '{load_id}') LOCATION '{location}'")
    set_published_state(spark, name, version, total)
    spark.catalog.refreshTable(name)
    return result


def take_back_load(spark: SparkSession, table: str, load_id: str) -> None:
    """Stop showing the load ``load_id`` of a table partitioned by load, if it shows it.  Its files stay."""
    name = qualified_name(table)
    if load_id not in published_loads(spark, table):
        return
    state = _published_state(spark, table, name, True, None)
    rows = spark.table(name).where(F.col(LOAD_COLUMN) == load_id).count()
    spark.sql(f"ALTER TABLE {name} DROP PARTITION ({LOAD_COLUMN} = {sql_literal(load_id)})")
    if state is not None:
        set_published_state(spark, name, state[0], None if state[1] is None else state[1] - rows)
    spark.catalog.refreshTable(name)


def put_load(df: DataFrame, table: str, load_id: str) -> WriteResult:
    """Make ``df`` the load ``load_id`` of ``table``, in place of what an earlier attempt at that load added.

    The first load creates the table, partitioned by load.
    """
    spark = df.sparkSession
    restore_interrupted(spark, table)
    if not spark.catalog.tableExists(qualified_name(table)):
        return write_table(df.withColumn(LOAD_COLUMN, F.lit(load_id)), table, partition_by=[LOAD_COLUMN])
    take_back_load(spark, table, load_id)
    return add_load(df, table, load_id)


def set_published_state(spark: SparkSession, name: str, version: int, rows: int | None) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES "
        f"('{VERSION_PROPERTY}' = '{version}', '{ROWS_PROPERTY}' = '{'' if rows is None else rows}')"
    )


def _bucket_spec(info: dict[str, str]) -> tuple[int, tuple[str, ...]] | None:
    """``(buckets, columns)`` of a bucketed table from its extended description, or None."""
    count = info.get("Num Buckets", "")
    if not count.strip().lstrip("-").isdigit() or int(count) <= 0:
        return None
    columns = tuple(c.strip().strip("`") for c in info.get("Bucket Columns", "").strip("[]").split(",") if c.strip())
    return int(count), columns


def _create_table(
    spark: SparkSession,
    name: str,
    schema,
    fmt: str,
    location: str,
    partition_by: Sequence[str],
    bucket_by: tuple[int, tuple[str, ...]] | None,
) -> None:
    if not bucket_by and not partition_by:
        spark.catalog.createTable(name, path=location, source=fmt, schema=schema)
        return
    columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE {name} ({columns}) USING {fmt}"
    if partition_by:
        sql += f" PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_by)})"
    if bucket_by:
        count, keys = bucket_by
        sql += f" CLUSTERED BY ({', '.join(quote_ident(c) for c in keys)}) INTO {count} BUCKETS"
    spark.sql(f"{sql} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


REPLACED_PROPERTY = "tallyspark.replaced"


def restore_interrupted(spark: SparkSession, table: str) -> bool:
    """Give a missing table the entry back that an overwrite set aside before it was stopped; tells whether it did.

    Spark's catalog can't exchange an entry for one with other columns in a single step, so a
    process killed between the two leaves the table, whole, under its other name.
    """
    name = qualified_name(table)
    if spark.catalog.tableExists(name):
        return False
    *qualifiers, short = split_name(table)
    database = ".".join(map(quote_ident, qualifiers)) or quote_ident(spark.catalog.currentDatabase())
    if not spark.catalog.databaseExists(database):
        return False
    pattern = re.compile(re.escape(short.lower()) + r"__before_v\d{6,}_[0-9a-f]{8}")
    for entry in sorted((t.name for t in spark.catalog.listTables(database) if pattern.fullmatch(t.name.lower())), reverse=True):
        aside = f"{database}.{quote_ident(entry)}"
        if REPLACED_PROPERTY not in {row["key"] for row in spark.sql(f"SHOW TBLPROPERTIES {aside}").collect()}:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {'.'.join(map(quote_ident, [*qualifiers, short][-2:]))}")
            return True
    return False


def replace_entry(spark: SparkSession, table: str, managed: bool, version: int, create: Callable[[str], None]) -> None:
    """Replace the catalog entry of ``table`` by the one that ``create(name)`` makes.

    The new entry is completed under a name of its own.  Then the old one is set aside and the
    new one takes its name.  The old one is dropped, unless it is a managed table: dropping that would delete its
    files, so it stays under its new name for its owner to remove.  A process killed between the two renames leaves the
    table to :func:`restore_interrupted`, which every read and write of this module calls.
    """
    database, short = database_and_table(spark, table)
    name, tag = qualified_name(table), f"v{version:06d}_{uuid.uuid4().hex[:8]}"
    following, aside = (f"{quote_ident(database)}.{quote_ident(f'{short}__{place}_{tag}')}" for place in ("next", "before"))
    create(following)
    spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
    try:
        spark.sql(f"ALTER TABLE {following} RENAME TO {quote_ident(database)}.{quote_ident(short)}")
    except BaseException:
        spark.sql(f"ALTER TABLE {aside} RENAME TO {quote_ident(database)}.{quote_ident(short)}")
        raise
    if managed:
        spark.sql(f"ALTER TABLE {aside} SET TBLPROPERTIES ('{REPLACED_PROPERTY}' = 'true')")
    else:
        spark.sql(f"DROP TABLE {aside}")


def _publish_delta(
    df: DataFrame, table: str, name: str, operation: str, history_table: str | None, partition_by: Sequence[str]
) -> WriteResult:
    """Overwrite a Delta table in place: Delta commits the new version atomically and
    keeps its own history, so no version folders are needed."""
    if importlib.util.find_spec("delta") is None:
        raise RuntimeError("format 'delta' needs the delta-spark package and its jars on the session")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    state = _published_state(spark, table, name, exists, history_table)
    version = 0 if state is None else state[0] + 1
    observation = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    writer = (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.format("delta")
        .mode("overwrite")
        .option("overwriteSchema", "true")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    rows_written = int(observation.get["rows"])
    info = table_info(spark, name)
    result = WriteResult(
        table, version, info.get("Location", ""), rows_written, rows_written, len(df.columns), utc_now(), operation
    )
    record_loads(spark, [result], history_table)
    set_published_state(spark, name, version, rows_written)
    return result


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 16


@contextmanager
def open_files(spark: SparkSession, most: int = MOST_OPEN_FILES) -> Iterator[None]:
    """Meanwhile a task keeps up to ``most`` partitions' files open, and sorts its rows by partition only if it meets more."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, most)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)


TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


@contextmanager
def plain_timestamps(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Parquet files hold instants as 64-bit microseconds, which are faster to write and read than Spark's default of 96 bits."""
    before = spark.conf.get(TIMESTAMP_TYPE)
    spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(TIMESTAMP_TYPE, before)


def publish_table(
    df: DataFrame,
    table: str,
    fmt: str | None = None,
    operation: str = "WRITE",
    history_table: str | None = None,
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, Sequence[str]] | None = None,
    before_switch: Callable[[int, str], None] | None = None,
) -> WriteResult:
    """Write ``df`` as the new version of ``table`` and switch the catalog to it.

    ``before_switch(version, location)`` runs after the rows are written and before the
    catalog points at them (for example to log what the new version contains).
    The load-history row is written at the same point.

    ``bucket_by = (buckets, columns)`` stores the rows hash-bucketed on those
    columns, so later joins and aggregations on them read the table already
    partitioned and shuffle only the other side.  A bucketed table keeps its
    bucketing when it is rewritten without ``bucket_by``.
    """
    spark = df.sparkSession
    name = qualified_name(table)
    restore_interrupted(spark, table)
    exists = spark.catalog.tableExists(name)
    info = table_info(spark, name) if exists else {}
    current_fmt = info.get("Provider", "").lower()
    fmt = (fmt or current_fmt or "parquet").lower()
    if fmt == "delta":
        return _publish_delta(df, table, name, operation, history_table, partition_by)
    current_schema = spark.table(name).schema if exists else None
    # Nullability is not stored by Parquet tables, so layouts compare names and types only.
    same_columns = current_schema is not None and current_schema.simpleString() == df.schema.simpleString()
    current_buckets = _bucket_spec(info)
    if bucket_by is None and current_buckets and all(c in df.columns for c in current_buckets[1]):
        buckets = current_buckets
    else:
        buckets = None if bucket_by is None else (int(bucket_by[0]), tuple(bucket_by[1]))
    state = _published_state(spark, table, name, exists, history_table)
    version = 0 if state is None else state[0] + 1
    database, short = database_and_table(spark, table)
    tag = uuid.uuid4().hex[:8]
    managed = info.get("Type", "").upper() == "MANAGED"
    # A managed table's folder moves along when its entry is set aside, so the new version must not lie in it.
    folder = f"{short}__versions" if managed else short
    location = f"{database_location(spark, database)}/{folder}/v{version:06d}-{tag}"

    observation = Observation(f"rows_written_{tag}")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        # Bucketed files can only be written through a catalog table: write an
        # external staging table at the new location, then drop its entry (the files stay).
        staging = f"{quote_ident(database)}.{quote_ident(f'{short}__v{version:06d}_{tag}')}"
        writer.bucketBy(buckets[0], *buckets[1]).option("path", location).saveAsTable(staging)
        spark.sql(f"DROP TABLE {staging}")
    else:
        timed = any(kind == "timestamp" for _, kind in df.dtypes)
        with open_files(spark) if partition_by else nullcontext(), plain_timestamps(spark) if timed else nullcontext():
            writer.save(location)
    rows_written = int(observation.get["rows"])
    if before_switch is not None:
        before_switch(version, location)
    result = WriteResult(table, version, location, rows_written, rows_written, len(df.columns), utc_now(), operation)
    record_loads(spark, [result], history_table)

    partitioned = "# Partition Information" in info or bool(partition_by)
    same_layout = same_columns and current_buckets == buckets and current_fmt == fmt and not partitioned

    def create(entry: str) -> None:
        _create_table(spark, entry, df.schema, fmt, location, partition_by, buckets)

    if exists and same_layout:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    elif exists:
        replace_entry(spark, table, managed, version, create)
    else:
        create(name)
    set_published_state(spark, name, version, rows_written)
    spark.catalog.refreshTable(name)
    return result


def write_table(
    df: DataFrame,
    table: str,
    fmt: str | None = None,
    operation: str = "WRITE",
    history_table: str | None = None,
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, Sequence[str]] | None = None,
    before_switch: Callable[[int, str], None] | None = None,
) -> WriteResult:
    """Create ``table`` or replace all of its rows and its schema with ``df``, and log the load.

    ``fmt`` is the storage format; by default a table keeps the one it has, and a new
    one is Parquet.  The rows are counted while they are written (no second pass over the
    source).  The new version becomes visible only after the write has fully
    succeeded; any error before that leaves the old table as it was.
    """
    return publish_table(df, table, fmt, operation, history_table, partition_by, bucket_by, before_switch)


def write_tables(
    frames: dict[str, DataFrame],
    fmt: str = "parquet",
    operation: str = "WRITE",
    history_table: str | None = None,
    parallel: int = 4,
) -> dict[str, WriteResult]:
    """Publish several independent tables at once (``{table: rows}``).

    The writes run as concurrent Spark jobs, so small ones share the cluster
    instead of queueing; their history rows are inserted one at a time.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        futures = {t: pool.submit(publish_table, df, t, fmt, operation, history_table) for t, df in frames.items()}
        return {t: f.result() for t, f in futures.items()}


def append_table(
    df: DataFrame,
    table: str,
    operation: str = "APPEND",
    history_table: str | None = None,
    before_commit: Callable[[int], None] | None = None,
) -> WriteResult:
    """Add the rows of ``df`` to an existing table and record the load.

    Spark moves the new files into the table one by one, so a crash at that moment can leave a part of them;
    :func:`add_load` shows all rows or none.  ``before_commit(version)`` runs first, with
    the version number this append will take.
    """
    spark = df.sparkSession
    name = qualified_name(table)
    target = spark.table(name)
    info = table_info(spark, name)
    state = _published_state(spark, table, name, True, history_table)
    version = 0 if state is None else state[0] + 1
    if before_commit is not None:
        before_commit(version)
    observation = Observation(f"rows_appended_{uuid.uuid4().hex[:8]}")
    rows = df.select(*target.columns).observe(observation, F.count(F.lit(1)).alias("rows"))
    rows.write.insertInto(name)
    appended = int(observation.get["rows"])
    # Rows after the write: the last known total plus this append, when known.
    total = None if state is None or state[1] is None else int(state[1]) + appended
    result = WriteResult(table, version, info["Location"], appended, total, len(target.columns), utc_now(), operation)
    record_loads(spark, [result], history_table)
    set_published_state(spark, name, version, total)
    spark.catalog.refreshTable(name)
    return result


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """One row describing a freshly opened table: name, row count, column count, schema.

    The count is one aggregate over the table (Parquet answers it from file
    footers); the rest comes from the catalog schema.
    """
    df = spark.table(qualified_name(table))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(schema_ddl(df.schema)).alias("schema_ddl"),
    )


def latest_loads(history: DataFrame, n: int = 5, table: str | None = None) -> DataFrame:
    """Per table, its ``n`` latest recorded writes, newest version first.

    A version logged more than once (a retried write) appears once, taken
    from its latest ``loaded_at``.  Retries collapse in a map-side combined
    aggregate; the per-table top ``n`` is a ranked window whose limit Spark
    applies before the shuffle as well, so a table with a very long history
    sends only ``n`` rows per input partition.
    """
    if table is not None:
        history = history.where(F.col("table_name") == table)
    latest = history.groupBy("table_name", "version").agg(
        F.max(F.struct("loaded_at", "operation", "row_count", "column_count")).alias("w")
    )
    ranked = latest.withColumn(
        "rank", F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("version")))
    )
    return (
        ranked.where(F.col("rank") <= n)
        .select(
            "table_name",
            "version",
            F.col("w.loaded_at").alias("loaded_at"),
            F.col("w.operation").alias("operation"),
            F.col("w.row_count").alias("row_count"),
            F.col("w.column_count").alias("column_count"),
        )
        .orderBy("table_name", F.desc("version"))
    )


def load_history(spark: SparkSession, table: str, n: int = 5, history_table: str | None = None) -> DataFrame:
    """The ``n`` latest published writes of ``table``, newest first.

    Entries of a version the table has not published (a write stopped before
    its switch) are left out.
    """
    history = spark.table(history_table or history_table_for(spark, table))
    current = published_version(spark, table, history_table)
    if current is not None:
        history = history.where(F.col("version") <= F.lit(current))
    return latest_loads(history, n, history_name(spark, table)).drop("table_name")
