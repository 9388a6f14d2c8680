"""Judge URLs by host and path rules with a sort-merge range join.

Written with its labels reversed (``com.example.www.``), a host starts with the
reversed form of every domain that contains it, so each rule covers one interval
of the sorted hosts and the intervals nest.  URLs and rules are cut into the same
key ranges, a rule going to every range its interval touches, and one sorted
sweep per range keeps the stack of rules whose interval is open.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.sources.folder import read_folder_table

# host, path, verdict
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UNMATCHED_VERDICT = "allow"
KEYS_PER_RANGE = 64
LAST_CHARACTER = "\U0010ffff"


def url_host(url: str) -> F.Column:
    """Host of a URL column in lower case (A-Z only): what stands between ``://`` and ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> F.Column:
    """Path of a URL column: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: str) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range, key, rules first.  Memory: the open rules of one host, and one batch."""
    current, stack = None, []  # stack of (key, [(rule length, path, rule, verdict)])
    for batch in batches:
        ids, rules, verdicts, hosts, paths = [], [], [], [], []
        columns = (batch.column(name).to_pylist() for name in ("range", "key", "rule_verdict", "row_id", "host", "path"))
        for span, key, verdict, row_id, host, path in zip(*columns):
            if span != current:
                current, stack = span, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((len(host) + len(path), len(host), path, host + path, verdict))
                continue
            fitting = [rule for _, entries in stack for rule in entries if path.startswith(rule[2])]
            best = max(fitting, default=(0, 0, "", None, None))
            ids.append(row_id)
            hosts.append(host)
            paths.append(path)
            rules.append(best[3])
            verdicts.append(best[4])
        arrays = [pa.array(v, type=schema.field(i).type) for i, v in enumerate((ids, hosts, paths, rules, verdicts))]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` of every URL; rule and verdict are null where no rule fits.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all its
    subdomains when the URL's path starts with the rule's path; the longest rule
    (host and path together, then the longer host) wins.  Null URLs and texts
    without ``://`` have an empty host and path and fit no rule.  Repeated rows
    are judged each, other columns are ignored, rules with a null part are too.

    A host with a large share of all rows is spread over as many ranges as its
    share of a key sample; rules may be as many as the URLs.
    """
    spark = urls.sparkSession

    def with_keys(rows: DataFrame) -> DataFrame:
        parts = rows.select(F.col(id_column).alias("row_id"), url_host(url_column).alias("host"), url_path(url_column).alias("path"))
        return parts.withColumn("key", reversed_host("host"))

    keyed = with_keys(urls)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Cut points from a sample of about KEYS_PER_RANGE keys a range, however many rows and tasks there are.
    share = min(1.0, KEYS_PER_RANGE * ranges / max(1, urls.count()))
    keys = sorted(row.key for row in with_keys(urls.sample(share, seed=0)).select("key").collect())
    cuts = keys[KEYS_PER_RANGE::KEYS_PER_RANGE]

    @F.pandas_udf("int")
    def range_of(key: pd.Series, spread: pd.Series) -> pd.Series:
        first = [bisect.bisect_left(cuts, k) for k in key]
        last = [bisect.bisect_right(cuts, k) for k in key]
        return pd.Series([a + s % (b - a + 1) for a, b, s in zip(first, last, spread)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect.bisect_left(cuts, k), bisect.bisect_right(cuts, k + LAST_CHARACTER) + 1)) for k in key])

    url_side = keyed.select(
        range_of("key", F.pmod(F.xxhash64("row_id", "path"), F.lit(1 << 30))).alias("range"),
        "key", F.lit(None).cast("string").alias("rule_verdict"), "row_id", "host", "path",
    )
    whole = rules.where("host is not null and path is not null and verdict is not null")
    rule_side = whole.withColumn("key", reversed_host("host")).select(
        F.explode(ranges_of("key")).alias("range"), "key", F.col("verdict").alias("rule_verdict"),
        F.lit(None).cast(keyed.schema["row_id"].dataType).alias("row_id"), "host", "path",
    )
    text = StringType()
    schema = StructType(
        [StructField(id_column, keyed.schema["row_id"].dataType)]
        + [StructField(name, text) for name in ("host", "path", "rule", "verdict")]
    )
    arrow = to_arrow_schema(schema)
    events = url_side.unionByName(rule_side).repartitionByRange("range")
    ordered = events.sortWithinPartitions("range", "key", F.col("rule_verdict").isNull())
    return ordered.mapInArrow(lambda batches: _sweep(batches, arrow), schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the host rules; pages no rule fits are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_folder_table(spark, folder, "pages"), rules)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(UNMATCHED_VERDICT)))
