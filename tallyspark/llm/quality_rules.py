"""Judge documents by rules of their own and by how often their host fails them, with Spark SQL functions only.

Every document is measured in one pass and held against :data:`RULES`.  The failures are
counted per host and rule, and each host's rates are drawn towards those of all hosts: a beta
distribution fitted to the hosts' rates is the prior, so a host with three documents isn't condemned
for two bad ones.  A host with a rate that stays above the limit loses all its documents;
elsewhere every document answers for itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import written
from tallyspark.sources.folder import read_folder_table

WORD = r"[^\x20\x09-\x0D]+"
NO_SYMBOLS = r"[^#*$%&|<>]+"
NO_CAPITALS = r"[^A-Z]+"
WINDOW = 8
HOST_LIMIT = 0.5
STRONGEST_PRIOR = 1e9

# When a document fails, in terms of the columns that :func:`measured` adds.
RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("short", "repetitive")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: a one-element array gives it a name inside the lambda."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _paired(distance: int) -> Callable[[Column], Column]:
    """Joins each hash of an array with the one ``distance`` places on."""
    return lambda hashes: F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + distance)))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a run of eight that occurs twice or more, given the array of the words' hashes.

    Runs are compared by a 64-bit hash.  Only texts in which a run repeats are sorted.
    """
    runs = hashes
    for distance in (1, 2, 4):
        runs = _let(runs, _paired(distance))
    runs = F.slice(runs, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))

    def starts(places: Column) -> Column:
        """First words of the runs that equal a neighbour in ``places``, which is sorted by run."""

        def repeats(place: Column, j: Column) -> Column:
            near = [F.coalesce(place["run"] == F.get(places, j + step)["run"], F.lit(False)) for step in (-1, 1)]
            return near[0] | near[1]

        return F.array_sort(F.transform(F.filter(places, repeats), lambda place: place["i"]))

    def covered(first: Column) -> Column:
        steps = F.transform(first, lambda i, j: F.least(F.coalesce(F.get(first, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def counted(all_runs: Column) -> Column:
        places = F.array_sort(F.transform(all_runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        once = F.size(F.array_distinct(all_runs)) == F.size(all_runs)
        return F.when(once, F.lit(0)).otherwise(_let(_let(places, starts), covered))

    return _let(runs, counted)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the measures that the rules read, as longs.

    Null texts count as empty.  Repeated rows are measured each.  Columns named like a measure are replaced.
    """
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), whole.alias("text"))
    split = rows.select("doc", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    hashed = split.select(
        "doc", "text", F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD))).alias("lines"),
    )
    measures = {
        "n_words": F.size("hashes"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.length(F.regexp_replace("text", NO_SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("hashes")),
        "n_capitals": F.length(F.regexp_replace("text", NO_CAPITALS, "")),
    }
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != text and c not in measures]
    return hashed.select(*kept, *[value.cast("long").alias(name) for name, value in measures.items()])


def host_rates(documents: DataFrame, host: str) -> DataFrame:
    """Per host, its number of documents and the rate at which they fail each rule, drawn towards the rate of all hosts.

    ``documents`` has the measures.  The prior of a rule has the hosts' common rate as its mean; it is the stronger the
    less their rates differ beyond chance.  One row of sums reaches the driver.  Rows without a host form none.
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = documents.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_docs"), *fails)
    moments = [f(name) for name in RULES for f in (
        lambda c: F.sum(c).alias(c), lambda c: F.sum(F.col(c) * F.col(c) / F.col("n_docs")).alias(f"{c}_squared"),
    )]
    total = hosts.agg(F.count("*").alias("n_hosts"), F.sum("n_docs").alias("n_docs"), *moments).first()
    rates = []
    for name in RULES:
        mean = total[name] / total["n_docs"] if total["n_docs"] else 0.0
        chance = mean * (1 - mean)
        spread = total[f"{name}_squared"] / total["n_docs"] - mean**2 - chance * total["n_hosts"] / total["n_docs"] if chance else 0.0
        strength = min(max(chance / spread - 1, 1.0), STRONGEST_PRIOR) if spread > 0 else STRONGEST_PRIOR
        rates.append(((F.col(name) + mean * strength) / (F.col("n_docs") + strength)).alias(name))
    return hosts.select("host", "n_docs", *rates)


def judge(docs: DataFrame, host: str = "source", text: str = "text", host_limit: float = HOST_LIMIT) -> DataFrame:
    """``docs`` without its text, plus the measures, ``failed`` (names of the rules it fails), ``host_blocked`` and ``kept``.

    A document is kept if it fails no rule and its host isn't blocked.  Documents without a host are judged alone.
    Empty and null texts fail as short; an empty table gives an empty result.  Columns named like an added one are replaced.

    Documents are measured once and the measures written to the shared folder.  Failures are added up before the
    shuffle, so a host with a large share of all documents costs one row per task.
    """
    documents = written(measured(docs, text), "document-measures")
    worst = F.greatest(*[F.col(name) for name in RULES])
    blocked = host_rates(documents, host).where(worst > host_limit).select(F.col("host").alias("_blocked_host"))
    failed = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]))
    joined = documents.join(blocked, documents[host] == blocked["_blocked_host"], "left")
    judged = joined.withColumn("failed", failed).withColumn("host_blocked", F.col("_blocked_host").isNotNull())
    return judged.withColumn("kept", (F.size("failed") == 0) & ~F.col("host_blocked")).drop("_blocked_host")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails a basic rule, and whether it is worth keeping."""
    judged = judge(read_folder_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", F.array(*map(F.lit, BASE_RULES))).alias("base_failed"), "kept", "failed", "host_blocked",
    )
