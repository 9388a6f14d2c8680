"""Find secrets in texts with Spark SQL functions only: known forms, and strings that look random.

Known forms are assignments to a password-like name, access keys and long hexadecimal
runs.  Beyond them, every long run of encoding characters is a candidate, and so is every
long stretch between the signs in it, so that a prefix or path doesn't hide a random
string.  The encoding of each is inferred from its characters, which are turned into
digits and put to three tests of randomness: chi-squared for equal use of the alphabet,
runs of characters of one kind (words and numbers have long ones), and the correlation of neighbours.
Their p-values are combined into one, and only strings that may well be random by it are reported.

As names are many and keys are few, some names pass by chance.  Random strings pass evenly at every
p-value, names mostly at low ones.  So within strings of one encoding and about one length the share of names among
those that pass is estimated, and the limit raised until it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.folder import read_folder_table

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SHORTEST_ASSIGNED = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
SIGN = r"[+/_-]"
# Parts of a candidate that are tested too: between signs outside the URL-safe alphabet, outside the usual one, and any.
STRETCHES = (r"[A-Za-z0-9_-]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9]{20,}")
LIMIT = 0.05  # p-value below which a string is never reported
FALSE_DISCOVERY_RATE = 0.05  # of the strings reported
P_VALUE_STEPS = 10  # per power of ten
SMALLEST_P_VALUE = 1e-30
REPLACEMENT = "[secret]"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from narrow to wide: characters, and the groups of which a string must have all.
ENCODINGS = [
    (DIGITS + "abcdef", ("[0-9]", "[a-f]")),
    (DIGITS + "ABCDEF", ("[0-9]", "[A-F]")),
    (DIGITS + LOWER, ("[0-9]", "[a-z]")),
    (DIGITS + UPPER, ("[0-9]", "[A-Z]")),
    (UPPER + LOWER + DIGITS, ("[0-9]", "[a-z]", "[A-Z]")),
    (UPPER + LOWER + DIGITS + "+/_-", ("[0-9]", "[a-z]", "[A-Z]")),
]
KINDS_OF_CHARACTERS = {"0": DIGITS, "a": LOWER, "A": UPPER, "-": "+/_-"}


def spans(text: Column, pattern: str, kind: int, shortest_group: int = 0) -> Column:
    """``start, kind, end`` of the leftmost matches that don't overlap, counted in code points.

    Matches whose second group is shorter than ``shortest_group`` are left out but
    still use up their characters.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.struct(
            F.length(m).alias("length"),
            (F.length(F.regexp_extract(m, pattern, 2)) >= shortest_group if shortest_group else F.lit(True)).alias("counts"),
        ),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["between"]
        end = start + F.coalesce(x["match"]["length"], F.lit(0))
        found = F.when(
            F.coalesce(x["match"]["counts"], F.lit(False)),
            F.array_append(state["found"], F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))),
        ).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(F.arrays_zip(between.alias("between"), matches.alias("match")), empty, step, lambda state: state["found"])


def known_spans(text: Column) -> Column:
    """Spans of the known forms, ordered by start, then kind."""
    return F.array_sort(F.concat(
        spans(text, ASSIGNMENT, 0, SHORTEST_ASSIGNED), spans(text, ACCESS_KEY, 1), spans(text, HEX_RUN, 2)
    ))


def _two_sided(z: Column) -> Column:
    """Two-sided p-value of a standard normal value, by the logistic approximation."""
    return 2 * _upper(F.abs(z))


def _upper(z: Column) -> Column:
    bounded = F.greatest(F.least(z, F.lit(9.0)), F.lit(-9.0))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070566 * bounded * bounded * bounded))


def _chance_of_equal_kinds(characters: str, n: int) -> float:
    """How likely ``n`` random characters are of one kind."""
    return sum((len(set(characters) & set(kind)) / len(characters)) ** n for kind in KINDS_OF_CHARACTERS.values())


def _tested(token: Column) -> Column:
    """Encoding number, length band and p-value of one string; null where it has no encoding's mix of characters."""
    encoding = F.coalesce(*[
        F.when(
            (F.translate(token, characters, "") == "") & F.forall(F.array(*map(F.lit, groups)), lambda g: F.regexp_like(token, g)),
            F.lit(number),
        )
        for number, (characters, groups) in enumerate(ENCODINGS)
    ])
    alphabet = F.array(*[F.lit(characters) for characters, _ in ENCODINGS])
    # A one-element array per step gives each step's values a name inside the lambda.
    digits = F.transform(F.array(encoding), lambda e: F.struct(
        e.alias("encoding"), F.length(F.get(alphabet, e)).cast("double").alias("letters"),
        F.transform(F.split(token, ""), lambda c: F.instr(F.get(alphabet, e), c).cast("double") - 1).alias("x"),
    ))

    kinds = F.translate(token, "".join(KINDS_OF_CHARACTERS.values()), "".join(k * len(c) for k, c in KINDS_OF_CHARACTERS.items()))
    changes = F.regexp_count(kinds, F.lit(r"(.)\1*")) - 1
    equal = [[F.lit(_chance_of_equal_kinds(characters, n)) for characters, _ in ENCODINGS] for n in (2, 3)]

    def statistics(d: Column) -> Column:
        n, x, middle = F.size(d["x"]).cast("double"), d["x"], (d["letters"] - 1) / 2
        squares = F.aggregate(
            F.array_distinct(x), F.lit(0.0), lambda s, v: s + F.pow(F.size(F.filter(x, lambda w: w == v)).cast("double"), F.lit(2.0))
        )
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        two, three = (F.get(F.array(*chances), d["encoding"]) for chances in equal)
        variance = (n - 1) * two * (1 - two) + 2 * (n - 2) * (three - two * two)
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        spread = F.aggregate(x, F.lit(0.0), lambda s, v: s + (v - middle) * (v - middle))
        free = d["letters"] - 1
        cube = F.cbrt((squares * d["letters"] / n - n) / free)
        return F.struct(
            d["encoding"].alias("encoding"), F.floor(F.log2(n)).cast("int").alias("band"),
            _upper((cube - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))).alias("uniform"),
            _upper(((n - 1) * (1 - two) - changes - 0.5) / F.sqrt(variance)).alias("runs"),
            _two_sided(products / spread * F.sqrt(n)).alias("serial"),
        )

    def combined(s: Column) -> Column:
        """Fisher's combination of the three p-values."""
        surprise = -sum(F.ln(F.greatest(s[test], F.lit(SMALLEST_P_VALUE))) for test in ("uniform", "runs", "serial"))
        p = F.exp(-surprise) * (1 + surprise + surprise * surprise / 2)
        return F.struct(s["encoding"].alias("encoding"), s["band"].alias("band"), F.greatest(F.least(p, F.lit(1.0)), F.lit(SMALLEST_P_VALUE)).alias("p"))

    tested = F.transform(F.transform(F.filter(digits, lambda d: d["encoding"].isNotNull()), statistics), combined)
    return F.get(tested, F.lit(0))


def _step_of(p: float) -> int:
    return math.floor(-math.log10(p) * P_VALUE_STEPS)


def _step(p: Column) -> Column:
    """P-values in steps of a tenth of a power of ten, as whole numbers from 0 (p = 1) up."""
    return F.floor(-F.log10(p) * P_VALUE_STEPS).cast("int")


def candidate_spans(text: Column, kind: int) -> Column:
    """Spans of the candidates and of the long stretches between their signs; spans of one candidate may overlap."""

    def with_stretches(run: Column) -> Column:
        def stretches(token: Column) -> Column:
            inner = [
                F.transform(spans(token, pattern, kind), lambda s: F.struct(
                    (run["start"] + s["start"]).alias("start"), s["kind"].alias("kind"), (run["start"] + s["end"]).alias("end")
                ))
                for pattern in STRETCHES
            ]
            return F.when(F.regexp_like(token, F.lit(SIGN)), F.array_distinct(F.concat(F.array(run), *inner))).otherwise(F.array(run))

        return F.get(F.transform(F.array(F.substr(text, run["start"] + 1, run["end"] - run["start"])), stretches), F.lit(0))

    return F.flatten(F.transform(spans(text, CANDIDATE, kind), with_stretches))


def _step_limit(by_step: dict[int, int], rate: float) -> int:
    """The step below which strings are reported, given the number of strings at each step.

    Random strings lie above a p-value of a half as often as below.  What is reported beyond them, and beyond
    two standard errors, are names.
    """
    half = _step_of(0.5)
    upper = sum(n for step, n in by_step.items() if step < half)
    for limit in range(_step_of(LIMIT), half, -1):
        reported = sum(n for step, n in by_step.items() if step < limit)
        random = 2 * upper * (1 - 10 ** (-limit / P_VALUE_STEPS))
        if reported - random - 2 * math.sqrt(reported) <= rate * reported:
            return limit
    return half


def random_limits(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[tuple[int, int], int]:
    """By encoding and length band, the p-value step below which strings are reported as random.

    Looks at every candidate of every text, and at the stretches in it.  Only counts per encoding, length band and step
    reach the driver: a few thousand rows whatever the table's size.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("run"))
    stretches = [F.regexp_extract_all("run", F.lit(pattern), F.lit(0)) for pattern in STRETCHES]
    tokens = runs.select(F.explode(F.array_distinct(F.concat(F.array("run"), *stretches))).alias("token"))
    tested = tokens.select(_tested(F.col("token")).alias("t")).where("t is not null")
    counts = tested.groupBy("t.encoding", "t.band", _step(F.col("t.p")).alias("step")).count().collect()
    groups: dict[tuple[int, int], dict[int, int]] = {}
    for row in counts:
        groups.setdefault((row.encoding, row.band), {})[row.step] = row["count"]
    return {group: _step_limit(by_step, rate) for group, by_step in groups.items()}


def random_spans(text: Column, limits: dict[tuple[int, int], int]) -> Column:
    """Spans of the candidates that pass as random under the limits of :func:`random_limits`."""
    entries = [F.lit(x) for (encoding, band), step in sorted(limits.items()) for x in (f"{encoding}:{band}", step)]
    table = F.create_map(*entries) if entries else F.create_map(F.lit(""), F.lit(0))

    def passes(span: Column) -> Column:
        tested = F.transform(F.array(_tested(F.substr(text, span["start"] + 1, span["end"] - span["start"]))), lambda t: (
            t.isNotNull()
            & (_step(t["p"]) < F.coalesce(F.try_element_at(table, F.concat_ws(":", t["encoding"], t["band"])), F.lit(0)))
        ))
        return F.get(tested, F.lit(0))

    return F.filter(candidate_spans(text, len(KNOWN_KINDS)), passes)


def _widest(found: Column) -> Column:
    """The spans that lie in no other span of ``found``."""

    def widest(all_spans: Column) -> Column:
        return F.filter(all_spans, lambda s: ~F.exists(
            all_spans, lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (s["end"] - s["start"] < o["end"] - o["start"])
        ))

    return F.get(F.transform(F.array(found), widest), F.lit(0))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known`` and ``found`` to the rows of ``docs``: spans of the known forms, and of these and random strings.

    Each is an array of ``start, kind, end`` in code points, end exclusive, by start and
    then kind; kind counts along :data:`KNOWN_KINDS`, then random.  A random string that
    overlaps a known span or lies in another random one is not repeated.  Null and empty texts have no spans.
    Rows and other columns stay as they are; columns named ``known`` or ``found`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    limits = random_limits(docs)
    marked = docs.withColumn("known", known_spans(text))

    def apart(span: Column) -> Column:
        return ~F.exists(F.col("known"), lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    return marked.withColumn("found", F.array_sort(F.concat("known", _widest(F.filter(random_spans(text, limits), apart)))))


def redacted(text: str, found: str) -> Column:
    """The text with every span of ``found`` replaced; overlapping spans are replaced once."""
    whole = F.col(text)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        out = F.when(new, F.concat(
            state["out"], F.substr(whole, state["at"] + 1, span["start"] - state["at"]), F.lit(REPLACEMENT)
        )).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    return F.aggregate(found, begin, step, lambda state: F.concat(state["out"], F.substr(whole, state["at"] + 1)))


def _listed(found: str) -> Column:
    names = F.array(*[F.lit(kind) for kind in (*KNOWN_KINDS, RANDOM_KIND)])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number_of(found: str, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known form per document, a digest of their places, and all spans."""
    found = find_secrets(read_folder_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_number_of("known", kind).alias(f"n_{name}") for kind, name in enumerate(KNOWN_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("known"), 256).alias("base_sha256"), _listed("found").alias("spans"))
