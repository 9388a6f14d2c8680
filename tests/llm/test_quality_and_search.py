"""Quality rules and ranked search against brute-force versions.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from tallyspark.llm import ranked_search
from tallyspark.llm.quality_rules import RULES, judge, measured
from tallyspark.llm.ranked_search import search, share_terms

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def invented_texts(n: int) -> list[str | None]:
    source = random.Random(5)
    pieces = ["the", "on", "Rain,", "ÉTÉ", "漢字", "#", "a|b", "\n", "\n\n", "\t", " x", "same line\n", "42", "it's", "one two three four five six seven eight nine "]
    return [None, "", " \n ", "x" * 40_000, "w " * 3000] + [" ".join(source.choices(pieces, k=source.randint(1, 90))) for _ in range(n)]


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words, places, seen, repeated = WORD.findall(text), defaultdict(list), set(), 0
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    for line in lines:
        repeated += line in seen
        seen.add(line)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), repeated, len(covered), len(re.findall("[A-Z]", text)),
    )


def test_measures_equal_brute_force(spark):
    texts = invented_texts(400)
    docs = spark.createDataFrame([(i, text, -1) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {row[0]: tuple(row)[1:] for row in measured(docs).collect()}
    assert got == {i: brute_measures(text) for i, text in enumerate(texts)}


def sound_text(i: int) -> str:
    return " ".join(f"word{i}x{k}" for k in range(30))


def test_hosts_are_judged_by_shrunk_rates(spark):
    bad = "# " * 30 + "a"
    rows = [("bad.example", bad, "kept column")] * 90 + [("bad.example", sound_text(i), "") for i in range(10)]
    rows += [(f"good{i % 8}.example", sound_text(i), "") for i in range(800)] + [("good1.example", bad, "")]
    rows += [("new.example", bad, ""), ("new.example", sound_text(1), ""), (None, sound_text(2), ""), (None, bad, ""), ("good1.example", None, "")]
    judged = judge(spark.createDataFrame(rows, "host string, text string, failed string"), host="host").collect()
    assert len(judged) == len(rows)
    assert {row.host for row in judged if row.host_blocked} == {"bad.example"}
    assert Counter((row.host, row.kept) for row in judged if row.host in ("new.example", None)) == {
        ("new.example", True): 1, ("new.example", False): 1, (None, True): 1, (None, False): 1,
    }
    assert sum(row.kept for row in judged) == 800 + 2
    assert {name for row in judged for name in row.failed} <= set(RULES)


def test_an_empty_table_is_judged(spark):
    assert judge(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def brute_search(docs: list[tuple], queries: dict, k: int) -> list[tuple]:
    terms = [(i, TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for i, text in docs]
    n_docs, n_terms = sum(bool(found) for _, found in terms), sum(len(found) for _, found in terms)
    holders = Counter(term for _, found in terms for term in set(found))
    rows = []
    for query, text in queries.items():
        wanted, scored = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), []
        for i, found in terms:
            tf, size = Counter(found), 75 + 25 * len(found) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * size))
                for t in wanted if tf[t]
            )
            if score > 0:
                scored.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)  # several blocks
    monkeypatch.setattr(ranked_search, "SLAB_VALUES", 200)
    source = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "É", "é", "漢字", "a-b"]
    docs = [(i, " ".join(source.choices(words, weights=range(1, 67), k=source.randint(0, 50)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, "")]
    queries = {i: " ".join(source.choices(words, k=source.randint(1, 15))) for i in range(25)} | {30: None, 31: "", 32: "unknown"}
    frame = spark.createDataFrame([(i, text, 0.5) for i, text in docs], "doc_id long, text string, score double")
    items = spark.createDataFrame([*queries.items(), (3, queries[3])], "item_id long, text string")
    assert sorted(map(tuple, search(frame, items, k=7).collect())) == brute_search(docs, queries, 7)


def test_search_without_queries_or_documents(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search(some, items.limit(0)).collect() == search(none, items).collect() == []


def test_shared_sums_give_the_same_totals():
    source = random.Random(2)
    queries = [[bytes([97 + min(25, int(source.expovariate(0.2)))]) for _ in range(source.randint(0, 30))] for _ in range(60)]
    plan = share_terms(queries)
    totals = [Counter({i: 1}) for i in range(len(plan.terms))]
    for a, b in plan.shared:
        totals.append(totals[a] + totals[b])
    assert plan.shared
    for query, part in zip(queries, plan.parts):
        assert sum((totals[value] for value in part), Counter()) == Counter(plan.terms[term] for term in query)
