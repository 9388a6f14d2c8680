"""Vector search, near-duplicates, decontamination and URL rules against brute force.  All rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, simhash, url_filter, vector_search
from tallyspark.llm.components import connected_components


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    for name, rows in (("RANGE_ROWS", 60), ("BATCH_QUERIES", 7), ("BLOCK_ROWS", 9)):
        monkeypatch.setattr(vector_search, name, rows)
    source = random.Random(1)
    vectors = [[source.choice([-0.5, -0.1, 0.0, 0.2, 0.7, 1.0]) for _ in range(5)] for _ in range(300)]
    vectors[20:60] = [vectors[3]] * 40
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [], [1.0, 1.0]]
    table = [(i, v, 0) for i, v in enumerate(vectors + odd)] + [(None, [9.0] * 5, 0)]
    frame = vector_search.integer_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, score int"))
    got = {}
    for row in vector_search.nearest(frame, frame.where("vec_id % 10 = 0")).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (5 - len(v)) for i, v in enumerate(vectors + odd[4:])}
    usable = {i if i < 300 else i + 4: v for i, v in usable.items()}
    expected = {}
    for q in usable:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
            expected[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert {q: sorted(v) for q, v in got.items()} == expected
    assert vector_search.nearest(frame.limit(0), frame.limit(0)).count() == 0
    assert vector_search.nearest(frame.where("vec_id < 3"), frame.where("vec_id = 0")).count() == 2


def _slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_NODES", 5)
    source = random.Random(4)
    texts = [None, "", " \n", "A", "a", "Été\u00a0x y", "a b", "A\tB"]
    for _ in range(12):
        words = [source.choice("abcdefghijklmnop") * source.randint(1, 3) for _ in range(source.choice([3, 40, 400]))]
        for _ in range(source.choice([1, 2, 12])):
            copy = list(words)
            copy[source.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    ids = source.sample(range(1000), len(texts))
    frame = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, component_id int")
    got = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in simhash.near_duplicates(frame).collect()}
    prints = {i: _slow_fingerprint(t) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == {i: (prints[i], group[i]) for i in ids}
    assert sorted(row.doc_id for row in simhash.first_of_groups(frame).collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_links_within_a_large_shard_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_NODES", 7)
    source = random.Random(5)
    values = list({source.getrandbits(16) << 40 | 3 for _ in range(300)} | {-1, 0, 1})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = dict(tuple(row) for row in connected_components(links).collect())
    group = {v: v for v in values}
    near = {a: [b for b in values if ((a ^ b) % (1 << 64)).bit_count() <= 3] for a in values}
    while True:
        smaller = {v: min(group[b] for b in near[v]) for v in values}
        if smaller == group:
            break
        group = smaller
    assert {v: found.get(v, v) for v in values} == group


def test_first_of_groups_with_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "e f")]
    kept = simhash.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.text) for row in kept) == [(0, "a b c d"), (0, "e f"), (1, "a b c d")]


def test_bk_tree_finds_all_within_the_radius():
    source = random.Random(6)
    values = [source.getrandbits(10) for _ in range(200)]
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for query in range(100):
        assert sorted(tree.within(query, 2)) == sorted({v for v in values if (v ^ query).bit_count() <= 2})


def test_components_of_a_long_chain(spark):
    source = random.Random(8)
    names = source.sample(range(-1000, 1000), 300)
    links = list(zip(names, names[1:]))
    del links[100]
    found = dict(tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: min(names[:101] if i <= 100 else names[101:]) for i, n in enumerate(names)}


def _edits(item: list, text: list) -> int:
    above = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        row = [i]
        for j, y in enumerate(text, 1):
            row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_edit_distance_equals_the_table_method():
    source = random.Random(9)
    for _ in range(500):
        item = [source.randint(1, 4) for _ in range(source.randint(1, 9))]
        text = [source.randint(0, 4) for _ in range(source.randint(0, 12))]
        assert decontamination.edits_within(item, np.array(text, dtype=int)) == _edits(item, text)


def test_benchmark_items_are_found_where_brute_force_finds_them(spark):
    source = random.Random(10)
    vocabulary = ["".join(source.choices("abcdefgh", k=3)) for _ in range(400)]
    text = lambda n: source.choices(vocabulary, k=n)
    items = [text(source.choice([5, 8, 12, 25, 60])) for _ in range(30)]
    docs, expected, exact = [], set(), set()
    for i in range(360):
        item = i % 30
        copy = list(items[item])
        for _ in range(source.randint(0, len(copy) // 5) if i % 3 else 0):
            copy[source.randrange(len(copy))] = "edited"
        if i >= 240:  # without the opening, or with another ending
            cut = len(copy) // 5
            copy = items[item][cut:] if i % 2 else items[item][:-cut] + ["edited"] * cut
        docs.append(text(source.randint(0, 80)) + (copy if i % 4 else []) + text(source.randint(0, 80)))
        for n, words in enumerate(items):
            edits = _edits(words, docs[-1])
            expected |= {(i, n)} if edits <= len(words) // 5 else set()
            exact |= {(i, n)} if edits == 0 else set()
    rows = [(i, ", ".join(words).title(), "x") for i, words in enumerate(docs)] + [(900, None, "x"), (901, "", "x"), (None, " ".join(items[0]), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)] + [(77, None), (78, "a"), (0, " ".join(items[0]))], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_items(frame, benchmark).collect()}
    assert (None, 0) in found
    found = {pair for pair in found if pair[0] is not None}
    assert found <= expected and exact <= found
    assert len(found) >= 0.95 * len(expected)
    assert decontamination.find_items(frame, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(frame.limit(0), benchmark).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = ["Capital of France?", "Yes!", "why not", "春天来了花园里开满了红色的小花", None, "?!", "one two three four five six seven eight nine ten"]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(items)], "item_id long, text string")
    docs = [
        "Name the capital, of France", "the capital of the France", "yes", "Yes, and why not today", "Why not?", "他说春天来了花园里开满了红色的小花很好看",
        "他说春天来了花园里开满了白色的小花很好看", "春天的花园", None, "", "one two three four five six seven eight nine ten",
    ]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(docs)], "doc_id long, text string")
    rows = decontamination.find_items(frame, benchmark).collect()
    assert {(row.doc_id, row.item_id, row.edits) for row in rows} == {(0, 0, 0), (2, 1, 0), (4, 2, 0), (5, 3, 0), (6, 3, 1), (10, 6, 0)}
    assert min(row.recall for row in rows) >= decontamination.TARGET_RECALL
    assert [row.doc_id for row in decontamination.without_items(frame, benchmark).collect()] == [1, 3, 7, 8, 9]


def test_benchmark_items_are_found_without_their_opening_or_ending(spark):
    source = random.Random(11)
    vocabulary = ["".join(source.choices("abcdefgh", k=3)) for _ in range(400)]
    text = lambda n: source.choices(vocabulary, k=n)
    items = [text(n) for n in (5, 8, 15, 25, 40, 40, 60, 300) for _ in range(5)]
    docs, copies = [], []
    for n, words in enumerate(items):
        cut = len(words) // 5
        for kind, copy in enumerate([words[cut:], text(cut) + words[cut:], words[:-cut], words[:-cut] + text(cut)]):
            docs.append((len(docs), " ".join(text(30) + copy + text(30))))
            copies.append((n, kind))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = {(row.doc_id, row.item_id) for row in decontamination.find_items(frame, benchmark).collect()}
    for kind in range(4):
        own = [(doc, n) for doc, (n, k) in enumerate(copies) if k == kind]
        assert len(found.intersection(own)) >= 0.9 * len(own)
    # A document with just the end of a long item isn't mistaken for the one before it, which holds all of it.
    pair = spark.createDataFrame([(0, " ".join(items[-1])), (1, " ".join(items[-1][-60:]))], "doc_id long, text string").coalesce(1)
    assert [row.doc_id for row in decontamination.find_items(pair, benchmark).collect()] == [0]


def _slow_verdict(url: str | None, rules: list) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, None)))


def test_url_rules_equal_brute_force(spark):
    source = random.Random(12)
    hosts = ["com", "a.com", "b.a.com", "a-b.com", "xa.com", "net", "a.net", "É.net", "", "a.com.", "A.COM"]
    paths = ["", "/", "/en", "/en/", "/en/x", "?q=/en/", "#/en/", "/fr/a?b#c"]
    urls = [f"http://{source.choice(hosts)}{source.choice(paths)}" for _ in range(600)] + ["https://a.com/en/"] * 600
    urls += [None, "", "a.com/en/", "://", "x://y\n/z", "http://a.com/en/" + "x" * 50_000, "http://c.com/?u=http://net/fr/"]
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("b.a.com", "/en/", "allow"), ("net", "/fr/", "block"), ("a.com", "/", "x")]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("net", None, "block")], "host string, path string, verdict string")
    got = {row.page_id: tuple(row)[1:] for row in url_filter.judge_urls(frame, table).collect()}
    assert got == {i: _slow_verdict(u, rules) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(frame.limit(0), table).count() == 0
    assert url_filter.judge_urls(frame, table.limit(0)).where(F.col("rule").isNotNull()).count() == 0
