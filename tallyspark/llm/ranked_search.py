"""Rank all documents for many text queries at once, sharing the work that the queries have in common.

The score of a document is a sum over the query's terms, so queries that share terms share
parts of the sum.  Before any document is scored, sets of terms that several queries
hold are mined from them: terms are ordered by how many queries hold them, and pairs of
neighbours that occur in more than one query are replaced by a node of their own, again and again.  The
nodes form a graph.  For each document every shared node is computed once, and the queries are
combined from the nodes.

Documents are read once for their term counts, which are kept in the shared folder, since
the weights need totals over all documents.  Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.llm.tables import written
from tallyspark.sources.folder import read_folder_table

RESULTS = 20
BLOCK_TERMS = 50_000  # terms of the queries that are answered together, unless one alone has more
SLAB_VALUES = 4_000_000  # partial scores that a task holds at a time
FINAL_PARTS = 64

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; null has none."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class SharingPlan:
    """How to add up the scores of a block of queries from the values of single terms.

    Values are numbered: first the terms, then the ``shared`` sums of two earlier values each.
    A query's score is the sum of its ``parts``.
    """

    terms: dict[bytes, int]
    shared: list[tuple[int, int]]
    parts: list[list[int]]


def share_terms(queries: list[list[bytes]]) -> SharingPlan:
    """Find sums that several of the queries have in common; repeated terms of a query count each time."""
    holders = Counter(term for query in queries for term in set(query))
    terms = {term: i for i, term in enumerate(sorted(holders, key=lambda term: (-holders[term], term)))}
    parts = [sorted(terms[term] for term in query) for query in queries]
    shared: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for part in parts for pair in set(zip(part, part[1:])))
        new = {}
        for pair, count in pairs.items():
            if count > 1:
                new[pair] = len(terms) + len(shared) + len(new)
        if not new:
            return SharingPlan(terms, shared, parts)
        used, replaced = set(), []
        for part in parts:
            out, i = [], 0
            while i < len(part):
                pair = tuple(part[i : i + 2])
                # Of two overlapping pairs, the one that more queries hold is taken.
                if pair in new and pairs[pair] >= pairs.get(tuple(part[i + 1 : i + 3]), 0):
                    out.append(new[pair])
                    used.add(pair)
                    i += 2
                else:
                    out.append(part[i])
                    i += 1
            replaced.append(out)
        number = {new[pair]: len(terms) + len(shared) + i for i, pair in enumerate(p for p in new if p in used)}
        shared += [pair for pair in new if pair in used]
        parts = [[number.get(value, value) for value in part] for part in replaced]


def term_counts(docs: DataFrame, terms: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_terms, terms, counts``: each text's length in terms, and how often it holds the given ones, by number."""

    def start() -> Callable:
        def count(texts: list[str | None]) -> tuple[list, list, list]:
            lengths, numbers, counts = [], [], []
            for text in texts:
                found = terms_of(text)
                held = Counter(map(terms.get, found))
                held.pop(None, None)
                lengths.append(len(found))
                numbers.append(list(held))
                counts.append(list(held.values()))
            return lengths, numbers, counts

        return count

    columns = [
        StructField("n_terms", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(LongType())),
    ]
    return map_columns(docs.select(id_column, text_column), start, columns)


class _Best:
    """The highest-scoring documents of every query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.limit = np.ones(queries, dtype=np.int64)  # scores below it can't enter

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        query, place = np.nonzero(scores >= self.limit[:, None])
        if not len(query):
            return
        query, doc, score = (np.concatenate(pair) for pair in (
            (self.query, query), (self.doc, docs[place]), (self.score, scores[query, place]),
        ))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.k]
        last = order[rank == self.k - 1]
        full = query[rank == self.k - 1]
        self.limit[full] = score[last]
        self.query, self.doc, self.score = query[rank < self.k], doc[top], score[top]


def _score_block(counts: DataFrame, plan: SharingPlan, k: int) -> DataFrame:
    """``query, doc_id, score``: every task's ``k`` best documents of each query."""
    totals = counts.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"] or 1
    weights = np.zeros(len(plan.terms), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    values = len(plan.terms) + len(plan.shared)
    slab = max(1, SLAB_VALUES // max(1, values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(plan.parts), k)
        for batch in batches:
            for start in range(0, batch.num_rows, slab):
                docs, lengths, terms, counts = batch.slice(start, slab).columns
                partial = np.zeros((values, len(docs)), dtype=np.int64)
                owner = np.repeat(np.arange(len(docs)), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                size = 100 - 25 + 25 * lengths.to_numpy() * n_docs // n_terms
                partial[term, owner] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * size[owner]))
                for i, (a, b) in enumerate(plan.shared, len(plan.terms)):
                    np.add(partial[a], partial[b], out=partial[i])
                scores = np.stack([partial[part].sum(axis=0) for part in plan.parts])
                best.add(docs.to_numpy(), scores)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (best.query, best.doc, best.score)], names=["query", "doc_id", "score"])

    matching = counts.where("doc_id is not null and size(terms) > 0")
    return matching.mapInArrow(run, "query long, doc_id long, score long")


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """The queries' ids and terms, one block at a time."""
    ids, terms, size = [], [], 0
    for row in queries.toLocalIterator():
        found = [term for text in row["texts"] for term in terms_of(text)]
        if ids and size + len(found) > BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row["id"])
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def search(
    docs: DataFrame, queries: DataFrame, k: int = RESULTS,
    doc_id: str = "doc_id", doc_text: str = "text", query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents of every query, equal scores by document id.

    Only documents with a score above 0 are listed.  Null texts have no terms; queries without terms, or
    whose terms no document holds, find nothing.  Repeated rows of ``queries`` count once; different texts under one id are
    one query.  Repeated documents are ranked each; those without an id count in the weights but can't be listed.
    Other columns are ignored.  Document ids are whole numbers.

    A block of queries needs one pass over the texts.  Each task keeps ``k`` documents a query, and these are ranked in two steps.
    """
    spark = docs.sparkSession
    found = None
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("text"))
    grouped = queries.groupBy(F.col(query_id).alias("id")).agg(F.sort_array(F.collect_set(query_text)).alias("texts"))
    for ids, terms in _blocks(grouped):
        plan = share_terms(terms)
        scored = _score_block(written(term_counts(texts, plan.terms), "term-counts"), plan, k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, id {grouped.schema['id'].dataType.simpleString()}")
        best = scored
        for keys in (f"query, pmod(xxhash64(doc_id), {FINAL_PARTS})", "query"):
            ranked = best.selectExpr("query", "doc_id", "score", f"row_number() over (partition by {keys} order by score desc, doc_id) as rank")
            best = ranked.where(F.col("rank") <= k)
        block = best.join(F.broadcast(names), "query").select(F.col("id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")
        found = block if found is None else found.unionByName(block)
    if found is None:
        return queries.select(query_id, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(doc_id), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(read_folder_table(spark, folder, "documents"), read_folder_table(spark, folder, "benchmark"))
