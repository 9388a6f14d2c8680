"""Near-duplicate documents by SimHash, found with BK-trees.

A text's fingerprint has 64 bits, each the majority over the hashes of its
shingles.  Fingerprints at most ``radius`` bits apart are linked.

Cut into ``radius + 1`` bands, two linked fingerprints agree in one band at
least.  So all distinct fingerprints with the same value in a band form a shard;
a shard's fingerprints go into BK-trees (a child hangs at its Hamming distance
from the parent), and each fingerprint of the shard follows only the edges whose
distance allows a hit within the radius.  A shard with more fingerprints than one
tree may hold is dealt into parts; every pair of parts is a task of its own, with a
tree over one and searches from the other, so none holds more than two parts.
Links go out as a forest, never as all pairs, and are joined to components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import written
from tallyspark.sources.folder import read_folder_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
TREE_NODES = 4096
HASHES_AT_ONCE = 1 << 16

def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for null and for texts without a word.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + HASHES_AT_ONCE].view(np.uint8)).reshape(-1, BITS)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


class BKTree:
    """Fingerprints as nodes; a node's children are keyed by their Hamming distance to it."""

    def __init__(self) -> None:
        self.children: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root, self.children[value] = value, {}
            return
        node = self.root
        while node != value:
            distance = (node ^ value).bit_count()
            below = self.children[node].get(distance)
            if below is None:
                self.children[node][distance] = value
                self.children[value] = {}
                return
            node = below

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All nodes at most ``radius`` bits from ``value``."""
        pending = [] if self.root is None else [self.root]
        while pending:
            node = pending.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    pending.append(child)


def _forest(nodes: list[int], searches: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what the tree of ``nodes`` links to ``searches``, without cycles."""
    tree, parent = BKTree(), {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for node in nodes:
        tree.add(node)
    for value in searches:
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield value, near


def _search_shards(batches: Iterator[pa.RecordBatch], radius: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shard and pair of parts, nodes first: build each tree, run its searches, go on to the next."""
    mask = (1 << BITS) - 1
    current, nodes, searches = None, [], []

    def links() -> pa.RecordBatch:
        found = list(_forest(nodes, searches, radius))
        signed = [[x - (1 << BITS) if x >> (BITS - 1) else x for x in side] for side in zip(*found)] or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in signed], schema=schema)

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("band", "value", "tree", "part", "is_node", "fingerprint"))
        for band, value, tree, part, is_node, bits in zip(*columns):
            if (band, value, tree, part) != current:
                if nodes and searches:
                    yield links()
                current, nodes, searches = (band, value, tree, part), [], []
            (nodes if is_node else searches).append(bits & mask)
    if nodes and searches:
        yield links()


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links between distinct ``fingerprint`` values at most ``radius`` bits apart.

    The links connect exactly the fingerprints that all pairs within the radius
    would connect, but a group of n close ones gives about n links per tree, not n².
    A task holds about ``2 * TREE_NODES`` fingerprints, however large a shard is.
    """
    bands = radius + 1
    width = BITS // bands
    shards = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("band"),
                F.shiftrightunsigned("fingerprint", i * width)
                .bitwiseAND(F.lit((1 << (width if i < bands - 1 else BITS - i * width)) - 1)).alias("value"),
            )
            for i in range(bands)
        ])).alias("shard"),
    ).select("shard.*", "fingerprint")
    sizes = shards.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = shards.join(sizes, ["band", "value"]).withColumn("parts", F.ceil(F.col("n") / TREE_NODES).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # The tree of a part is searched from that part and all later ones, so each pair of parts meets once.
    nodes = shared.select(
        "band", "value", own.alias("tree"), F.explode(F.sequence(own, F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_node"), "fingerprint"
    )
    searches = shared.select(
        "band", "value", F.explode(F.sequence(F.lit(0), own)).alias("tree"), own.alias("part"), F.lit(False).alias("is_node"), "fingerprint"
    )
    task = ["band", "value", "tree", "part"]
    ordered = nodes.unionByName(searches).repartition(*task).sortWithinPartitions(*task, F.col("is_node").desc())
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return ordered.mapInArrow(lambda batches: _search_shards(batches, radius, schema), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``fingerprint`` is a signed integer; ``component_id`` is the smallest doc_id
    reachable over links, itself included.  Null, empty and white-space texts have
    fingerprint 0 and are linked like any other.  A row without doc_id keeps its
    place in its group but never names it; a group without any id has a null
    component.  Repeated rows stay; other columns are ignored.
    """

    def start() -> Callable:
        return lambda texts: [[fingerprint(text, shingle_words) for text in texts]]

    marked = map_columns(docs.select("doc_id", "text"), start, [StructField("fingerprint", LongType(), False)])
    marked = written(marked, "fingerprints")
    groups = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), radius))
    joined = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_groups(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate group, with all its columns.

    Of repeated rows with that id one stays.  Rows without an id can't be told apart; all of them stay.
    """
    known = docs.where("doc_id is not null")
    groups = written(near_duplicates(known), "near-duplicates")
    later = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "later-copies")
    kept = known.join(later, "doc_id", "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_folder_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
