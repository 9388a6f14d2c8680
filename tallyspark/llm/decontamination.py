"""Find benchmark items inside documents, also when some of their words were changed.

Documents and items are compared as sequences of words.  A CGK random walk turns a
sequence into one where edit distance becomes Hamming distance: at each step it
writes down the current word and then, by a random function of step and word,
stays or moves on.  Two sequences a few edits apart write mostly the same words at
the same steps.  Walks begin at places spread over the whole item, so that a copy is
also found without its opening or ending.  Each hash table samples a few steps of the
walks; a stretch of a document is a candidate for an item when all sampled steps agree.
Tables are added until items with the largest allowed number of edits are found again at
the target rate, wherever the edits are.  Every candidate is then checked by exact edit
distance over the whole item.  Items of a few words are looked for word by word.
"""

from __future__ import annotations

import math
import re
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyspark.sources.folder import read_folder_table

MAX_EDIT_RATIO = 0.2
TARGET_RECALL = 0.95
MOST_TABLES = 60
SHORTEST_EDITED = 5  # words; shorter items must be found as they are
SHORTEST_PASSAGE = 3  # words; shorter items must be the whole document, since any text may hold them
WALK_LENGTHS = (20, 10, 5)  # steps; an item takes the longest that it has words for
SAMPLED_STEPS = 4
ITEM_STARTS = 8  # places in an item where walks begin
ITEMS_AT_ONCE = 20_000
WORDS_AT_ONCE = 1 << 20
CALIBRATION_ITEMS = 500
WORD_CLASSES = 4096  # the walk's moves depend on a word's class
KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Punctuation beyond ASCII that is common in running text.
TYPOGRAPHIC_MARKS = [mark.encode() for mark in "“”„‘’‚«»‹›–—…·¿¡。、，！？\u00a0"]
# Characters of scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_ASCII_MARKS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text in UTF-8, without punctuation; in scripts without spaces, its characters."""
    if not text:
        return []
    lower = text.lower()
    line = (lower if text.isascii() else UNSPACED.sub(r" \1 ", lower)).encode("utf-8", "surrogatepass")
    if not text.isascii():
        for mark in TYPOGRAPHIC_MARKS:
            line = line.replace(mark, b" ")
    return line.translate(_ASCII_MARKS).split()


def edits_within(item: list[int], window: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``window`` (bit-parallel dynamic programming)."""
    last = 1 << (len(item) - 1)
    full = (last << 1) - 1
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | (1 << i)
    up, down, edits = full, 0, len(item)
    best = edits
    for word in window.tolist():
        match = places.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up = (right_down | ~(diagonal | right_up)) & full
        down = right_up & diagonal
        best = min(best, edits)
    return best


@dataclass(frozen=True)
class WalkTable:
    """Hash table of one random walk of one length over all items that take it."""

    moves: np.ndarray  # by step and word class: 1 to move on to the next word
    steps: list[int]  # the sampled steps
    marks: list[np.ndarray]  # per sampled step: whether the key of any item ends in these bits so far
    keys: np.ndarray  # sorted, one per item and place where a walk begins
    items: np.ndarray  # by place in ``keys``
    offsets: np.ndarray  # by place in ``keys``: the word of the item where the walk begins


@dataclass(frozen=True)
class BenchmarkIndex:
    """Everything a task needs to search for up to ``ITEMS_AT_ONCE`` items."""

    vocabulary: dict[bytes, int]  # word -> number from 1; 0 stands for every other word
    items: list[tuple[int, list[int]]]  # item id, word numbers
    openers: np.ndarray  # by word number: whether a walk over an item may begin with it
    tables: list[WalkTable]
    recall: float  # least share of edited copies that the tables found while they were built


def allowed_edits(item: list[int], ratio: float) -> int:
    return math.floor(ratio * len(item))


def walk_keys(
    words: np.ndarray, starts: np.ndarray, moves: np.ndarray, steps: list[int], marks: list[np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Walk from ``starts``; at each sampled step give the starts still walking, where they are and the keys of their sampled words.

    With ``marks``, walks end as soon as no item's key begins like theirs.
    """
    at, keys = starts, np.zeros(len(starts), dtype=np.uint64)
    for step in range(steps[-1] + 1):
        here = words[at]
        if step in steps:
            keys = keys * KEY_FACTOR + here.astype(np.uint64)
            if marks:
                seen = marks[steps.index(step)]
                going = np.flatnonzero(seen[keys & np.uint64(len(seen) - 1)])
                starts, at, keys, here = starts[going], at[going], keys[going], here[going]
            yield starts, at, keys
        at = at + moves[step][here & (WORD_CLASSES - 1)]


def _walk_length(words: int) -> int:
    return next((length for length in WALK_LENGTHS if length <= words), words)


def _item_starts(words: int) -> list[int]:
    """Places spread evenly from an item's first word to the last from which a usual walk stays inside it."""
    if words < SHORTEST_EDITED:
        return [0]
    last = words - _walk_length(words) // 2
    return sorted({last * i // (ITEM_STARTS - 1) for i in range(ITEM_STARTS)})


def _walk_table(items: list[tuple[int, list[int]]], length: int, random: np.random.Generator) -> WalkTable | None:
    own = [number for number, (_, words) in enumerate(items) if _walk_length(len(words)) == length]
    if not own:
        return None
    moves = random.integers(0, 2, size=(length, WORD_CLASSES), dtype=np.int8)
    steps = sorted(random.choice(length, size=min(SAMPLED_STEPS, length), replace=False).tolist())
    if length < SHORTEST_EDITED:  # read every word
        moves[:], steps = 1, list(range(length))
    words = np.array([word for number in own for word in items[number][1]] + [0] * length)
    ends = np.cumsum([len(items[number][1]) for number in own])
    places = [(number, offset, end) for number, end in zip(own, ends.tolist()) for offset in _item_starts(len(items[number][1]))]
    numbers, offsets, ends = np.array(places).T
    starts = ends - np.array([len(items[number][1]) for number in numbers.tolist()]) + offsets
    walked = list(walk_keys(words, starts, moves, steps))
    inside = np.flatnonzero(walked[-1][1] < ends)
    marks = [np.zeros(1 << max(16, (64 * len(inside)).bit_length()), dtype=bool) for _ in steps]
    for mark, (_, _, keys) in zip(marks, walked):
        mark[keys[inside] & np.uint64(len(mark) - 1)] = True
    order = inside[np.argsort(walked[-1][2][inside], kind="stable")]
    return WalkTable(moves, steps, marks, walked[-1][2][order], numbers[order].astype(np.int32), offsets[order].astype(np.int32))


def _candidates(words: np.ndarray, starts: np.ndarray, table: WalkTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, where the walk begins in ``words``, and where in the item, for every walk whose key is in the table."""
    *_, (kept, _, keys) = walk_keys(words, starts, table.moves, table.steps, table.marks)
    first = np.searchsorted(table.keys, keys)
    counts = np.searchsorted(table.keys, keys, side="right") - first
    entries = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return table.items[entries], np.repeat(kept, counts), table.offsets[entries]


def build_index(items: list[tuple[int, str]], ratio: float = MAX_EDIT_RATIO, target: float = TARGET_RECALL) -> BenchmarkIndex:
    """Hash tables over ``(item id, text)``, as many as the target recall takes.

    Recall is measured on up to ``CALIBRATION_ITEMS`` of the items with the largest allowed
    number of edits each, and must reach the target for every kind of :func:`_edited_copies`.
    """
    random = np.random.default_rng(0)
    vocabulary: dict[bytes, int] = {}
    numbered = []
    for item_id, text in items:
        words = words_of(text)
        if words:
            numbered.append((item_id, [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words]))
    openers = np.zeros(len(vocabulary) + 1, dtype=bool)
    for _, words in numbered:
        openers[[words[start] for start in _item_starts(len(words))]] = True
    editable = [i for i, (_, words) in enumerate(numbered) if len(words) >= SHORTEST_EDITED]
    sample = editable[:: max(1, len(editable) // CALIBRATION_ITEMS)]
    copies = [(i, copy) for i in sample for copy in _edited_copies(numbered[i][1], allowed_edits(numbered[i][1], ratio), random)]
    gap = [0] * WALK_LENGTHS[0]
    text = np.array([word for _, copy in copies for word in copy + gap], dtype=np.int32)
    begins = np.cumsum([0] + [len(copy) + len(gap) for _, copy in copies])
    copied = np.array([i for i, _ in copies])
    starts = np.flatnonzero(openers[text])
    tables = [t for length in range(1, SHORTEST_EDITED) if (t := _walk_table(numbered, length, random))]
    found, recall = np.zeros(len(copies), dtype=bool), 0.0 if copies else 1.0
    for _ in range(MOST_TABLES):
        if recall >= target:
            break
        new = [t for length in WALK_LENGTHS if (t := _walk_table(numbered, length, random))]
        for table in new:
            near, places, _ = _candidates(text, starts, table)
            copy = np.searchsorted(begins, places, side="right") - 1
            found[copy[copied[copy] == near]] = True
        tables += new
        recall = float(found.reshape(len(sample), -1).mean(axis=0).min())
    if recall < target:
        warnings.warn(f"{MOST_TABLES} hash tables find {recall:.2f} of the edited benchmark items, not {target:.2f}", stacklevel=2)
    return BenchmarkIndex(vocabulary, numbered, openers, tables, recall)


def _edited_copies(words: list[int], edits: int, random: np.random.Generator) -> list[list[int]]:
    """Copies with edits all over, without the opening, with another opening, and the same for the ending.

    Edits all over put unknown words in or over others, or leave words out.
    """
    copy, kept, unknown = list(words), len(words) - edits, [0] * edits
    for _ in range(edits):
        place, kind = int(random.integers(len(copy))), int(random.integers(3))
        copy[place : place + (kind != 0)] = [0] * (kind != 1)
    return [copy, words[edits:], unknown + words[edits:], words[:kept], words[:kept] + unknown]


def search(words: np.ndarray, begins: list[int], index: BenchmarkIndex, ratio: float) -> dict[tuple[int, int], int]:
    """Fewest edits by (document, item) for every document near an item.

    ``begins`` has the first word of each document and the end of the last.  After each document
    stand as many zeros as the longest walk has steps.
    """
    starts = np.flatnonzero(index.openers[words[: -WALK_LENGTHS[0]]])
    places: set[tuple[int, int, int]] = set()
    for table in index.tables:
        items, found, offsets = _candidates(words, starts, table)
        docs = np.searchsorted(begins, found, side="right") - 1
        places.update(zip(docs.tolist(), items.tolist(), (found - offsets).tolist()))
    near: dict[tuple[int, int], int] = {}
    for doc, item, begin in places:
        item_words = index.items[item][1]
        if len(item_words) < SHORTEST_PASSAGE and begins[doc + 1] - begins[doc] != len(item_words) + WALK_LENGTHS[0]:
            continue
        allowed = allowed_edits(item_words, ratio)
        window = words[max(begins[doc], begin - allowed) : min(begins[doc + 1], begin + len(item_words) + allowed)]
        # Every different word that the window lacks takes an edit of its own.
        if near.get((doc, item)) != 0 and len(set(item_words).difference(window.tolist())) <= allowed:
            edits = edits_within(item_words, window)
            if edits <= allowed:
                near[doc, item] = min(edits, near.get((doc, item), edits))
    return near


def _searched(
    batches: Iterator[pa.RecordBatch], text: int, index: BenchmarkIndex, ratio: float
) -> Iterator[tuple[list[pa.RecordBatch], dict[tuple[int, int], int]]]:
    """Documents in lots of about ``WORDS_AT_ONCE`` words, each lot with the fewest edits by (row, item).

    ``text`` is the place of the text column.
    """
    gap = np.zeros(WALK_LENGTHS[0], dtype=np.int32)
    number_of = index.vocabulary.get
    lot, parts, begins = [], [], [0]
    for batch in batches:
        first = 0
        for row, value in enumerate(batch.column(text), start=1):
            words = words_of(value.as_py())
            parts += [np.fromiter(map(number_of, words, repeat(0)), dtype=np.int32, count=len(words)), gap]
            begins.append(begins[-1] + len(words) + len(gap))
            if begins[-1] >= WORDS_AT_ONCE:
                yield [*lot, batch.slice(first, row - first)], search(np.concatenate(parts), begins, index, ratio)
                lot, parts, begins, first = [], [], [0], row
        if first < batch.num_rows:
            lot.append(batch.slice(first))
    if lot:
        yield lot, search(np.concatenate(parts), begins, index, ratio)


def _indexes(benchmark: DataFrame, ratio: float, target: float) -> Iterator[BenchmarkIndex]:
    """The benchmark in parts of about ``ITEMS_AT_ONCE`` items."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = math.ceil(items.count() / ITEMS_AT_ONCE) or 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        yield build_index([tuple(row) for row in own.collect()], ratio, target)


def find_items(docs: DataFrame, benchmark: DataFrame, ratio: float = MAX_EDIT_RATIO, target: float = TARGET_RECALL) -> DataFrame:
    """``doc_id, item_id, edits, item_words, recall`` for each document that holds a benchmark item.

    A document holds an item when a stretch of it differs by at most ``ratio`` of
    the item's words, found at the rate ``target`` even at that limit, also when its opening
    or ending is missing or rewritten, and always when nothing was changed.  ``recall`` is the
    rate measured on edited copies of the items.  Items of under five words
    must stand in the document unchanged, and items of one or two words must be all of it.
    In scripts without spaces, characters count as words.  Case and punctuation don't count.
    Null and empty texts hold nothing, null and empty items are in no document, repeated
    rows give repeated results; other columns are ignored.

    The benchmark goes to the tasks in parts of about ``ITEMS_AT_ONCE`` items, with one
    pass over the documents for each part.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("item_id", benchmark.schema["item_id"].dataType),
        StructField("edits", IntegerType()), StructField("item_words", IntegerType()), StructField("recall", DoubleType()),
    ])
    arrow = to_arrow_schema(schema)

    def search_for(index: BenchmarkIndex) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lot, near in _searched(batches, 1, index, ratio):
                ids = [doc_id for batch in lot for doc_id in batch.column(0).to_pylist()]
                found = [(ids[doc], index.items[item][0], edits, len(index.items[item][1]), index.recall) for (doc, item), edits in sorted(near.items())]
                columns = zip(*found) if found else [[]] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

        return docs.select("doc_id", "text").mapInArrow(rows, schema)

    return reduce(DataFrame.unionByName, map(search_for, _indexes(benchmark, ratio, target)))


def without_items(docs: DataFrame, benchmark: DataFrame, ratio: float = MAX_EDIT_RATIO, target: float = TARGET_RECALL) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item as :func:`find_items` finds them, with all their columns.

    Each row is judged by its own text, so rows without an id and rows that share one are told apart.
    """
    place = docs.columns.index("text")

    def remove(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lot, near in _searched(batches, place, index, ratio):
                holding, row = {doc for doc, _ in near}, 0
                for batch in lot:
                    yield batch.filter(pa.array([i not in holding for i in range(row, row + batch.num_rows)], pa.bool_()))
                    row += batch.num_rows

        return docs.mapInArrow(keep, docs.schema)

    return reduce(remove, _indexes(benchmark, ratio, target), docs)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how many of its words differ."""
    return find_items(read_folder_table(spark, folder, "documents"), read_folder_table(spark, folder, "benchmark"))
