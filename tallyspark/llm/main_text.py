"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read into its leaf blocks: the stretches of text between block-level tags.
Each block is described by the tags, classes and ids above it and by its own text.  The
random field weighs these features and the change from one block to the next; it is
trained on labelled pages, and Viterbi decoding picks the likeliest labels of the
whole page at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.llm.page_examples import MAIN_MARK, labelled_pages
from tallyspark.sources.folder import read_folder_table

TRAINING_PAGES = 600
TRAINING_STEPS = 200
LEARNING_RATE = 0.1
SHRINKAGE = 1e-3

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span strike strong"
    " sub sup time tt u var".split()
    # Formulas are read as they are written, from left to right.
    + "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD_TAGS = frozenset("script style title template noscript textarea select button svg iframe object audio video canvas annotation annotation-xml".split())
# A new one of these ends an open one of its group.
CLOSING_GROUPS = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]


@dataclass
class Block:
    text: str
    link_characters: int
    above: frozenset[str]  # tags, classes and ids of the elements around it


@dataclass
class _Element:
    tag: str
    above: frozenset[str]
    unread: bool = False
    linked: bool = False


class _BlockReader(HTMLParser):
    """Collects the leaf blocks of a page; copes with tags that are not closed or not open."""

    def __init__(self, known: frozenset[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.path = [_Element("", frozenset())]
        self.depths: dict[str, list[int]] = {}  # by tag: where its open elements are in the path
        self.block_depths = [0]
        self.text: list[str] = []
        self.link_characters = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...]>`` has no meaning in HTML and is passed over like a comment."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.link_characters, self.path[-1].above))
        self.text, self.link_characters = [], 0

    def open_element(self, element: _Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.path))
        if element.tag not in INLINE_TAGS:
            self.block_depths.append(len(self.path))
        self.path.append(element)

    def close_element(self, tags: set[str], stop_at_block: bool) -> None:
        """Close the innermost open element with one of the tags and all inside it; with ``stop_at_block`` not from inside another block."""
        depth = max((depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0)
        if depth == 0 or stop_at_block and depth < self.block_depths[-1]:
            return
        while len(self.path) > depth:
            self.depths[self.path.pop().tag].pop()
        while self.block_depths[-1] >= depth:
            self.block_depths.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE_TAGS
        if tag == "br":
            self.text.append(" ")
        elif not inline and tag not in ("img", "wbr"):
            self.end_block()
        if tag in VOID_TAGS:
            return
        for group in CLOSING_GROUPS:
            if tag in group:
                self.close_element(group, stop_at_block=True)
        outer = self.path[-1]
        names = {f"tag {tag}"} if not inline else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names.update(re.findall("[a-z]+", value.lower()))
        if self.known is not None:
            names &= self.known
        above = outer.above if names <= outer.above else outer.above | names
        self.open_element(_Element(tag, above, outer.unread or tag in UNREAD_TAGS, outer.linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        self.close_element({tag}, stop_at_block=tag in INLINE_TAGS)

    def handle_data(self, data: str) -> None:
        element = self.path[-1]
        if not element.unread:
            self.text.append(data)
            if element.linked:
                self.link_characters += len(data)


def read_blocks(html: str | None, known: frozenset[str] | None = None) -> list[Block]:
    """Leaf blocks of a page in order, character references decoded, white space made single spaces.

    With ``known``, only these names of surrounding elements are kept.
    """
    reader = _BlockReader(known)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def text_features(block: Block) -> list[str]:
    """Features of a block's own text: length, links, how it ends, signs of legal lines."""
    text, words = block.text, block.text.count(" ") + 1
    features = [f"words {min(words.bit_length(), 7)}", f"links {min(4, 4 * block.link_characters // len(text))}"]
    if text[-1] in ".!?:\"”»…":
        features.append("ends as a sentence")
    if "©" in text:
        features.append("copyright sign")
    return features


@dataclass(frozen=True)
class ChainModel:
    """Weights for the label *main text* against *other*; ``moves[a][b]`` scores label b after label a."""

    weights: dict[str, float]
    moves: list[list[float]]
    known: frozenset[str] = field(default_factory=frozenset)

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together, by Viterbi's algorithm."""
        weight = self.weights.get
        best, came_from = [0.0, 0.0], []
        for i, block in enumerate(blocks):
            score = weight("", 0.0) + sum(weight(name, 0.0) for name in (*block.above, *text_features(block)))
            if i:
                (aa, ab), (ba, bb) = self.moves
                sources = [int(best[1] + ba > best[0] + aa), int(best[1] + bb > best[0] + ab)]
                best = [best[s] + self.moves[s][label] for label, s in enumerate(sources)]
                came_from.append(sources)
            best[1] += score
        if not blocks:
            return []
        labels = [int(best[1] > best[0])]
        for sources in reversed(came_from):
            labels.append(sources[labels[-1]])
        return labels[::-1]


def train(pages: list[list[Block]], labels: list[list[int]]) -> ChainModel:
    """Maximise the likelihood of the labels given the blocks, by gradient steps over all pages at once."""
    described = [[["", *block.above, *text_features(block)] for block in page] for page in pages]
    names = sorted({name for page in described for features in page for name in features})
    column = {name: i for i, name in enumerate(names)}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(pages), longest), dtype=int)
    real = np.zeros((len(pages), longest), dtype=bool)
    for i, page in enumerate(described):
        for t, features in enumerate(page):
            x[i, t, [column[name] for name in features]] = 1
            y[i, t], real[i, t] = labels[i][t], True
    follows = real[:, 1:]
    observed_moves = np.zeros((2, 2))
    np.add.at(observed_moves, (y[:, :-1][follows], y[:, 1:][follows]), 1)

    flat = x.reshape(-1, len(names))
    point = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, TRAINING_STEPS + 1):
        weights, moves = point[:-4], point[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(real.shape), (flat @ weights.astype(np.float32)).reshape(real.shape)], axis=2)
        chance, pairs = _marginals(scores, moves, real)
        by_weight = flat.T @ np.where(real, y - chance, 0).astype(np.float32).ravel()
        gradient = np.concatenate([by_weight, (observed_moves - pairs).ravel()]) / len(pages) - SHRINKAGE * point
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point = point + LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {name: float(w) for name, w in zip(names, point)}
    return ChainModel(weights, point[-4:].reshape(2, 2).tolist(), frozenset(names))


def _marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 at every block, and expected number of each move, by the forward-backward algorithm."""
    pages, longest, _ = scores.shape
    local, change = np.exp(np.clip(scores, -50, 50)), np.exp(moves)
    forward, backward = np.ones((pages, longest, 2)), np.ones((pages, longest, 2))
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        ahead = (forward[:, t - 1] @ change) * local[:, t]
        forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        behind = (backward[:, t + 1] * local[:, t + 1]) @ change.T
        backward[:, t] = np.where(real[:, t + 1, None], behind / behind.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    pairs = forward[:, :-1, :, None] * change * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(axis=2), pairs[real[:, 1:]].sum(axis=0)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model trained on the package's labelled pages; takes a few seconds, once per process."""
    pages, labels = [], []
    for html in labelled_pages(TRAINING_PAGES):
        blocks = read_blocks(html)
        labels.append([int(block.text.startswith(MAIN_MARK)) for block in blocks])
        for block in blocks:
            block.text = block.text.removeprefix(MAIN_MARK) or "-"
        pages.append(blocks)
    return train(pages, labels)


def main_text(html: str | None, model: ChainModel) -> str:
    """Main text of a page, its blocks joined by an empty line; empty if there is none."""
    blocks = read_blocks(html, model.known)
    return "\n\n".join(block.text for block, label in zip(blocks, model.labels(blocks)) if label)


def extract(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add ``text`` to the rows of ``page_id, url, html`` and drop the html.

    Null and empty pages have an empty text.  Repeated rows stay; other columns are ignored.
    """
    model = model or default_model()
    source = pages.select("page_id", "url", "html")
    return map_columns(
        source, lambda: lambda sources: [[main_text(html, model) for html in sources]], [StructField("text", StringType(), False)], keep=2
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length."""
    return extract(read_folder_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
