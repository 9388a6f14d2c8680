"""Score texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text.  The other holds the same and, before it, one
trained on the wording typical of toxic text.  Ordinary words come out equally long under both;
wording that toxic texts repeat is shorter under the second.  A text is cut into
windows of a few words, each is compressed under both, and the bytes saved per word are
turned into a probability by a calibration on labelled texts kept out of the dictionaries.
This is done for the whole text and for the stretch where most is saved, so that a toxic passage
counts however long the text around it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.llm.tables import within_share
from tallyspark.sources.folder import read_folder_table

TRAINING_TEXTS = 2_000  # of each class at most
TRAINING_TEXT_CHARACTERS = 20_000  # longer texts are not used for training
ORDINARY_BYTES = 60_000
TOXIC_BYTES = 4_000
LEAST_TRAINED_BYTES = 3_000  # a smaller trained dictionary is mostly tables, not text
CALIBRATION_SHARE = 4  # every fourth training text
COARSE_WINDOW, FINE_WINDOW = 16, 4  # words; neighbouring windows share one
STRETCH = 6  # neighbouring coarse windows
LEVEL = 12
SIGNIFICANT = 15.1  # of a log-likelihood ratio: one in 10,000 by chance
SMOOTHING_WORDS = 20


def _windows(words: list[bytes], size: int) -> list[bytes]:
    return [b" " + b" ".join(words[i : i + size]) + b" " for i in range(0, max(1, len(words) - 1), size - 1)]


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


@lru_cache(maxsize=4)
def _compressed_length(dictionary: bytes) -> Callable[[bytes], int]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(dictionary), write_content_size=False, write_checksum=False, write_dict_id=False
    )
    loaded = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    loaded.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(dict_data=loaded, compression_params=settings).compress
    return lambda window: len(compress(window))


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration of their difference, for whole texts and for stretches."""

    ordinary: bytes
    toxic: bytes
    whole: tuple[float, float] = (0.0, 1.0)  # intercept and slope
    stretch: tuple[float, float] = (0.0, 1.0)

    def savings(self, text: str | None) -> tuple[float, float]:
        """Bytes that toxic wording saves per hundred words, on a log scale: in the whole text and in the stretch that saves most.

        Wide windows in which nothing is saved are not looked at more closely.
        """
        words = _words(text or "")
        ordinary, toxic = _compressed_length(self.ordinary), _compressed_length(self.toxic + self.ordinary)
        saved = []
        for i in range(0, len(words), COARSE_WINDOW - 1):
            part = words[i : i + COARSE_WINDOW]
            window = b" " + b" ".join(part) + b" "
            closer = ordinary(window) > toxic(window)
            saved.append(sum(max(0, ordinary(w) - toxic(w)) for w in _windows(part, FINE_WINDOW)) if closer else 0)
        before = [0, *accumulate(saved)]
        most = max(after - at for at, after in zip(before, before[STRETCH:] or before[-1:]))
        stretch_words = min(len(words), STRETCH * (COARSE_WINDOW - 1))
        return tuple(math.log1p(100 * n / (SMOOTHING_WORDS + size)) for n, size in ((before[-1], len(words)), (most, stretch_words)))

    def score(self, text: str | None) -> float:
        """The higher of the two chances that the text is toxic."""
        logits = [intercept + slope * saving for (intercept, slope), saving in zip((self.whole, self.stretch), self.savings(text))]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, max(logits)))))


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on the samples; samples too few or too uniform to train on are taken as they are."""
    plain = b"".join(dict.fromkeys(samples))[-size:]
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return plain
    return trained if len(trained) >= LEAST_TRAINED_BYTES else plain


def typical_words(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words that significantly more toxic than ordinary texts have."""
    found = [Counter(w for text in texts for w in set(re.findall(r"\w+", text.lower()))) for texts in (toxic, ordinary)]
    sizes = len(toxic), len(ordinary)

    def fit(n: int, size: int, rate: float) -> float:
        return (n * math.log(rate) if n else 0.0) + ((size - n) * math.log(1 - rate) if n < size else 0.0)

    def ratio(word: str) -> float:
        a, b = found[0][word], found[1][word]
        both = (a + b) / sum(sizes)
        if a / sizes[0] <= b / sizes[1]:
            return 0.0
        return 2 * (fit(a, sizes[0], a / sizes[0]) + fit(b, sizes[1], b / sizes[1]) - fit(a, sizes[0], both) - fit(b, sizes[1], both))

    return {word for word in found[0] if ratio(word) > SIGNIFICANT}


def learn(texts: list[tuple[str, int]], toxic_share: float) -> ToxicityModel | None:
    """Fit dictionaries and calibration to ``(text, 1 if toxic else 0)``; None without texts of both classes.

    ``toxic_share`` is the share of toxic texts to expect, which a sample balanced by class doesn't show.
    """
    kept_out = texts[::CALIBRATION_SHARE]
    used = [pair for i, pair in enumerate(texts) if i % CALIBRATION_SHARE]
    toxic, ordinary = ([text for text, label in used if label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return None
    samples = [w for text in ordinary for w in _windows(_words(text), COARSE_WINDOW)[::7]]
    typical = {word.encode("utf-8", "surrogatepass") for word in typical_words(toxic, ordinary)}
    # Neighbouring typical words stay together.
    wording = [
        b" " + b" ".join(run) + b" "
        for words in map(_words, toxic)
        for is_typical, run in groupby(words, lambda word: word.strip(b".,;:!?\"'()") in typical) if is_typical
    ]
    model = ToxicityModel(_trained(samples, ORDINARY_BYTES), _trained(wording, TOXIC_BYTES))
    labels = np.array([label for _, label in kept_out], dtype=float)
    if 0 < labels.sum() < len(labels):
        savings = np.array([model.savings(text) for text, _ in kept_out])
        weights = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
        model.whole, model.stretch = (_logistic(column, labels, weights) for column in savings.T)
    else:
        model.whole = model.stretch = (math.log(toxic_share / (1 - toxic_share)), 1.0)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one value, slightly drawn to 0 so that separable classes have a solution."""
    design, point = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        rates = 1 / (1 + np.exp(-np.clip(design @ point, -30, 30)))
        gradient = design.T @ (weights * (rates - y)) + 0.01 * point
        curvature = (design * (weights * rates * (1 - rates))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        point = point - step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return float(point[0]), float(point[1])


def learn_from_tables(docs: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Fit a model to ``doc_id, text`` and ``doc_id, toxic``.

    Trains on a bounded sample: at most ``texts_per_class`` documents of each class, taken
    by hash, and of these the ones of up to ``TRAINING_TEXT_CHARACTERS`` characters.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return None
    chosen = None
    for label in (0, 1):
        # Twice the share needed, so that only a bounded number of rows is ordered.
        few = known.where((F.col("toxic") == label) & within_share(F.lit(2 * texts_per_class / shares[label]), "doc_id"))
        own = few.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        chosen = own if chosen is None else chosen.unionByName(own)
    # At most 2 * texts_per_class ids and labels are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= TRAINING_TEXT_CHARACTERS)
    rows = sorted((row.doc_id, row.text, row.toxic) for row in texts.collect())
    return learn([(text, toxic) for _, text, toxic in rows], shares[1] / (shares[0] + shares[1]))


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` of every row; only ``text`` is looked at, from its first to its last word.

    Null and empty texts score what a text without toxic wording scores.  Without a model (no
    labels of one class) every score is 0.  Repeated rows stay; other columns are ignored.
    """

    def start() -> Callable:
        return lambda texts: [[model.score(text) if model else 0.0 for text in texts]]

    return map_columns(docs.select("doc_id", "text"), start, [StructField("score", DoubleType(), False)])


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with all their columns; without a model all rows."""
    if model is None:
        return docs
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) < 0.5 for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the documents are held out from learning."""
    docs, labels = (read_folder_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    model = learn_from_tables(docs, labels.where(~held_out))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
