"""Tell the language of a text by the rank order of its most frequent n-grams.

A language profile lists the most frequent letter n-grams of its texts in rank
order.  A text gets the same kind of list, and the language whose profile is
nearest by out-of-place distance wins: the sum over the text's n-grams of how far
each is from its rank in the profile, or the profile's length where it is missing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.llm.tables import within_share, written
from tallyspark.sources.folder import read_folder_table

PROFILE_LENGTH = 300
LONGEST_GRAM = 3
TRAINING_ROWS_PER_LANGUAGE = 400  # about
UNDETERMINED = "und"
LETTER_BITS = 21  # enough for any code point
CHUNK = 1 << 20


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text with every run of other characters as one space, padded with spaces."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    distinct, where = np.unique(points, return_inverse=True)
    is_letter = np.array([chr(p).isalpha() for p in distinct], dtype=bool)
    points = np.where(is_letter, distinct, 32)[where]
    points = np.concatenate(([32], points, [32]))
    return points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to ``LONGEST_GRAM`` letters, as packed code points, and their counts.

    N-grams may span one word boundary mark at their ends, not in their middle.
    """
    points = _letters(text)
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = [points[points != 32]]
    pairs = (points[:-1] << LETTER_BITS) | points[1:]
    grams.append(pairs)
    triples = (pairs[:-1] << LETTER_BITS) | points[2:]
    grams.append(triples[points[1:-1] != 32])
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams in rank order; ties by code point, so that ranks are repeatable."""
    if len(grams) > length:
        least = np.partition(counts, -length)[-length]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.lexsort((grams, -counts))][:length]


def learn_profiles(texts: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Rank-order profile per language from ``doc_id, text, lang``.

    N-grams are counted on about ``rows_per_language`` texts of each language (all, if
    fewer), taken by hash; the counts are added up in Spark and only the profiles reach
    the driver.
    """
    labelled = texts.where("text is not null and lang is not null")
    sizes = written(labelled.groupBy("lang").agg(F.count("*").alias("language_rows")), "language-sizes")
    sample = labelled.select("lang", "doc_id", "text").join(sizes, "lang")
    sample = sample.where(within_share(rows_per_language / F.col("language_rows"), "doc_id")).select("lang", "text")

    def start() -> Callable:
        def count(texts: list[str]) -> list[list]:
            found = [gram_counts(text) for text in texts]
            return [[g.tolist() for g, _ in found], [c.tolist() for _, c in found]]

        return count

    arrays = [StructField("grams", ArrayType(LongType())), StructField("counts", ArrayType(LongType()))]
    counted = map_columns(sample, start, arrays)
    totals = (
        counted.select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
        .groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n"))
        .withColumn("place", F.expr("row_number() over (partition by lang order by n desc, gram)"))
        .where(F.col("place") <= PROFILE_LENGTH)
    )
    profiles: dict[str, list] = {}
    for row in totals.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; only ``text`` is looked at.

    The score is 0 to 1: how much nearer the best profile is than the second
    best, relative to the second.  Texts that are null or without a letter, and
    all texts when no profile was learnt, are ``und`` with score 0.
    Equal distances go to the first language by name.
    """
    names = sorted(profiles)
    order = [np.argsort(profiles[name]) for name in names]
    sorted_grams = [profiles[name][o] for name, o in zip(names, order)]

    def predict(text: str | None) -> tuple[str, float]:
        ranked = top_grams(*gram_counts(text)) if text and names else ()
        if len(ranked) == 0:
            return UNDETERMINED, 0.0
        places = np.arange(len(ranked))
        distances = []
        for grams, ranks in zip(sorted_grams, order):
            at = np.minimum(np.searchsorted(grams, ranked), len(grams) - 1)
            moved = np.where(grams[at] == ranked, np.abs(ranks[at] - places), PROFILE_LENGTH)
            distances.append(int(moved.sum()))
        best, *others = sorted(distances)
        second = others[0] if others else PROFILE_LENGTH * len(ranked)
        return names[distances.index(best)], (second - best) / second if second else 0.0

    def start() -> Callable:
        def run(texts: list[str | None]) -> list[list]:
            results = [predict(text) for text in texts]
            return [[r[0] for r in results], [r[1] for r in results]]

        return run

    outputs = [StructField("lang_pred", StringType(), False), StructField("score", DoubleType(), False)]
    return map_columns(docs.select("doc_id", "text"), start, outputs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_folder_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
