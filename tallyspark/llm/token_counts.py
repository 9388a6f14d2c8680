"""Count the tokens a byte-level BPE tokenizer gives each text, mostly without running its merges.

Most pre-tokens of ordinary text are themselves vocabulary entries.  Before the
first text, every vocabulary string is encoded alone once; those that come back
as exactly their own id are *whole tokens*.  While counting, a pre-token found
among them costs one dictionary look-up, and only the rest go through the merge
loop, their counts being remembered.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tallyspark.llm.batches import map_columns
from tallyspark.sources.folder import read_folder_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
REMEMBERED_PIECES = 500_000

# The split pattern of byte-level BPE tokenizers.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str | None], int]:
    """A function giving the number of tokens of a text under the tokenizer file at ``path``.

    Equals the length of the library's encoding without added special tokens;
    special strings inside a text count as one token each, the library's default.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if "ByteLevel" not in repr(tokenizer.pre_tokenizer) or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(pieces: list[str]) -> list:
        return tokenizer.encode_batch_fast(pieces, add_special_tokens=False)

    ids = range(tokenizer.get_vocab_size())
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    whole = {s for i, s, e in zip(ids, strings, encode(strings)) if e.ids == [i]}
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    special_pattern = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")
    pieces_of = regex.compile(PIECE_PATTERN).findall
    merged: dict[str, int] = {}

    def count(text: str | None) -> int:
        if not text:
            return 0
        parts = special_pattern.split(text)
        total = len(parts) - 1
        rest: dict[str, int] = {}
        for part in parts:
            for piece, times in Counter(pieces_of(part)).items():
                if piece in whole:
                    total += times
                elif piece in merged:
                    total += times * merged[piece]
                else:
                    rest[piece] = rest.get(piece, 0) + times
        if rest:
            if len(merged) > REMEMBERED_PIECES:
                merged.clear()
            for piece, encoded in zip(rest, encode(list(rest))):
                if len(piece) < 100:
                    merged[piece] = len(encoded)
                total += rest[piece] * len(encoded)
        return total

    return count


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_tokens`` of every row, in one pass without a shuffle.

    ``tokenizer`` is a tokenizer file that exists on every node.  Null and
    empty texts have 0 tokens; repeated rows are counted each; other columns,
    whatever their names, are ignored.
    """

    def start() -> Callable:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        count = token_counter(tokenizer)
        return lambda texts: [[count(text) for text in texts]]

    return map_columns(docs.select(id_column, text_column), start, [StructField("n_tokens", LongType(), False)])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 size, token count and whether the text exceeds a 1,024-token context, per document."""
    docs = read_folder_table(spark, folder, "documents").select("doc_id", "text")
    sized = docs.select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text"
    )
    counted = count_tokens(sized, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), id_column="doc")
    return counted.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
