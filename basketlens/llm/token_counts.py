"""Token counts of whole texts without shuffling their pieces.

A text falls into pieces at every space that a visible character follows; no
token of a byte-level vocabulary crosses such a place, so a text has as many
tokens as its pieces have together. Pieces are looked up in two tiers: a small
table with the lengths of the corpus's most frequent pieces, sent to every
worker, then the worker's own cache, which encodes what it lacks.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlens.llm.bpe import BREAKS, LOOSE_SPACE

FREQUENT_PIECES = 20_000  # rows of the broadcast table: about 2 MB
TRACKED_PIECES = 65_536  # counters of each task's frequency sketch
CACHED_PIECES = 1_000_000
LONGEST_CACHED = 48


def frequent_pieces(docs: DataFrame, text: Column, most: int = FREQUENT_PIECES) -> list[str]:
    """The most frequent pieces of all texts, by a mergeable sketch of fixed size.

    Only sketches leave the tasks. A piece is given without its leading space.
    """
    pieces = docs.select(F.explode(F.split(text, " ")).alias("piece"))
    top = pieces.agg(F.expr(f"approx_top_k(piece, {int(most)}, {max(TRACKED_PIECES, int(most))})").alias("top"))
    return [row["item"] for row in top.first()["top"] or [] if row["item"] is not None]


class PieceLengths:
    """Two-tier table of token counts by piece; the second tier fills itself."""

    def __init__(self, tokenizer: str, frequent: list[str]) -> None:
        """``tokenizer``: the vocabulary file's content, in the tokenizers library's JSON format."""
        self.tokenizer = tokenizer
        self._start()
        self.frequent = dict(zip(frequent, self.count([" " + p for p in frequent])))

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(self.tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        self.seen: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"tokenizer": self.tokenizer, "frequent": self.frequent}

    def __setstate__(self, own: dict) -> None:
        self.__dict__.update(own)
        self._start()

    def count(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(pieces, add_special_tokens=False)]

    def count_texts(self, texts: list[str]) -> list[int]:
        if len(self.seen) >= CACHED_PIECES:
            self.seen.clear()
        frequent, seen = self.frequent, self.seen
        split = [BREAKS.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        totals = self.count([pieces[0] for pieces in split])
        missing: set[str] = set()
        for pieces in split:
            missing.update(pieces[1:])
        missing = [p for p in missing if p not in frequent and p not in seen]
        lengths = dict(zip(missing, self.count([" " + p for p in missing])))
        seen.update(lengths)
        for i, pieces in enumerate(split):
            for p in pieces[1:]:
                totals[i] += frequent.get(p) or seen[p]
        for p in missing:
            if len(p) > LONGEST_CACHED:
                del seen[p]
        return totals


def token_count_column(docs: DataFrame, text: Column, tokenizer: str, most: int = FREQUENT_PIECES) -> Column:
    """Number of tokens of each text under a byte-level vocabulary; NULL counts as empty.

    Equals the tokenizers library's count for the whole text, without added
    special tokens; their strings inside a text count as those tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    lengths = docs.sparkSession.sparkContext.broadcast(PieceLengths(spec, frequent_pieces(docs, text, most)))

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        own, rows, totals = lengths.value, texts.to_pylist(), []
        for at in range(0, len(rows), 500):
            totals += own.count_texts(rows[at : at + 500])
        return pa.array(totals, pa.int64())

    return count(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether a document is over ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count_column(docs, F.col("text"), tokenizer).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
