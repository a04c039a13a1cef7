"""Substring deduplication by content-defined chunks.

A gear hash rolls over each text's bytes and sets a border wherever the hash of
the last 8 bytes falls under a bound, so an insertion moves no later border.
A chunk reaches from a border to the first one that is ``SHORTEST_RUN`` bytes
on or more. Chunks overlap: borders are close together, so that little of a
repeated passage lies outside them, but common phrases in a new order make no
repeated chunk. The document with the smallest doc_id owns a chunk's digest.
Only digests and owners are shuffled: one row per document and distinct chunk,
combined before the shuffle, and then one per distinct chunk back to its
owner. A document drops the chunks that it doesn't own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

MEAN_STEP = 16  # bytes between borders, on average
SHORTEST_RUN = 64  # bytes; shorter repeats are common phrases and stay
NO_ID = 2**63 - 1  # stands for a NULL doc_id, which is thus the last owner

# One random number per byte value: the hash of the byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def borders(data: bytes, mean: int = MEAN_STEP) -> np.ndarray:
    """Offsets of a text's borders, with its start and end; none lies inside a UTF-8 character."""
    if not data:
        return np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)
    rolled = GEAR[raw]
    for span in (1, 2, 4):  # hashes of 2, 4 and 8 bytes from two halves
        shifted = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += shifted
    cut = rolled < np.uint32(2**32 // mean)
    cut[:-1] &= (raw[1:] & 0xC0) != 0x80
    cut[-1] = True
    return np.append(0, np.flatnonzero(cut) + 1)


def chunks(data: bytes, shortest: int) -> list[tuple[int, int, int]]:
    """Start, end and 128-bit digest of every chunk, in order."""
    at = borders(data)
    until = np.searchsorted(at, at + shortest)
    starts = at[until < len(at)]
    ends = at[until[: len(starts)]]
    return [(a, b, xxhash.xxh3_128_intdigest(data[a:b])) for a, b in zip(starts.tolist(), ends.tolist())]


def _list_digests(shortest: int):
    low = (1 << 64) - 1

    def listed(batches):
        for batch in batches:
            ids, high_part, low_part = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {d for _, _, d in chunks(text.encode(), shortest)}
                ids += [doc] * len(own)
                high_part += [d >> 64 for d in own]
                low_part += [d & low for d in own]
            as_long = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), as_long(high_part), as_long(low_part)], ["doc", "high", "low"]
            )

    return listed


def _repeated_spans(data: bytes, owned: set[int], shortest: int) -> list[tuple[int, int]]:
    """Byte ranges of the chunks that an earlier place in the corpus holds too."""
    spans: list[tuple[int, int]] = []
    seen: dict[int, int] = {}  # where each chunk's first place ends
    for start, end, digest in chunks(data, shortest):
        low = (digest & ((1 << 64) - 1)) - ((digest >> 63 & 1) << 64)
        if low not in owned or seen.setdefault(low, end) <= start:
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def drop_repeated_chunks(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Take out of every text what an earlier document, or the text before it, holds.

    Returns doc_id, text (what is left), n_bytes, n_removed and spans (byte
    ranges [start, end) of the input that were removed). Repeats under
    ``shortest`` bytes stay. NULL texts count as empty; a NULL
    doc_id counts as the largest. Rows that repeat a doc_id own their chunks
    together, so they never clear each other.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select("doc", "text").mapInArrow(_list_digests(shortest), "doc long, high long, low long")
    owners = digests.groupBy("high", "low").agg(F.min("doc").alias("doc"))
    owned = stored(owners.groupBy("doc").agg(F.collect_list("low").alias("owned")), "owned-chunks")

    @F.arrow_udf("array<struct<start:bigint,end:bigint>>")
    def repeated(texts: pa.Array, owned: pa.Array) -> pa.Array:
        rows = [
            [{"start": a, "end": b} for a, b in _repeated_spans(t.as_py().encode(), set(o.as_py() or ()), shortest)]
            for t, o in zip(texts, owned)
        ]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    found = texts.join(owned, "doc", "left").withColumn("spans", repeated(F.col("text"), F.col("owned")))
    data, last = F.col("text").cast("binary"), F.size("spans")
    edge = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("spans", i - 1)["end"])
    until = lambda i: F.when(i == last, F.octet_length("text")).otherwise(F.get("spans", i)["start"])
    kept = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.substr(data, (edge(i) + 1).cast("int"), (until(i) - edge(i)).cast("int")).cast("string"),
    )
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.array_join(kept, "").alias("text"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        "spans",
    )
