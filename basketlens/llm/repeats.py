"""Long strings that repeat across documents, exact to the byte.

Every string of ``LENGTH`` bytes belongs to the 16-byte gram inside it with
the smallest hash, its anchor. Neighbouring strings with the same anchor make
up a piece of text, and equal strings lie in pieces with equal anchors,
wherever they occur. So pieces, not suffixes, are compared over the cluster:

1. A piece that an earlier document holds as well is covered from end to end.
   This needs hashes only: documents are told which of their pieces they lost.
2. Different pieces with the same anchor may share a part. The suffixes of
   such pieces are sorted, with the common prefixes of neighbours (an enhanced
   suffix array), and a scan with a stack finds the tree of common-prefix
   intervals. Intervals whose members differ in the byte before them are the
   maximal repeats, each given with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketlens.llm.storage import stored

LENGTH = 50
GRAM = 16
WIDEST = 2 * LENGTH - GRAM  # bytes of the longest piece
SORTED_AT_ONCE = 20_000  # pieces; those of an anchor with more are spread by their suffixes
COMPARED_AT_ONCE = 2_000_000  # pieces that a task holds to find equal ones
ODD = np.int64(0x1E3779B97F4A7C15)  # spreads documents over the anchors' range
RIVALS, LOST, CROWDED = 1, 2, 3  # what the last two bits of a piece say to its document
NO_ID = 2**63 - 1


def pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of a text's pieces, in order."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The smallest hash of each string: windows are joined to wider ones until they hold all its grams.
    least, width, grams = hashes, 1, LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # The anchor changes with its hash, or when it is left behind and an equal gram follows.
    changed = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    first = np.flatnonzero(np.append(True, changed))
    last = np.append(first[1:], len(least)) - 1
    return first, last + LENGTH, least[first].view(np.int64)


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    return np.array(found, np.uint64).view(np.int64)


def _list_pieces(batches):
    """(anchor, piece, doc): each document's different pieces, with two free bits at the end of ``piece``.

    Where several documents of a task hold a piece, all but the first have
    lost it already. They are marked and dealt by document, so a passage that
    most documents hold meets in one place only once per task.
    """

    def compared(parts: list[tuple]) -> pa.RecordBatch:
        anchor, piece, doc = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((doc, piece))
        anchor, piece, doc = anchor[order], piece[order], doc[order]
        again = np.append(False, piece[1:] == piece[:-1])
        new = ~again | np.append(True, doc[1:] != doc[:-1])
        anchor = np.where(again, doc * ODD, anchor) & ~0xFFFF  # 48 bits will do, and take less room
        columns = (anchor, np.where(again, piece | LOST, piece), doc)
        return pa.RecordBatch.from_arrays([pa.array(c[new]) for c in columns], ["anchor", "piece", "doc"])

    parts, n = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            starts, ends, anchors = pieces(data)
            parts.append((anchors, _hashes(data, starts, ends) & ~3, np.full(len(starts), doc, np.int64)))
            n += len(starts)
            if n >= COMPARED_AT_ONCE:
                yield compared(parts)
                parts, n = [], 0
    if n:
        yield compared(parts)


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts as compressed UTF-8, to take less room in shuffles."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_py().encode()) for t in texts], pa.binary())


SPAN = "doc long, row long, start long, end long, anchor long, bytes binary"


def _compare_with_owned(batches):
    """Spans of pieces that others own, and the owned pieces that have rivals, with their bytes.

    Pieces that aren't ``told`` of are the document's own and have no rivals. If
    the rivals are too many for one task, the piece's suffixes go out instead, cut
    to ``LENGTH`` bytes, each under its own hash in place of the anchor.
    """

    def add(columns: list[list], doc: int, row: int, starts: np.ndarray, ends: np.ndarray, anchors: list, parts: list) -> None:
        n = len(parts)
        for column, values in zip(columns, ([doc] * n, [row] * n, starts.tolist(), ends.tolist(), anchors, parts)):
            column += values

    unpack = zstandard.ZstdDecompressor().decompress
    kinds = [pa.int64()] * 5 + [pa.binary()]
    for batch in batches:
        columns: list[list] = [[] for _ in kinds]
        all_told, sizes = batch.column(3).flatten().to_numpy(), batch.column(3).value_lengths().fill_null(0)
        upto = np.cumsum(sizes.to_numpy()).tolist()
        for doc, row, text, since, until in zip(*(c.to_pylist() for c in batch.columns[:3]), [0, *upto], upto):
            if since == until:
                continue
            data = unpack(text)
            starts, ends, anchors = pieces(data)
            hashes = _hashes(data, starts, ends) & ~3
            codes = np.sort(all_told[since:until])
            code = codes[np.minimum(np.searchsorted(codes, hashes), len(codes) - 1)]
            kind = np.where(code & ~3 == hashes, code & 3, 0)
            lost, few, many = kind == LOST, kind == RIVALS, kind == CROWDED
            if lost.any():  # spans that touch are joined
                a, b = starts[lost], ends[lost]
                apart = a[1:] > b[:-1]
                a, b = a[np.append(True, apart)], b[np.append(apart, True)]
                add(columns, doc, row, a, b, [None] * len(a), [None] * len(a))
            a, b = starts[few], ends[few]
            add(columns, doc, row, a, b, anchors[few].tolist(), [data[i:j] for i, j in zip(a.tolist(), b.tolist())])
            for a, b in zip(starts[many].tolist(), ends[many].tolist()):
                first = np.arange(a, b - LENGTH + 1)
                keys = _hashes(data, first, first + LENGTH).tolist()
                add(columns, doc, row, first, first + LENGTH, keys, [data[i : i + LENGTH] for i in first.tolist()])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc", "row", "start", "end", "anchor", "bytes"])


def maximal_repeats(texts: list[bytes], shortest: int = LENGTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``shortest`` bytes or more: length, and all places (text, offset).

    Scans the suffix array of all texts with a stack of open common-prefix
    intervals. An interval is given if its members can't all be extended to
    the left by the same byte.
    """
    sizes = np.array([len(t) for t in texts])
    widest = int(sizes.max(initial=0))
    counts = np.maximum(sizes - shortest + 1, 0)
    if counts.sum() < 2:
        return
    padded = np.frombuffer(b"".join(t.ljust(2 * widest, b"\0") for t in texts), np.uint8).reshape(len(texts), -1)
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, widest, axis=1)[text, offset])
    order = np.argsort(suffixes.view(f"S{widest}")[:, 0], kind="stable")
    text, offset, suffixes = text[order], offset[order], suffixes[order]
    left = np.where(offset > 0, padded[text, offset - 1].astype(np.int64), -1)
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), widest)
    rest = sizes[text] - offset
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    long = np.flatnonzero(common >= shortest)
    if not len(long):
        return
    runs = np.split(long, np.flatnonzero(np.diff(long) > 1) + 1)
    # Members of an interval follow the same byte if no change lies between the first and the last.
    changes = np.cumsum(np.append(0, left[1:] != left[:-1])).tolist()
    starts_text = (left < 0).tolist()
    for run in runs:  # neighbours from run[0] to run[-1] + 1 share a long prefix
        open_intervals: list[tuple[int, int]] = []
        for at, size in zip([*run.tolist(), int(run[-1]) + 1], [*common[run].tolist(), 0]):
            begin = at
            while open_intervals and open_intervals[-1][0] > size:
                length, begin = open_intervals.pop()
                if starts_text[begin] or changes[begin] != changes[at]:
                    yield length, text[begin : at + 1], offset[begin : at + 1]
            if size and (not open_intervals or open_intervals[-1][0] < size):
                open_intervals.append((size, begin))


def _cover_by_repeats(batches):
    """Spans that occur in an earlier document, from pieces in the order of their anchors."""

    def covered(parts: list[tuple]) -> pa.RecordBatch:
        docs, rows, starts = (np.concatenate(c) for c in list(zip(*parts))[:3])
        repeats = list(maximal_repeats([text for part in parts for text in part[4]]))
        if not repeats:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, ["doc", "row", "start", "end"])
        lengths, which, offsets = zip(*repeats)
        sizes = np.array([len(w) for w in which])
        which, offset, length = np.concatenate(which), np.concatenate(offsets), np.repeat(lengths, sizes)
        first = np.minimum.reduceat(docs[which], np.cumsum(sizes) - sizes)
        later = docs[which] > np.repeat(first, sizes)
        which, start = which[later], (starts[which] + offset)[later]
        columns = (docs[which], rows[which], start, start + length[later])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "row", "start", "end"])

    waiting, n = [], 0  # parts of batches: doc, row, start, anchor, bytes
    for batch in batches:
        part = (*(c.to_numpy() for c in batch.columns[:4]), batch.column(4).to_pylist())
        anchors, at = part[3], 0
        news = np.flatnonzero(np.append(not waiting or waiting[-1][3][-1] != anchors[:1], anchors[1:] != anchors[:-1]))
        for cut in news.tolist():  # where another anchor begins
            if n + cut - at >= SORTED_AT_ONCE:
                yield covered([*waiting, tuple(c[at:cut] for c in part)])
                waiting, n, at = [], 0, cut
        if at < len(anchors):
            waiting.append(tuple(c[at:] for c in part))
            n += len(anchors) - at
    if waiting:
        yield covered(waiting)


def repeated_spans(docs: DataFrame, crowded: int = SORTED_AT_ONCE) -> DataFrame:
    """(doc, row, start, end): byte ranges of texts that hold strings of earlier documents.

    ``docs`` has (doc, row, text): the id that orders documents, a number that
    tells rows apart, and the text. Ranges may overlap. Anchors with more than
    ``crowded`` different pieces are spread over several tasks.
    """
    listed = docs.select("doc", "text").mapInArrow(_list_pieces, "anchor long, piece long, doc long")
    # One shuffle by anchor finds the first document of each piece and counts its rivals.
    same, anchor = Window.partitionBy("anchor", "piece"), Window.partitionBy("anchor")
    is_open = F.col("piece").bitwiseAND(F.lit(LOST)) == 0
    owners = listed.repartition("anchor").withColumn("owns", is_open & (F.col("doc") == F.min("doc").over(same)))
    rivals = F.count_if("owns").over(anchor)
    kind = F.when(~F.col("owns"), LOST).when(rivals > crowded, CROWDED).when(rivals > 1, RIVALS).otherwise(0)
    news = owners.withColumn("kind", kind).where("kind > 0").select("doc", F.col("piece").bitwiseOR(F.col("kind").cast("long")).alias("piece"))
    told = news.repartition("doc").groupBy("doc").agg(F.collect_list("piece").alias("told"))
    texts = docs.select("doc", "row", packed("text").alias("text"))
    compared = texts.join(told, "doc", "left").select("doc", "row", "text", "told")
    found = stored(compared.mapInArrow(_compare_with_owned, SPAN), "spans")
    several = found.where("anchor is not null").select("doc", "row", "start", "anchor", "bytes")
    sorted_pieces = several.repartition("anchor").sortWithinPartitions("anchor")
    partly = sorted_pieces.mapInArrow(_cover_by_repeats, "doc long, row long, start long, end long")
    return found.where("anchor is null").select("doc", "row", "start", "end").unionByName(partly)


def remove_repeats(docs: DataFrame, crowded: int = SORTED_AT_ONCE) -> DataFrame:
    """Take out every byte inside a string of 50 bytes that an earlier document holds.

    Earlier means a smaller doc_id; strings are judged on the input texts.
    Returns doc_id, n_bytes, kept (binary: the bytes left) and spans (maximal
    ranges [start, end) that were removed). NULL texts count as empty; a NULL
    doc_id counts as the largest; rows with equal ids never clear each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"), text.alias("text"))
    rows = rows.withColumn("row", F.xxhash64("text"))
    spans = repeated_spans(rows.select("doc", "row", "text"), crowded)
    by_row = spans.distinct().groupBy("doc", "row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.arrow_udf("struct<kept:binary,spans:array<struct<start:bigint,end:bigint>>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            data, runs, kept, at = unpack(text), [], [], 0
            for s in found or []:
                if runs and s["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(s["end"], runs[-1]["end"])
                else:
                    runs.append(s)
            for s in runs:
                kept.append(data[at : s["start"]])
                at = s["end"]
            rows.append({"kept": b"".join([*kept, data[at:]]), "spans": runs})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(span))]))

    n_bytes = F.octet_length("text").cast("long")
    texts = rows.select("doc_id", "doc", "row", n_bytes.alias("n_bytes"), packed("text").alias("text"))
    done = texts.join(by_row, ["doc", "row"], "left").withColumn("cut", cut("text", "spans"))
    return done.select("doc_id", "n_bytes", "cut.kept", "cut.spans")


def removal_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 digest of the bytes left."""
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
