"""Packing of tokenized documents into training sequences, as few as possible.

How documents fill sequences depends on their lengths alone, and there are at
most as many lengths as a sequence has tokens. So the plan is made for the
number of documents of each length, a table that no corpus makes larger, and
all documents of one length are placed together.

First come Martello and Toth's dominance reductions: where one small set of
documents in a sequence is at least as good as every other choice for its
largest member, it is fixed for good, and the search goes on with what is left.
No reduction costs a sequence. The rest is packed best-fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.storage import stored
from basketlens.llm.token_ids import token_id_bytes

CAPACITY = 2048
END_OF_DOCUMENT = 0


def _largest(sizes: list[int], most: int) -> int | None:
    at = bisect_right(sizes, most)
    return sizes[at - 1] if at else None


def _dominating_partners(size: int, counts: dict[int, int], sizes: list[int], capacity: int) -> tuple[int, ...] | None:
    """Up to two documents that go best with one of ``size`` in a sequence, whatever the others do.

    ``None`` if no choice of this kind dominates all others. ``sizes`` are the
    lengths left, ascending.
    """
    room = capacity - size
    left = lambda t, *used: counts[t] - (t == size) - used.count(t)
    fitting = [t for t in sizes[: bisect_right(sizes, room)] if left(t) > 0]
    if not fitting:
        return ()
    best = fitting[-1]
    if best == room:
        return (best,)
    smallest = [t for t in fitting[:3] for _ in range(min(3, left(t)))][:3]
    if sum(smallest[:2]) > room or len(smallest) < 2:
        return (best,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None  # sets of four or more are not compared
    # Each document with the largest one that still fits beside it.
    seconds = {}
    for first in fitting:
        at = bisect_right(fitting, min(first, room - first))
        if at and fitting[at - 1] == first and left(first) < 2:
            at -= 1
        if at:
            seconds[first] = fitting[at - 1]
    if all(first + second <= best for first, second in seconds.items()):
        return (best,)
    beside = [t for t in fitting[: bisect_right(fitting, room - best)] if left(t, best) > 0]
    if beside and all(second <= beside[-1] or first + second <= best for first, second in seconds.items()):
        return best, beside[-1]
    return None


@dataclass
class PackingPlan:
    """Where the documents of each length go, by their number within that length.

    A row of ``slots`` (length, first, n, each, sequence, offset) places ``n``
    documents from number ``first`` on: ``each`` of them one after another in
    every sequence from ``sequence`` on, starting at ``offset``.
    """

    capacity: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)

    def _place(self, size: int, n: int, each: int, sequence: int, offset: int) -> None:
        first = self.placed.get(size, 0)
        self.slots.append((size, first, n, each, sequence, offset))
        self.placed[size] = first + n

    def fix_dominating(self, counts: dict[int, int]) -> None:
        """Place all small sets that dominate their alternatives; takes them out of ``counts``."""
        fixed = True
        while fixed:
            fixed = False
            for size in sorted(counts, reverse=True):
                while counts.get(size):
                    partners = _dominating_partners(size, counts, sorted(counts), self.capacity)
                    if partners is None:
                        break
                    members = (size, *partners)
                    n = min(counts[t] // members.count(t) for t in members)
                    offset, fixed = 0, True
                    for t in members:
                        self._place(t, n, 1, self.sequences, offset)
                        offset += t
                        counts[t] -= n
                        if not counts[t]:
                            del counts[t]
                    self.sequences += n

    def best_fit(self, counts: dict[int, int]) -> None:
        """Place all that is left, longest first, each where the least room stays."""
        rooms: list[int] = []  # ascending
        groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)

        def put_back(room: int, sequence: int, n: int) -> None:
            if room and n:
                at = bisect_left(rooms, room)
                if at == len(rooms) or rooms[at] != room:
                    rooms.insert(at, room)
                    groups[room] = []
                groups[room].append((sequence, n))

        for size in sorted(counts, reverse=True):
            n = counts[size]
            while n:
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, many = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                else:
                    room, sequence, many = self.capacity, self.sequences, -(-n // (self.capacity // size))
                    self.sequences += many
                each = min(n, room // size)
                used = min(many, n // each)
                self._place(size, used * each, each, sequence, self.capacity - room)
                put_back(room - each * size, sequence, used)
                put_back(room, sequence + used, many - used)
                n -= used * each

    @classmethod
    def of(cls, counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
        """The plan for ``counts``, the number of documents of each length from 1 to ``capacity``."""
        plan, left = cls(capacity), {size: n for size, n in counts.items() if n}
        plan.fix_dominating(left)
        plan.best_fit(left)
        return plan


def _with_task_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and, within it, each row's number among those of its length."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        sizes, starts, many = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.array([seen.get(s, 0) for s in sizes.tolist()], np.int64)
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) - np.repeat(starts - before, many)
        seen.update(zip(sizes.tolist(), (before + many).tolist()))
        added = [pa.array(np.full(len(lengths), task, np.int64)), pa.array(numbers)]
        columns = [pa.array([], f.type) if not len(batch) else c for f, c in zip(batch.schema, batch.columns)]
        yield pa.RecordBatch.from_arrays(columns + added, [*batch.schema.names, "_task", "_number"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows of a sequence follow each other without gaps from offset 0. Other
    columns stay as they are; of clashing names, those given are replaced.
    Rows without a length, or one out of range, are an error.
    """
    given = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    checked = given.withColumn(
        "length",
        F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
            F.raise_error(F.concat(F.lit("no place for a length of "), F.coalesce(F.col("length").cast("string"), F.lit("NULL"))))
        ),
    )
    row = checked.select(F.struct("*").alias("row"), "length")
    schema = StructType([*row.schema.fields, StructField("_task", LongType()), StructField("_number", LongType())])
    rows = stored(row.mapInArrow(_with_task_numbers, schema), "pieces")

    per_task = stored(rows.groupBy("length", "_task").agg(F.count("*").alias("n")), "lengths")
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(PackingPlan.of(counts, capacity).slots), np.int64).reshape(-1, 6)
    sent = rows.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        table, sizes, numbers = sent.value, lengths.to_numpy(), numbers.to_numpy()
        at = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            first, last = np.searchsorted(table[:, 0], [size, size + 1])
            own = sizes == size
            at[own] = first + np.searchsorted(table[first:last, 1], numbers[own], "right") - 1
        _, start, _, each, sequence, offset = table[at].T
        turn, within = np.divmod(numbers - start, each)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + within * sizes)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(before, ["length", "_task"])
    return numbered.select("row.*", place("length", F.col("before") + F.col("_number")).alias("at")).select(
        *(F.col(c) for c in given.columns), "at.*"
    )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut where they don't fit into one sequence.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and token_ids (little-endian unsigned 32-bit integers). Each
    document ends with ``END_OF_DOCUMENT``, so NULL and empty texts have one id.
    All pieces of a cut document are full but the first. Repeated rows stay.
    """
    end = F.lit(bytearray(END_OF_DOCUMENT.to_bytes(4, "little")))
    ids = docs.select("doc_id", F.concat(token_id_bytes(docs, F.col("text"), tokenizer), end).alias("ids"))
    size = F.floor(F.octet_length("ids") / 4)
    many = F.ceil(size / capacity)
    cut = ids.select("doc_id", "ids", (size - many * capacity).alias("shift"), F.posexplode(F.sequence(F.lit(1), many)).alias("piece", "_"))
    first = F.col("shift") + F.col("piece") * capacity
    start = F.greatest(first, F.lit(0))
    spans = cut.select("doc_id", "piece", start.alias("start"), (first + capacity - start).alias("length"), "ids")
    part = F.substr("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return spans.select("doc_id", "piece", "start", "length", part.alias("token_ids"))


def packing_digests(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece's place in the packed sequences, with the CRC-32 of its ids in their stead."""
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity)
