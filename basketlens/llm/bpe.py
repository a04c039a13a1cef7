"""Byte-pair encoding and decoding with a compiled tokenization automaton.

A token sequence is the encoding of its text exactly when it labels a path of
a deterministic automaton over tokens. The automaton starts with one state
and a loop per byte. Each merge ``u v -> w`` then applies one gadget:

- a ``w`` arc runs from every state that has a ``u`` arc to the state behind
  ``v`` (``w`` inherits its sources from ``u`` and its target from ``v``);
- the state behind ``u`` is replaced by a copy without its ``v`` arc, so that
  ``u v`` can no longer be read where ``w`` has to be.

Every merge therefore adds one label, one state and one removed arc, and only
those are stored. Encoding a pre-split word walks the arcs that match its
bytes; one path at most reaches any position, so no position is tried twice.
Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from basketlens.llm.caches import keep_only

# The split rule of byte-level vocabularies: contractions, then runs of
# letters, digits or other signs with one leading space, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A word always begins at a space that a visible character follows.
BREAKS = regex.compile(r" (?=\S)")
LOOSE_SPACE = regex.compile(r" [\s\x1c-\x1f]")

NEVER = 1 << 60
CACHED_PIECES = 300_000
CACHED_WORDS = 500_000
CACHED_ARCS = 500_000
LONGEST_CACHED = 48


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 up, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Encodings(dict):
    """Encodings worked out when first asked for; emptied when full, never for long texts."""

    def __init__(self, encode, most: int) -> None:
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


class TokenAutomaton:
    """The compiled automaton of one vocabulary, with encode and decode."""

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[int, int, int]], special: dict[str, int]) -> None:
        """``merges`` holds (left, right, merged) token ids in merge order."""
        size = 1 + max([*vocab.values(), *special.values()])
        self.vocab, self.special = vocab, special
        self.labels = [b""] * size
        for label, token in vocab.items():
            self.labels[token] = label
        for text, token in special.items():
            self.labels[token] = text.encode()
        self.born = [-1] * size  # merge step that adds the label; -1 for bytes
        self.source = [-1] * size  # label whose source states it shares
        self.target = [-1] * size  # label whose target state it took over
        self.removed: dict[int, int] = {}  # (label, next label) -> merge step
        self._compile(merges)
        self._start()

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        made = {token for label, token in self.vocab.items() if len(label) == 1}
        self._arcs: dict[int, bool] = {}
        for step, (left, right, merged) in enumerate(merges):
            if left not in made or right not in made:
                raise ValueError(f"merge {step} uses a token that no earlier merge makes")
            if self._follows(left, right):
                self.born[merged], self.source[merged], self.target[merged] = step, left, right
                self.removed[left << 32 | right] = step
                made.add(merged)
        # Labels that no merge makes never occur in an encoding.
        self.vocab = {label: token for label, token in self.vocab.items() if token in made}

    def _start(self) -> None:
        self._arcs = {}
        self.reach: dict[bytes, int] = {}  # length of the longest label by its first three bytes
        for label in self.vocab:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 3))
        self.words = _Encodings(lambda word: np.array(self.encode_word(word.encode()), "<i4").tobytes(), CACHED_WORDS)
        self.after_space = _Encodings(lambda piece: self._encode_piece(" " + piece), CACHED_PIECES)
        self.keep_caches()
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )

    def keep_caches(self) -> None:
        """Empty what other work has cached in this process, such as an earlier automaton."""
        keep_only(self._arcs, self.words, self.after_space)

    def __getstate__(self) -> dict:
        own = dict(self.__dict__)
        for name in ("_arcs", "reach", "words", "after_space", "special_split"):
            own.pop(name, None)
        return own

    def __setstate__(self, own: dict) -> None:
        self.__dict__.update(own)
        self._start()

    @classmethod
    def load(cls, path: str) -> "TokenAutomaton":
        """Compile a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = byte_alphabet()
        raw = lambda token: bytes(byte_of[c] for c in token)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = {name: i for name, i in spec["model"]["vocab"].items() if name not in special}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        merges = [(names[a], names[b], names[a + b]) for a, b in pairs]
        return cls({raw(name): i for name, i in names.items()}, merges, special)

    def _follows(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc ``token``.

        It has none if a merge removed it: from the state of ``last`` itself,
        or from one that this state was copied from, before the copy; and for
        ``token`` or a label that it takes its sources from, before it did.
        """
        until = NEVER
        while True:
            label, inherits = token, NEVER
            while True:
                step = self.removed.get(last << 32 | label)
                if step is not None and step < until and step <= inherits:
                    return False
                if self.born[label] < 0:
                    break
                inherits, label = self.born[label], self.source[label]
            if self.born[last] < 0:
                return True
            until, last = self.born[last], self.target[last]

    def _arc(self, last: int, token: int) -> bool:
        """Like ``_follows``, remembered; the start state (-1) has every arc."""
        if len(self._arcs) >= CACHED_ARCS:
            self._arcs.clear()
        known = self._arcs[last << 32 | token] = last < 0 or self._follows(last, token)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word: the automaton's only path that spells it."""
        token = self.vocab.get(word)
        if token is not None:
            return [token]
        vocab, reach, arcs, end = self.vocab, self.reach, self._arcs, len(word)
        path = [-1]  # labels read so far, after the start
        stops = [0]  # positions behind them
        closed = set()  # positions from which the end can't be reached
        at, last, size = 0, -1, min(reach.get(word[:3], 3), end)
        while at < end:
            while size > 0:
                token = vocab.get(word[at : at + size])
                if token is not None and at + size not in closed:
                    open_arc = arcs.get(last << 32 | token)
                    if open_arc is None:
                        open_arc = self._arc(last, token)
                    if open_arc:
                        break
                size -= 1
            if size > 0:
                at, last = at + size, token
                path.append(token)
                stops.append(at)
                size = min(reach.get(word[at : at + 3], 3), end - at)
            else:
                closed.add(stops.pop())
                path.pop()
                size, at, last = at - stops[-1] - 1, stops[-1], path[-1]
        return path[1:]

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def _encode_plain(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            first, *rest = BREAKS.split(text)
        else:
            first, *rest = text.split(" ")
        return self._encode_piece(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers.

        Strings of special tokens inside the text become those tokens.
        """
        if self.special_split is None:
            return self._encode_plain(text)
        parts = self.special_split.split(text)
        if len(parts) == 1:
            return self._encode_plain(text)
        return b"".join(
            np.array([self.special[part]], "<i4").tobytes() if i % 2 else self._encode_plain(part)
            for i, part in enumerate(parts)
        )

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of ``ids`` spell; broken UTF-8 becomes U+FFFD."""
        return spell(self.labels, ids)


def spell(labels: list[bytes], ids: list[int]) -> str:
    """Write out the arc labels of a path."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


def _encode_all(automaton: TokenAutomaton, texts: pa.Array) -> pa.Array:
    automaton.keep_caches()
    rows = [automaton.encode(t.as_py()) for t in texts]  # one text at a time, to hold no second copy of the batch
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def _decode_all(labels: list[bytes], lists: pa.Array) -> pa.Array:
    ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
    return pa.array([spell(labels, ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())


def encode_column(frame: DataFrame, text: Column, tokenizer: str) -> Column:
    """Token ids (``array<int>``) of a text column; NULL and empty texts have none.

    ``tokenizer`` is the vocabulary file, read once where the job is planned;
    tasks get the compiled automaton (a few MB, fixed by the vocabulary) and
    keep their word caches as long as their worker lives.
    """
    automaton = frame.sparkSession.sparkContext.broadcast(TokenAutomaton.load(tokenizer))

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_all(automaton.value, texts)

    return encode(F.coalesce(text, F.lit("")))


def decode_column(frame: DataFrame, ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; NULL and empty lists give an empty text."""
    labels = frame.sparkSession.sparkContext.broadcast(TokenAutomaton.load(tokenizer).labels)

    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _decode_all(labels.value, lists)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip_column(frame: DataFrame, text: Column, tokenizer: str) -> Column:
    """``encode_column`` and ``decode_column`` of its ids, as ``struct<ids:array<int>,decoded:string>``.

    As two columns they take two worker processes per task, and in time each of
    them fills the word caches. Here one process does both.
    """
    automaton = frame.sparkSession.sparkContext.broadcast(TokenAutomaton.load(tokenizer))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode_all(automaton.value, texts)
        return pa.StructArray.from_arrays([ids, _decode_all(automaton.value.labels, ids)], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every document, decode it again, and keep sizes and SHA-256 digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256. A NULL text counts as empty; repeated rows stay.
    """
    both = docs.select("doc_id", round_trip_column(docs, F.col("text"), tokenizer).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
