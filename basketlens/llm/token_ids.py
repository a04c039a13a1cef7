"""Token ids of whole texts in the form that training readers map into memory.

A text falls into pieces at every space that a visible character follows, and
no token of a byte-level vocabulary crosses such a place. Frequent pieces are
looked up; new ones are merged by ``tiktoken``.
"""

from __future__ import annotations

import json
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketlens.llm.bpe import BREAKS, LOOSE_SPACE, WORDS, byte_alphabet

CACHED_PIECES = 200_000  # about 40 MB a worker
LONGEST_CACHED = 48


def _library(spec: str):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    library.no_truncation()
    library.no_padding()
    return library


def _merge_ranks(spec: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the plain tokens by their bytes, and ids of the special tokens by their text."""
    content = json.loads(spec)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    byte_of = byte_alphabet()
    vocab = content["model"]["vocab"]
    return {bytes(byte_of[c] for c in name): i for name, i in vocab.items() if name not in special}, special


def merges_by_id(spec: str) -> bool:
    """Whether merging the pair whose joined token has the lowest id gives the vocabulary's encoding.

    That is so if ids rise in the order of the merges and every token's text
    encodes to that token alone: no other pair can then spell it at its turn.
    """
    content = json.loads(spec)
    vocab, merges = content["model"]["vocab"], content["model"]["merges"]
    ids = [vocab["".join(m.split(" ")) if isinstance(m, str) else "".join(m)] for m in merges]
    if ids != sorted(set(ids)) or len(ids) + 256 != len(_merge_ranks(spec)[0]):
        return False
    bare = json.loads(spec) | {"pre_tokenizer": None, "added_tokens": [], "post_processor": None}
    names = {i: name for name, i in vocab.items()}
    encodings = _library(json.dumps(bare)).encode_batch([names[i] for i in ids], add_special_tokens=False)
    return all(e.ids == [i] for e, i in zip(encodings, ids))


class PieceIds(dict):
    """Ids of pieces as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, spec: str, by_id: bool) -> None:
        super().__init__()
        self.spec, self.by_id = spec, by_id
        self.library = _library(spec)
        ranks, self.special = _merge_ranks(spec)
        if by_id:
            import tiktoken

            merging = tiktoken.Encoding("pieces", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
            self.encode = merging.encode_ordinary
        else:
            self.encode = lambda text: self.library.encode(text, add_special_tokens=False).ids

    def __reduce__(self):
        return PieceIds, (self.spec, self.by_id)

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(" " + piece)).tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens in it become those tokens."""
        if any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = BREAKS.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))


def token_id_bytes(frame: DataFrame, text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers (binary).

    ``tokenizer`` is a byte-level vocabulary in the tokenizers library's JSON
    format, and the ids are that library's for the whole text without added
    special tokens. NULL and empty texts have none.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    pieces = frame.sparkSession.sparkContext.broadcast(PieceIds(spec, merges_by_id(spec)))

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        own = pieces.value
        return pa.array((own.of_text(t.as_py()) for t in texts), pa.binary())

    return encode(F.coalesce(text, F.lit("")))
