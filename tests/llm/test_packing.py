"""Packing: no reduction costs a sequence, and every document's ids can be read back."""

import random
import zlib
from functools import cache

import pytest
from tokenizers import Tokenizer

from basketlens.llm import packing, token_ids


@cache
def fewest_sequences(lengths, capacity):
    """The smallest number of sequences, by trying every choice for the longest document."""
    if not lengths:
        return 0
    best = len(lengths)

    def choose(first, room, chosen):
        nonlocal best
        left = list(lengths[1:])
        for length in chosen:
            left.remove(length)
        best = min(best, 1 + fewest_sequences(tuple(left), capacity))
        for k in range(first, len(lengths) - 1):
            if lengths[k + 1] <= room:
                choose(k + 1, room - lengths[k + 1], [*chosen, lengths[k + 1]])

    choose(0, capacity - lengths[0], [])
    return best


def test_dominance_reductions_keep_the_optimum():
    rng, fixed = random.Random(3), 0
    for _ in range(600):
        capacity = rng.randint(8, 30)
        lengths = sorted((rng.randint(max(1, capacity // 8), capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        left = {n: lengths.count(n) for n in lengths}
        plan = packing.PackingPlan(capacity)
        plan.fix_dominating(left)
        rest = tuple(sorted((size for size, n in left.items() for _ in range(n)), reverse=True))
        assert plan.sequences + fewest_sequences(rest, capacity) == fewest_sequences(tuple(lengths), capacity)
        fixed += len(lengths) - len(rest)
    assert fixed > 1000


def test_packed_ids_are_the_documents(spark, odd_docs, vocabulary):
    capacity = 64
    library = Tokenizer.from_file(vocabulary)
    want = sorted(library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in odd_docs.collect())
    placed = packing.pack(packing.token_pieces(odd_docs, vocabulary, capacity), capacity).collect()

    sequences, documents = {}, []
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.token_ids) == 4 * r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= -(-sum(map(len, want)) // capacity) + 1
    for r in sorted((r for r in placed if r.doc_id is not None), key=lambda r: (r.doc_id, r.piece)):
        documents += [[]] if r.piece == 0 else []
        assert r.start == len(documents[-1]) and (r.piece == 0 or r.length == capacity)
        documents[-1] += [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)]
    missing = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in (r.text for r in odd_docs.where("doc_id is null").collect())]
    assert sorted(documents + missing) == want

    digests = packing.packing_digests(odd_docs, vocabulary, capacity).collect()
    assert sorted(r.ids_crc32 for r in digests) == sorted(zlib.crc32(r.token_ids) for r in placed)


def test_lengths_out_of_range_are_an_error(spark):
    for length in (0, 65, None):
        with pytest.raises(Exception, match="no place for a length"):
            packing.pack(spark.createDataFrame([(length,)], "length int"), 64).collect()
    assert packing.pack(spark.createDataFrame([], "length int, offset string"), 64).count() == 0


def test_merging_by_id_needs_an_ordinary_vocabulary(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    assert token_ids.merges_by_id(spec)
    both = [token_ids.PieceIds(spec, by_id) for by_id in (True, False)]
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("aehtonrs  \n'é1\x1c") for _ in range(60)) + rng.choice(["", " <|endoftext|> x"])
        assert both[0].of_text(text) == both[1].of_text(text)
