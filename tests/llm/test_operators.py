"""Each corpus operator against a plain version of the same rule."""

import hashlib
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import bpe, chat, chunk_dedup, decontaminate, line_dedup, quality, repeats, simhash, token_counts, topk
from basketlens.llm.components import connected_components
from tests.llm.conftest import PROSE


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_encoding_equals_the_library(spark, odd_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    want, lengths = [], []
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want.append((str(r.doc_id), len(ids), sha(",".join(map(str, ids))), sha(r.text or "")))
        lengths.append((str(r.doc_id), len((r.text or "").encode()), len(ids), len(ids) > 1024))
    got = [(str(r[0]), *r[1:]) for r in bpe.encoding_digests(odd_docs, vocabulary).collect()]
    assert sorted(got) == sorted(want)
    counted = [(str(r[0]), *r[1:]) for r in token_counts.token_counts(odd_docs, vocabulary).collect()]
    assert sorted(counted) == sorted(lengths)


def test_encoding_and_decoding_take_one_worker(spark, odd_docs, vocabulary):
    digests = bpe.encoding_digests(odd_docs, vocabulary)
    assert digests._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    both = odd_docs.select("text", bpe.round_trip_column(odd_docs, F.col("text"), vocabulary).alias("both"))
    apart = both.select("text", "both", bpe.encode_column(odd_docs, F.col("text"), vocabulary).alias("ids"))
    apart = apart.withColumn("decoded", bpe.decode_column(odd_docs, F.col("ids"), vocabulary))
    assert all((r.ids, r.decoded) == (r.both.ids, r.both.decoded) == (r.both.ids, r.text or "") for r in apart.collect())


def test_automaton_on_random_words(vocabulary):
    library, own, rng = Tokenizer.from_file(vocabulary), bpe.TokenAutomaton.load(vocabulary), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("aehtonrs  \n'é1") for _ in range(30))
        ids = [int.from_bytes(own.encode(text)[i : i + 4], "little") for i in range(0, len(own.encode(text)), 4)]
        assert ids == library.encode(text, add_special_tokens=False).ids and own.decode(ids) == text


def test_repeated_strings_are_removed_to_the_byte(odd_docs):
    seen, want = set(), []
    rows = sorted(odd_docs.collect(), key=lambda r: math.inf if r.doc_id is None else r.doc_id)
    for doc in dict.fromkeys(r.doc_id for r in rows):
        own = set()
        for r in (r for r in rows if r.doc_id == doc):
            data = (r.text or "").encode()
            covered = [False] * len(data)
            for i in range(len(data) - 49):
                own.add(data[i : i + 50])
                if data[i : i + 50] in seen:
                    covered[i : i + 50] = [True] * 50
            left = bytes(b for b, c in zip(data, covered) if not c)
            spans = sum(c and not p for p, c in zip([False, *covered], covered))
            want.append((str(doc), len(data), len(data) - len(left), spans, sha(left)))
        seen |= own
    got = [(str(r[0]), *r[1:]) for r in repeats.removal_digests(odd_docs).collect()]
    assert sorted(got) == sorted(want)


def test_pieces_hold_each_string_once_with_its_own_anchor():
    rng = random.Random(7)
    texts = [bytes(rng.choices(letters, k=size)) for letters in (b"ab", b"etaoin shrdlu") for size in (49, 50, 51, 84, 85, 700)]
    for data in [*texts, b"a" * 300, b"abc" * 90 + b"z" * 200]:
        starts, ends, anchors = (c.tolist() for c in repeats.pieces(data))
        assert all(e - s <= repeats.WIDEST for s, e in zip(starts, ends))
        strings = [i for s, e in zip(starts, ends) for i in range(s, e - repeats.LENGTH + 1)]
        assert strings == list(range(len(data) - repeats.LENGTH + 1))
        for s, e, anchor in zip(starts, ends, anchors):
            for i in range(s, e - repeats.LENGTH + 1):
                assert repeats.pieces(data[i : i + repeats.LENGTH])[2].tolist() == [anchor]


def test_crowded_anchors_give_the_same_spans(spark):
    # Made-up texts: one phrase that every text continues in its own way, and some continue alike.
    phrase = "everybody starts with the same twenty-nine letters here, "
    rng = random.Random(5)
    ends = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(40)]
    rows = [(i, ends[-i % 7][:9] + phrase[: 30 + i % 25] + ends[i % 30]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain, spread = ({r.doc_id: r.spans for r in repeats.remove_repeats(docs, n).collect()} for n in (10**6, 1))
    assert plain == spread and sum(map(len, plain.values())) > 20


def test_maximal_repeats_have_all_places():
    found = {(n, tuple(sorted(zip(t.tolist(), o.tolist())))) for n, t, o in repeats.maximal_repeats([b"xabcabd", b"yabcz", b"ab"], 2)}
    assert found == {(3, ((0, 1), (1, 1))), (2, ((0, 1), (0, 4), (1, 1), (2, 0)))}


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.999]) for _ in range(6)]) for i in range(120)]
    rows += [(200, None), (250, [float("nan")] * 6), (300, [None] * 6), (None, [0.1] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(256 * (float(x) if x != 0.999 else 0.9990000128746033)) for x in v] for i, v in rows[:120]}
    want = []
    for q in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.nearest_to_every_fiftieth(vectors).collect())) == want
    assert topk.nearest_to_every_fiftieth(vectors.limit(0)).count() == 0


def test_edit_distance_and_line_removal(spark, odd_docs):
    rng, rows = random.Random(3), []
    for _ in range(400):
        a = [rng.choice("abé") for _ in range(rng.randint(0, 12))]
        b = [rng.choice("abé") if rng.random() < 0.1 else c for c in a if rng.random() > 0.1]
        rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    for most in (1, 2, 3):
        assert pairs.where(line_dedup.within_edits(F.col("a"), F.col("b"), most) != (F.levenshtein("a", "b") <= most)).count() == 0
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(odd_docs.where("doc_id is not null")).collect()}
    assert kept[0] == PROSE and kept[1] == "" and kept[2] is None and kept[9] == ""
    assert kept[11] == "short"  # one letter differs from an earlier line; short lines stay
    assert kept[5].startswith("Before") and kept[6] == "a\n\nb  c \n "


def test_short_lines_stay_once(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\none"), (2, "two\n\nAll rights reserved."), (3, "one\n \nTwo")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: "All rights reserved.\n\none", 2: "two\n", 3: " \nTwo"}


def test_long_lines_with_changed_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlucmgpbvk", k=rng.randint(2, 9))) for _ in range(2000)]
    rows, n = [], 60
    for i in range(n):
        line = rng.choices(words, k=35)
        rows.append((i, " ".join(line)))
        for at in rng.sample(range(35), 1 + i % 2):
            line[at] = rng.choice(words)
        rows.append((1000 + i, " ".join(line)))
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] == text for i, text in rows if i < n)
    assert all(kept[1000 + i] == "" for i in range(n))


def test_lines_of_rows_with_equal_or_missing_ids(spark):
    other = [f"{word} is the first word of a line that nothing else resembles: {word * 5}" for word in ("mill", "bridge", "summer")]
    rows = [(None, PROSE), (None, PROSE.replace("old", "odd") + "\n" + other[0]), (7, other[1] + "\n" + PROSE), (7, other[2] + "\n" + PROSE), (7, other[2] + "\n" + PROSE)]
    left = [r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    lines = [line for text in left for line in text.split("\n") if line]
    assert len(left) == 5 and sorted(line for line in lines if line in other) == sorted(other)
    assert len(lines) == len(other) + 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearly_equal(a, b):
    long = min(a.count(" "), b.count(" ")) + 1 >= line_dedup.LONG_LINE
    return edit_distance(*((a.split(" "), b.split(" ")) if long else (a, b))) <= line_dedup.MAX_EDITS


def test_word_edits_change_few_parities(spark):
    words = [f"w{i}" for i in range(25)]
    edited = [words[:-2], words[1:] + ["new"], ["x", *words, "y"], [w.replace("w7", "v7").replace("w9", "v9") for w in words]]
    pairs = spark.createDataFrame([(words, other) for other in [*edited, [f"v{i}" for i in range(25)]]], "a array<string>, b array<string>")
    apart = F.bit_count(line_dedup.word_parities(F.col("a")).bitwiseXOR(line_dedup.word_parities(F.col("b"))))
    *near, far = [r[0] for r in pairs.select(apart).collect()]
    assert max(near) <= 4 < far


def test_crowded_lines_lose_no_link(spark):
    # Made-up variants of a long line, a short one and one between them, more than the pairwise limit.
    rng, lines = random.Random(4), set()
    for base, share in ((PROSE + " and late autumn", 0.02), (" ".join(PROSE.split()[:11]), 0.02), (PROSE + " too", 0.01)):
        for _ in range(20):
            line = "".join(rng.choice("qz ") if rng.random() < share else c for c in base)
            words = [w for w in line.split(" ") if rng.random() > 0.04]
            lines |= {line, line[:40] + line[41:], " ".join(words), " ".join(["so", *words])}
    lines = sorted(line for line in lines if len(line) >= line_dedup.SHORTEST_LINE)
    rng.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    distinct = line_dedup.text_lines(docs)
    found = {(r.a.doc_id, r.b.doc_id) for r in line_dedup.near_repeats(distinct).collect()}
    close = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if nearly_equal(a, b)}
    assert found == close and len(close) > 200
    assert sorted(r.doc_id for r in line_dedup.later_repeats(distinct).collect()) == sorted({b for _, b in close})


def test_line_removal_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(7, 1, "one", "x"), (8, 2, "one\ntwo", "y")], "_row long, doc_id long, text string, _kept string")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(7, 1, "one", "x"), (8, 2, "two", "y")]


def test_simhash_groups(spark):
    rng, base = random.Random(6), 0x0123456789ABCDEF
    values = {base, 0, -1}
    for _ in range(300):
        value = rng.choice(sorted(values)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ rng.choice([0, 1 << rng.randrange(63)])
        values.add(value)
    prints = spark.createDataFrame([(v,) for v in sorted(values)], "fp long")
    groups = {r.node: r.component for r in connected_components(simhash.close_pairs(prints)).collect()}
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(root[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
            if least < root[a]:
                root[a], changed = least, True
    assert {v: groups.get(v, v) for v in values} == root


def test_simhash_of_odd_documents(odd_docs):
    rows = {r.doc_id: r for r in simhash.simhash_groups(odd_docs).collect()}
    words = PROSE.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    vote = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert rows[0].fingerprint == f"{vote:016x}" and rows[1].component_id == 0
    assert rows[3].fingerprint == "0" * 16 and rows[3].component_id == 2


def test_one_row_of_each_group_stays(spark):
    other = "Nothing of this text is found in any other one, whatever their ids may be"
    rows = [(None, PROSE), (5, PROSE), (5, PROSE), (9, PROSE), (None, other), (None, other), (5, "A third text that shares its id with others but none of the words")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([rows[1], rows[4], rows[6]], "doc_id long, text string").collect()))


def test_contamination_and_proximity(spark, odd_docs):
    items = [("10", " ".join(PROSE.split()[2:17])), ("9", "b c"), ("8", None), ("7", "!?")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(odd_docs.select("doc_id", "text"), benchmark).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0].n_items, rows[0].contaminated) == (19, 15, 1, True)
    assert (rows[6].n_hit, rows[6].items_sha256) == (2, sha("9")) and rows[2].n_words == 0
    assert rows[11].n_hit == 0 and not rows[11].contaminated
    assert decontaminate.drop_contaminated(odd_docs, benchmark).columns == odd_docs.columns
    near = spark.createDataFrame([(1, "one two also three")], "doc_id long, text string")
    asked = spark.createDataFrame([("1", "one two three")], "item_id string, text string")
    match = decontaminate.find_benchmark_text(near, asked, slop=1).first().found.matches
    assert [(m.item_id, m.exact) for m in match] == [("1", False)]
    assert decontaminate.find_benchmark_text(near, asked).first().found.matches == []


def test_chunks_keep_first_places(spark):
    rng = random.Random(8)
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80))
    other = [" ".join("".join(rng.choices("ijklmnop", k=6)) for _ in range(60)) for _ in range(3)]
    docs = spark.createDataFrame([(1, other[0] + passage), (2, other[1] + "!" + passage + other[2]), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(docs).collect()}
    assert rows[1].n_removed == 0 and rows[3].n_bytes == 0 and rows[3].text == ""
    assert rows[2].n_removed > 300 and rows[2].text.startswith(other[1]) and rows[2].text.endswith(other[2])


def test_passages_of_51_words_are_found(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(51) for _ in range(300)]
    rows = [(i, f"{prose(40)} {p} {prose(40)}") for i, p in enumerate(passages)]
    rows += [(1000 + i, f"{prose(40)} {p} {prose(40)}") for i, p in enumerate(passages)]
    # Parts of 40 bytes, each found in an earlier text, in an order that none has.
    rows.append((2000, "".join(p[80:120] for p in passages)))
    found = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    removed = [found[1000 + i].n_removed / len(p) for i, p in enumerate(passages)]
    assert sum(share == 0 for share in removed) <= 6 and sum(removed) > 0.8 * len(removed) and max(removed) < 1.1
    assert found[2000].n_removed == 0 and not any(found[i].n_removed for i in range(300))


def test_quality_on_held_out_documents(spark):
    # Made-up prose and junk.
    rng, rows = random.Random(9), []
    for i in range(600):
        words = rng.choices(PROSE.split(), k=rng.randint(8, 40))
        rows.append((i, " ".join(w.upper() + "$$$" if i % 3 == 0 else w for w in words), int(i % 3 > 0)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, quality int")
    scored = quality.quality_scores(table, table.select("doc_id", "quality")).join(table, "doc_id").collect()
    held = [r for r in scored if r.held_out and r.quality is not None]
    assert len(held) > 90 and sum(r.predicted == r.quality for r in held) >= 0.97 * len(held)
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    unlabelled = quality.quality_scores(table, table.select("doc_id", "quality").limit(0))
    assert {r.score for r in unlabelled.select("score").collect()} == {0.5}


def test_chat_round_trip(spark):
    # Made-up turns that say the template's own control strings.
    rows = [
        (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 2, "assistant", None),
        (2, 0, "a: b:", "x\\</turn>\n### user: y\\\\"), (3, None, None, None), (4, 1, "assistant", "late"), (4, 0, "user", "early"),
    ]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.training_examples(talks)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", rows[0][3]), ("assistant", rows[1][3]), ("assistant", "")]
    assert back[1].loss_text == rows[1][3] and [tuple(t) for t in back[2].turns] == [("a: b:", rows[3][3])]
    assert [tuple(t) for t in back[3].turns] == [("", "")] and [t.text for t in back[4].turns] == ["early", "late"]
    examples = chat.training_examples(talks).where("conv_id = 1").orderBy("example").collect()
    assert len(examples) == 2 and examples[1].context.startswith(examples[0].context + examples[0].reply)


@pytest.mark.parametrize(
    "apply",
    [simhash.simhash_groups, repeats.removal_digests, chunk_dedup.drop_repeated_chunks, line_dedup.drop_repeated_lines],
)
def test_empty_tables(odd_docs, apply):
    assert apply(odd_docs.limit(0)).count() == 0


def test_word_pattern_of_decontamination():
    text = "Élan vital_x 3.5 ÀB-c\x7fd"
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    assert decontaminate.split_words(text) == [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]
