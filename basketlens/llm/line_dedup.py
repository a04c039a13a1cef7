"""Near-duplicate lines by a segment-partition edit join, in DataFrame functions only.

Two lines within ``MAX_EDITS`` edits of each other agree in at least one of
``MAX_EDITS + 1`` segments of the shorter one, at nearly the same place. So the
segments of every line are indexed by line length, segment number and hash,
and every line probes the lengths and places at which a partner's segment can
lie. Pairs that meet are verified with a bit-parallel edit distance, limited to
the diagonals that few edits can reach.

An edit inserts, removes or replaces a word in lines of ``LONG_LINE`` words or
more, and a character where one of the two lines is shorter. Lengths, segments
and places count the same units.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import numbered_once, stored, stored_in_place

MAX_EDITS = 2
LONG_LINE = 20  # words, of which two are a tenth
SHORTEST_LINE = 30  # characters; shorter lines go only if an earlier one equals them

LETTERS = "etainosrhdlucgm"  # counted to tell most texts apart before they are compared
CROWD = 8  # lines with the same segment from which on they are compared where they meet, not listed as pairs
BROADCAST_IDS = 500_000  # line ids (about 30 MB) that may be sent to all tasks; more are shuffled

ID = ["doc_id", "line"]


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, text): the lines of every text, numbered from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))


def is_blank(line: Column) -> Column:
    """Whether a line has nothing but white space."""
    return ~line.rlike(r"\S")


def without_equal_lines(rows: DataFrame) -> DataFrame:
    """``rows`` (row, _row) without the lines that an earlier line equals; stored.

    Lines are in the order of doc_id, row number and place. They meet by digest,
    so no text is shuffled to find the equal ones. Blank lines stay.
    """
    lines = rows.select("row.doc_id", "_row", F.posexplode(F.split("row.text", "\n", -1)).alias("line", "text"))
    digest = F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    first = lines.where(~is_blank(F.col("text"))).groupBy(digest).agg(F.min(F.struct("doc_id", "_row", "line")).alias("at"))
    # Each row gets the places of the lines it keeps, as a text of 0s and 1s.
    places = first.groupBy(F.col("at._row").alias("_owner")).agg(F.sort_array(F.collect_set("at.line")).alias("at"))
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("at", i - 1))
    marks = F.transform("at", lambda place, i: F.concat(F.repeat(F.lit("0"), place - before(i) - 1), F.lit("1")))
    kept = stored(places.select("_owner", F.array_join(marks, "").cast("binary").alias("_kept")), "kept-lines")
    stays = lambda line, i: is_blank(line) | F.coalesce(F.substr("_kept", i + 1, F.lit(1)) == F.lit(b"1"), F.lit(False))
    text = F.array_join(F.filter(F.split("row.text", "\n", -1), stays), "\n")
    joined = rows.join(kept, rows["_row"] == kept["_owner"], "left")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored_in_place(joined.select(F.col("row").withField("text", text).alias("row"), "_row"), "_row", parts, "different-lines")


def _segment(number: Column, length: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment of an evenly cut line."""
    parts = edits + 1
    short = F.floor(length / parts).cast("int")
    from_longer = parts - length % parts  # the last segments have one unit more
    start = number * short + F.greatest(number - from_longer, F.lit(0)) + 1
    return start.cast("int"), short + (number >= from_longer).cast("int")


def _places(edits: int) -> tuple[list[tuple], list[tuple]]:
    """(segment, how much shorter its line is, how far it moved): a line's own, and where it looks for others'."""
    own, others = [], []
    for number in range(edits + 1):
        own.append((number, 0, 0))
        for shorter in range(edits + 1):
            # The edits left of the segment move it by their number at most, and so do those right of it.
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            others += [(number, shorter, move) for move in range(low, high + 1)]
    return own, others


def words_of(line: Column) -> Column:
    """The parts of a line between single blanks."""
    return F.split(line, " ", -1)


def _segments(lines: DataFrame, places: list[tuple], edits: int) -> DataFrame:
    """(id, key): hashes of the segments of lines (id, text) at ``places``.

    Long lines are cut by words and short ones by characters. Lines that are
    hardly long are cut both ways, as an edit can join or split words.
    """
    names = ("by_word", "number", "shorter", "move")
    listed = lambda *kinds: F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, (k, *p)))) for k in kinds for p in places))
    words = F.size("words")
    wanted = F.when(words < LONG_LINE, listed(False)).when(words < LONG_LINE + edits, listed(True, False)).otherwise(listed(True))
    cut = lines.select("id", "text", words_of(F.col("text")).alias("words"), F.char_length("text").alias("characters"))
    # A row per place, so that one short expression, which Spark compiles, makes all keys.
    cut = cut.select("*", F.explode(wanted).alias("at"))
    length = F.when(F.col("at.by_word"), F.size("words")).otherwise(F.col("characters")) - F.col("at.shorter")
    start, n = _segment(F.col("at.number"), length, edits)
    start = start + F.col("at.move")
    by_word = F.xxhash64(length, "at.number", F.slice("words", start, n))
    by_character = F.xxhash64(length, "at.number", F.substr("text", start, n))
    return cut.select("id", F.when(F.col("at.by_word"), by_word).otherwise(by_character).alias("key"))


def letter_counts(text: Column) -> Column:
    """How often each of ``LETTERS`` occurs, modulo 16, in four bits each."""
    count = lambda c: (F.char_length(text) - F.char_length(F.replace(text, F.lit(c), F.lit("")))).cast("long")
    return reduce(Column.bitwiseOR, (F.shiftleft(count(c) % 16, 4 * i) for i, c in enumerate(LETTERS)))


def word_parities(words: Column) -> Column:
    """Of the words in each of 64 hash classes, whether their number is odd, a bit each.

    An edit of a word changes two bits at most.
    """
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def letters_apart(a: Column, b: Column) -> Column:
    """Sum of the differences of packed letter counts, each the smaller way round.

    An edit changes it by two at most.
    """

    def one(i: int) -> Column:
        apart = F.abs(F.shiftright(a, 4 * i).bitwiseAND(F.lit(15)) - F.shiftright(b, 4 * i).bitwiseAND(F.lit(15)))
        return F.least(apart, 16 - apart)

    return reduce(add, map(one, range(len(LETTERS))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _after_common_start(a: Column, b: Column) -> tuple[Column, Column]:
    """Both texts without the characters that they begin with alike."""
    steps = F.array(*(F.lit(1 << k) for k in range(15, -1, -1)))
    alike = F.aggregate(steps, F.lit(0), lambda n, s: F.when(F.substr(a, n + 1, s) == F.substr(b, n + 1, s), n + s).otherwise(n))
    return F.substr(a, alike + 1), F.substr(b, alike + 1)


def _few_edits(a: Column, b: Column, gap: Column, edits: int) -> Column:
    """Whether two arrays are within ``edits`` insertions, deletions and substitutions.

    ``gap`` is how much longer ``a`` is. Goes through ``b`` one item at a time.
    The column of the edit matrix is held as two bit masks, of the places where
    it rises and where it falls from one row to the next, for the
    ``2 * edits + 1`` rows around the diagonal only; all of them advance in a
    few operations on the masks. Stops calculating once the edits are used up.
    """
    width = 2 * edits + 1
    full, top = (1 << width) - 1, 1 << width - 1
    inverse = lambda x: x.bitwiseXOR(F.lit(full))
    raised = lambda x: F.shiftleft(x, 1).bitwiseAND(F.lit(full))
    goal = reduce(add, (F.when(gap == k - edits, 1 << k).otherwise(0) for k in range(width)))
    start = F.struct(
        F.lit(full - (1 << edits + 1) + 1).alias("rises"),
        F.lit((1 << edits + 1) - 1).alias("falls"),
        F.abs(gap).alias("n"),
        F.lit(0).alias("at"),
        goal.alias("goal"),
    )

    def advance(own: Column, s: Column, c: Column) -> Column:
        hit = lambda k: F.when(F.when(s["at"] + k >= edits, F.get(own, s["at"] + k - edits)) == c, 1 << k).otherwise(0)
        rises = F.shiftright(s["rises"], 1).bitwiseOR(F.lit(top))
        falls = F.shiftright(s["falls"], 1)

        def free(match: Column) -> Column:
            """Places where the diagonal step costs nothing."""
            carried = (match.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(match).bitwiseOR(falls).bitwiseAND(F.lit(full))

        def after(d: Column) -> Column:
            right_up = raised(falls.bitwiseOR(inverse(d.bitwiseOR(rises))))
            right_down = raised(d.bitwiseAND(rises))
            return F.struct(
                right_down.bitwiseOR(inverse(d.bitwiseOR(right_up))).alias("rises"),
                d.bitwiseAND(right_up).alias("falls"),
                (s["n"] + F.when(d.bitwiseAND(s["goal"]) == 0, 1).otherwise(0)).alias("n"),
                (s["at"] + 1).alias("at"),
                s["goal"].alias("goal"),
            )

        return _let(free(reduce(add, map(hit, range(width)))), after)

    walk = lambda own: F.aggregate(b, start, lambda s, c: F.when(s["n"] > edits, s).otherwise(advance(own, s, c)), lambda s: s["n"])
    return F.when(F.abs(gap) <= edits, _let(a, walk) <= edits).otherwise(False)


def within_edits(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether two texts are within ``edits`` insertions, deletions and substitutions of characters."""
    gap = F.char_length(a) - F.char_length(b)
    characters = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    rest = _after_common_start(a, b)
    compare = lambda texts: _few_edits(characters(texts["a"]), characters(texts["b"]), gap, edits)
    return F.when(F.abs(gap) <= edits, _let(F.struct(rest[0].alias("a"), rest[1].alias("b")), compare)).otherwise(False)


def within_word_edits(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether two texts are within ``edits`` insertions, deletions and substitutions of words."""
    both = F.struct(words_of(a).alias("a"), words_of(b).alias("b"))
    return _let(both, lambda w: _few_edits(w["a"], w["b"], F.size(w["a"]) - F.size(w["b"]), edits))


def _met_lines(lines: DataFrame, edits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where lines that share a segment meet, up to the comparison of their texts.

    Returns the close pairs (a, b) of segments that few lines share, ``a``
    being first in the corpus, and for the crowded ones, such as those of
    variants of one line, the lines (key_a, a, ...) that have a segment and the
    lines (key_b, b, ...) that look for it, both with their texts.
    """
    own, others = _places(edits)
    # A line is known by a hash of its text. Lines that share one only cost a comparison more.
    lines = lines.withColumn("id", F.xxhash64("text"))
    # Read three times, and much smaller than the texts that the segments are cut from.
    index = stored(_segments(lines, own, edits), "segments").select(F.col("id").alias("a"), "key")
    asked = _segments(lines, others, edits).select(F.col("id").alias("b"), "key")
    crowded = stored(index.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("key"), "crowded-segments")

    # A crowded segment takes part once, without a line, to find the lines that ask for it.
    calm = index.join(crowded, "key", "left_anti").select("key", "a")
    marks = crowded.select("key", F.lit(None).cast("long").alias("a"))
    met = stored(calm.unionByName(marks).join(asked, "key").where("a is null or a != b"), "met-lines")
    pairs = met.where("a is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    in_crowd = met.where("a is null").select(F.col("key").alias("key_b"), "b")
    wanted = stored(met.select(F.explode(F.array_compact(F.array("a", "b"))).alias("id")).distinct(), "met-ids")
    small = wanted.count() <= BROADCAST_IDS
    texts = lines.join(F.broadcast(wanted) if small else wanted, "id", "left_semi")
    told = {
        "place": F.struct(*ID),
        "text": F.col("text"),
        "characters": F.char_length("text"),
        "words": F.size(words_of(F.col("text"))),
        "letters": letter_counts(F.col("text")),
        "parities": word_parities(words_of(F.col("text"))),
    }
    texts = stored(texts.select("id", *(column.alias(name) for name, column in told.items())), "paired-lines")
    named = lambda name: texts.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in told))

    close = pairs.join(named("a"), "a").join(named("b"), "b").where(_close(edits))
    few = close.select(F.least("place_a", "place_b").alias("a"), F.greatest("place_a", "place_b").alias("b"))
    having = index.join(crowded, "key", "left_semi").withColumnRenamed("key", "key_a").join(named("a"), "a")
    return few, having, in_crowd.join(named("b"), "b")


def _close(edits: int) -> Column:
    """Whether ``text_a`` and ``text_b`` are within the edits for their length.

    Most pairs are told apart by what is known of their words or letters.
    """
    a, b = F.col("text_a"), F.col("text_b")
    apart = lambda count: F.abs(F.col(f"{count}_a") - F.col(f"{count}_b"))
    long = F.least("words_a", "words_b") >= LONG_LINE
    same_words = (apart("words") <= edits) & (F.bit_count(F.col("parities_a").bitwiseXOR(F.col("parities_b"))) <= 2 * edits)
    same_letters = (apart("characters") <= edits) & (letters_apart(F.col("letters_a"), F.col("letters_b")) <= 2 * edits)
    return F.when(long, same_words & within_word_edits(a, b, edits)).otherwise(same_letters & within_edits(a, b, edits))


def near_repeats(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Links (a, b) between all lines within ``edits`` edits; ``a`` comes first in the corpus.

    ``lines`` has (doc_id, line, text), each text once.
    """
    few, having, asking = _met_lines(lines, edits)
    many = having.join(asking, (F.col("key_a") == F.col("key_b")) & (F.col("a") != F.col("b")) & _close(edits))
    return few.unionByName(many.select(F.least("place_a", "place_b").alias("a"), F.greatest("place_a", "place_b").alias("b"))).distinct()


def later_repeats(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, line) of every line that ``near_repeats`` links with an earlier one.

    One earlier line is enough, so a line leaves the comparison at the first
    that it finds, and variants of one line are never paired with each other.
    """
    few, having, asking = _met_lines(lines, edits)
    # Lines look for partners of their own length or shorter, so a shorter later line is found by the earlier one.
    meet = (F.col("key_a") == F.col("key_b")) & _close(edits)
    asks = asking.join(having, (F.col("place_a") < F.col("place_b")) & meet, "left_semi").select(F.col("place_b").alias("later"))
    shorter = (F.col("words_a") < F.col("words_b")) | (F.col("characters_a") < F.col("characters_b"))
    has = having.join(asking, (F.col("place_b") < F.col("place_a")) & shorter & meet, "left_semi").select(F.col("place_a").alias("later"))
    return few.select(F.col("b").alias("later")).unionByName(asks).unionByName(has).select("later.*").distinct()


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE, edits: int = MAX_EDITS) -> DataFrame:
    """Remove every line that an earlier line of the corpus equals or nearly equals.

    Lines are in the order of doc_id and place; NULL doc_ids come first. A
    line goes if an earlier one equals it, or, from ``shortest`` characters on,
    is within ``edits`` edits (of words where both have ``LONG_LINE`` words or
    more, else of characters), whether or not that one stays. Blank lines stay.
    All columns and rows are kept, with the shortened ``text``; NULL texts stay
    NULL. Rows that share a doc_id, or have none, are documents of their own,
    in any order.
    """
    rows = without_equal_lines(numbered_once(docs.select(F.struct("*").alias("row"))))
    lines = text_lines(rows.select(F.struct("row.doc_id", "_row").alias("doc_id"), "row.text"))
    compared = lines.where((F.char_length("text") >= shortest) & ~is_blank(F.col("text")))
    later = later_repeats(compared, edits).groupBy(F.col("doc_id._row").alias("_owner"))
    gone = stored(later.agg(F.collect_set("line").alias("_gone")), "near-repeats")
    stays = lambda line, i: F.coalesce(~F.array_contains("_gone", i), F.lit(True))
    text = F.array_join(F.filter(F.split("row.text", "\n", -1), stays), "\n").alias("text")
    joined = rows.join(gone, rows["_row"] == gone["_owner"], "left")
    return joined.select(*(text if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
