"""Chat formatting: one training example per assistant turn.

Turns are written as ``### role: text</turn>`` and a line feed. Backslashes
and the end mark inside roles and texts are escaped, so that the written form
can be read back without loss. Every assistant turn becomes an example of its
own: all turns before it are the context, and only its reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"


def escaped(text: Column) -> Column:
    """A text in which the end mark can't occur; ``unescaped`` reverses it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit(END), F.lit("<\\/turn>")), F.lit(START), F.lit("##\\# "))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given: each backslash is dropped, but for what follows it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def written(role: Column, text: Column) -> Column:
    """One turn in the template; the role ends at the first colon with a space."""
    head = F.replace(escaped(role), F.lit(": "), F.lit(":\\ "))
    return F.concat(F.lit(START), head, F.lit(": "), escaped(text), F.lit(END + "\n"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """Expand each conversation into examples, one per assistant turn.

    Returns conv_id, example (from 1), context (all earlier turns in the
    template, then the head of the reply), reply (the escaped text under the
    loss mask), and closing (what ends the turn). A conversation that doesn't
    end with an assistant turn gets a last example with its whole text as
    context and no reply, so that no turn is lost. Turns are ordered by turn
    number, NULL first, then by role and text; NULL roles and texts count as
    empty; repeated rows stay. The context is a part of one shared text per
    conversation and is only cut out where a query reads it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = whole.withColumn("parts", F.transform("turns", lambda t: written(t["role"], t["text"])))
    last = F.element_at("turns", -1)["role"] != "assistant"
    targets = F.concat(
        F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant"),
        F.when(last, F.array(F.size("turns") + 1)).otherwise(F.array().cast("array<int>")),
    )
    each = whole.select("conv_id", "turns", "parts", F.posexplode(targets).alias("at", "target"))
    answers = F.col("target") <= F.size("turns")
    reply = F.when(answers, escaped(F.get("turns", F.col("target") - 1)["text"])).otherwise("")
    earlier = F.array_join(F.slice("parts", 1, F.col("target") - 1), "")
    return each.select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        F.concat(earlier, F.when(answers, START + "assistant: ").otherwise("")).alias("context"),
        reply.alias("reply"),
        F.when(answers, END + "\n").otherwise("").alias("closing"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Recover conversations and trained text from their examples.

    Returns conv_id, turns (array of role and text), loss_text (all replies,
    in order) and formatted_chars (length of the whole written conversation).
    """
    whole = F.concat("context", "reply", "closing")
    found = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
    )
    parts = F.slice(F.split("whole", END + "\n", -1), 1, F.size(F.split("whole", END + "\n", -1)) - 1)

    def turn(p: Column) -> Column:
        role = F.substr(p, F.lit(len(START) + 1), F.instr(p, ": ") - len(START) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(p, F.instr(p, ": ") + 2)).alias("text"))

    return found.select(
        "conv_id",
        F.transform(parts, turn).alias("turns"),
        F.array_join(F.transform("replies", lambda r: unescaped(r["reply"])), "").alias("loss_text"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )


def formatting_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what the formatted examples hold, by conversation."""
    back = read_back(training_examples(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        digest(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )
