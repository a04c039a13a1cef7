"""Small rows with the oddities that corpus tables bring."""

import os

import pytest

PROSE = "The river runs past the old mill and the children watch it from the bridge every evening in summer"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts: missing, empty, repeated, overlapping and long ones, with a clashing extra column."""
    texts = [
        PROSE, PROSE, None, "", PROSE + " 2024!", "Before it all. " + PROSE, "a\n\nb  c \n ", "<|endoftext|> x<|endoftext|>",
        "été " * 3000, PROSE + "\n" + PROSE, "x" * 400, PROSE.replace("old", "odd") + "\n" + "short", "日本語 text ½",
    ]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(None, PROSE, "n"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string")
