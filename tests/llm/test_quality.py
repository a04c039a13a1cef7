"""Which documents the quality filter keeps."""

import pyarrow as pa
import pytest

from basketlens.llm import quality
from basketlens.llm.bpe import TokenAutomaton

LABELS = "doc_id long, quality int"


def documents(spark):
    # Made-up texts: even ids hold prose, odd ones junk.
    texts = ["the old mill stands by the quiet river", "$$ win >> click %% now !! $$ ##"]
    return spark.createDataFrame([(i, f"{texts[i % 2]} " * (2 + i % 5)) for i in range(400)], "doc_id long, text string")


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(100)], [(i, 1) for i in range(100)], [(1, None)]])
def test_labels_that_tell_nothing_reject_nothing(spark, labels):
    assert quality.keep_good(documents(spark), spark.createDataFrame(labels, LABELS)).count() == 400


def test_junk_goes_and_prose_stays(spark):
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], LABELS)
    kept = quality.keep_good(documents(spark), labels).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 400, 2))


def test_scoring_empties_the_caches_of_an_encoder(vocabulary):
    encoder = TokenAutomaton.load(vocabulary)
    ids = encoder.encode("some unusualwordings here")
    assert encoder.words and encoder.after_space
    quality.pool(pa.array(["some words", ""]), quality.index_vectors().astype(float))
    assert not encoder.words and not encoder.after_space
    assert encoder.encode("some unusualwordings here") == ids
