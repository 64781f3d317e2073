"""Test that the result for a text does not depend on the other texts in its batch."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sensorgrid.llm import language_id, minhash
from sensorgrid.llm.arrays import RaggedArray, slice_by_bytes
from sensorgrid.llm.decontamination import NgramIndex
from sensorgrid.llm.frames import bloom_prefilter
from sensorgrid.llm.term_context import ContextWeights, TermFinder
from sensorgrid.llm.toxicity import build_lexicon

FRAGMENTS = (
    *"a\"'* \nİé«»",
    "oaf",
    "dolt",
    "you",
    "said",
    "a b c",
    "averyverylongword",
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def term_matches():
    return TermFinder(build_lexicon(["oaf", "dolt"]), ContextWeights()).find


def benchmark_hits():
    return NgramIndex(
        pa.table({"item_id": ["1", "1"], "text": ["a b c", "oaf"]}), 2
    ).scan


def sketches():
    hasher = minhash.CirculantMinHash(4, 2, seed=0)
    return lambda texts: hasher.sketch(minhash.shingle_sets(texts, 3))


def ngram_values():
    def compute_values(texts):
        features, weights = language_id.tf_idf(texts, idf)
        return RaggedArray(
            features.values + weights.astype(np.float64).round(4), features.offsets
        ).to_lists()

    idf = np.ones(language_id.FEATURES, np.float32)
    return compute_values


@pytest.fixture(
    scope="module", params=[term_matches, benchmark_hits, sketches, ngram_values]
)
def compute(request):
    return request.param()


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["", ""])
def test_batched_results_match_individual_results(compute, texts):
    column = pa.array(texts)
    assert compute(column).to_pylist() == [
        compute(column[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_slice_by_bytes_limits_size_without_splitting_texts():
    texts = pa.array(["x" * 300, "x" * 300, "x" * 5000, *[""] * 10])
    assert [(chunk.start, chunk.stop) for chunk in slice_by_bytes(texts, 1000)] == [
        (0, 2),
        (2, 3),
        (3, 10),
        (10, 13),
    ]


@pytest.mark.parametrize("most_words, most_rows", [(1 << 22, 5000), (2, 100_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr("sensorgrid.llm.frames._MOST_SIEVE_WORDS", most_words)
    filtered_df = bloom_prefilter(
        spark.range(100_000), "id", spark.range(0, 100_000, 100)
    )
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000
        and filtered_df.count() <= most_rows
    )
