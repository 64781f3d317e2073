import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm import encoding
from sensorgrid.llm.token_counts import VectorizedBpeMerger, count_tokens
from tests.llm.support import (
    documents,
    sort_rows,
    library_ids,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = (
    *"ast1!'é日 \n\t \u0085 \x1c²",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "'S",
        "aaa",
        "==",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "🙂",
        "́",
    ),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module", params=[VectorizedBpeMerger, encoding.LibraryBpeMerger])
def encoder(request):
    return encoding.Encoder(encoding.read_tokenizer_json(), request.param)


def assert_matches_library(encoder, texts):
    encoded = encoder.encode(pa.array(texts), end_id=0)
    assert [row.tolist() for row in encoded.rows()] == [
        [*library_ids(text), 0] for text in texts
    ]
    assert encoder.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_library_tokenizer(encoder, texts):
    assert_matches_library(encoder, texts)


def test_long_runs_merge_left_to_right(encoder):
    assert_matches_library(
        encoder,
        [
            "a" * 5001,
            "=" * 777,
            " " * 300 + "x",
            generate_text(1, 500).replace(" ", ""),
            "0" * 33,
        ],
    )


def test_pre_token_cache_eviction_does_not_affect_output(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_MOST_REMEMBERED", 200)
    for seed in range(5):
        assert_matches_library(encoder, [generate_text(seed, 200), "a<|endoftext|>"])


def test_counts_tokens_for_each_edge_case_row(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(counts_df, "*") == sort_rows(expected)


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_tuples(count_tokens(invalid_df), "n_bytes", "n_tokens") == [
        (3, len(library_ids("a�b")))
    ]


def test_empty_table(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoding.read_tokenizer_json(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
