import re

import numpy as np
import pyarrow as pa
import pytest

from sensorgrid.llm import decontamination
from sensorgrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LONG_BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    *(
        (10, LONG_BENCHMARK_ITEM),
        (10, LONG_BENCHMARK_ITEM),
        (9, LONG_BENCHMARK_ITEM + " more"),
        (2, "Élan, VITAL"),
        (3, "twelve apes"),
    ),
    *(
        (4, "?!"),
        (5, None),
        (None, "no name"),
        (6, generate_text(2999, 50)),
        (7, "seven"),
    ),
]
DOCS = [
    (20, "Before: ONE, two-three four five six seven eight nine\nten! Then."),
    (21, "one two three four five six 7 eight nine ten"),
    (22, "élan vital, or Élan  vital?"),
    (23, f"é {LONG_BENCHMARK_ITEM} apes, no NAME"),
    (24, "twelve"),
    (25, "apes"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_edge_cases_match_brute_force_across_broadcast_sizes(spark, broadcast_bytes):
    docs_df = with_conflicting_columns(documents(spark, DOCS + make_edge_case_rows()))
    actual = find_contamination(
        docs_df, benchmark(spark), broadcast_bytes=broadcast_bytes
    ).collect()
    assert sort_rows(tuple(row)[:4] for row in actual) == sort_rows(
        brute_force_contamination(*row) for row in DOCS + make_edge_case_rows()
    )
    clean_texts = {row.doc_id: row.clean_text for row in actual}
    assert [clean_texts[doc_id] for doc_id in (20, 22, 24, 3)] == [
        "Before: ! Then.",
        "élan vital, or ?",
        "twelve",
        None,
    ]
    assert tokenize_words(clean_texts[23]) == ["é".encode()]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, DOCS + make_edge_case_rows(), partitions=1
        ).sortWithinPartitions("doc_id")
    )
    expected_df = docs_df.where(
        f"doc_id IS NULL OR doc_id NOT IN (20, 22, 23, {2**62})"
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark)), "*"
    ) == collect_sorted_tuples(expected_df, "*")


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "word_hashes",
        lambda words: np.zeros(len(words.starts), np.uint64),
    )
    index = decontamination.NgramIndex(
        pa.table({"item_id": ["a", "b"], "text": ["red fox", "old dog"]}), 10
    )
    actual = index.scan(pa.array(["red dog", "the old dog"])).to_pylist()
    assert [row["item_ids"] for row in actual] == [[], ["b"]]


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)
