"""End-to-end pipeline tests on a synthetic corpus with a case for every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    library_ids,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "Subscribe to our newsletter today"
LEAKED_BENCHMARK_TEXT = generate_text(77, 30)


def generate_toxic_text(seed):
    return " nitwit ".join(generate_text(seed + 10_000 * part, 12) for part in range(4))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            i,
            generate_toxic_text(i) if i % 10 == 0 else generate_text(i, 50),
            "xx",
            f"s{i % 3}",
        )
        for i in range(100, 300)
    ]
    rows += [
        (i, f"{generate_text(i, 50)}\n{BOILERPLATE_LINE}") for i in (301, 302, 303)
    ] + [(304, f"{generate_toxic_text(304)}\n{BOILERPLATE_LINE}")]
    rows += [
        (311, generate_text(311, 99)),
        (312, generate_text(311, 99)),
        (313, generate_text(311, 99) + " more"),
    ]
    rows += [(321, f"{generate_text(321, 200)} {LEAKED_BENCHMARK_TEXT}")]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(i, int(i % 10 == 0)) for i in range(100, 300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tables):
    expected_texts = {
        i: generate_text(i, 50) for i in (*range(100, 300), 301, 302) if i % 10
    }
    expected_texts |= {
        303: f"{generate_text(303, 50)}\n{BOILERPLATE_LINE}",
        311: generate_text(311, 99),
    }
    token_counts = Counter()
    for doc_id, length in collect_sorted_tuples(
        corpus_pipeline.run(spark, tables), "doc_id", "length"
    ):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_preserves_edge_case_rows_and_extra_columns(
    spark, tables, tmp_path, rows
):
    docs_df = input_df = with_conflicting_columns(documents(spark, rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(docs_df, "*") == collect_sorted_tuples(
        input_df.distinct(), "*"
    )
    assert (
        corpus_pipeline.pack(spark, docs_df, tables).where("start = 0").count()
        == docs_df.count()
    )
