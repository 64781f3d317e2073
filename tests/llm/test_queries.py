"""Tests that run the queries against the sample tables."""

import struct
import zlib
from collections import Counter

import duckdb
import pytest

from sensorgrid.llm import queries, queries_sql
from tests.llm.support import sort_rows, library_ids, collect_sorted_tuples


@pytest.fixture(scope="module")
def sql(sample):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{sample.folder}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents ORDER BY doc_id"))


def collect_rows(df, expected_schema):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    return collect_sorted_tuples(df, "*")


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.mark.parametrize(
    "query, statement, columns",
    [
        (
            queries.nearest_embeddings,
            "NEAREST_EMBEDDINGS",
            "query_id bigint, rank int, vec_id bigint, score bigint",
        ),
        (
            queries.archived_pages,
            "RECORD_PER_PAGE",
            "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
        ),
        (
            queries.contamination_report,
            "BENCHMARK_HITS",
            "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
        ),
        (
            queries.near_duplicate_report,
            "NEAR_DUPLICATE_GROUPS",
            "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
        ),
        (
            queries.repeated_line_report,
            "LINES_KEPT",
            "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample, sql, query, statement, columns):
    assert collect_rows(query(spark, sample.folder), columns) == sort_rows(
        sql(getattr(queries_sql, statement))
    )


def test_token_counts(spark, sample, texts):
    report_df = queries.token_count_report(spark, sample.folder)
    expected_counts = (
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    )
    actual = collect_rows(
        report_df, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    assert actual == sort_rows((*row, row[-1] > 512) for row in expected_counts)


def test_token_files(spark, sample, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        token_ids = [*library_ids(text), 0]
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    report_df = queries.token_file_report(spark, sample.folder)
    assert collect_rows(
        report_df, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ) == sort_rows(expected)


def test_packed_pieces(spark, sample, texts):
    columns = (
        "doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ".replace(
            ",", " bigint,"
        )
    )
    pieces = collect_rows(
        queries.packed_pieces(spark, sample.folder), f"{columns}source string"
    )
    packed_counts, position = Counter(), 0
    for doc_id, start, length, crc, doc_tokens, sequence_id, offset, _ in sorted(
        pieces, key=lambda piece: piece[5:7]
    ):
        token_ids = [*library_ids(texts[doc_id]), 0]
        assert (start, crc, doc_tokens) == (
            packed_counts[doc_id],
            checksum(token_ids[start : start + length]),
            len(token_ids),
        )
        assert (
            divmod(position, 1024) == (sequence_id, offset) and offset + length <= 1024
        )
        packed_counts[doc_id] += length
        position += length
    assert packed_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_held_out_language_accuracy(spark, sample, sql):
    true_labels = dict(sql("SELECT doc_id, lang FROM documents"))
    report_df = queries.document_languages(spark, sample.folder)
    predictions = collect_rows(
        report_df, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    assert [row[:2] for row in predictions] == sort_rows(
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i in true_labels
    )
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_toxicity_f1_score(spark, sample, sql, texts):
    true_labels = dict(sql("SELECT doc_id, toxic FROM labels"))
    report_df = queries.toxicity_scores(spark, sample.folder)
    predictions = collect_rows(
        report_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    assert [row[:2] for row in predictions] == sort_rows(
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in texts
    )
    confusion_matrix = Counter(
        (true_labels[i], predicted)
        for i, held_out, _, predicted in predictions
        if held_out and i in true_labels
    )
    assert 2 * confusion_matrix[1, 1] >= 0.85 * (
        2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0]
    )
