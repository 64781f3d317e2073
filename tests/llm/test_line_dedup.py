from sensorgrid.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "All rights reserved."


def test_duplicate_line_matching_rules(spark):
    short_line = "é" * 19
    two_doc_line = "in two documents only, but often"
    rows = [
        (
            1,
            f"first\n {BOILERPLATE_LINE.upper()}\t\r\n{short_line}\n\n{BOILERPLATE_LINE}\n{two_doc_line}\n{two_doc_line}\n",
        ),
        (2, f"{BOILERPLATE_LINE}\n{short_line}\n{two_doc_line}\n {BOILERPLATE_LINE}"),
        (3, BOILERPLATE_LINE),
        (4, f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}\n{'É' * 20}"),
        (0, "é" * 20),
        (-1, "é" * 20),
    ]
    assert collect_sorted_tuples(dedup_lines(documents(spark, rows)), "*") == sort_rows(
        [
            (1, 8, 2, f"first\n{short_line}\n\n{two_doc_line}\n{two_doc_line}\n"),
            (2, 4, 1, f"{short_line}\n{two_doc_line}\n {BOILERPLATE_LINE}"),
            (3, 1, 1, ""),
            (4, 4, 0, rows[3][1]),
            (0, 1, 0, "é" * 20),
            (-1, 1, 0, "é" * 20),
        ]
    )


def test_duplicate_and_null_ids(spark):
    shared_line = "shared by two ids, one of them twice"
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"x\n{BOILERPLATE_LINE}\n{shared_line}"),
        (None, BOILERPLATE_LINE),
    ]
    rows += [(2, f"{BOILERPLATE_LINE}\n{shared_line}"), (2, shared_line)]
    assert collect_sorted_tuples(
        dedup_lines(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows([(1, ""), (1, ""), (1, f"x\n{shared_line}"), (None, ""), *rows[4:]])


def test_preserves_edge_case_columns_and_drops_emptied_rows(spark):
    shared_line = generate_text(3999, 50)
    shared_line_rows = [
        (20, f"{shared_line}\nown"),
        (21, f"{shared_line}\n \n"),
        (2**62 + 1, shared_line),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *shared_line_rows])
    )
    cleaned_edge_cases = [
        (doc_id, text.removesuffix(f"\n{shared_line}") if text else text)
        for doc_id, text in make_edge_case_rows()
    ]
    expected_df = with_conflicting_columns(
        documents(spark, [*cleaned_edge_cases, (20, "own"), (2**62 + 1, shared_line)])
    )
    cleaned_df = remove_repeated_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df, "*") == collect_sorted_tuples(
        expected_df, "*"
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
