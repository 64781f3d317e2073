import math

import numpy as np
import pyarrow as pa

from sensorgrid.llm import ball_tree
from sensorgrid.llm.top_k import quantise, top_k_inner_product
from tests.llm.support import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def vectors(spark, rows):
    return quantise(
        with_conflicting_columns(
            table(
                spark,
                [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows],
                EMBEDDINGS_SCHEMA,
            )
        )
    )


def brute_force_top_k(rows, is_query, k):
    quantised_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {row for row in quantised_rows if is_query(row[0])}:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in quantised_rows
            if i != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_matches_brute_force_with_multiple_shards_blocks_and_ties(spark):
    points = np.random.default_rng(1).normal(size=(900, 6)) / 20
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = with_conflicting_columns(
        vectors(spark, rows).withColumnRenamed("vector", "own")
    )
    vectors_df = vectors_df.withColumn("vector", vectors_df["own"])
    top_k_df = top_k_inner_product(
        vectors_df.where("vec_id % 7 = 0"),
        vectors_df,
        k=5,
        shard_cells=500,
        leaf_rows=8,
    )
    assert collect_sorted_tuples(top_k_df, "*") == sort_rows(
        brute_force_top_k(rows, lambda i: i % 7 == 0, 5)
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.5]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (-3, [-1.0, 2.0, 9.0]),
        (4, [3e7 + 1 / 64, 1.0]),
    ]
    valid_rows += [(5, [3e7 + 3 / 64, 0.0]), (5, [0.0, 0.0])]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
        (10, [1e30]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows)
    assert collect_sorted_tuples(
        top_k_inner_product(vectors_df, vectors_df), "*"
    ) == sort_rows(brute_force_top_k(valid_rows, lambda i: True, 20))


def test_empty_tables(spark):
    nonempty_df = vectors(spark, [(0, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        top_k_inner_product(empty_df, nonempty_df).collect()
        == top_k_inner_product(nonempty_df, empty_df).collect()
        == []
    )


def test_search_prunes_using_bounds_and_shared_kth_score():
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(40, 8)).repeat(100, axis=0) * 500
        + rng.normal(size=(4000, 8)) * 9
    ).astype(int)
    root = ball_tree.build_tree(np.arange(4000), points, 16)
    queries = points[:1]
    query_ids = np.array([-1])

    def search(kth_score):
        buffer = ball_tree.TopKBuffer(
            3, np.array([kth_score]), np.array([ball_tree.NO_SCORE])
        )
        ball_tree.search(root, query_ids, queries, buffer)
        return buffer

    baseline = search(ball_tree.NO_SCORE)
    assert baseline.scores[0].tolist() == sorted(points @ queries[0], reverse=True)[:3]
    assert search(2 * baseline.scores[0, 0]).rows_scored < baseline.rows_scored < 1500
