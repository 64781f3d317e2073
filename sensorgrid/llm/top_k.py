"""Exact top-k search by inner product, with a ball tree per shard.

Shards are searched in waves that grow by a factor of 8. Each wave uses every query's current kth score as a pruning
threshold from the root node down, and returns only rows that beat it: about 7 * k per query, regardless of the
number of shards in the wave.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.sql import to_ddl
from sensorgrid.llm import ball_tree
from sensorgrid.llm.arrays import RaggedArray
from sensorgrid.llm.frames import stored, target_partition_count
from sensorgrid.runtime import create_empty_df

_HIT_TYPES = {
    "query": "bigint",
    "query_id": "bigint",
    "vec_id": "bigint",
    "score": "bigint",
}
_WAVE_GROWTH = 8
_QUERY_BATCH_SIZE = 1024


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component x of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, any component is null or non-finite, or the squared norm would
    overflow a 64-bit integer.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    is_valid = F.col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_cells: int = 1 << 21,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to k top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantise`; other columns are ignored. A task holds one candidate shard
    and one query block, each limited to about ``shard_cells`` components. Duplicate vectors are distributed evenly
    to avoid skew.

    Ties are broken by ascending ``vec_id``. Candidates with the query's own id are excluded. Queries are
    deduplicated, while duplicate candidates are ranked separately. Shorter vectors are zero-padded.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
    queries = stored(
        queries.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    candidates = candidates.select(
        "vec_id", "vector", F.monotonically_increasing_id().alias("row")
    )
    candidates = stored(candidates, "candidates")
    n_blocks = _partition_count(queries, shard_cells)
    n_shards = max(
        _partition_count(candidates, shard_cells), spark.sparkContext.defaultParallelism
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks)).cast("int")
    )
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")
    ).drop("row")

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top_k = create_empty_df(spark, {**_HIT_TYPES, "rank": "int"})
    wave = range(0, 1)
    while wave:
        thresholds = top_k.where(F.col("rank") == k).selectExpr(
            "query", "score AS kth_score", "vec_id AS kth_id"
        )
        bounded_queries = queries.join(thresholds, "query", "left")
        hits = top_k.drop("rank").unionByName(
            _search_wave(bounded_queries, candidates, wave, n_blocks, k, leaf_rows)
        )
        top_k = stored(
            hits.withColumn("rank", F.row_number().over(rank_window)).where(
                F.col("rank") <= k
            ),
            "best",
        )
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH, n_shards))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_count(vectors: DataFrame, cells_per_partition: int) -> int:
    total_cells = vectors.agg(F.sum(F.size("vector") + 1)).first()[0]
    return math.ceil((total_cells or 1) / cells_per_partition)


def _search_wave(
    queries: DataFrame,
    candidates: DataFrame,
    wave: range,
    n_blocks: int,
    k: int,
    leaf_rows: int,
):
    """Cogroup every query block (probe side) with every shard in the wave (build side) and search each pair."""
    n_tasks = min(len(wave) * n_blocks, target_partition_count(queries.sparkSession))
    probe = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(wave[0]), F.lit(wave[-1])))
    )
    build = candidates.where(F.col("shard").between(wave[0], wave[-1]))
    build = build.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    probe, build = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (probe, build)
    )
    cogrouped = probe.cogroup(build)
    return cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, leaf_rows),
        to_ddl(_HIT_TYPES),
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    columns = [RaggedArray.from_lists(table["vector"]) for table in tables]
    width = max(column.lengths.max() for column in columns)
    matrices = [np.zeros((column.size, width), np.int64) for column in columns]
    for matrix, column in zip(matrices, columns):
        matrix[np.arange(width) < column.lengths[:, None]] = column.values
    return matrices


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    hits = [pa.table({name: pa.array([], pa.int64()) for name in _HIT_TYPES})]
    if not block.num_rows or not shard.num_rows:
        return hits[0]
    queries, candidates = _to_padded_matrices(block, shard)
    root = ball_tree.build_tree(np.asarray(shard["vec_id"]), candidates, leaf_rows)
    query_keys, query_ids, kth_scores, kth_ids = (
        np.asarray(block[name].fill_null(ball_tree.NO_SCORE))
        for name in ("query", "query_id", "kth_score", "kth_id")
    )
    for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        top_k = ball_tree.TopKBuffer(k, kth_scores[batch_slice], kth_ids[batch_slice])
        ball_tree.search(root, query_ids[batch_slice], queries[batch_slice], top_k)
        is_hit = ball_tree.outranks(
            top_k.scores,
            top_k.ids,
            kth_scores[batch_slice, None],
            kth_ids[batch_slice, None],
        )
        rows = start + np.nonzero(is_hit)[0]
        hits.append(
            pa.table(
                [
                    query_keys[rows],
                    query_ids[rows],
                    top_k.ids[is_hit],
                    top_k.scores[is_hit],
                ],
                [*_HIT_TYPES],
            )
        )
    return pa.concat_tables(hits)
