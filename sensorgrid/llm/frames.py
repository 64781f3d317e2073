"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgrid.llm.arrays import slice_by_bytes
from sensorgrid.runtime import materialize, apply_session_tuning

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 1 << 20
_SIEVE_BITS_PER_KEY = 32
_MOST_SIEVE_WORDS = 1 << 22


class WorkerSingleton(Generic[T]):
    """Broadcasts ``factory`` and its arguments, which must be of bounded size. Each Python worker calls it once."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *args):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    @property
    def value(self) -> T:
        state = self._shared.value
        if "built" not in state:
            factory, args = cloudpickle.loads(state["recipe"])
            state["built"] = factory(*args)
        return state["built"]


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about 1 MB, without splitting individual texts.

    Nulls are first replaced with empty strings, and invalid UTF-8 with U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _BATCH_BYTES):
                yield func(texts[chunk])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    batch_udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return batch_udf(F.make_valid_utf8(text_or_empty(text)))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def fingerprint(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions among the lines or documents of any corpus."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Build a non-null join key for a document row that distinguishes different texts with the same id."""
    return fingerprint(
        F.concat_ws(":", text_or_empty(F.col("doc_id")), F.col("text").cast("string"))
    ).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    conf = apply_session_tuning(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bloom_prefilter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in the materialized ``keys_df``, to reduce the shuffle in a subsequent join.

    The Bloom filter is capped at 32 MB. More keys raise the false positive rate, but there are no false negatives.
    """
    num_words = min(_MOST_SIEVE_WORDS, 1 + keys_df.count() * _SIEVE_BITS_PER_KEY // 64)
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * num_words))
    word_masks = keys_df.select(bit_index.alias("place")).groupBy(
        F.shiftright("place", 6).alias("word")
    )
    word_masks = word_masks.agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[np.asarray(word_masks["word"])] = np.asarray(word_masks["bits"])
    bitset_col = df.sparkSession.createDataFrame(pa.table({"words": [bitset]})).scalar()
    return df.where(
        F.getbit(bitset_col[F.shiftright(bit_index, 6).cast("int")], bit_index % 64)
        == 1
    )


def with_group_aggregates(
    df: DataFrame, key: str, having: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy ``having``.

    Unlike a window, this never sends a whole group to one task: partial aggregation runs before the shuffle,
    and the result is materialized so that Spark can split skewed partitions in the join.
    """
    groups = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(
        stored(groups if having is None else groups.where(having), f"{key}-totals"), key
    )


def with_running_offset(
    df: DataFrame,
    size_col: str,
    bucket_col: str,
    order: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``size_col`` in each ``per`` group, by ``bucket_col`` and ``order``.

    Rows are sorted only within their bucket. The sort across buckets involves just one total per bucket.
    """
    keys = [*per, bucket_col]
    bucket_window = Window.partitionBy(*per).orderBy(bucket_col)
    offsets = df.groupBy(*keys).agg(F.sum(size_col).alias("total"))
    offsets = offsets.select(
        *keys, (F.sum("total").over(bucket_window) - F.col("total")).alias("position")
    )
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_bucket = F.sum(size_col).over(row_window) - F.col(size_col)
    return df.join(offsets, keys).withColumn(
        "position", F.col("position") + offset_in_bucket
    )


def target_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use for large tables, based on the session configuration."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
