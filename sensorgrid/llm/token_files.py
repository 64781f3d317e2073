"""Read and write a corpus as grammar-compressed token id files, sorted by ascending ``doc_id``.

A folder contains ``part-N.tokens`` files and a Parquet table ``index`` with one row per shard. Each file is a
sequence of shards, each with its own Re-Pair grammar. The shard layout is little-endian:

====================  ==============================================================================
header                ``RPG1``, the CRC-32 of the remaining bytes, and the counts of documents,
                      terminals, rules and sequence symbols (4 bytes each)
documents             ids (8 bytes), id null flags (1 byte), token counts (4 bytes)
terminals             the token id of each terminal symbol (4 bytes)
expansion lengths     the number of token ids that each rule expands to (4 bytes)
rules, sequence       symbols, at the minimum byte width that fits the largest one
====================  ==============================================================================
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorgrid.llm import re_pair
from sensorgrid.llm.arrays import RaggedArray, slice_by_bytes
from sensorgrid.llm.encoding import Encoder, read_tokenizer_json
from sensorgrid.llm.frames import (
    WorkerSingleton,
    text_or_empty,
    stored,
    with_running_offset,
)
from sensorgrid.runtime import exists, qualify_path, store
from sensorgrid.sinks.file_tasks import resolve_filesystem, replacing

MAGIC = b"RPG1"

_SEAL, _COUNTS = "<4sI", "<4I"
_SHARD_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            (
                "part",
                "offset",
                "bytes",
                "first_doc_id",
                "last_doc_id",
                "n_docs",
                "n_tokens",
            ),
            pa.int64(),
        ),
    }
)
_TOKENS_PER_TASK = 1 << 25
_TOKENS_PER_PAGE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 7 << 19,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new folder and return the shard index.

    A shard contains whole documents totaling at most ``shard_bytes`` of text, or a single larger document. The index
    records each shard's ``file``, ``offset``, ``bytes``, ``doc_id`` range, ``n_docs``, ``n_tokens`` and ``start`` in
    the global token stream. It is written last, so a folder without it is incomplete. Text is shuffled once, and
    token ids are never shuffled.

    Null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids are all written,
    ordered by a hash of their text. Empty input produces an empty index, and other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    root = qualify_path(spark, folder)
    encoder = WorkerSingleton(spark, Encoder, read_tokenizer_json(tokenizer))
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text")
    )
    texts = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        "doc_id", "tie"
    )
    texts = texts.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], shard_bytes)
        )
        return _write_file(
            (
                (chunk["doc_id"], encoder.value.encode(chunk["text"], end_id))
                for chunk in chunks
            ),
            root,
        )

    shards = stored(
        texts.mapInArrow(write_partition, from_arrow_schema(_SHARD_INDEX_SCHEMA)),
        "shards",
    )
    shards = with_running_offset(shards, "n_tokens", "part", order=["offset"])
    return store(
        shards.drop("part").withColumnRenamed("position", "start"), f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a folder as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A checksum mismatch in any shard fails the job.
    """
    root = qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    total_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / _TOKENS_PER_TASK),
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, lengths, decoder = _load_shard(
                root, shard["file"], shard["offset"], shard["bytes"]
            )
            ids = RaggedArray.of_lengths(decoder.ids(0, decoder.size), lengths)
            starts = shard["start"] + ids.offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    return index.repartition(n_partitions).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return ``start``, ``length`` and ``ids`` for each distinct range of the global token stream.

    Only the requested tokens are decompressed. Ranges may span documents and shards, and are clipped to the stream
    bounds. Null ranges and ranges that cover no tokens are dropped.
    """
    spark = ranges.sparkSession
    root = qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    total_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
    pages = F.explode(
        F.expr(
            f"sequence(low div {_TOKENS_PER_PAGE}, (high - 1) div {_TOKENS_PER_PAGE})"
        )
    )
    shards = index.selectExpr(
        "file", "offset", "bytes", "start AS low", "start + n_tokens AS high"
    )
    shards = shards.withColumn("page", pages).withColumnsRenamed(
        {"low": "shard_low", "high": "shard_high"}
    )
    requests = (
        ranges.selectExpr("bigint(start) AS start", "bigint(length) AS length")
        .dropna()
        .distinct()
    )
    requests = requests.selectExpr(
        "*",
        "greatest(start, 0) AS low",
        f"least(start + length, {total_tokens}) AS high",
    )

    # A range joins a shard once per shared page. Deduplicate by keeping the page where their overlap starts.
    overlaps = (
        requests.where("low < high").withColumn("page", pages).join(shards, "page")
    )
    overlaps = overlaps.withColumns(
        {"low": F.greatest("low", "shard_low"), "high": F.least("high", "shard_high")}
    )
    overlaps = overlaps.where(f"low < high AND page = low div {_TOKENS_PER_PAGE}").hint(
        "rebalance", "file", "offset"
    )

    def decode_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard_key, shard_rows in groupby(
            rows, itemgetter("file", "offset", "bytes")
        ):
            *_, decoder = _load_shard(root, *shard_key)
            for row in shard_rows:
                ids = decoder.ids(
                    row["low"] - row["shard_low"], row["high"] - row["shard_low"]
                ).tobytes()
                yield pa.record_batch(
                    {
                        **{name: [row[name]] for name in ("start", "length", "low")},
                        "ids": [ids],
                    }
                )

    overlaps = overlaps.sortWithinPartitions("file", "offset")
    overlaps = overlaps.mapInArrow(
        decode_overlaps, "start long, length long, low long, ids binary"
    )
    return overlaps.groupBy("start", "length").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY low)").alias("ids")
    )


def _symbol_width(alphabet_size: int) -> int:
    return max(1, math.ceil((alphabet_size - 1).bit_length() / 8))


def _serialize_shard(doc_ids: pa.Array, ids: RaggedArray) -> bytes:
    terminals, rules, expansion_lengths, sequence = re_pair.compress(ids.values)
    symbol_bytes = (
        np.concatenate([rules.ravel(), sequence])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    sections = (
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(doc_ids.is_null()),
        *(
            values.astype("<u4")
            for values in (ids.lengths, terminals, expansion_lengths)
        ),
        symbol_bytes[:, : _symbol_width(len(terminals) + len(rules))],
    )
    body = struct.pack(_COUNTS, len(doc_ids), len(terminals), len(rules), len(sequence))
    body += b"".join(np.ascontiguousarray(section).tobytes() for section in sections)
    return struct.pack(_SEAL, MAGIC, zlib.crc32(body)) + body


def _load_shard(
    root: str, name: str, offset: int, size: int
) -> tuple[pa.Array, np.ndarray, re_pair.Decoder]:
    """Read and validate a shard, returning its document ids, per-document token counts and decoder."""
    filesystem, base_path = resolve_filesystem(root)
    with filesystem.open_input_file(f"{base_path}/{name}") as file:
        data = file.read_at(size, offset)
    body = data[struct.calcsize(_SEAL) :]
    if len(data) != size or struct.unpack_from(_SEAL, data) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise ValueError(f"the shard at byte {offset} of {name} is damaged")
    reader = pa.BufferReader(body)
    n_docs, n_terminals, n_rules, n_symbols = struct.unpack(
        _COUNTS, reader.read(struct.calcsize(_COUNTS))
    )

    def read_section(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(reader.read(count * np.dtype(dtype).itemsize), dtype)

    doc_ids = pa.array(read_section("<i8", n_docs), mask=read_section("?", n_docs))
    lengths, terminals, expansion_lengths = (
        read_section("<u4", count) for count in (n_docs, n_terminals, n_rules)
    )
    width = _symbol_width(n_terminals + n_rules)
    symbol_bytes = read_section("u1", (2 * n_rules + n_symbols) * width)
    symbols = sum(
        symbol_bytes[byte_index::width].astype(np.int64) << 8 * byte_index
        for byte_index in range(width)
    )
    rules = symbols[: 2 * n_rules].reshape(-1, 2)
    sequence = symbols[2 * n_rules :]
    return (
        doc_ids,
        lengths,
        re_pair.Decoder(re_pair.Grammar(terminals, rules, expansion_lengths, sequence)),
    )


def _write_file(
    shards: Iterator[tuple[pa.Array, RaggedArray]], root: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards to one file and yield their index rows.

    Retries are idempotent: every attempt writes the same bytes, and the file gets its final name only once complete.
    """
    first_shard = next(shards, None)
    if first_shard is None:
        return
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}.tokens"
    offset = 0
    rows = []
    filesystem, base_path = resolve_filesystem(root)
    with replacing(filesystem, f"{base_path}/{name}") as stream:
        for doc_ids, ids in chain([first_shard], shards):
            size = stream.write(_serialize_shard(doc_ids, ids))
            rows.append(
                (
                    name,
                    part,
                    offset,
                    size,
                    doc_ids[0].as_py(),
                    doc_ids[-1].as_py(),
                    ids.size,
                    len(ids.values),
                )
            )
            offset += size
    yield pa.record_batch(list(zip(*rows)), schema=_SHARD_INDEX_SCHEMA)
