"""Detection and removal of benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set, and every n-gram of every document is looked up in it.
Matches are verified against the actual words to rule out hash collisions. The documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.arrays import (
    RaggedArray,
    to_list_array,
    ragged_ranges,
    to_struct_array,
)
from sensorgrid.llm.frames import (
    WorkerSingleton,
    text_or_empty,
    map_text_batches,
    stored,
    with_running_offset,
)
from sensorgrid.llm.words import (
    Words,
    split_byte_words,
    find_words,
    window_hashes,
    word_hashes,
)

# All non-alphanumeric ASCII characters.
SEPARATORS = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_FINDINGS_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)
_BYTES_PER_ITEM = 32


def _get_ngram(words: Words, first: int, length: int) -> tuple[bytes, ...]:
    return tuple(
        words.characters[words.starts[first] : words.ends[first + length - 1]]
        .tobytes()
        .split()
    )


class NgramIndex:
    """Benchmark n-grams sorted by hash, with a bitmap prefilter that rejects most non-matches in one lookup."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = split_byte_words(items["text"].combine_chunks(), SEPARATORS)
        word_counts = self._words.counts
        starts = ragged_ranges(
            self._words.offsets[:-1],
            np.maximum(word_counts - window + 1, word_counts > 0),
        )
        lengths = np.minimum(word_counts, window)[starts.owners()]
        hashes = np.empty(len(lengths), np.uint64)
        for length, ngram_hashes in enumerate(
            window_hashes(word_hashes(self._words), window), 1
        ):
            hashes[lengths == length] = ngram_hashes[starts.values[lengths == length]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._windows = np.stack(
            [starts.values, lengths, starts.owners()], axis=1, dtype=np.int32
        )[order]
        self._lengths = set(np.unique(lengths).tolist())
        slot_bits = len(hashes).bit_length() + 4
        self._shift = 64 - slot_bits
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _candidates(self, words: Words) -> Iterator[list[int]]:
        """Yield the text index, first word, length and range in ``_hashes`` of each n-gram with an indexed hash."""
        for length, hashes in enumerate(
            window_hashes(word_hashes(words), max(self._lengths, default=0)), 1
        ):
            if length in self._lengths:
                starts = np.flatnonzero(self._occupied[self._slots(hashes)])
                low, high = (
                    np.searchsorted(self._hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                text_indices = words.text_of(starts)
                candidates = np.stack(
                    [text_indices, starts, np.full_like(starts, length), low, high],
                    axis=1,
                )
                yield from candidates[
                    (low < high) & (starts + length <= words.offsets[text_indices + 1])
                ].tolist()

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_byte_words(texts, SEPARATORS)
        match_mask = np.zeros(len(words.starts), bool)
        item_ids_by_ngram = {}
        ngrams_by_text = defaultdict(set)
        for text_index, first, length, low, high in self._candidates(words):
            ngram = _get_ngram(words, first, length)
            if ngram not in item_ids_by_ngram:
                item_ids_by_ngram[ngram] = {
                    self._item_ids[item_index]
                    for start, size, item_index in self._windows[low:high].tolist()
                    if _get_ngram(self._words, start, size) == ngram
                }
            if item_ids_by_ngram[ngram]:
                match_mask[first : first + length] = True
                ngrams_by_text[text_index].add(ngram)
        item_ids = [
            list(
                set().union(
                    *map(item_ids_by_ngram.get, ngrams_by_text.get(text_index, ()))
                )
                - {None}
            )
            for text_index in range(len(texts))
        ]
        runs = find_words(RaggedArray(match_mask, words.offsets), match_mask)
        text_starts = np.repeat(
            RaggedArray.from_binary(texts).offsets[:-1], runs.counts
        )
        spans = to_struct_array(
            first_word=runs.starts - np.repeat(words.offsets[:-1], runs.counts),
            end_word=runs.ends - np.repeat(words.offsets[:-1], runs.counts),
            first_byte=words.starts[runs.starts] - text_starts,
            end_byte=words.ends[runs.ends - 1] - text_starts,
        )
        item_ids = pa.array(item_ids, pa.list_(pa.string()))
        return to_struct_array(
            n_words=words.counts,
            item_ids=item_ids,
            spans=to_list_array(spans, runs.offsets),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``clean_text`` for each row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is ``window``
    consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is shorter. ``n_hit``
    counts the words covered by a matching n-gram. ``clean_text`` is the text with only those runs of words removed.

    The benchmark size is computed first. At most ``broadcast_bytes`` plus one item are broadcast at a time, and a
    worker needs about twelve times that in memory. Larger benchmarks require one pass over the documents per chunk.

    Null and empty texts have no words and are returned unchanged; long texts are never truncated. Duplicate
    documents and null document ids are preserved. Duplicate items count once, and items with a null id still match
    but are omitted from ``item_ids``. Empty ``docs`` yields no rows, an empty benchmark yields no matches, and other
    columns are ignored.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, broadcast_bytes
    )
    scanned = scanned.withColumn("spans", F.sort_array("spans"))
    return scanned.select(
        "row.doc_id",
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
        _remove_spans(F.col("row.text"), F.col("spans")).alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match, preserving all columns."""
    return (
        _scan_documents(docs, benchmark, window, broadcast_bytes)
        .where(F.size("spans") == 0)
        .select("row.*")
    )


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more chunks. Items in a chunk start within ``chunk_bytes`` of each other."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.make_valid_utf8(text_or_empty(F.col("text"))).alias("text"),
    )
    items = items.withColumn(
        "bytes", F.octet_length(F.concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items = items.withColumn(
        "bucket",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(total_bytes // chunk_bytes + 1)),
    )
    items = stored(
        with_running_offset(items, "bytes", "bucket", order=["item_id"]), "benchmark"
    )
    for start in range(0, total_bytes, chunk_bytes):
        yield items.where(
            F.col("position").between(start, start + chunk_bytes - 1)
        ).toArrow()


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its ``n_words`` and the ``item_ids`` and ``spans`` from all benchmark chunks."""
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array().alias("item_ids"),
        F.array().alias("spans"),
    )
    for chunk_index, items in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        rows = _scan_benchmark_part(
            stored(rows, "scanned") if chunk_index else rows, items, window
        )
    return rows


def _scan_benchmark_part(rows: DataFrame, items: pa.Table, window: int) -> DataFrame:
    index = WorkerSingleton(rows.sparkSession, NgramIndex, items, window)
    rows = rows.withColumn(
        "found",
        map_text_batches(
            F.col("row.text"), lambda texts: index.value.scan(texts), _FINDINGS_SCHEMA
        ),
    )
    merged_columns = (
        F.concat(name, f"found.{name}").alias(name) for name in ("item_ids", "spans")
    )
    return rows.select("row", "found.n_words", *merged_columns)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the sorted spans. Spans from different benchmark chunks may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end_word"])
        added_words = end - F.greatest(acc["end"], span["first_word"])
        return F.struct((acc["words"] + added_words).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted, possibly overlapping spans from ``text``.

    Starts and ends are sorted independently, so the text between the nth end and the next start is outside every span.
    """

    def concat_unmatched(text_bytes: Column) -> Column:
        starts = F.array_prepend(F.sort_array(spans["end_byte"]), F.lit(0).cast("long"))
        ends = F.array_append(spans["first_byte"], F.length(text_bytes).cast("long"))
        segments = F.zip_with(
            starts,
            ends,
            lambda a, b: text_bytes.substr((a + 1).cast("int"), (b - a).cast("int")),
        )
        return F.array_join(segments.cast("array<string>"), "")

    # Wrap the bytes in a single-element array so that they are computed once per row rather than once per span.
    clean_text = F.transform(
        F.array(F.make_valid_utf8(text).cast("binary")), concat_unmatched
    )[0]
    return F.when(F.size(spans) > 0, clean_text).otherwise(text)
