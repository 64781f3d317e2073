"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a queue of tokens, scheduled by deficit round-robin. In each round, a queue is credited its quantum
(its share of a window), emits as many whole packets as its credit covers, and carries the remainder (its deficit)
over to the next round. The output stream is split into windows.

Credit grows linearly until a queue is exhausted, so the deficits in any round can be derived from the queue lengths
alone. Each partition can therefore resume the schedule exactly where the preceding tokens left off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm.arrays import (
    RaggedArray,
    ragged_ranges,
    run_start_mask,
    slice_by_bytes,
)
from sensorgrid.llm.encoding import Encoder, token_id_dtype, read_tokenizer_json
from sensorgrid.llm.frames import (
    WorkerSingleton,
    map_text_batches,
    stored,
    target_partition_count,
    with_running_offset,
)

# Credit uses fixed-point integer arithmetic so that every task computes the same schedule.
CREDIT_PER_TOKEN = 1 << 16


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Return each queue's credit per round by weight. The quanta are all positive and sum to one window."""
    quanta = np.maximum(
        1, (window * CREDIT_PER_TOKEN * weights / weights.sum()).astype(np.int64)
    )
    quanta[quanta.argmax()] += window * CREDIT_PER_TOKEN - quanta.sum()
    return quanta


class RoundRobinSchedule:
    """Schedule precomputed as phases. When a queue is exhausted, the next phase redistributes its share."""

    def __init__(
        self,
        lengths: Sequence[int],
        weights: Sequence[float],
        window: int,
        packet: int = 1,
    ):
        self._lengths = np.array(lengths, np.int64)
        self._packet = packet
        self._price = packet * CREDIT_PER_TOKEN
        required_credit = -(-self._lengths // packet) * self._price
        start_round = 0
        credit = np.zeros_like(required_credit)
        phases = []
        while (is_active := credit < required_credit).any():
            quantum = np.zeros_like(required_credit)
            quantum[is_active] = compute_quanta(
                np.array(weights, float)[is_active], window
            )
            phases.append((start_round, credit, quantum))
            n_rounds = (
                -((credit - required_credit)[is_active] // quantum[is_active])
            ).min()
            start_round = start_round + n_rounds
            credit = credit + n_rounds * quantum
        self._first_turn, self._credit, self._quantum = (
            np.array([phase[i] for phase in phases]).T for i in range(3)
        )

    def turn_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue position is emitted."""
        credit_threshold = (positions // self._packet + 1) * self._price - 1
        phase = np.searchsorted(self._credit[queue], credit_threshold, "right") - 1
        return (
            self._first_turn[phase]
            + (credit_threshold - self._credit[queue][phase])
            // self._quantum[queue][phase]
        )

    def possible_cuts(
        self, queue: int, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Return candidate split points for each queue span: its start and later positions where a round can begin.

        A span has one split point per round or one per packet, whichever gives fewer.
        """
        last_positions = starts + lengths - 1
        start_rounds = self.turn_of(queue, starts)
        n_rounds = self.turn_of(queue, last_positions) - start_rounds + 1
        n_packets = last_positions // self._packet - starts // self._packet + 1
        steps = ragged_ranges(0, np.minimum(n_rounds, n_packets))
        span_idx = steps.owners()
        round_boundaries = self._sent_before(
            start_rounds[span_idx] + steps.values, range(queue, queue + 1)
        )
        packet_boundaries = (
            starts[span_idx] // self._packet + steps.values
        ) * self._packet
        positions = np.where(
            (n_rounds < n_packets)[span_idx], round_boundaries, packet_boundaries
        )
        return RaggedArray(np.maximum(starts[span_idx], positions), steps.offsets)

    def _sent_before(self, rounds: np.ndarray, queues: range) -> np.ndarray | int:
        phase = np.searchsorted(self._first_turn, rounds, "right") - 1
        # Fast path: the rounds almost always fall in a single phase, so per-round lookups can be skipped.
        phase = phase[:1] if (phase == phase[:1]).all() else phase
        elapsed = rounds - self._first_turn[phase]
        total = 0
        for queue in queues:
            credit = self._credit[queue][phase] + elapsed * self._quantum[queue][phase]
            total += np.minimum(
                credit // self._price * self._packet, self._lengths[queue]
            )
        return total

    def output_place(
        self, queue: int, positions: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Map queue positions to offsets in the combined output stream of all queues."""
        earlier_queues = range(queue)
        later_queues = range(queue + 1, len(self._lengths))
        return (
            positions
            + self._sent_before(rounds + 1, earlier_queues)
            + self._sent_before(rounds, later_queues)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 1,
    end_id: int = 0,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, ``start`` in the document, ``length``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Each token belongs to exactly
    one piece, and only the last sequence can be short. The result does not depend on how ``docs`` is partitioned.

    ``weights`` are the target proportions by source. Unlisted and null sources share one queue, which uses the
    weight for ``None`` or falls back to the smallest weight. By default, the ``max_queues`` largest sources get their
    own queues and the targets match the corpus proportions. A larger ``packet`` gives longer pieces and a less exact
    mixture. Documents are shuffled using ``seed``. The shared queue interleaves any number of sources in proportion
    to their token counts, one whole document at a time.

    A null or empty text becomes the single token ``end_id``, and a long text spans as many sequences as needed. Every
    row is packed, including duplicates and null ids. Empty input returns no rows, and other columns are ignored.
    """
    if (
        window < 1
        or packet < 1
        or not all(0 < weight < math.inf for weight in (weights or {}).values())
    ):
        raise ValueError("window, packet and weights must be positive")
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_json(tokenizer)
    encoder = WorkerSingleton(spark, Encoder, tokenizer_json)
    id_dtype = token_id_dtype(tokenizer_json, end_id)

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts, end_id, id_dtype).to_binary()

    encoded = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
        map_text_batches(F.col("text"), encode, "binary").alias("ids"),
    )
    encoded = stored(
        encoded.withColumn(
            "doc_tokens", (F.length("ids") / id_dtype.itemsize).cast("long")
        ),
        "ids",
    )
    queue, lengths, queue_weights = _assign_queues(encoded, weights, max_queues)
    schedule = RoundRobinSchedule(lengths, queue_weights, window, packet)

    # Bucket by sort key range so that large sources spread across all tasks and the bucket count cannot affect order.
    bucket = F.shiftright("draw", 64 - (4 * target_partition_count(spark)).bit_length())
    queued = encoded.withColumns({"queue": queue, "bucket": bucket})
    in_shared_queue = F.col("queue") == len(lengths) - 1
    if (
        lengths[-1]
        and queued.where(in_shared_queue).select("source").distinct().count() > 1
    ):
        queued = queued.where(~in_shared_queue).unionByName(
            _interleave_sources(queued.where(in_shared_queue)).withColumn(
                "bucket", bucket
            )
        )
    queued = with_running_offset(
        queued, "doc_tokens", "bucket", order=["draw", "doc_id"], per=["queue"]
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue_ids = np.asarray(batch["queue"])
            for queue_id in np.unique(queue_ids):
                rows = batch.filter(queue_ids == queue_id)
                for row_slice in slice_by_bytes(rows["ids"], 1 << 19):
                    yield _split_into_pieces(
                        rows[row_slice], int(queue_id), id_dtype, schedule, window
                    )

    return queued.drop("draw", "bucket").mapInArrow(
        split_batches,
        "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, "
        "ids binary",
    )


def _assign_queues(
    encoded: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> tuple[Column, list, list]:
    """Return the queue id column and each queue's length and weight. Unassigned sources share the last queue."""
    source_totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights:
        dedicated_sources = sorted(source for source in weights if source is not None)
    else:
        top_sources = (
            source_totals.dropna().orderBy(F.desc("tokens"), "source").limit(max_queues)
        )
        dedicated_sources = [row.source for row in top_sources.collect()]
    position = F.array_position(
        F.lit(dedicated_sources).cast("array<string>"), F.col("source")
    )
    queue = F.when(position > 0, position - 1).otherwise(len(dedicated_sources))
    queue_totals = dict(source_totals.groupBy(queue).agg(F.sum("tokens")).collect())
    lengths = [
        queue_totals.get(queue_id, 0) for queue_id in range(len(dedicated_sources) + 1)
    ]
    queue_weights = (
        [
            weights.get(source, min(weights.values()))
            for source in (*dedicated_sources, None)
        ]
        if weights
        else lengths
    )
    return queue, lengths, queue_weights


def _interleave_sources(docs: DataFrame) -> DataFrame:
    """Replace the ``draw`` sort key with each document's relative position within its source's tokens.

    In this order, all sources have emitted the same fraction of their tokens at any point, to within one document.
    """
    docs = docs.withColumn(
        "owner", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    join_keys = ["owner", "bucket"]
    totals = docs.groupBy(*join_keys).agg(F.sum("doc_tokens").alias("tokens"))
    totals = totals.select(
        *join_keys,
        F.sum("tokens").over(Window.partitionBy("owner")).alias("source_tokens"),
    )
    docs_with_offsets = with_running_offset(
        docs, "doc_tokens", "bucket", order=["draw", "doc_id"], per=["owner"]
    ).join(totals, join_keys)
    # Use a random offset within each document; otherwise all single-document sources would get the same sort key.
    jitter = F.pmod(F.xxhash64("draw"), F.lit(1 << 32)) / (1 << 32)
    relative_position = (F.col("position") + jitter * F.col("doc_tokens")) / F.col(
        "source_tokens"
    )
    sort_key = ((relative_position - 0.5) * math.nextafter(2.0**64, 0)).cast("long")
    return docs_with_offsets.withColumn("draw", sort_key).drop(
        "owner", "position", "source_tokens"
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    queue: int,
    id_dtype: np.dtype,
    schedule: RoundRobinSchedule,
    window: int,
) -> pa.RecordBatch:
    """Split one queue's documents at round and window boundaries."""
    ids = RaggedArray.from_binary(docs["ids"], id_dtype)
    positions = np.asarray(docs["position"])
    split_points = schedule.possible_cuts(queue, positions, ids.lengths)
    rounds = schedule.turn_of(queue, split_points.values)
    is_segment_start = run_start_mask(rounds)
    is_segment_start[split_points.offsets[:-1]] = True
    segment_starts = (
        split_points.values + (ids.offsets[:-1] - positions)[split_points.owners()]
    )[is_segment_start]
    output_offsets = schedule.output_place(
        queue, split_points.values[is_segment_start], rounds[is_segment_start]
    )

    last_output_offsets = (
        output_offsets + np.diff(segment_starts, append=len(ids.values)) - 1
    )
    sequences = ragged_ranges(
        output_offsets // window,
        last_output_offsets // window - output_offsets // window + 1,
    )
    segment_idx = sequences.owners()
    piece_output_offsets = np.maximum(
        output_offsets[segment_idx], sequences.values * window
    )
    piece_starts = (
        segment_starts[segment_idx] + piece_output_offsets - output_offsets[segment_idx]
    )
    pieces = RaggedArray(
        ids.values.astype("<u4"), np.append(piece_starts, len(ids.values))
    )
    doc_idx = np.searchsorted(ids.offsets, piece_starts, "right") - 1
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": piece_starts - ids.offsets[doc_idx],
            "length": pieces.lengths,
            "sequence_id": sequences.values,
            "offset": piece_output_offsets % window,
            "ids": pieces.to_binary(),
        }
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ordered ``pieces`` and concatenated ``ids``.

    A short sequence is padded to ``window`` with ``pad_id``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(
            F.collect_list(F.struct("offset", "length", "doc_id", "start", "source"))
        ).alias("pieces"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.withColumn("ids", F.concat("ids", padding))
