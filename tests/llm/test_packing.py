from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.packing import (
    CREDIT_PER_TOKEN,
    RoundRobinSchedule,
    _split_into_pieces,
    assemble_sequences,
    pack_documents,
    compute_quanta,
)
from tests.llm.support import (
    documents,
    sort_rows,
    library_ids,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect

CORPUS = [
    (
        i,
        generate_text(i, 5 + i % 90),
        None,
        ("web", "web", "web", "books", "code", None)[i % 6],
    )
    for i in range(300)
]


def simulate_deficit_round_robin(lengths, weights, window_size, packet_size):
    """Return the queue index of each output token, simulated with explicit deficit counters."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    queue_indices = []
    while active_queues := [
        queue for queue, num_tokens in enumerate(remaining) if num_tokens
    ]:
        for queue, quantum in zip(
            active_queues,
            compute_quanta(
                np.array([weights[queue] for queue in active_queues]), window_size
            ),
        ):
            num_packets, deficits[queue] = divmod(
                deficits[queue] + quantum, packet_size * CREDIT_PER_TOKEN
            )
            num_emitted = min(num_packets * packet_size, remaining[queue])
            remaining[queue] -= num_emitted
            queue_indices += [queue] * num_emitted
    return queue_indices


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.floats(0.01, 5)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
    st.integers(1, 9),
)
def test_schedule_matches_deficit_round_robin(queues, window_size, packet_size):
    lengths, weights = zip(*queues)
    schedule = RoundRobinSchedule(lengths, weights, window_size, packet_size)
    expected = np.array(
        simulate_deficit_round_robin(lengths, weights, window_size, packet_size)
    )
    for queue in np.flatnonzero(lengths):
        token_indices = np.arange(lengths[queue])
        positions = schedule.output_place(
            queue, token_indices, schedule.turn_of(queue, token_indices)
        )
        assert positions.tolist() == np.flatnonzero(expected == queue).tolist()


def make_queued_documents(lengths):
    """Build a record batch of documents with the given lengths at consecutive positions in one queue."""
    rows = [
        {
            "doc_id": n,
            "source": "web",
            "doc_tokens": length,
            "position": sum(lengths[:n]),
            "ids": bytes(2 * length),
        }
        for n, length in enumerate(lengths)
    ]
    return pa.RecordBatch.from_pylist(rows)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 60), min_size=1, max_size=4), st.floats(0.01, 5)
        ),
        max_size=4,
    ),
    st.integers(1, 40),
    st.integers(1, 9),
)
def test_piece_positions_match_schedule(queues, window_size, packet_size):
    lengths = [sum(doc_lengths) for doc_lengths, _ in queues]
    weights = [weight for _, weight in queues]
    expected = np.array(
        simulate_deficit_round_robin(lengths, weights, window_size, packet_size)
    )
    for queue, (doc_lengths, _) in enumerate(queues):
        pieces = _split_into_pieces(
            make_queued_documents(doc_lengths),
            queue,
            np.dtype("<u2"),
            RoundRobinSchedule(lengths, weights, window_size, packet_size),
            window_size,
        )
        spans = (
            (piece["sequence_id"] * window_size + piece["offset"], piece["length"])
            for piece in pieces.to_pylist()
        )
        positions = [
            start + offset for start, length in spans for offset in range(length)
        ]
        assert positions == np.flatnonzero(expected == queue).tolist()


def test_schedule_lookups_scale_with_rounds_not_tokens():
    schedule = RoundRobinSchedule([102_400, 102_400], [1, 1], 1024)
    lookup_sizes = []
    original_turn_of = schedule.turn_of
    schedule.turn_of = lambda queue, tokens: lookup_sizes.append(
        len(tokens)
    ) or original_turn_of(queue, tokens)
    pieces = _split_into_pieces(
        make_queued_documents([102_400]), 0, np.dtype("<u2"), schedule, 1024
    )
    assert pieces["length"].to_pylist() == [512] * 200 and sum(lookup_sizes) < 400


def group_and_validate_sequences(pieces, window_size):
    """Group pieces by sequence, asserting that there are no gaps and that only the last sequence may be partial."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["length"] == len(piece["ids"]) // 4 > 0
        sequences[piece["sequence_id"]].append(piece)
    sizes = [
        sum(piece["length"] for piece in sequences[sequence_id])
        for sequence_id in range(len(sequences))
    ]
    assert set(sizes[:-1]) <= {window_size} and sizes[-1] <= window_size
    return list(sequences.values())


def count_tokens_by_source(pieces):
    return sum(
        (Counter({piece["source"]: piece["length"]}) for piece in pieces), Counter()
    )


def test_packs_each_token_once_and_preserves_source_mixture_per_window(spark):
    pieces = collect(pack_documents(documents(spark, CORPUS), window=256))
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text, *_ in CORPUS
    }
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )
    corpus_counts = count_tokens_by_source(pieces)
    for sequence in group_and_validate_sequences(pieces, 256)[:-2]:
        mixture = count_tokens_by_source(sequence)
        assert all(
            abs(mixture[source] - 256 * corpus_counts[source] / corpus_counts.total())
            <= 3
            for source in corpus_counts
        )


def test_explicit_weights_apply_until_source_is_exhausted(spark):
    weights = {"web": 1, "books": 2, None: 1}
    sequences = group_and_validate_sequences(
        collect(pack_documents(documents(spark, CORPUS), window=100, weights=weights)),
        100,
    )
    mixtures = [count_tokens_by_source(sequence) for sequence in sequences]
    mixtures_with_books = [mixture for mixture in mixtures if mixture["books"]][:-1]
    assert {
        (mixture["web"], mixture["books"], mixture["code"] + mixture[None])
        for mixture in mixtures_with_books
    } == {(25, 50, 25)}
    assert mixtures[-2] == {"web": 100}


def test_shared_queue_preserves_source_proportions(spark):
    sources = [None, "", *(f"site{number}" for number in range(78))]
    rows = [
        (100 * n + i, " a" * 9, None, source)
        for n, source in enumerate(sources)
        for i in range(20 + n)
    ]
    pieces = collect(pack_documents(documents(spark, rows)))
    corpus_counts, running_counts = count_tokens_by_source(pieces), Counter()
    assert corpus_counts == {source: 10 * (20 + n) for n, source in enumerate(sources)}
    shared_queue_sources = sources[:-64]
    max_deviation = 0
    for sequence in group_and_validate_sequences(pieces, 1024):
        running_counts += count_tokens_by_source(sequence)
        progress = running_counts.total() / corpus_counts.total()
        max_deviation = max(
            max_deviation,
            *(
                abs(running_counts[source] - progress * corpus_counts[source])
                for source in shared_queue_sources
            ),
        )
    assert max_deviation < 15


def test_output_is_independent_of_partitioning(spark):
    def pack_and_collect(rows, num_partitions):
        return collect_sorted_tuples(
            pack_documents(
                documents(spark, rows, num_partitions), packet=16, max_queues=2
            ),
            "*",
        )

    expected = pack_and_collect(CORPUS, 1)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert pack_and_collect(CORPUS[::-1], 5) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_packs_all_edge_case_rows(spark):
    pieces = collect(
        pack_documents(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    reconstructed_docs = []
    for piece in (
        piece
        for sequence in group_and_validate_sequences(pieces, 1024)
        for piece in sequence
    ):
        if piece["start"] == 0:
            reconstructed_docs.append((piece["doc_id"], []))
        reconstructed_docs[-1][1].extend(unpack_token_ids(piece["ids"]))
    assert sort_rows(reconstructed_docs) == sort_rows(
        (doc_id, [*library_ids(text), 0]) for doc_id, text in make_edge_case_rows()
    )


@pytest.mark.parametrize("words, last_length", [(20, 16), (19, 4), (15, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, words, last_length
):
    pieces_df = pack_documents(documents(spark, [(1, " a" * words)]), window=16)
    sequences = (
        assemble_sequences(pieces_df, 16, pad_id=70000).orderBy("sequence_id").collect()
    )
    token_ids = [
        token for sequence in sequences for token in unpack_token_ids(sequence.ids)
    ]
    assert len(unpack_token_ids(sequences[-1].ids)) == last_length
    assert token_ids == [*library_ids(" a" * words), 0] + [70000] * (
        len(token_ids) - words - 1
    )


def test_empty_table(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []
