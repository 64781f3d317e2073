from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sensorgrid.llm import re_pair, token_files
from sensorgrid.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from tests.llm.support import (
    documents,
    sort_rows,
    library_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

ROWS = make_edge_case_rows() + [
    (i, generate_text(i % 40, 80)) for i in range(300, 100, -1)
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 7, 70_000]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_any_range_decodes_to_original_token_ids(token_ids, repeats, data):
    token_ids = token_ids * repeats
    decoder = re_pair.Decoder(
        re_pair.compress(np.array(token_ids, np.uint32), min_uses=2)
    )
    start, end = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert decoder.ids(0, decoder.size).tolist() == token_ids
    assert decoder.ids(start, end).tolist() == token_ids[start:end]


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = re_pair.compress(
        np.array([1, 2, 3, 1, 2, 3, 2, 3], np.uint32), min_uses=2
    )
    assert grammar.terminals.tolist() == [1, 2, 3]
    assert grammar.rules.tolist() == [[1, 2], [0, 3]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [4, 4, 3]


def test_repeated_passage_compresses_to_few_symbols():
    assert (
        len(re_pair.compress(np.tile(np.arange(5000, dtype=np.uint32), 40)).sequence)
        < 200
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = write_token_files(
            with_conflicting_columns(documents(spark, ROWS)), path, shard_bytes=5000
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < len({shard.file for shard in index}) < len(index)
    assert sum(shard.bytes for shard in index) < 1.2 * sum(
        shard.n_tokens for shard in index
    )
    return path


def test_round_trip_in_doc_id_order(spark, folder):
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = ((doc_id, [*library_ids(text), 0]) for doc_id, text in ROWS)
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sort_rows(expected)


def test_random_access_across_shards(spark, folder, monkeypatch):
    monkeypatch.setattr(token_files, "_TOKENS_PER_PAGE", 1000)
    token_stream = [
        token
        for row in read_token_files(spark, folder).orderBy("start").collect()
        for token in unpack_token_ids(row.ids)
    ]
    nonempty_ranges = [
        (0, 1),
        (5, 20_000),
        (-3, 10),
        (100_000, 77),
        (len(token_stream) - 2, 50),
    ]
    ranges_df = spark.createDataFrame(
        [*nonempty_ranges, (0, 1), (7, 0), (None, 3), (len(token_stream), 5)],
        "start long, length long",
    )
    actual = {
        (row.start, row.length): unpack_token_ids(row.ids)
        for row in read_token_ranges(ranges_df, folder).collect()
    }
    assert actual == {
        (start, length): token_stream[max(start, 0) : start + length]
        for start, length in nonempty_ranges
    }


def test_reading_corrupt_shard_raises(spark, tmp_path):
    (shard,) = write_token_files(
        documents(spark, [(1, "text")]), str(tmp_path / "corpus")
    ).collect()
    shard_path = tmp_path / "corpus" / shard.file
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "corpus")).collect()


def test_empty_table_and_existing_folder(spark, tmp_path):
    path = str(tmp_path / "corpus")
    assert (
        write_token_files(documents(spark, []), path).collect()
        == read_token_files(spark, path).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), path)
