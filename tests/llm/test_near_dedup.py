import random
from itertools import combinations

import numpy as np
import pytest

from sensorgrid.llm import minhash
from sensorgrid.llm.arrays import RaggedArray
from sensorgrid.llm.components import find_connected_components
from sensorgrid.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def components(num_nodes, edges):
    groups = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = groups[a] | groups[b]
        for node in merged:
            groups[node] = merged
    return groups


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    for (doc_id, _), doc_shingles, group in zip(
        rows, shingle_sets, components(len(rows), edges)
    ):
        yield doc_id, len(doc_shingles), min(
            {rows[node][0] for node in group} - {None}, default=None
        )


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}"
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_near_duplicate_edge_cases():
    """Build groups near the similarity threshold, with and without their original, and texts with a shared passage."""
    shared_passage = generate_text(1, 60)
    original = generate_text(2, 150)
    omitted_original = generate_text(3, 150)
    texts = [original] * 30 + [
        apply_random_edits(original, 1 + seed % 6, seed) for seed in range(80)
    ]
    texts += [
        apply_random_edits(omitted_original, 2 + seed % 2, seed)
        for seed in range(100, 160)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, 7 + seed % 25)}"
        for seed in range(200, 300)
    ]
    texts += [make_numbered_words(10 * step, 100) for step in range(25)]
    texts += [
        make_numbered_words(1000, 79),
        make_numbered_words(1000, 104),
        make_numbered_words(2000, 78),
        make_numbered_words(2000, 104),
    ]
    texts += ["Two  words", "two\tWORDS", "two words more", "É", "é"] + [
        generate_text(seed, 40) for seed in range(400, 430)
    ]
    doc_ids = random.Random(0).sample(range(100, 10_000), len(texts))
    return list(zip(doc_ids, texts))


@pytest.mark.parametrize("block_shingles", [1 << 18, 2000])
def test_components_match_brute_force_across_block_sizes(spark, block_shingles):
    rows = (
        make_near_duplicate_edge_cases()
        + make_edge_case_rows()
        + [(None, generate_text(2, 150))]
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), block_shingles=block_shingles
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(brute_force_near_duplicates(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    duplicate_rows = [
        (50, apply_random_edits(generate_text(1, 60), 1, 0)),
        (None, generate_text(2, 30)),
        (60, generate_text(9, 90)),
        (60, generate_text(9, 90) + " x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (4, ""), *duplicate_rows])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in [*make_edge_case_rows()[1:], (4, ""), (60, "")]
    )
    assert set(collect_sorted_tuples(deduped_df, "*")) <= set(
        collect_sorted_tuples(docs_df, "*")
    )


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    unique_rows = [(i, generate_text(i, 20), "xx", "web") for i in range(2, 12)]
    duplicate_rows = [
        (1, generate_text(1, 20), "xx", f"mirror-{i:04d}") for i in range(3000, 0, -1)
    ]
    deduped_df = drop_near_duplicates(documents(spark, unique_rows + duplicate_rows))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "lang", "source"
    ) == sort_rows([*unique_rows, duplicate_rows[-1]])
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = minhash.CirculantMinHash(*minhash.choose_lsh_params(0.75, 1e-6), seed=0)
    shingle_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, size=(3000, 40))
    left, right = (
        RaggedArray(subset.ravel(), 35 * np.arange(3001))
        for subset in (shingle_hashes[:, :35], shingle_hashes[:, 5:])
    )
    hash_matches = hasher.signatures(left) == hasher.signatures(right)
    band_matches = hash_matches.reshape(3000, -1, 5).all(axis=2)
    assert hash_matches.mean() == pytest.approx(0.75, abs=0.005)
    assert band_matches.mean() == pytest.approx(0.75**5, abs=0.005)
    assert band_matches.any(axis=1).all()


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(150, 199)),
        (140, 140),
    ]
    roots_df = find_connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {
        node: min(group)
        for node, group in enumerate(components(200, edges))
        if node != min(group)
    }
    assert dict(collect_sorted_tuples(roots_df, "node", "root")) == expected
