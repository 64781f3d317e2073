"""Batch computation of shingle sets, circulant MinHash signatures and exact intersection sizes.

Shingles are stored as 64-bit hashes. For two texts of n words each, the collision probability is n^2 / 2^64.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sensorgrid.llm.arrays import (
    RaggedArray,
    ragged_ranges,
    run_start_mask,
    to_struct_array,
)
from sensorgrid.llm.words import split_byte_words, mix64, window_hashes, word_hashes

WHITE_SPACE = rb"[\x20\x09-\x0D]"
SKETCH_SCHEMA = "set_key binary, size long, buckets array<long>"

_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct shingles. A text of 1 to ``shingle_size`` words yields a single shingle."""
    words = split_byte_words(texts, WHITE_SPACE)
    # Zero-pad each text so that shingles never span two texts and short texts still fill a window.
    starts = words.offsets + (shingle_size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ragged_ranges(starts[:-1], words.counts).values] = word_hashes(words)
    shingle_starts = ragged_ranges(
        starts[:-1], np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    )
    hashes = deque(window_hashes(padded, shingle_size), maxlen=1).pop()
    shingles = RaggedArray(
        mix64(hashes[shingle_starts.values]).view(np.int64), shingle_starts.offsets
    )
    for row in shingles.rows():
        row.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(distinct_mask)


def choose_lsh_params(similarity: float, false_negative_rate: float) -> tuple[int, int]:
    """Choose bands and rows per band so that pairs at ``similarity`` are missed at most at ``false_negative_rate``."""
    rows = max(
        count for count in range(1, 17) if count == 1 or similarity**count >= 0.2
    )
    return (
        math.ceil(
            math.log(false_negative_rate) / math.log(1 - min(similarity**rows, 0.999))
        ),
        rows,
    )


class CirculantMinHash:
    """C-MinHash (Li and Li, 2021), which derives all signature coordinates from two permutations.

    The first permutes the shingles. Coordinate k is their minimum under the second, circularly shifted by k.
    All shifts of a shingle are therefore contiguous in one table and can be read as a single row.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.RandomState(seed)
        self._scatter, second = (
            rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
            for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.concatenate([second, second[: bands * rows - 1]]), bands * rows
        )
        self._bands, self._rows = bands, rows

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        permuted = RaggedArray(
            self._scatter[sets.values & ((1 << _UNIVERSE_BITS) - 1)], sets.offsets
        )
        signatures = np.full(
            (sets.size, self._bands * self._rows), 1 << _UNIVERSE_BITS, np.int32
        )
        for signature, indices in zip(signatures, permuted.rows()):
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
                batch_min = self._shifts[
                    indices[start : start + _SHINGLE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def sketch(self, sets: RaggedArray) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per set: its 128-bit fingerprint, size and LSH bucket in each band."""
        coordinates = (
            self.signatures(sets)
            .astype(np.uint64)
            .reshape(sets.size, self._bands, self._rows)
        )
        buckets = mix64(np.arange(self._bands, dtype=np.uint64))
        for row in range(self._rows):
            buckets = mix64(buckets + coordinates[:, :, row])
        hashes = sets.values.view(np.uint64)
        keys = np.stack(
            [
                RaggedArray(values, sets.offsets).sums()
                for values in (hashes, mix64(hashes))
            ],
            axis=1,
        )
        offsets = np.arange(sets.size + 1)
        return to_struct_array(
            set_key=RaggedArray(keys.ravel(), 2 * offsets).to_binary(),
            size=sets.lengths,
            buckets=RaggedArray(
                buckets.ravel().view(np.int64), self._bands * offsets
            ).to_lists(),
        )


def paired_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each ``(left[i], right[i])`` pair. Sets must be sorted and non-empty."""
    pairs = zip(
        RaggedArray.from_lists(left).rows(), RaggedArray.from_lists(right).rows()
    )
    return pa.array(
        [
            np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
            for a, b in pairs
        ],
        pa.int64(),
    )


def overlap_matrix(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute all-pairs intersection sizes of two blocks by multiplying indicator matrices of their shared shingles."""
    codes, shingles = pd.factorize(np.concatenate([left.values, right.values]))
    sides = np.split(codes, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(shingles)) for side in sides)
    )
    column_index = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    sparse_blocks = [
        (sets.size, sets.owners(), column_index[side])
        for sets, side in zip((left, right), sides)
    ]
    overlaps = np.zeros((left.size, right.size), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, num_shared - start)
        matrices = []
        for height, rows, columns in sparse_blocks:
            in_batch = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to at most one edge per label, preserving its connected components.

    The graph has an edge ``(left[i], right[j])`` wherever ``adjacency[i, j]`` is true.
    """
    codes, labels = pd.factorize(np.concatenate([left, right]))
    roots = np.arange(len(labels))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merge_mask = np.zeros(len(labels), bool)
        merge_mask[roots[codes[len(left) :][adjacency[row]]]] = True
        roots[merge_mask[roots]] = roots[codes[row]]
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return labels[non_roots], labels[roots[non_roots]]
