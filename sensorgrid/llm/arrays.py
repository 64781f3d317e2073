"""Ragged NumPy arrays and Arrow conversions for vectorized batch processing inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that long runs of empty values are also split into batches.
_ROW_BYTES = 128


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets[0]`` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype=np.uint8) -> RaggedArray:
        """Create a view of a string or binary column. The column must not contain nulls."""
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Create a ragged array from a list column. The column must not contain nulls."""
        return cls.of_lengths(
            np.asarray(pc.list_flatten(column)),
            np.asarray(pc.list_value_length(column)),
        )

    @classmethod
    def stack(cls, *arrays: RaggedArray) -> RaggedArray:
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype=np.int32) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.size, dtype=dtype), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets.take(row_indices)
        value_indices = ragged_ranges(
            starts, self.offsets[1:].take(row_indices) - starts
        )
        return RaggedArray(
            self.values.take(value_indices.values), value_indices.offsets
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        totals = np.zeros(self.size, self.values.dtype)
        non_empty_rows = np.flatnonzero(self.lengths)
        totals[non_empty_rows] = np.add.reduceat(
            self.values, self.offsets[non_empty_rows]
        )
        return totals

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int64, copy=False)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def leftmost_pair_mask(positions: np.ndarray) -> np.ndarray:
    """Given ascending pair start positions, return a mask of the pairs that a greedy left-to-right scan merges."""
    mask = np.ones(len(positions), bool)
    overlap_indices = np.flatnonzero(np.diff(positions) == 1) + 1
    is_run_start = np.diff(overlap_indices, prepend=-2) != 1
    mask[overlap_indices] = (
        overlap_indices - np.maximum.accumulate(overlap_indices * is_run_start)
    ) & 1
    return mask


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    byte_offsets = lengths_to_offsets(
        np.asarray(pc.binary_length(column), np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
