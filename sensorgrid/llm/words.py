"""Vectorized word tokenization and hashing for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorgrid.llm.arrays import RaggedArray, ragged_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``characters[starts[i]:ends[i]]``; text ``j`` has words ``offsets[j]`` to ``offsets[j + 1]``."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def find_words(texts: RaggedArray, is_word_char: np.ndarray) -> Words:
    """Find runs of consecutive word characters. Words never cross text boundaries."""
    continues_word = np.zeros(len(is_word_char) + 1, bool)
    continues_word[1:-1] = is_word_char[:-1] & is_word_char[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))


def split_byte_words(texts: pa.Array, separator_pattern: bytes) -> Words:
    """Split UTF-8 bytes into words, lowercasing A-Z. Bytes in the character class ``separator_pattern`` become spaces."""
    raw = RaggedArray.from_binary(texts)
    translation_table = re.sub(separator_pattern, b" ", bytes(range(256)).lower())
    data = np.frombuffer(raw.values.tobytes().translate(translation_table), np.uint8)
    return find_words(RaggedArray(data, raw.offsets), data != ord(" "))


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def lower_code_points(texts: pa.Array) -> RaggedArray:
    """Return each text as lowercase code points, preserving the number of code points."""
    lowered = pc.utf8_lower(texts)
    return RaggedArray.of_lengths(
        code_points(RaggedArray.from_binary(lowered).values),
        np.asarray(pc.utf8_length(lowered)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def pack_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64. Offsets may be up to eight bytes past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word from :func:`split_byte_words`, processing eight bytes at a time."""
    lengths = words.ends - words.starts
    hashes = mix64(pack_uint64(words.characters, words.starts, lengths)) + lengths.view(
        np.uint64
    )
    long_indices = np.flatnonzero(lengths > 8)
    chunk_indices = ragged_ranges(1, (lengths[long_indices] - 1) // 8)
    word_indices = long_indices[chunk_indices.owners()]
    byte_offsets = 8 * chunk_indices.values
    tail_chunks = pack_uint64(
        words.characters,
        words.starts[word_indices] + byte_offsets,
        lengths[word_indices] - byte_offsets,
    )
    hashes[long_indices] += RaggedArray(
        mix64(tail_chunks ^ mix64(byte_offsets.view(np.uint64))), chunk_indices.offsets
    ).sums()
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the rolling hashes of all word n-grams, for each n from 1 to ``max_n``."""
    ngram_hashes = hashes
    yield ngram_hashes
    for offset in range(1, max_n):
        ngram_hashes = ngram_hashes[:-1] * _MIX_1 + hashes[offset:]
        yield ngram_hashes
