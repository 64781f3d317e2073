"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library.

Merges never cross pre-token boundaries, and most pre-tokens in a corpus are repeats. Each batch is therefore
pre-tokenized with vectorized operations, and BPE runs only on pre-tokens missing from the worker's cache.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from sensorgrid.llm.arrays import RaggedArray, lengths_to_offsets
from sensorgrid.llm.words import code_points, pack_uint64, mix64

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_LONGEST_REMEMBERED = 15
_MOST_REMEMBERED = 1 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 64


def read_tokenizer_json(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def token_id_dtype(tokenizer_json: str, end_id: int) -> np.dtype:
    """Return the smallest little-endian dtype (uint16 or uint32) that fits every token id."""
    config = json.loads(tokenizer_json)
    max_id = max(
        end_id,
        *config["model"]["vocab"].values(),
        *(token["id"] for token in config["added_tokens"]),
    )
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: its own character if visible, else the next unused one from U+0100."""
    fallback = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(fallback))
        for byte in range(256)
    ]


class PreTokenizer:
    """Vectorized equivalent of the ``tokenizers`` byte-level split regex. Special tokens are never split."""

    def __init__(self, special_tokens: list[bytes]):
        self._specials = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(128)).tobytes().ljust(256, b"\0")

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` for new ones as its Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for point in set(points[self._kinds[points] == _UNSEEN].tolist()):
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            self._kinds[point] = next(
                (kind for kind, probe in probes if len(split(probe + chr(point))) == 1),
                _SPACE,
            )
        return self._kinds[points]

    def _kind_of_each_byte(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(raw.translate(self._byte_kinds)), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        points = code_points(data[non_ascii])
        kinds[non_ascii] = np.repeat(
            self._kinds_of(points), 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return kinds

    def split(self, texts: RaggedArray) -> RaggedArray:
        """Split the bytes of all texts into one row per pre-token."""
        data, raw = texts.values, texts.values.tobytes()
        kinds = self._kind_of_each_byte(raw, data)
        bounds = pairwise(texts.offsets.tolist())
        special_spans = [
            match.span()
            for start, end in bounds
            for match in self._specials.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= kinds[:-1] != kinds[1:]

        # Split the last whitespace character before a word from its run. If it is a space, it prefixes the word.
        is_space = kinds == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        split_mask[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        split_mask[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in CONTRACTIONS:
            candidates = apostrophes
            for offset, byte in enumerate(suffix, 1):
                candidates = candidates[~is_boundary[candidates + offset]]
                candidates = candidates[data[candidates + offset] == byte]
            split_mask[candidates + 1] = False
            split_mask[candidates + 1 + len(suffix)] = True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return RaggedArray(data, np.flatnonzero(split_mask))


class LibraryBpeMerger:
    """Converts pre-tokens to token ids using the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer(Tokenizer.from_str(tokenizer_json).model)
        self._tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        self._symbols = np.array([*map(ord, byte_symbols())], "<u2")
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, pre_tokens: RaggedArray) -> RaggedArray:
        # No byte maps to a space, so it is a safe delimiter between the pre-tokens in a call.
        symbols = np.insert(
            self._symbols[pre_tokens.values], pre_tokens.offsets[1:], ord(" ")
        )
        text = symbols.tobytes().decode("utf-16-le")
        bounds = [
            *(pre_tokens.offsets + np.arange(pre_tokens.size + 1))[
                ::_WORDS_PER_CALL
            ].tolist(),
            len(text),
        ]
        encoded = (
            self._tokenizer.encode_batch_fast([text[a:b]], add_special_tokens=False)
            for a, b in pairwise(bounds)
        )
        ids = np.fromiter(
            chain.from_iterable(batch[0].ids for batch in encoded), np.uint32
        )
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._bytes_of_id[ids]), pre_tokens.offsets
            ),
        )


class _PreTokenCache:
    """Cache of token ids for merged pre-tokens. Short pre-tokens are keyed by their bytes, packed into two integers."""

    def __init__(self):
        self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        # Entry 0 is the sentinel for empty slots; its key matches no pre-token.
        self._keys = np.zeros((_MOST_REMEMBERED, 2), np.uint64)
        self.ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(2, np.int64))

    def entries(
        self, pre_tokens: RaggedArray, merge: Callable[[pa.Array], RaggedArray]
    ) -> np.ndarray:
        """Return each pre-token's row index in ``ids``. Cache misses are deduplicated, then merged."""
        starts = pre_tokens.offsets[:-1]
        lengths = pre_tokens.lengths
        head = pack_uint64(pre_tokens.values, starts, lengths)
        tail = pack_uint64(pre_tokens.values, starts + 8, lengths - 8) << 8
        tail |= np.minimum(lengths, _LONGEST_REMEMBERED + 1).view(np.uint64)
        slots = (mix64(head + 0x1F3D5B79 * tail) >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._entry_of_slot[slots]
        cached_keys = self._keys.take(entries, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != head) | (cached_keys[:, 1] != tail)
        )

        encoded_misses = pre_tokens.take(misses).to_binary().dictionary_encode()
        entries[misses] = self.ids.size + np.asarray(encoded_misses.indices)
        cacheable = misses[
            (entries[misses] < len(self._keys))
            & (lengths[misses] <= _LONGEST_REMEMBERED)
        ]
        self._entry_of_slot[slots[cacheable]] = entries[cacheable]
        self._keys[entries[cacheable]] = np.stack(
            [head[cacheable], tail[cacheable]], axis=1
        )
        self.ids = RaggedArray.stack(self.ids, merge(encoded_misses.dictionary))
        return entries


class Encoder:
    """BPE encoder that matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding."""

    def __init__(
        self,
        tokenizer_json: str,
        merger_factory: Callable[
            [str], Callable[[RaggedArray], RaggedArray]
        ] = LibraryBpeMerger,
    ):
        specials = {
            token["content"].encode(): token["id"]
            for token in json.loads(tokenizer_json)["added_tokens"]
        }
        self._pre_tokenizer = PreTokenizer(list(specials))
        self._specials = pa.array(list(specials), pa.binary())
        self._special_ids = RaggedArray(
            np.array(list(specials.values()), np.uint32), np.arange(len(specials) + 1)
        )
        self._merges = merger_factory(tokenizer_json)
        self._memory = _PreTokenCache()

    def _merge(self, pre_tokens: pa.Array) -> RaggedArray:
        merged = self._merges(RaggedArray.from_binary(pre_tokens))
        special_indices = np.asarray(
            pc.index_in(pre_tokens, self._specials).fill_null(-1)
        )
        rows = np.where(
            special_indices < 0, np.arange(merged.size), merged.size + special_indices
        )
        return RaggedArray.stack(merged, self._special_ids).take(rows)

    def _look_up(self, column: pa.Array) -> RaggedArray:
        """Return the cache entry indices of each text's pre-tokens."""
        if (
            self._memory.ids.size > _MOST_REMEMBERED
            or len(self._memory.ids.values) > 8 * _MOST_REMEMBERED
        ):
            self._memory = _PreTokenCache()
        texts = RaggedArray.from_binary(column)
        pre_tokens = self._pre_tokenizer.split(texts)
        entries = self._memory.entries(pre_tokens, self._merge)
        return RaggedArray(entries, np.searchsorted(pre_tokens.offsets, texts.offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        entries = self._look_up(texts)
        return RaggedArray(
            self._memory.ids.lengths.take(entries.values), entries.offsets
        ).sums()

    def encode(self, texts: pa.Array, end_id: int, dtype="<u4") -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        entries = self._look_up(texts)
        ids = self._memory.ids.take(entries.values)
        offsets = ids.offsets[entries.offsets]
        terminated_ids = np.insert(
            ids.values.astype(dtype, copy=False), offsets[1:], end_id
        )
        return RaggedArray(terminated_ids, offsets + np.arange(len(offsets)))
