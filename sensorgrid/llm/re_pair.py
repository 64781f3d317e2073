"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids.

Each pass replaces every pair occurrence that does not overlap a more frequent pair. This closely approximates
replacing one pair at a time, but needs only a few dozen vectorized passes instead of one per rule.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sensorgrid.llm.arrays import leftmost_pair_mask, lengths_to_offsets, run_start_mask
from sensorgrid.llm.words import mix64


class Grammar(NamedTuple):
    """A Re-Pair grammar. Terminal ``s`` is token id ``terminals[s]``; each later symbol expands to a pair ``rules[r]``.

    ``expansion_lengths[r]`` is the number of token ids in the full expansion of rule ``r``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_uses: int = 5) -> Grammar:
    """Replace pairs until none can be replaced ``min_uses`` times. Below five uses, a rule costs more than it saves."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    rules = [np.zeros((0, 2), np.int64)]
    lengths = np.ones(len(terminals), np.int64)
    # Pairs of existing symbols never become more frequent, so only recount positions whose pair is frequent or new.
    is_candidate = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(is_candidate[:-1])):
        n_symbols = np.int64(len(lengths))
        keys = sequence.take(positions) * n_symbols + sequence[1:].take(positions)
        key_by_rank, rank_by_position = _rank_pairs(
            keys, positions, len(sequence), min_uses
        )
        is_candidate = rank_by_position > 0
        is_local_max = is_candidate.copy()
        is_local_max[:-1] &= rank_by_position[:-1] >= rank_by_position[1:]
        is_local_max[1:] &= rank_by_position[1:] >= rank_by_position[:-1]
        is_candidate &= ~is_local_max
        positions = np.flatnonzero(is_local_max)
        positions = positions[leftmost_pair_mask(positions)]
        ranks = rank_by_position.take(positions)
        meets_min_uses = np.bincount(ranks, minlength=len(key_by_rank)) >= min_uses
        positions, ranks = _apply_mask(meets_min_uses.take(ranks), positions, ranks)

        rules.append(
            np.stack(np.divmod(key_by_rank[meets_min_uses], n_symbols), axis=1)
        )
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
        sequence[positions] = (n_symbols - 1 + np.cumsum(meets_min_uses)).take(ranks)
        is_candidate[positions] = is_candidate[positions - 1] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence, is_candidate = _apply_mask(keep_mask, sequence, is_candidate)
    return Grammar(
        terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
    )


def _rank_pairs(
    keys: np.ndarray, positions: np.ndarray, sequence_length: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank frequent pairs from 1, rarest first. Return each rank's key and each position's rank (0 if unranked)."""
    position_bits = sequence_length.bit_length()
    if int(keys.max()).bit_length() + position_bits < 64:
        # Sorting keys with their positions packed into the low bits is several times faster than argsort.
        packed = keys << position_bits | positions
        packed.sort()
        keys = packed >> position_bits
        positions = packed & ((1 << position_bits) - 1)
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    frequent_idx = np.flatnonzero(counts >= min_uses)
    # Break ties by hash. With a monotonic order, a long repeat would have only one pair replaced per pass.
    tie_breakers = (mix64(keys[run_starts[frequent_idx]].view(np.uint64)) >> 32).view(
        np.int64
    )
    frequent_idx = frequent_idx[
        np.argsort(counts[frequent_idx] << 32 | tie_breakers, kind="stable")
    ]
    rank_by_pair = np.zeros(len(run_starts), np.int32)
    rank_by_position = np.zeros(sequence_length, np.int32)
    rank_by_pair[frequent_idx] = np.arange(1, len(frequent_idx) + 1)
    rank_by_position[positions] = np.repeat(rank_by_pair, counts)
    return np.append(0, keys[run_starts[frequent_idx]]), rank_by_position


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Filter arrays by ``mask``. Boolean indexing is fast only if it is nearly all true; otherwise use ``take``."""
    if np.count_nonzero(mask) > 0.97 * len(mask):
        return [array[mask] for array in arrays]
    indices = np.flatnonzero(mask)
    return [array.take(indices) for array in arrays]


class Decoder:
    """Random-access grammar decoder. Uses expansion lengths to expand only the rules that overlap a range."""

    def __init__(self, grammar: Grammar):
        self._grammar = grammar
        self._lengths = np.concatenate(
            [np.ones(len(grammar.terminals), np.int64), grammar.expansion_lengths]
        )
        self._starts = lengths_to_offsets(self._lengths[grammar.sequence])
        self._left, self._right = grammar.rules.T.astype(np.int64, order="C")
        self.size = int(self._starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``. Both bounds must be between 0 and ``size``."""
        terminals = self._grammar.terminals
        start_idx = np.searchsorted(self._starts, start, "right") - 1
        end_idx = np.searchsorted(self._starts, end)
        symbols = self._grammar.sequence[start_idx:end_idx].astype(np.int64)
        positions = self._starts[start_idx:end_idx] - start
        decoded = np.empty(end - start, np.int64)
        while len(symbols) and len(decoded):
            # Nonterminals are written too; each is later overwritten by its leftmost descendant within the range.
            decoded[np.maximum(positions, 0)] = symbols
            rules, positions = _apply_mask(
                symbols >= len(terminals), symbols - len(terminals), positions
            )
            left = self._left.take(rules)
            right_starts = positions + self._lengths.take(left)
            in_range = np.concatenate([right_starts > 0, right_starts < len(decoded)])
            symbols = np.concatenate([left, self._right.take(rules)])
            positions = np.concatenate([positions, right_starts])
            symbols, positions = _apply_mask(in_range, symbols, positions)
        return terminals.astype("<u4").take(decoded)
