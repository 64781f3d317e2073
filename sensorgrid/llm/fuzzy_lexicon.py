"""Fuzzy matching of words against a lexicon.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes reachable from the
input so far, each with its minimum edit distance. States and transitions are built lazily and cached in a transition
table, which all words in a batch traverse in lockstep. The cost per character is independent of the lexicon size.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from sensorgrid.llm.arrays import RaggedArray, run_start_mask

# Maps each term to its weights at edit distance 0, 1, 2...; distances without a weight do not match.
# A term ending in ``*`` is a stem and matches any suffix. An exact term takes precedence over all other matches,
# so a term with weight 0 allowlists a word that would otherwise be a false positive.
Lexicon = Mapping[str, Sequence[float]]

_DEAD, _START, _UNKNOWN = 0, 1, -1
_TRANSITION_BATCH_SIZE = 256
_MAX_CELLS = 1 << 24


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    number: int
    children: dict[int, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int | None = None
    any_ending: _TrieNode | None = None


class Matches(NamedTuple):
    """Indices of the matched words, with the best term, edit distance and weight for each."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray


def _build_trie(
    terms: Sequence[str], lexicon: Lexicon, letter_ids: np.ndarray
) -> list[_TrieNode]:
    """Build the trie and return its nodes, root first. Each stem links to a wildcard node with a self-loop."""

    def add_node() -> _TrieNode:
        nodes.append(_TrieNode(len(nodes)))
        return nodes[-1]

    nodes = [_TrieNode(0)]
    for term_id, term in enumerate(terms):
        path = [nodes[0]]
        for letter in letter_ids[[*map(ord, term.removesuffix("*"))]].tolist():
            if letter not in path[-1].children:
                path[-1].children[letter] = add_node()
            path.append(path[-1].children[letter])
        if term.endswith("*"):
            wildcard = path[-1].any_ending = add_node()
            wildcard.any_ending = wildcard
            path.append(wildcard)
        path[-1].term = term_id
        for node in path:
            node.budget = max(node.budget, len(lexicon[term]) - 1)
    return nodes


class _LevenshteinNfa:
    """The Levenshtein/trie intersection before determinization. A *position* is ``node.number * levels + edits``."""

    def __init__(self, nodes: list[_TrieNode], num_letters: int):
        self.levels = nodes[0].budget + 1
        self._letters = num_letters
        positions = [(node, edits) for node in nodes for edits in range(self.levels)]
        self.closures = _to_ragged_array(
            [self._closure(*position) for position in positions]
        )
        self._after_any_letter = _to_ragged_array(
            [self._whatever_the_letter(*position) for position in positions]
        )
        edges = {
            node.number * num_letters + letter: child
            for node in nodes
            for letter, child in node.children.items()
        }
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._edge_ends = np.array([child.number for child in edges.values()], np.int64)

    def _closure(self, node: _TrieNode, edits: int) -> list[int]:
        """Return a position's epsilon closure: itself and all positions reached by deletions or entering a wildcard."""
        if edits > node.budget:
            return []
        reachable = [node.number * self.levels + edits]
        for child in node.children.values() if edits < node.budget else ():
            reachable += self._closure(child, edits + 1)
        if node.any_ending not in (None, node):
            reachable += self._closure(node.any_ending, edits)
        return reachable

    def _whatever_the_letter(self, node: _TrieNode, edits: int) -> list[int]:
        """Return the positions reachable on any letter through a wildcard match, insertion or substitution."""
        if node.any_ending is node:
            return self._closure(node, edits)
        targets = (node, *node.children.values()) if edits < node.budget else ()
        return [
            position
            for target in targets
            for position in self._closure(target, edits + 1)
        ]

    def follow(self, states: RaggedArray, letters: np.ndarray) -> RaggedArray:
        """Advance each state by its letter and return the sorted positions, keeping the fewest edits per node."""
        rows = states.owners(np.int64)
        node_ids, edits = np.divmod(states.values.astype(np.int64), self.levels)
        edge_ids = self._edges.get_indexer(node_ids * self._letters + letters[rows])
        has_edge = edge_ids >= 0
        matched = self.closures.take(
            self._edge_ends[edge_ids[has_edge]] * self.levels + edits[has_edge]
        )
        reached = RaggedArray.stack(matched, self._after_any_letter.take(states.values))
        keys = (
            np.repeat(np.concatenate([rows[has_edge], rows]), reached.lengths)
            * self.closures.size
            + reached.values
        )
        keys.sort()
        rows, positions = np.divmod(
            keys[run_start_mask(keys // self.levels)], self.closures.size
        )
        return RaggedArray.of_lengths(
            positions.astype(np.int32), np.bincount(rows, minlength=states.size)
        )


def _to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.fromiter(chain.from_iterable(rows), np.int32),
        np.fromiter(map(len, rows), np.int64),
    )


class LexiconAutomaton:
    def __init__(self, lexicon: Lexicon):
        self.terms = sorted(lexicon)
        alphabet = sorted({ord(letter) for term in self.terms for letter in term})
        # Characters outside the lexicon's alphabet are equivalent and all map to letter 0.
        self._letter_of = np.zeros(0x110000, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._letters = len(alphabet) + 1
        nodes = _build_trie(self.terms, lexicon, self._letter_of)
        self._positions = _LevenshteinNfa(nodes, self._letters)
        self._rank_matches(nodes, lexicon)
        self._forget_states()

    def _rank_matches(self, nodes: list[_TrieNode], lexicon: Lexicon) -> None:
        """Rank the accepting positions, preferring an exact term, then the highest weight, then the longest term."""
        ranked = sorted(
            (
                edits == 0 and node.any_ending is not node,
                weight,
                len(self.terms[node.term]),
                -node.term,
                edits,
                node_id,
            )
            for node_id, node in enumerate(nodes)
            if node.term is not None
            for edits, weight in enumerate(lexicon[self.terms[node.term]])
        )
        self._rank = np.zeros(self._positions.closures.size, np.int32)
        for rank, (*_, edits, node_id) in enumerate(ranked, 1):
            self._rank[node_id * self._positions.levels + edits] = rank
        matches = [
            (0, 0, 0.0),
            *(
                (-neg_term_id, edits, weight)
                for _, weight, _, neg_term_id, edits, _ in ranked
            ),
        ]
        self._term_of_rank, self._edits_of_rank, self._weight_of_rank = map(
            np.array, zip(*matches)
        )

    def _forget_states(self) -> None:
        self._numbers, self._states, self._cells = {}, [], 0
        self._best_rank, self._table = array("i"), array("i")
        self._numbered(
            RaggedArray.stack(
                _to_ragged_array([[]]), self._positions.closures.take(np.array([0]))
            )
        )

    def _numbered(self, states: RaggedArray) -> list[int]:
        """Return the state id of each set of positions, adding a transition table row for each new state."""
        state_ids = []
        for positions in states.rows():
            key = positions.tobytes()
            state_ids.append(self._numbers.setdefault(key, len(self._states)))
            if state_ids[-1] == len(self._states):
                self._states.append(key)
                self._best_rank.append(self._rank[positions].max(initial=0))
                self._table.extend(array("i", [_UNKNOWN]) * self._letters)
                self._cells += len(positions) + self._letters
        return state_ids

    def _move(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        transitions = states * np.int64(self._letters) + letters
        uncached = np.unique(
            transitions[np.asarray(self._table)[transitions] == _UNKNOWN]
        )
        for start in range(0, len(uncached), _TRANSITION_BATCH_SIZE):
            batch = uncached[start : start + _TRANSITION_BATCH_SIZE]
            sources = pa.array(
                [self._states[state] for state in (batch // self._letters).tolist()],
                pa.binary(),
            )
            reached = self._positions.follow(
                RaggedArray.from_binary(sources, np.int32), batch % self._letters
            )
            targets = self._numbered(reached)
            np.asarray(self._table)[batch] = targets
        return np.asarray(self._table)[transitions]

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Matches:
        """Match the words ``code_points[starts[i]:ends[i]]``, which must be non-empty. Omit matches of weight 0."""
        if self._cells > _MAX_CELLS:
            self._forget_states()
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        cursors = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_ids):
            final_states[word_ids] = states = self._move(
                states, self._letter_of.take(code_points.take(cursors))
            )
            active = np.flatnonzero(
                (states != _DEAD) & (cursors + 1 < ends.take(word_ids))
            )
            word_ids = word_ids.take(active)
            cursors = cursors.take(active) + 1
            states = states.take(active)
        ranks = np.asarray(self._best_rank).take(final_states)
        matched = np.flatnonzero(self._weight_of_rank.take(ranks) > 0)
        best = (
            column[ranks[matched]]
            for column in (
                self._term_of_rank,
                self._edits_of_rank,
                self._weight_of_rank,
            )
        )
        return Matches(matched, *best)
