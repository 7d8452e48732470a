"""A word-level Aho-Corasick automaton (Aho and Corasick, 1975)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import list_offsets, offsets, row_indices

_SYMBOL_BITS = 32
# Input is split into lanes for vectorized scanning. This is the lane length as a multiple of the longest pattern.
_LANE_DEPTHS = 8


class WordAutomaton(NamedTuple):
    """Finds all matches of many word sequences in a single pass, using at most one 16-byte state per pattern word.

    A word's symbol is its 1-based index in `vocabulary`, or 0 if it is out of vocabulary. State 0 is the root, and
    `edges[n]` packs the parent state and symbol that lead to state `n + 1`. States at depth `d + 1` start at
    `levels[d]`. A state's `failure` link points to its longest proper suffix that is also a state, and its `output`
    link points to its longest suffix that is a complete pattern, or 0 if there is none.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    levels: np.ndarray
    failure: np.ndarray
    output: np.ndarray

    @classmethod
    def build(cls, patterns: pa.Array) -> tuple[WordAutomaton, np.ndarray]:
        """Build an automaton from non-empty word lists and return it with the final state of each pattern."""
        bounds = list_offsets(patterns)
        words = patterns.flatten().dictionary_encode()
        symbols = words.indices.to_numpy() + 1
        sizes = np.diff(bounds)
        states = np.zeros(len(patterns), np.int64)
        level_edges = []
        for depth in range(sizes.max(initial=1)):
            active = np.flatnonzero(sizes > depth)
            edges, inverse = np.unique(
                _edge_key(states[active], symbols[bounds[active] + depth]),
                return_inverse=True,
            )
            states[active] = 1 + sum(map(len, level_edges)) + inverse
            level_edges.append(edges)

        levels = 1 + offsets(list(map(len, level_edges)))
        failure, output = np.zeros((2, levels[-1]), np.int32)
        automaton = cls(
            words.dictionary.cast(pa.large_binary()),
            np.concatenate(level_edges),
            levels,
            failure,
            output,
        )
        output[states] = states
        for edges, (start, stop) in zip(
            level_edges[1:], pairwise(levels[1:]), strict=True
        ):
            parents, last_symbols = np.divmod(edges, 1 << _SYMBOL_BITS)
            failure[start:stop] = automaton._step(failure[parents], last_symbols)
            output[start:stop] = np.maximum(
                output[start:stop], output[failure[start:stop]]
            )
        return automaton, states

    def occurrences(
        self, words: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and final state of each match. `bounds` delimits the texts."""
        # Separate texts with symbol 0, which resets to the root just like an out-of-vocabulary word.
        positions = np.arange(len(words)) + row_indices(bounds)
        symbols = np.zeros(len(words) + len(bounds), np.int32)
        symbols[positions] = (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        ends = np.arange(len(words))
        states = self.output[self._states(symbols)[positions]]
        matches = [np.empty((2, 0), np.int64)]
        while (match_indices := np.flatnonzero(states)).size:
            matches.append(np.stack([ends[match_indices], states[match_indices]]))
            ends = ends[match_indices]
            states = self.output[self.failure[states[match_indices]]]
        ends, states = np.hstack(matches)
        return ends + 1 - np.searchsorted(self.levels, states, "right"), ends, states

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. Lanes overlap by the longest pattern length, the maximum lookback."""
        max_depth = len(self.levels) - 1
        lane_length = _LANE_DEPTHS * max_depth
        padded = np.pad(symbols, (max_depth, -len(symbols) % lane_length))
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, max_depth + lane_length
        )[::lane_length]
        states = np.zeros(lanes.shape, np.int32)
        for position in range(1, max_depth + lane_length):
            states[:, position] = self._step(
                states[:, position - 1], lanes[:, position]
            )
        return states[:, max_depth:].ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links while there is no matching edge."""
        next_states = np.zeros(len(states), np.int32)
        active = np.flatnonzero(symbols)
        states = states[active]
        while len(active):
            edge_keys = _edge_key(states, symbols[active])
            edge_indices = np.searchsorted(self.edges[:-1], edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            next_states[active[has_edge]] = edge_indices[has_edge] + 1
            needs_fallback = ~has_edge & (states > 0)
            active = active[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states


def _edge_key(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _SYMBOL_BITS | symbols
