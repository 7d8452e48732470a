"""A generalised suffix automaton over words (Blumer et al., 1985), with matching statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# A word (bytes) or a unique separator (int) that marks a sequence boundary.
Symbol = bytes | int


def join_with_separators(sequences: Iterable[Sequence[bytes]]) -> list[Symbol]:
    """Concatenate sequences with a unique separator at each boundary, including both ends. Words are interned."""
    interned: dict[bytes, bytes] = {}
    symbols: list[Symbol] = [0]
    for words in sequences:
        symbols.extend(map(interned.setdefault, words, words))
        symbols.append(len(symbols))
    return symbols


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every substring of its input, with fewer than two states and three transitions per word.

    Each state represents the substrings that share a set of end positions. `length[state]` is the word count of the
    longest one, and `first_end[state]` is their first end position. `moves[state]` holds the outgoing transitions, and
    `link[state]` is the suffix link: the state of their longest suffix with a larger set of end positions.
    """

    moves: list[dict[Symbol, int]]
    link: list[int]
    length: list[int]
    first_end: list[int]

    @classmethod
    def build(cls, symbols: Sequence[Symbol]) -> SuffixAutomaton:
        """Build the automaton from the output of `join_with_separators` in linear time."""
        transitions, link, length, first_end = automaton = cls([{}], [-1], [0], [-1])
        last_state = 0
        for position, symbol in enumerate(symbols):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(position + 1)
            first_end.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last_state))
                == last_state
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last_state] = target
                continue
            # Only the shorter substrings of `target` also end here, so split them into a cloned state.
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
        return automaton

    def matching_statistics(
        self, words: Iterable[bytes]
    ) -> tuple[list[int], list[int]]:
        """Return the length and state of the longest matching substring ending at each word."""
        transitions, link, length, _ = self
        lengths, states = [], []
        state = match_length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = link[state]
                match_length = length[state]
            if target:
                state, match_length = target, match_length + 1
            lengths.append(match_length)
            states.append(state)
        return lengths, states

    def place_states(self) -> list[int]:
        """Return the state of the input prefix ending at each position."""
        return [
            state
            for state in range(1, len(self.moves))
            if self.length[state] == self.first_end[state] + 1
        ]

    def repeat_lengths(self) -> list[int]:
        """Return the length of the longest repeated substring ending at each position."""
        return [self.length[self.link[state]] for state in self.place_states()]
