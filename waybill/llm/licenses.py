"""Detect licences in text using a word-level generalised suffix automaton built from licence templates.

Streaming a text through the automaton produces its matching statistics, which give the maximal matches against every
template. Matches that appear in the same order in the text and a template are chained, so notices with substituted
names or edited words are still detected. The scan runs within each partition and requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.functions.columns import named
from waybill.llm.arrays import (
    range_mask,
    offsets,
    row_indices,
    runs,
    build_struct_lists,
)
from waybill.llm.frames import with_struct_fields, make_text_udf
from waybill.llm.license_templates import TEMPLATES, Template
from waybill.llm.suffix_automaton import SuffixAutomaton, join_with_separators
from waybill.llm.words import (
    ALPHANUMERIC,
    SPAN_FIELDS,
    HashIndex,
    TokenizedTexts,
    encode_utf8,
    window_hashes,
)

_RESULT = f"n_words bigint, licenses array<struct<{SPAN_FIELDS}, template: int, label: string, coverage: double>>"


class _Match(NamedTuple):
    """A word span [`first`, `stop`) that matches `size` words of a template, ending at its offset `template_stop`."""

    first: int
    stop: int
    template: int
    template_stop: int
    size: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text_column: str = "text",
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of matched spans with their `template` index, `label` and `coverage`.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters delimit words. Templates that require full
    coverage are reported at every occurrence. For other templates, matches of at least `min_match` words are chained
    across gaps of up to `max_gap` words. Overlapping chains are resolved by the highest count of matched minus missing
    words, with ties broken by template order.

    Null and empty texts produce no words or licences, and long texts are not truncated. Duplicate rows get identical
    results. Empty input produces empty output. Input columns with the same names as output columns are overwritten.
    """
    scanner = _Scanner(templates, min_match, max_gap)
    return with_struct_fields(
        docs, make_text_udf(scanner.scan, _RESULT)(named(text_column))
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], min_match: int, max_gap: int
    ) -> None:
        words = TokenizedTexts(
            [template.text.encode().lower() for template in templates], ALPHANUMERIC
        )
        if not templates or not words.counts.all() or min_match < 1:
            raise ValueError(
                "a scan needs templates, each with words, and matches of at least one word"
            )
        self.templates = templates
        self.sizes = words.counts.tolist()
        self.min_match = min_match
        self.max_gap = max_gap
        self.shortest = min(min_match, *self.sizes)
        self.seeds = HashIndex(
            window_hashes(words.hashes(), self.shortest)[
                words.starts_window(self.shortest)
            ]
        )

        tokens = words.cut(np.arange(len(words)), np.arange(len(words)))
        self.symbols = join_with_separators(
            tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        )
        self.automaton = SuffixAutomaton.build(self.symbols)
        separators = offsets(words.counts + 1)
        self.separators = separators.tolist()
        self.template_at = row_indices(separators).tolist()
        self.ends: dict[int, list[int]] = defaultdict(list)
        for position, state in enumerate(self.automaton.place_states()):
            while self.automaton.length[state] >= self.shortest:
                self.ends[state].append(position)
                state = self.automaton.link[state]

    def scan(self, texts: pa.Array) -> list:
        """Return the word counts and licence spans for a batch of texts."""
        words = TokenizedTexts(
            [text.lower() for text in encode_utf8(texts)], ALPHANUMERIC
        )
        # Only scan regions covered by seed hits; matches elsewhere cannot reach the minimum length.
        seeds, _ = self.seeds.find(window_hashes(words.hashes(), self.shortest))
        seed_mask = range_mask(
            len(words), seeds, np.minimum(seeds + self.shortest, len(words))
        )
        first_words, last_words = runs(seed_mask, words.bounds)
        matches_by_row = defaultdict(list)
        for row, first, last in zip(
            words.text_of(first_words).tolist(),
            first_words.tolist(),
            last_words.tolist(),
        ):
            word_indices = np.arange(first, last + 1)
            matches_by_row[row] += self._maximal_matches(
                words.cut(word_indices, word_indices), first
            )

        spans = [
            span
            for row_matches in matches_by_row.values()
            for span in sorted(self._spans(row_matches))
        ]
        first, stop, template, _, size = (
            np.array(spans, np.int64).reshape(-1, len(_Match._fields)).T
        )
        rows, (start, end) = words.text_of(first), words.characters(first, stop - 1)
        licenses = build_struct_lists(
            len(texts),
            rows,
            first_word=first - words.bounds[rows],
            last_word=stop - 1 - words.bounds[rows],
            start=start,
            end=end,
            template=template,
            label=pa.array(
                [self.templates[index].label for index in template], pa.string()
            ),
            coverage=size / np.take(self.sizes, template),
        )
        return [words.counts, licenses]

    def _maximal_matches(
        self, words: list[bytes], word_offset: int
    ) -> Iterator[_Match]:
        """Yield every match between `words` and a template that cannot be extended in either direction."""
        lengths, states = self.automaton.matching_statistics(words)
        for stop, (size, state, next_word) in enumerate(
            zip(lengths, states, [*words[1:], None]), word_offset + 1
        ):
            seen = set()
            # Follow suffix links to find the additional end positions of shorter matches.
            while size >= self.shortest:
                for position in self.ends[state]:
                    if position not in seen and self.symbols[position + 1] != next_word:
                        seen.add(position)
                        template = self.template_at[position]
                        yield _Match(
                            stop - size,
                            stop,
                            template,
                            position - self.separators[template],
                            size,
                        )
                state = self.automaton.link[state]
                size = self.automaton.length[state]

    def _spans(self, matches: list[_Match]) -> Iterator[_Match]:
        """Yield one text's exact phrase matches and its best non-overlapping chains that meet `min_coverage`."""
        matches_by_template = defaultdict(list)
        for match in sorted(matches):
            is_full_match = match.size == self.sizes[match.template]
            if self.templates[match.template].min_coverage >= 1:
                yield from [match] * is_full_match
            elif is_full_match or match.size >= self.min_match:
                matches_by_template[match.template].append(match)
        chains = [
            chain
            for template, template_matches in matches_by_template.items()
            for chain in self._chains(template_matches)
            if chain.size / self.sizes[template]
            >= self.templates[template].min_coverage
        ]
        covered_positions: set[int] = set()
        for chain in sorted(
            chains,
            key=lambda chain: (
                self.sizes[chain.template] - 2 * chain.size,
                chain.template,
            ),
        ):
            if covered_positions.isdisjoint(range(chain.first, chain.stop)):
                covered_positions.update(range(chain.first, chain.stop))
                yield chain

    def _chains(self, matches: list[_Match]) -> Iterator[_Match]:
        """Yield the highest-coverage chain ending at each match, given one template's matches in text order."""
        active_chains: list[_Match] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.first - chain.stop <= self.max_gap
            ]
            best = match
            for chain in active_chains:
                added_words = min(
                    match.size,
                    match.stop - chain.stop,
                    match.template_stop - chain.template_stop,
                )
                template_gap = match.template_stop - match.size - chain.template_stop
                if (
                    added_words > 0
                    and template_gap <= self.max_gap
                    and chain.size + added_words > best.size
                ):
                    best = match._replace(
                        first=chain.first, size=chain.size + added_words
                    )
            active_chains.append(best)
            yield best
