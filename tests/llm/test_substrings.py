"""Test the suffix automaton and substring deduplication against brute-force implementations."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    remove_repeated_windows,
    random_text,
    split_words,
    sliding_windows,
)
from tests.support.compare import assert_rows
from waybill.llm import substrings
from waybill.llm.substrings import Sharding, remove_repeats
from waybill.llm.suffix_automaton import SuffixAutomaton, join_with_separators

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS)
@settings(deadline=None, database=None)
def test_matching_statistics_and_repeat_lengths(reference, query):
    symbols = join_with_separators(reference)
    automaton = SuffixAutomaton.build(symbols)

    def longest_suffix_length(words, end, min_count):
        suffixes = (tuple(words[start : end + 1]) for start in range(end + 1))
        return max(
            (
                len(suffix)
                for suffix in suffixes
                if sliding_windows(symbols, len(suffix)).count(suffix) >= min_count
            ),
            default=0,
        )

    lengths, states = automaton.matching_statistics(query)
    assert lengths == [
        longest_suffix_length(query, end, 1) for end in range(len(query))
    ]
    for stop, (length, state) in enumerate(zip(lengths, states), 1):
        match_end = automaton.first_end[state] + 1
        assert symbols[match_end - length : match_end] == query[stop - length : stop]
    assert automaton.repeat_lengths() == [
        longest_suffix_length(symbols, end, 2) for end in range(len(symbols))
    ]


def assert_matches_brute_force(spark, rows, window, sharding=Sharding()):
    actual = remove_repeats(corpus(spark, rows), window, sharding=sharding).collect()
    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.text)) for row in actual
    )
    for row, expected_words in zip(
        actual, remove_repeated_windows([row.text for row in actual], window)
    ):
        words = split_words(row.text)
        assert split_words(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed, row.key) == (
            len(words),
            len(words) - len(expected_words),
            "extra",
        )
        for span in row.removed:
            assert (
                split_words(row.text[span.start : span.end])
                == words[span.first_word : span.last_word + 1]
            )


@pytest.mark.parametrize(
    "sharding",
    [Sharding(shard_words=3000), Sharding(3000, 0, 200)],
    ids=["broadcast", "shuffle"],
)
def test_near_duplicates_frequent_passages_long_texts_and_edge_cases(
    spark, at_scale, sharding
):
    rng = Random(1)
    original = random_text(1, 80).split()
    texts = [
        " ".join(word if rng.random() > 0.05 else rng.choice("xy") for word in original)
        for _ in range(60)
    ]
    texts += [random_text(seed, 60, vocabulary=3) for seed in range(8)]
    texts += [
        f"{random_text(2, 9000)}\n{random_text(3, 3000)}",
        f"é {random_text(3, 3000)} é",
        "la " * 5000,
        "p q r " * 900,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 6, sharding)


def test_single_word_window(spark):
    assert_matches_brute_force(spark, [(1, "a b c a"), (2, "d b"), (3, "e")], 1)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(substrings, "window_hashes", lambda hashes, size: hashes * 0)
    assert_matches_brute_force(
        spark, list(enumerate(["a b c d", "e f g h", "x e f g", "i j k l"])), 3
    )


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "Intro.\n\none two\tthree\nEnd  here"),
        (2, "one two three"),
        (3, "One two three"),
        (4, "a b a b a c"),
    ]
    assert_rows(
        remove_repeats(corpus(spark, rows), 3).select(
            "doc_id", "n_removed", "kept_text"
        ),
        [
            (1, 3, "Intro.\n\nEnd  here"),
            (2, 3, ""),
            (3, 0, "One two three"),
            (4, 5, "c"),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, random_text(1, 50))]], ids=["empty", "nothing repeats"]
)
def test_tables_without_repeats(spark, rows):
    assert_matches_brute_force(spark, rows, 35)
