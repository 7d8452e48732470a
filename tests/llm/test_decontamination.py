"""Test benchmark decontamination against a brute-force n-gram search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    reference_contamination,
    random_text,
)
from tests.support.compare import assert_rows, table
from waybill.llm import decontamination
from waybill.llm.aho_corasick import WordAutomaton
from waybill.llm.arrays import offsets
from waybill.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PATTERNS = st.lists(st.lists(st.sampled_from("ab"), min_size=1, max_size=4), max_size=6)
TEXTS = st.lists(
    st.text("aaabbbc", max_size=20).map(lambda text: list(text * 5)), max_size=4
)


@given(PATTERNS, TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_finds_all_matches_within_text_boundaries(patterns, texts):
    automaton, final_states = WordAutomaton.build(
        pa.array(patterns, pa.list_(pa.string()))
    )
    bounds = offsets(list(map(len, texts)))
    expected = {
        (text_offset + start, text_offset + start + len(pattern) - 1, final_state)
        for text_offset, text in zip(bounds, texts)
        for pattern, final_state in zip(patterns, final_states, strict=True)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    words = pa.array([word for text in texts for word in text], pa.large_binary())
    assert sorted(zip(*automaton.occurrences(words, bounds))) == sorted(expected)
    assert len(set(final_states)) == len(set(map(tuple, patterns)))


def test_large_benchmark_builds_single_automaton(spark, monkeypatch):
    sizes, build = [], decontamination._build_matcher
    monkeypatch.setattr(
        decontamination,
        "_build_matcher",
        lambda windows: sizes.append(len(windows)) or build(windows),
    )
    patterns = benchmark_windows(
        table(
            spark,
            ITEMS_SCHEMA,
            *[(item_id, random_text(item_id, 59)) for item_id in range(5000)],
        )
    )
    docs = corpus(
        spark,
        [(1, f"before {random_text(4321, 30)} after"), (2, random_text("clean", 500))],
    )
    result_df = find_contamination(docs, patterns)
    assert_rows(
        result_df.selectExpr("n_hit", "concat_ws(',', item_ids)"),
        [(30, "4321"), (0, "")],
    )
    assert sizes == [250_000]


@pytest.mark.parametrize(
    "pattern_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_matches_brute_force_on_edge_cases(spark, pattern_bytes):
    items = [
        (item_id, random_text(item_id, 7, vocabulary=4)) for item_id in range(8, 13)
    ]
    items += [
        (1, "THERE, twice!"),
        (2, None),
        (3, "?!"),
        (None, "without an id"),
        (4, "語"),
        (5, "there twice"),
    ]
    rows = [
        (doc_id, random_text(100 + doc_id, 40, vocabulary=4)) for doc_id in range(30)
    ]
    rows += [
        (50, f"{random_text(1, 300_000)} there-twice"),
        (51, "anywhere twice"),
        (52, "there"),
        (53, "twice"),
        *EDGE_CASE_ROWS,
    ]
    patterns = benchmark_windows(table(spark, ITEMS_SCHEMA, *items, items[0]), 4)
    actual = find_contamination(
        corpus(spark, rows), patterns, pattern_bytes=pattern_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row, (n_words, hit_positions, item_ids) in zip(
        actual, reference_contamination([row.text for row in actual], items, 4)
    ):
        assert (row.n_words, row.n_hit, row.item_ids, row.earlier_hits) == (
            n_words,
            len(hit_positions),
            item_ids,
            "extra",
        )
        assert {
            position
            for span in row.hits
            for position in range(span.first_word, span.last_word + 1)
        } == hit_positions


def test_offsets_index_original_text(spark):
    # Synthetic benchmark item.
    benchmark = table(
        spark,
        "item_id string, question string, answer string",
        ("q1", "Which café won?", "The red one"),
    )
    text = "\U0001f642 Quiz: WHICH   café... won?! Hint über alles: the (red) one."
    patterns = benchmark_windows(benchmark, text_columns=["question", "answer"])
    (row,) = find_contamination(corpus(spark, [(1, text)]), patterns).collect()
    assert [text[span.start : span.end] for span in row.hits] == [
        "WHICH   café... won",
        "the (red) one",
    ]
    assert row.item_ids == ["q1"]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = corpus(spark, [(1, "a leaked line"), (2, "a clean line"), (3, None)])
    clean_df = drop_contaminated(
        docs, benchmark_windows(table(spark, ITEMS_SCHEMA, (1, "leaked line")))
    )
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "n_hit"), [(2, "extra"), (3, "extra")])


def test_empty_tables(spark):
    empty_patterns = benchmark_windows(table(spark, ITEMS_SCHEMA))
    assert_rows(
        find_contamination(corpus(spark, [(1, "two words")]), empty_patterns).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )
    assert find_contamination(corpus(spark, []), empty_patterns).collect() == []
