"""Test license detection against a brute-force phrase search and on notices modified for testing."""

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    plain_words,
    random_text,
    sliding_windows,
)
from tests.support.compare import assert_rows
from waybill.llm.license_templates import TEMPLATES, Template
from waybill.llm.licenses import scan_licenses

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.min_coverage < 1
}


def test_finds_all_phrase_matches_including_overlaps(spark):
    phrases = ["w0 w0 w0", "w0 w1 w0", "w1 w0", "w2 w0 w1 w0 w2", "twice", "W0-w0, w0"]
    rows = [
        *((n, random_text(n, 50, vocabulary=3)) for n in range(20)),
        (50, f"{random_text(1, 300_000)} TWICE"),
        *EDGE_CASE_ROWS,
    ]
    actual = scan_licenses(
        corpus(spark, rows), [Template("any", phrase) for phrase in phrases]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = plain_words(row.text)
        expected = [
            (start, template_index)
            for template_index, phrase in enumerate(map(plain_words, phrases))
            for start, window in enumerate(sliding_windows(words, len(phrase)))
            if window == tuple(phrase)
        ]
        assert row.n_words == len(words)
        assert sorted(
            (span.first_word, span.template) for span in row.licenses
        ) == sorted(expected)


def test_edited_notice_matches_as_single_span(spark):
    notice = (
        NOTICES["mit"]
        .replace("any person", "Zoë or anyone else")
        .replace("merge, ", "")
        .replace("\n", "\n// ")
    )
    text = f"Überblick.\n// {notice}\nint main() {{}}"
    ((span,),) = scan_licenses(corpus(spark, [(1, text)])).select("licenses").first()
    n_words = len(plain_words(NOTICES["mit"]))
    assert (span.label, span.coverage) == (
        "mit",
        pytest.approx((n_words - 3) / n_words),
    )
    assert text[span.start : span.end] == notice.removesuffix(".")


def test_distinguishes_similar_notices(spark):
    result_df = scan_licenses(
        corpus(spark, NOTICES.items(), "expected string, text string")
    )
    assert_rows(
        result_df.selectExpr("expected", "array_distinct(licenses.label)"),
        [(name, [name]) for name in NOTICES],
    )


def test_partial_matches_chain_only_in_order_and_within_max_gap(spark):
    words = plain_words(NOTICES["isc"])
    head = " ".join(words[:16])
    tail = " ".join(words[16:])
    texts = [
        f"{head} {random_text(1, 12)} {tail}",
        f"{head} {random_text(1, 13)} {tail}",
        f"{tail} {head}",
        f"{head} {tail} " * 2,
    ]
    result_df = scan_licenses(corpus(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "licenses.label"),
        [(0, ["isc"]), (1, []), (2, []), (3, ["isc", "isc"])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "only null"])
def test_tables_without_text(spark, rows):
    assert_rows(
        scan_licenses(corpus(spark, rows)).select("n_words", "licenses"),
        [(0, [])] * len(rows),
    )
