"""Test the CRF against exhaustive enumeration and the tagger on held-out texts. All insults are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support.compare import assert_rows, table
from waybill.llm.crf import ChainCrf, Sequences
from waybill.llm.toxicity import SampleLimits, ToxicityTagger

INSULTS = ["blorg", "snérkface", "zibbet"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_crf_and_sequences(lengths, seed=0):
    """Build a randomly initialized CRF and sequences with one unique feature per token."""
    tokens = np.arange(sum(lengths))
    model = ChainCrf(np.random.default_rng(seed).normal(0, 2, 5 + len(tokens)))
    return model, Sequences(np.cumsum([0, *lengths]), tokens, tokens)


def tagging_probabilities(model, start, stop):
    taggings = list(product((0, 1), repeat=stop - start))
    scores = [
        np.dot(tags, model.bias + model.weights[start:stop])
        + sum(model.transitions[pair] for pair in pairwise(tags))
        for tags in taggings
    ]
    return dict(zip(taggings, np.exp(scores) / np.exp(scores).sum()))


def test_marginals_equal_the_sum_over_all_taggings():
    model, sequences = make_crf_and_sequences([0, 1, 7, 0, 5, *[9] * 16, 0])
    expected = [
        sum(
            np.multiply(tags, prob)
            for tags, prob in tagging_probabilities(model, *bounds).items()
        )
        for bounds in pairwise(sequences.bounds)
    ]
    assert model.marginals(sequences) == pytest.approx(np.concatenate(expected))


def test_evidence_propagates_through_long_chain_with_strong_self_transitions():
    model = ChainCrf(np.array([9.0, 0, 0, 9, 0, 30]))
    marginals = model.marginals(
        Sequences(np.array([0, 1000]), np.array([0]), np.array([0]))
    )
    assert marginals == pytest.approx(0.5 + 0.5 * np.tanh(4.5) ** np.arange(1000))


def test_log_likelihood_gradient_matches_finite_differences():
    (model, sequences), tags = make_crf_and_sequences([4, 3]), np.array(
        [0, 1, 1, 0, 1, 0, 0]
    )

    def log_likelihood(parameters):
        bounds = pairwise(sequences.bounds)
        return sum(
            np.log(tagging_probabilities(ChainCrf(parameters), a, b)[tuple(tags[a:b])])
            for a, b in bounds
        )

    steps = np.eye(len(model.parameters)) * 1e-6
    expected = [
        (
            log_likelihood(model.parameters + step)
            - log_likelihood(model.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert model.gradient(sequences, tags) == pytest.approx(expected, abs=1e-6)


def make_document(doc_id):
    """Generate a document's text, inserting two insults into every fourth document."""
    rng = Random(doc_id)
    words = random_text(doc_id, 60, vocabulary=800).split()
    for _ in range(0 if doc_id % 4 else 2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    near_duplicates = [
        (doc_id, f"{make_document(0)} bystander w{doc_id}")
        for doc_id in range(1000, 1040)
    ]
    docs_df = corpus(
        spark,
        [
            *((doc_id, make_document(doc_id)) for doc_id in range(300)),
            *near_duplicates,
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [(0, 0), (1, 0), (900, 1), (901, 0), (903, None), (None, 1), (5000, 1)]
    return ToxicityTagger.from_documents(docs_df, table(spark, LABELS_SCHEMA, *labels))


def test_classifies_held_out_documents_and_tags_toxic_words(spark, tagger):
    for row in tagger.tag(
        corpus(spark, [(doc_id, make_document(doc_id)) for doc_id in range(300, 400)])
    ).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        tagged_words = [
            word
            for span in row.toxic_spans
            for word in row.text[span.start : span.end].split()
        ]
        assert tagged_words == [word for word in row.text.split() if word in INSULTS]


def test_long_texts_edge_cases_and_benign_words_seen_only_in_toxic_duplicates(
    spark, tagger
):
    clean_text = random_text(1, 300_000, vocabulary=100_000)
    docs_df = corpus(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} «SNÉRKFACE»"),
            (3, "a bystander"),
            *EDGE_CASE_ROWS,
        ],
    )
    actual = tagger.tag(docs_df).collect()
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 2)
        for row in actual
    )
    assert [
        row.text[span.start : span.end] for row in actual for span in row.toxic_spans
    ] == ["SNÉRKFACE"]
    assert {row.score for row in actual if row.doc_id in (900, 901, 902)} == {0}
    filtered_df = tagger.drop_toxic(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(actual) - 1,
    )


def test_learns_context_from_labelled_spans(spark):
    rows = []
    for seed in range(40):
        prefix = f"é {random_text(seed, 9)} "
        rows += [
            (f"{prefix}soggy turnip w1", [(len(prefix), len(prefix) + 12)]),
            (f"{prefix}boiled turnip soggy w2", []),
        ]
    labelled_df = table(
        spark,
        "text string, spans array<struct<start: int, end: int>>",
        *rows,
        (None, []),
        ("x", None),
    )
    tagged_df = ToxicityTagger.from_spans(labelled_df).tag(
        corpus(spark, [(1, "a soggy turnip"), (2, "a boiled turnip")])
    )
    assert_rows(
        tagged_df.select("doc_id", "toxic_spans.start", "toxic_spans.end"),
        [(1, [2], [14]), (2, [], [])],
    )


@pytest.mark.parametrize(
    "bound", [SampleLimits(documents=1), SampleLimits(text_bytes=10)], ids=str
)
def test_drops_no_documents_when_training_sample_is_too_small(spark, bound):
    docs_df = corpus(spark, [(doc_id, make_document(doc_id)) for doc_id in range(200)])
    labels_df = table(
        spark, LABELS_SCHEMA, *[(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )
    assert (
        ToxicityTagger.from_documents(docs_df, labels_df, bound)
        .drop_toxic(docs_df)
        .count()
        == 200
    )


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, "?")]], ids=["empty", "wordless"])
def test_tables_without_words(spark, rows):
    docs_df = corpus(spark, rows)
    tagger = ToxicityTagger.from_documents(
        docs_df, table(spark, LABELS_SCHEMA, (1, 1), (2, 0))
    )
    assert_rows(tagger.tag(docs_df).select("score"), [(0.0,)] * len(rows))
