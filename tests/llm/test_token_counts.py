"""Test unigram token counts against brute-force segmentation and the tokenizers library."""

from functools import cache
from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_ROWS, corpus
from tests.support.compare import assert_rows
from waybill.llm import token_counts
from waybill.llm.token_counts import UnigramVocabulary, count_tokens

# 'ab' has the same cost as 'a' plus 'b', and 'c' appears only as part of a longer piece.
SCORES = {
    "▁": -2,
    "a": -1,
    "b": -2,
    "ab": -3,
    "▁a": -2.5,
    "▁ab": -6,
    "bab": -3.5,
    "abca": -4,
    "é": -3,
    "aaaa": -3.75,
}


@cache
def cheapest(word):
    if not word:
        return 0, 0
    prefixes = [
        (len(piece), -score, 1)
        for piece, score in SCORES.items()
        if word.startswith(piece)
    ]
    prefixes.append((1, 16, len(word[0].encode())))
    return min(
        (cost + cheapest(word[size:])[0], count + cheapest(word[size:])[1])
        for size, cost, count in prefixes
    )


def test_matches_brute_force_on_shared_prefixes_ties_and_edge_cases(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices("aaaabbbcé語  \n▁", k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        "".join(rng.choices("aabc", k=size)) for size in (126, 127, 128, 129, 200)
    ] + ["ab aab " * 400_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        best = (
            [cheapest(f"▁{word}") for word in text.replace("▁", " ").split(" ")]
            if text
            else []
        )
        expected.append(
            (
                doc_id,
                len(best),
                sum(count for _, count in best),
                -1.0 * sum(cost for cost, _ in best),
            )
        )
    counts_df = count_tokens(corpus(spark, rows), UnigramVocabulary.from_scores(SCORES))
    assert_rows(
        counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_probability"),
        expected,
    )


def test_counts_tokens_across_multiple_chunks_of_a_batch(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_CHUNK_BYTES", 100)
    docs_df = corpus(
        spark, [(size, " ".join(["éab"] * size)) for size in range(40)]
    ).coalesce(1)
    counts_df = count_tokens(docs_df, UnigramVocabulary.from_scores(SCORES))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"), [(size, 3 * size) for size in range(40)]
    )


def test_very_long_word(spark):
    counts_df = count_tokens(
        corpus(spark, [(1, "a" * 200_001)]), UnigramVocabulary.from_scores(SCORES)
    )
    assert counts_df.first().n_tokens == 50_001


def test_matches_tokenizers_library_on_real_vocabulary(spark, sample, tokenizer_dir):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    pieces = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    pieces += [(piece, -cost / 2**20) for piece, cost in vocabulary.costs.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    rows = [
        (row["doc_id"], row["text"].strip())
        for row in sample.rows("documents")
        if row["text"]
    ]
    expected = [(doc_id, len(tokenizer.encode(text).ids)) for doc_id, text in rows]
    assert_rows(
        count_tokens(corpus(spark, rows), vocabulary).select("doc_id", "n_tokens"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "only null"])
def test_tables_without_text(spark, rows):
    counts_df = count_tokens(corpus(spark, rows), UnigramVocabulary.from_scores(SCORES))
    assert_rows(counts_df.select("n_tokens"), [(0,)] * len(rows))
