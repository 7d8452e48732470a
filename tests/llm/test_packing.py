"""Test that token ids match the tokenizers library and that sequence packing respects capacity limits."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text, sequence_lengths
from tests.support.compare import assert_rows, table
from waybill.llm.bpe import ByteBpe
from waybill.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    pack,
    token_pieces,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'sa1é!<語\u00a0\u3000\u0085\x1c\x00",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "\U0001f642",
]


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return ByteBpe.from_file(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_ids_match_tokenizers_library(bpe, ids_of):
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    @example(["\n" * 1_100_000 + "x", "a" * 70_000])
    @settings(deadline=None, database=None, max_examples=300)
    def assert_ids_match(texts):
        ids, bounds = bpe.encode(pa.array(texts), 0)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == list(map(ids_of, texts))

    assert_ids_match()


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_splits_only_long_documents_with_remainder_first(spark, bpe, ids_of):
    rows = [
        (1, " a" * 15),
        (2, " a" * 16),
        (3, " a" * 31),
        (4, random_text(1, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(ids_of(text), "<u4")
        starts = [0, *range((len(ids) - 1) % 16 + 1, len(ids), 16)]
        pieces = np.split(ids, starts[1:])
        expected += [
            (doc_id, i, starts[i], len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    assert_rows(token_pieces(corpus(spark, rows), bpe, 16), expected)


def test_sequences_contain_each_document_at_its_offset(spark, bpe, ids_of):
    texts = dict(enumerate(random_text(seed, seed) for seed in range(15)))
    sequences = assemble_sequences(
        pack(token_pieces(corpus(spark, texts.items()), bpe, 64), Capacity(64))
    ).collect()
    actual = {
        doc_id: ids.tolist()
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    }
    assert actual == {doc_id: ids_of(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize(
    "capacity", [Capacity(100), Capacity(100, 4), Capacity(100, 9, 3600)], ids=str
)
def test_packing_respects_capacity_with_high_utilization(spark, rule, capacity):
    rng = Random(0)
    lengths = [
        min(capacity.longest_piece, math.ceil(rng.expovariate(1 / 25)))
        for _ in range(3000)
    ]
    pieces_df = table(
        spark,
        "length int, offset string",
        *[(length, "replaced") for length in lengths],
    )
    sequences = sequence_lengths(
        pack(pieces_df, capacity, rule=rule, shard_pieces=1000).collect()
    )
    assert sorted(length for seq in sequences for length in seq) == sorted(lengths)
    utilization = (
        np.array(
            [
                (sum(seq), len(seq), sum(length**2 for length in seq))
                for seq in sequences
            ]
        )
        / capacity.vector
    )
    assert utilization.max() <= 1
    assert utilization.mean(axis=0).max() > (
        0.99 if capacity == Capacity(100) else 0.75
    )


def test_weights_select_among_feasible_bins():
    lengths = np.array([7, 4, 1, 1, 1])
    capacity = Capacity(10, 4)
    assert best_fit(lengths, capacity, "norm", (1, 0, 0))[0].tolist() == [0, 1, 0, 0, 0]
    lengths = np.array([2, 2, 7, 1])
    assert best_fit(lengths, capacity, "norm", (1, 0, 0))[0].tolist() == [0, 0, 2, 2]
    assert best_fit(lengths, capacity, "dot", (0, 1, 0))[0].tolist() == [0, 0, 2, 0]


@pytest.mark.parametrize("length", [None, 2049, -1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(table(spark, "length int", 5, length))


def test_empty_table(spark, bpe):
    assert pack(token_pieces(corpus(spark, []), bpe)).collect() == []
