"""Test the shared corpus helpers: word tokenization, UDF batching, row keys and code serialization for executors."""

import subprocess
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.support import corpus, plain_words, split_words, sliding_windows
from tests.support.compare import assert_rows, get_physical_plan, table
from waybill.llm.frames import with_struct_fields, make_text_udf, with_row_key
from waybill.llm.words import ALPHANUMERIC, NOT_SPACE, TokenizedTexts, window_hashes

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x00aB1-\u00e9\u00a0\U0001f642",
    "longer-than-eight",
    "x" * 40,
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_word_counts_offsets_and_hashes(texts):
    encoded = [text.encode() for text in texts]
    assert TokenizedTexts(encoded, ALPHANUMERIC).counts.tolist() == [
        len(plain_words(text)) for text in texts
    ]
    words = TokenizedTexts(encoded, NOT_SPACE)
    expected_words = [word for text in texts for word in split_words(text)]
    spans = zip(
        words.texts, *words.characters(np.arange(len(words)), np.arange(len(words)))
    )
    assert [texts[row][start:end] for row, start, end in spans] == expected_words
    for size in (1, 2):
        pairs = set(
            zip(
                sliding_windows(expected_words, size),
                window_hashes(words.hashes(), size),
            )
        )
        assert (
            len(pairs)
            == len({window for window, _ in pairs})
            == len({window_hash for _, window_hash in pairs})
        )


def test_text_udf_runs_once_on_batches_of_valid_utf8(spark):
    # The last value is synthetic and deliberately invalid UTF-8.
    df = table(
        spark, "raw binary, seen int", (None, 0), (b"a" * 100, 0), (b"b\xff", 0)
    ).coalesce(1)
    echo_udf = make_text_udf(
        lambda texts: [texts, [len(texts)] * len(texts)],
        "seen string, company int",
        chunk_bytes=50,
    )
    annotated_df = with_struct_fields(df, echo_udf(F.col("raw"))).drop("raw")
    assert get_physical_plan(annotated_df).count("apply(") == 1
    assert_rows(annotated_df, [("", 2), ("a" * 100, 2), ("b\ufffd", 1)])


def test_row_keys_are_unique_and_ordered_with_null_or_duplicate_ids(spark):
    keyed_df, key_col = with_row_key(
        corpus(spark, [(7, "c"), (None, "d"), (3, "a"), (3, "a")]), "doc_id"
    )
    assert [row.doc_id for row in keyed_df.orderBy(key_col).collect()] == [
        3,
        3,
        7,
        None,
    ]
    assert keyed_df.select(key_col).distinct().count() == 4


def test_task_code_deserializes_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['waybill'] = None; print(len(pickle.load(sys.stdin.buffer).hashes()))"
    pickled = cloudpickle.dumps(TokenizedTexts([b"two words"], NOT_SPACE))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled, cwd=tmp_path
        ).strip()
        == b"2"
    )
