"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Benchmark and corpus are normalised the same way: A-Z are lower-cased, and non-alphanumeric ASCII characters delimit
words. The patterns are the benchmark's word n-grams (windows). Each document is scanned once, without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named, total
from waybill.llm.aho_corasick import WordAutomaton
from waybill.llm.arrays import (
    range_mask,
    flatten_struct_lists,
    concat_ranges,
    build_struct_lists,
)
from waybill.llm.frames import with_struct_fields, make_text_udf, unique_column_name
from waybill.llm.words import ALPHANUMERIC, SPAN_FIELDS, TokenizedTexts, encode_utf8
from waybill.storage import ScratchTables

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, hits array<struct<{SPAN_FIELDS}>>, item_ids array<string>"
# About a million ten-word windows. An automaton uses about 3 bytes per byte of text, and at most 8 for its states.
_PATTERN_BYTES = 64 << 20


def benchmark_windows(
    benchmark: DataFrame,
    window: int = 10,
    *,
    id_column: str = "item_id",
    text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the distinct `pattern` and `item_id` pairs of a benchmark, with ids cast to string.

    Each of an item's `text_columns`, such as its question and its answer, yields all n-grams of `window` normalised
    words. A shorter text yields one pattern, and a text that is null or has no words yields none.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    text = F.explode(
        F.array(
            *[F.make_valid_utf8(named(name).cast("string")) for name in text_columns]
        )
    )
    items_df = benchmark.select(
        F.make_valid_utf8(named(id_column).cast("string")).alias("item_id"),
        text.alias("text"),
    )
    words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD),
        0,
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    patterns = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    tokenized_df = items_df.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    return tokenized_df.select(
        F.explode(patterns).alias("pattern"), "item_id"
    ).distinct()


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    *,
    text_column: str = "text",
    pattern_bytes: int = _PATTERN_BYTES,
) -> DataFrame:
    """Flag every word covered by a match of one of the `benchmark_windows`.

    Adds `n_words`, `n_hit`, `hits` (maximal matched spans with their offsets in the original text), and the sorted
    `item_ids` of the matched windows. One automaton holds about `pattern_bytes` of patterns. A larger benchmark is
    sharded and takes one scan per shard, with the same result.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows get identical results. A window
    shared by several items counts for all of them, and an item with a null id matches but is not listed. An empty
    benchmark matches nothing, empty input gives empty output, and result columns replace same-named input columns.
    """
    df, result, temp_column = _scan(docs, windows, text_column, pattern_bytes)
    return with_struct_fields(df, result).drop(temp_column)


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    *,
    text_column: str = "text",
    pattern_bytes: int = _PATTERN_BYTES,
) -> DataFrame:
    """Keep the rows in which `find_contamination` finds no match, leaving all columns unchanged."""
    df, result, temp_column = _scan(docs, windows, text_column, pattern_bytes)
    return df.filter(result["n_hit"] == 0).drop(temp_column)


def _scan(
    docs: DataFrame, windows: DataFrame, text_column: str, pattern_bytes: int
) -> tuple[DataFrame, Column, str]:
    """Return the DataFrame, its result expression, and the temporary column name for any earlier shards' results."""
    scratch = ScratchTables()
    temp_column = unique_column_name(docs, "earlier_hits")
    windows, total_bytes = scratch.store_measuring(
        windows, total(F.octet_length("pattern"))
    )
    n_shards = max(1, math.ceil(total_bytes / pattern_bytes))

    def scan_shard(shard: int, *earlier: Column) -> Column:
        patterns = windows.filter(
            F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_shards)) == shard
        ).toArrow()
        matcher = docs.sparkSession.sparkContext.broadcast(_build_matcher(patterns))
        return make_text_udf(partial(_find_hits, matcher), _RESULT_SCHEMA)(
            named(text_column), *earlier
        )

    df, result = docs, scan_shard(0)
    for shard in range(1, n_shards):
        previous_df = df
        df = scratch.store(df.withColumn(temp_column, result))
        if previous_df is not docs:
            scratch.discard(previous_df)
        result = scan_shard(shard, F.col(temp_column))
    scratch.discard(windows)
    return df, result, temp_column


def _build_matcher(
    windows: pa.Table,
) -> tuple[tuple, np.ndarray, np.ndarray, list[str]]:
    """Return the automaton, the windows' sorted final states, the item index for each state, and the item ids."""
    automaton, final_states = WordAutomaton.build(
        pc.split_pattern(windows["pattern"].combine_chunks(), " ")
    )
    state_items = (
        pa.table({"state": final_states, "item_id": windows["item_id"]})
        .drop_null()
        .sort_by("state")
    )
    encoded_ids = state_items["item_id"].combine_chunks().dictionary_encode()
    return (
        tuple(automaton),
        state_items["state"].to_numpy(),
        encoded_ids.indices.to_numpy(),
        encoded_ids.dictionary.to_pylist(),
    )


def _find_hits(
    matcher: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> list:
    automaton, final_states, item_indices, ids = matcher.value
    words = TokenizedTexts([text.lower() for text in encode_utf8(texts)], ALPHANUMERIC)
    match_starts, match_ends, states = WordAutomaton(*automaton).occurrences(
        words.spelled(), words.bounds
    )
    hit_mask = range_mask(len(words), match_starts, match_ends + 1)
    item_ids = [[] for _ in range(len(texts))]
    if earlier is not None:
        rows, first_word, last_word = flatten_struct_lists(
            earlier.field("hits"), "first_word", "last_word"
        )
        hit_mask |= range_mask(
            len(words),
            words.bounds[rows] + first_word,
            words.bounds[rows] + last_word + 1,
        )
        item_ids = earlier.field("item_ids").to_pylist()
    order = np.argsort(match_ends)
    rows, row_starts = np.unique(words.text_of(match_ends[order]), return_index=True)
    for row, row_states in zip(
        rows, map(np.unique, np.split(states[order], row_starts[1:]))
    ):
        start, stop = np.searchsorted(final_states, [row_states, row_states + 1])
        item_ids[row] = sorted(
            {
                *item_ids[row],
                *(
                    ids[i]
                    for i in np.unique(item_indices[concat_ranges(start, stop - start)])
                ),
            }
        )
    rows, spans = words.spans(hit_mask)
    return [
        words.counts,
        words.count_by_text(hit_mask),
        build_struct_lists(len(texts), rows, **spans),
        item_ids,
    ]
