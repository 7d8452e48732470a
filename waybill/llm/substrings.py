"""Remove all occurrences of duplicate substrings from a corpus using sharded suffix automata.

A window is a fixed number of consecutive words. Matching every document against every shard's automaton would be
quadratic, so windows are routed such that identical ones reach the same shard:

1. A window's anchor is its minimizer: the minimum hash of its half-window n-grams. Identical windows have the same
   anchor, and adjacent windows usually share one, so only about one row per ten words is shuffled.
2. For each shared anchor, one occurrence is chosen as reference text. Reference text is partitioned into shards of
   bounded size, each with its own suffix automaton.
3. The other occurrences are streamed through that automaton. Wherever the matching statistic reaches the window length,
   both the streamed words and the reference words are marked as duplicates.
4. Unmatched streamed windows may still duplicate each other, so they get another pass, anchored by their full hash.

Hashes are only used for routing. The automata verify duplicates by exact word comparison.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named, total
from waybill.literals import create_local_df
from waybill.llm.arrays import (
    changes,
    range_mask,
    flatten_struct_lists,
    offsets,
    runs,
    build_struct_lists,
)
from waybill.llm.frames import (
    MATERIALIZE_CONF,
    with_struct_fields,
    text_chunks,
    make_text_udf,
    unique_column_name,
    with_row_key,
)
from waybill.llm.suffix_automaton import SuffixAutomaton, join_with_separators
from waybill.llm.words import (
    NOT_SPACE,
    SPAN_FIELDS,
    TokenizedTexts,
    encode_utf8,
    window_hashes,
)
from waybill.operators.skew import lookup_join
from waybill.session import settings
from waybill.storage import ScratchTables

# Route long texts in sections of this many windows so that a single text cannot overload a shard.
_SECTION_SIZE = 2048
# Each row covers the windows starting at words `first` to `last` of text `key`. A null anchor marks confirmed duplicates.
_WINDOWS_SCHEMA = "anchor bigint, key bigint, first bigint, last bigint"
_WINDOWS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["anchor", "key", "first", "last"], pa.int64())
)
_SERIALIZED_SHARD_SCHEMA = "shard bigint, packed binary"
_SHARD_INPUT_SCHEMA = "shard bigint, is_reference boolean, text string, key bigint, doc bigint, origin bigint, n_words bigint"
_PASSAGES_SCHEMA = "passages array<struct<owner: bigint, is_reference: boolean, first: bigint, n_words: bigint, text: string>>"
_RESULT_SCHEMA = f"n_words bigint, n_removed bigint, removed array<struct<{SPAN_FIELDS}>>, kept_text string"


@dataclass(frozen=True)
class Sharding:
    """Sharding thresholds, in words. They control memory use and parallelism without affecting the result.

    An automaton takes about 450 bytes per word in memory and 36 when serialized. All automata are broadcast if the
    reference text has at most `broadcast_words` words. Otherwise, each shard's text is replicated through the shuffle to
    only the tasks that need it, and they build the automaton locally. A shard gets one task per `stream_words` words
    routed to it.
    """

    shard_words: int = 50_000
    broadcast_words: int = 500_000
    stream_words: int = 500_000


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Adds `n_words`, `n_removed`, the maximal `removed` spans and `kept_text`. Words are split on ASCII whitespace and
    compared exactly. Duplicates are detected on the original input and all occurrences are removed. The remaining text
    keeps its whitespace.

    Null texts are treated as ''. Texts shorter than `window` words are unchanged, and long texts are not truncated. Each
    row is a separate document, even with a null or duplicate id, so identical rows match each other. Empty input
    produces empty output, and result columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs, key = with_row_key(docs, id_column)
    text = named(text_column).cast("string")
    texts = docs.select(
        F.col(key).alias("key"),
        F.col(key).alias("doc"),
        F.lit(0).alias("origin"),
        text.alias("text"),
    )
    with settings(docs.sparkSession, MATERIALIZE_CONF):
        repeats = _find_repeated_windows(texts, window, sharding)
    repeats_column = unique_column_name(docs, "repeats")
    annotated = lookup_join(docs, repeats.toDF(key, repeats_column), [key])
    return with_struct_fields(
        annotated,
        make_text_udf(partial(_remove_spans, window), _RESULT_SCHEMA)(
            text, F.col(repeats_column)
        ),
    ).drop(key, repeats_column)


def _find_repeated_windows(
    texts: DataFrame, window: int, sharding: Sharding
) -> DataFrame:
    """Return the key of each document with duplicate windows and the ranges of word offsets where they start."""
    scratch = ScratchTables()
    is_pending = F.col("anchor").isNotNull()
    windows = scratch.store(
        texts.select("key", "text").mapInArrow(
            partial(_group_by_anchor, window), _WINDOWS_SCHEMA
        )
    )
    pass_results, temp_tables = [], [windows]
    # Each pass resolves the reference windows of every anchor. A third pass is only needed after a 64-bit hash collision.
    while not windows.filter(is_pending).isEmpty():
        routes = scratch.store(_route_windows(windows.filter(is_pending)))
        passages, n_reference_words = scratch.store_measuring(
            _extract_passages(texts, routes, window),
            total(F.when(F.col("is_reference"), F.col("n_words"))),
        )
        scratch.discard(routes, *temp_tables)
        texts = passages.select(*texts.columns)
        temp_tables = [passages]
        if not n_reference_words:
            break
        pass_results.append(
            windows := _match_passages(
                passages, n_reference_words, window, sharding, scratch
            )
        )
    confirmed = reduce(
        DataFrame.union,
        pass_results,
        create_local_df(texts.sparkSession, [], _WINDOWS_SCHEMA),
    ).filter(~is_pending)
    repeats = scratch.store(
        confirmed.groupBy("key").agg(
            F.collect_set(F.struct("first", "last")).alias("repeats")
        )
    )
    scratch.discard(*pass_results, *temp_tables)
    return repeats


def _route_windows(windows: DataFrame) -> DataFrame:
    """Collect each text's windows that have a shared anchor, along with the section that owns the anchor."""
    section_id = F.xxhash64("key", F.expr(f"first DIV {_SECTION_SIZE}"))
    anchor_stats = windows.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min(section_id).alias("owner")
    )
    candidates = lookup_join(
        windows, anchor_stats.filter("places > 1").drop("places"), ["anchor"], "inner"
    )
    route = F.struct(
        "first", "last", "owner", (section_id == F.col("owner")).alias("is_reference")
    )
    return candidates.groupBy("key").agg(
        F.sort_array(F.collect_list(route)).alias("routes")
    )


def _extract_passages(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract routed windows as passages, each with a new key and its word offset in the document as `origin`."""
    sliced = make_text_udf(partial(_slice_passages, window), _PASSAGES_SCHEMA)(
        F.col("text"), F.col("routes")
    )
    passages = texts.join(routes, "key").select(
        "doc", "origin", F.inline_outer(sliced["passages"])
    )
    updated_columns = {
        "key": F.monotonically_increasing_id(),
        "origin": F.col("origin") + F.col("first"),
    }
    return passages.withColumns(updated_columns).drop("first")


def _match_passages(
    passages: DataFrame,
    n_reference_words: int,
    window: int,
    sharding: Sharding,
    scratch: ScratchTables,
) -> DataFrame:
    """Match passages against their shards' automata. Store duplicate windows by document and unmatched ones by passage."""
    spark = passages.sparkSession
    n_shards = math.ceil(n_reference_words / sharding.shard_words)
    passages = passages.withColumn("shard", F.pmod("owner", F.lit(n_shards))).drop(
        "owner"
    )
    is_reference = F.col("is_reference")
    automata = {}
    temp_tables = []
    if n_reference_words <= sharding.broadcast_words:
        by_shard = (
            passages.filter(is_reference)
            .repartition(n_shards, "shard")
            .groupBy("shard")
        )
        automata = dict(
            by_shard.applyInArrow(
                lambda reference: _serialize_shard(reference, window),
                _SERIALIZED_SHARD_SCHEMA,
            ).collect()
        )
        # Add an empty passage per shard so that shards with only internal duplicates are still processed.
        placeholders = create_local_df(
            spark,
            [(shard_id, False, "", 0, 0, 0, 0) for shard_id in range(n_shards)],
            _SHARD_INPUT_SCHEMA,
        )
        shard_input = passages.filter(~is_reference).unionByName(placeholders)
    else:
        shard_load = F.sum(F.when(is_reference, 1).otherwise(F.col("n_words")))
        temp_tables.append(
            scratch.store(
                passages.groupBy("shard").agg(
                    F.ceil(shard_load / sharding.stream_words).alias("lanes")
                )
            )
        )
        all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
        row_salt = F.array(F.pmod(F.xxhash64("key"), "lanes"))
        shard_input = lookup_join(passages, *temp_tables, ["shard"])
        shard_input = shard_input.withColumn(
            "lane", F.explode(F.when(is_reference, all_salts).otherwise(row_salt))
        )
        shard_input = shard_input.withColumn(
            "shard", F.col("shard") + F.col("lane") * n_shards
        ).drop("lane", "lanes")
        # Matching is expensive relative to the data size, so set the partition count explicitly to prevent AQE coalescing.
        shard_input = shard_input.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "shard"
        )
    broadcast_automata = spark.sparkContext.broadcast(automata)
    sorted_input = shard_input.sortWithinPartitions("shard", ~is_reference)
    result = scratch.store(
        sorted_input.mapInArrow(
            partial(_stream_shards, broadcast_automata, window), _WINDOWS_SCHEMA
        )
    )
    broadcast_automata.destroy()
    scratch.discard(*temp_tables)
    return result


def _make_window_batch(
    anchors: np.ndarray | None, keys: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> pa.RecordBatch:
    anchors = (
        pa.nulls(len(keys), pa.int64()) if anchors is None else anchors.view(np.int64)
    )
    return pa.record_batch([anchors, keys, firsts, lasts], _WINDOWS_ARROW_SCHEMA)


def _group_by_anchor(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group the windows of each text into consecutive runs that share an anchor."""
    ngram_size = (window + 1) // 2
    ngrams_per_window = window - ngram_size + 1
    for batch in batches:
        keys = batch["key"].to_numpy()
        texts = batch["text"].fill_null("")
        for chunk in text_chunks(texts):
            words = TokenizedTexts(encode_utf8(texts[chunk]), NOT_SPACE)
            hashes = window_hashes(words.hashes(), ngram_size)
            min_hashes, width = hashes.copy(), 1
            while width < ngrams_per_window:
                step = min(width, ngrams_per_window - width)
                min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
                width += step
            section_starts = [
                np.arange(start, stop, _SECTION_SIZE)
                for start, stop in pairwise(words.bounds)
            ]
            # Also split after the anchor's position, even if the same hash recurs, so no run contains duplicate windows.
            split_points = np.concatenate(
                [
                    np.flatnonzero(changes(min_hashes)),
                    np.flatnonzero(hashes == min_hashes) + 1,
                    *section_starts,
                ]
            )
            firsts, lasts = runs(words.starts_window(window), split_points)
            rows = words.text_of(firsts)
            yield _make_window_batch(
                min_hashes[firsts],
                keys[chunk][rows],
                firsts - words.bounds[rows],
                lasts - words.bounds[rows],
            )


def _slice_passages(window: int, texts: pa.Array, routes: pa.Array) -> list[pa.Array]:
    """Merge adjacent routes with the same owner and extract the text covered by their windows."""
    words = TokenizedTexts(encode_utf8(texts), NOT_SPACE)
    rows, first, last, owner, is_reference = flatten_struct_lists(
        routes, "first", "last", "owner", "is_reference"
    )
    is_start = changes(rows, owner, is_reference)
    is_start[1:] |= first[1:] != last[:-1] + 1
    rows = rows[is_start]
    first = first[is_start]
    last = last[np.roll(is_start, -1)] + window - 1
    passages = pa.array(
        words.cut(words.bounds[rows] + first, words.bounds[rows] + last), pa.binary()
    )
    fields = {
        "owner": owner[is_start],
        "is_reference": is_reference[is_start],
        "first": first,
        "n_words": last - first + 1,
    }
    return [
        build_struct_lists(len(texts), rows, **fields, text=passages.view(pa.string()))
    ]


def _build_shard(reference: pa.Table, window: int) -> tuple:
    """Build a shard's automaton, a mask of where its internal duplicate windows end, and its passage locations."""
    automaton = SuffixAutomaton.build(
        join_with_separators(text.split() for text in encode_utf8(reference["text"]))
    )
    repeat_mask = np.array(automaton.repeat_lengths()) >= window
    passage_starts = 1 + offsets(reference["n_words"].to_numpy() + 1)[:-1]
    return (
        tuple(automaton),
        repeat_mask,
        passage_starts,
        reference["doc"].to_numpy(),
        reference["origin"].to_numpy(),
    )


def _serialize_shard(reference: pa.Table, window: int) -> pa.Table:
    return pa.table(
        {
            "shard": reference["shard"][:1],
            "packed": [pickle.dumps(_build_shard(reference, window))],
        }
    )


def _stream_shards(
    sent: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match rows sorted by shard, building each automaton from leading reference rows or loading it from the broadcast."""
    for shard_id, shard_batches in groupby(
        _split_by_shard_and_role(batches), lambda batch: batch["shard"][0].as_py()
    ):
        reference_batches = []
        while (batch := next(shard_batches, None)) and batch["is_reference"][0].as_py():
            reference_batches.append(batch)
        streamed_batches = chain([batch] if batch else [], shard_batches)
        if reference_batches:
            yield from _match_shard(
                _build_shard(pa.Table.from_batches(reference_batches), window),
                streamed_batches,
                window,
            )
        elif shard_id in sent.value:
            yield from _match_shard(
                pickle.loads(sent.value[shard_id]), streamed_batches, window
            )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("shard", "is_reference")
        )
        for start, stop in pairwise(
            [*np.flatnonzero(changes(*group_keys)), len(batch)]
        ):
            yield batch[start:stop]


def _match_shard(
    shard: tuple, batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Match passages against one shard. Yield their matched and unmatched windows, then the duplicate reference windows."""
    (
        automaton_fields,
        repeat_mask,
        reference_starts,
        reference_doc_keys,
        reference_origins,
    ) = shard
    automaton = SuffixAutomaton(*automaton_fields)
    first_end = np.array(automaton.first_end)
    for passages in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        texts = encode_utf8(passages["text"])
        words = TokenizedTexts(texts, NOT_SPACE)
        statistics = [
            np.array(automaton.matching_statistics(text.split()), np.int64)
            for text in texts
        ]
        lengths, states = np.concatenate(statistics, axis=1)
        is_match = lengths >= window
        repeat_mask[first_end[states[is_match]]] = True
        yield _to_document_ranges(
            is_match,
            words.bounds,
            passages["doc"].to_numpy(),
            passages["origin"].to_numpy(),
            window,
        )

        window_starts = np.flatnonzero(words.starts_window(window))
        unmatched_starts = window_starts[~is_match[window_starts + window - 1]]
        rows = words.text_of(unmatched_starts)
        positions = unmatched_starts - words.bounds[rows]
        anchors = window_hashes(words.hashes(), window)[unmatched_starts]
        yield _make_window_batch(
            anchors, passages["key"].to_numpy()[rows], positions, positions
        )
    yield _to_document_ranges(
        repeat_mask, reference_starts, reference_doc_keys, reference_origins, window
    )


def _to_document_ranges(
    end_mask: np.ndarray,
    passage_starts: np.ndarray,
    doc_keys: np.ndarray,
    origins: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Convert a mask of duplicate window ends in concatenated passages to ranges of start offsets in each document."""
    firsts, lasts = runs(end_mask, passage_starts)
    rows = np.searchsorted(passage_starts, firsts, "right") - 1
    shift = origins[rows] - passage_starts[rows] - (window - 1)
    return _make_window_batch(None, doc_keys[rows], firsts + shift, lasts + shift)


def _remove_spans(window: int, texts: pa.Array, repeats: pa.Array) -> list:
    """Remove the spans covered by duplicate windows, including each span's trailing whitespace."""
    words = TokenizedTexts(encode_utf8(texts), NOT_SPACE)
    rows, first, last = flatten_struct_lists(repeats, "first", "last")
    is_removed = range_mask(
        len(words), words.bounds[rows] + first, words.bounds[rows] + last + window
    )
    firsts, lasts = runs(is_removed, words.bounds)
    rows, spans = words.spans(is_removed)
    text_ends = words.text_starts[1:] - 1
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[lasts + 1], text_ends[rows]
    )
    kept_bounds = [[start] for start in words.text_starts[:-1].tolist()]
    for row, span_start, span_end in zip(
        rows.tolist(), words.starts[firsts].tolist(), span_ends.tolist()
    ):
        kept_bounds[row] += span_start, span_end
    kept_bytes = [
        b"".join(
            words.data[start:stop]
            for start, stop in zip(bounds[::2], [*bounds[1::2], text_end])
        )
        for bounds, text_end in zip(kept_bounds, text_ends.tolist())
    ]
    kept_texts = pa.array(kept_bytes, pa.binary()).view(pa.string())
    return [
        words.counts,
        words.count_by_text(is_removed),
        build_struct_lists(len(texts), rows, **spans),
        kept_texts,
    ]
