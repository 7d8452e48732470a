"""Group near-duplicate documents by SimHash, searching Hamming space with multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments, with one hash table per segment. If two fingerprints are close in Hamming
distance, at least one segment differs in very few bits, so probing a small Hamming ball around each bucket finds every
close pair.

Identical fingerprints are deduplicated first. Skewed buckets are salted into cells that go to different tasks. Each task
emits a spanning forest of its verified edges, which avoids materializing all pairs in a near-duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.llm.arrays import list_offsets, row_indices, concat_ranges, slice_by_size
from waybill.llm.frames import MATERIALIZE_CONF, make_text_udf, with_row_key
from waybill.llm.words import encode_utf8
from waybill.operators.graph import connected_components
from waybill.operators.skew import lookup_join
from waybill.session import settings
from waybill.storage import ScratchTables, materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20
# A bucket key packs the segment index into the high bits and the segment value into the low bits.
_SEGMENT_SHIFT = 32
# Above this many distinct fingerprints, three segments (larger buckets) cost more than two (larger Hamming balls).
_MOST_FOR_THREE_SEGMENTS = 1 << 32


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of `shingle_words` words is joined with
    spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in more than half of
    the hashes, so ties give 0. Null texts and texts with no words have fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words), "bits bigint")(text)[
        "bits"
    ]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    segments: int | None = None,
    cell_size: int = 4096,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is the minimum id
    in the connected component. `segments` and `cell_size` only affect performance; see `hamming_links`. By default,
    `segments` is chosen from the number of distinct fingerprints.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Duplicate rows
    are preserved, and a row with a null id is matched but does not contribute a component id. Other columns are not
    read, and empty input produces empty output.
    """
    simhash = fingerprint(named(text_column), shingle_words)
    with settings(docs.sparkSession, MATERIALIZE_CONF):
        fingerprints = materialize(
            docs.select(named(id_column).alias("id"), simhash.alias("node"))
        )
    scratch = ScratchTables()
    fingerprint_stats = fingerprints.groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("rows")
    )
    nodes, n_nodes = scratch.store_measuring(fingerprint_stats, F.count("*"))
    if segments is None:
        segments = 3 if n_nodes <= _MOST_FOR_THREE_SEGMENTS else 2
    edges = scratch.store(
        hamming_links(nodes.select("node"), max_distance, segments, cell_size)
    )
    # Most documents are singletons, so leave them out of the lookup table that is joined back.
    grouped = nodes.join(connected_components(edges), "node", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    grouped = scratch.store(
        grouped.selectExpr("node", "first_id", "coalesce(component, node) AS component")
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = materialize(
        lookup_join(grouped, component_ids, ["component"]).select(
            "node", "component_id"
        )
    )
    scratch.discard(nodes, edges, grouped)
    labelled = lookup_join(fingerprints, labels, ["node"]).select(
        "id", "node", F.coalesce("component_id", "id")
    )
    return labelled.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by `near_duplicate_groups`, keeping exactly one minimum-id row per group with all its columns."""
    docs, key = with_row_key(docs, id_column)
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column=key, text_column=text_column
    )
    duplicate_keys = materialize(
        groups.filter(F.col(key) != F.col("component_id")).select(key)
    )
    return lookup_join(docs, duplicate_keys, [key], "left_anti").drop(key)


def hamming_links(
    fingerprints: DataFrame, max_distance: int, segments: int = 3, cell_size: int = 4096
) -> DataFrame:
    """Return edges (a, b) over distinct 64-bit values, with the same connectivity as all pairs within `max_distance` bits.

    Fewer `segments` mean more probes and smaller buckets: use three for up to a few billion values and two beyond that.
    Each bucket is salted into cells of about `cell_size` values.
    """
    if not (2 <= segments <= _BITS and max_distance >= 0):
        raise ValueError(
            "there must be 2 to 64 segments, and the distance cannot be negative"
        )
    buckets, masks_by_segment = zip(*_segment_tables(max_distance, segments))
    entries = fingerprints.toDF("bits").select(
        "bits", F.explode(F.array(*buckets)).alias("bucket")
    )
    cell_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_buckets = materialize(cell_counts.filter("cells > 1"))
    n_cells = F.coalesce("cells", F.lit(1))
    salted = lookup_join(entries, skewed_buckets, ["bucket"]).withColumn(
        "cell", F.pmod(F.xxhash64("bits"), n_cells)
    )
    index = salted.groupBy("bucket", "cell").agg(F.collect_list("bits").alias("held"))

    # Compare each pair of cells once, from lower to higher. A cell probes itself only if it has at least two values.
    probe_masks = F.get(
        F.array(*[F.lit(masks).cast("array<bigint>") for masks in masks_by_segment]),
        _segment_of(F.col("home")),
    )
    probes = index.toDF("home", "home_cell", "probing").withColumn(
        "mask", F.explode(probe_masks)
    )
    probes = probes.withColumn("bucket", F.expr("home ^ mask")).filter("bucket >= home")
    target_cells = F.sequence(F.expr("if(mask = 0, home_cell, 0)"), n_cells - 1)
    probes = lookup_join(
        probes, skewed_buckets, ["bucket"], keys_like=skewed_buckets
    ).withColumn("cell", F.explode(target_cells))
    probes = probes.filter(
        "mask != 0 OR cell != home_cell OR size(probing) > 1"
    ).select("bucket", "cell", "probing")
    # Force a sort-merge join: Spark's size estimates ignore the mask fan-out, so it might broadcast the probes.
    candidates = probes.join(index.hint("merge"), ["bucket", "cell"]).select(
        "probing", "held"
    )
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a bigint, b bigint"
    )


def _segment_of(bucket: Column) -> Column:
    return F.shiftright(bucket, _SEGMENT_SHIFT).cast("int")


def _segment_tables(
    max_distance: int, segments: int
) -> Iterator[tuple[Column, list[int]]]:
    """Yield the bucket key of the `bits` column and the Hamming ball's XOR masks for each segment to search.

    The sum of (radius + 1) over the segments exceeds `max_distance`, so every close pair falls within at least one ball.
    """
    for segment in range(min(segments, max_distance + 1)):
        start_bit, end_bit = (
            _BITS * segment // segments,
            _BITS * (segment + 1) // segments,
        )
        radius = (max_distance - segment) // segments
        bit_masks = [1 << bit for bit in range(end_bit - start_bit)]
        segment_value = F.shiftrightunsigned("bits", start_bit).bitwiseAND(
            sum(bit_masks)
        )
        masks = [
            sum(flipped_bits)
            for distance in range(radius + 1)
            for flipped_bits in combinations(bit_masks, distance)
        ]
        yield segment_value + (segment << _SEGMENT_SHIFT), masks


def _fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    bit_votes = np.zeros((len(texts), _BITS), np.int64)
    for text_votes, text in zip(bit_votes, encode_utf8(texts)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(
                -1, _BITS
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return [np.packbits(bit_votes > 0).view(">i8").astype(np.int64)]


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by full Hamming distance and yield a spanning forest of the matches in each batch."""
    for batch in batches:
        probe_values, index_values = (
            batch[name].flatten().to_numpy() for name in ("probing", "held")
        )
        rows = row_indices(list_offsets(batch["probing"]))
        index_offsets = list_offsets(batch["held"])
        starts = index_offsets[rows]
        sizes = np.diff(index_offsets)[rows]
        forest = np.empty((2, 0), np.int64)
        for chunk in slice_by_size(sizes, _PAIR_BATCH_SIZE):
            a = np.repeat(probe_values[chunk], sizes[chunk])
            b = index_values[concat_ranges(starts[chunk], sizes[chunk])]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            forest = _to_star_edges(np.hstack([forest, [a[is_match], b[is_match]]]))
        yield pa.record_batch(list(forest), ["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with an edge to its minimum node from each of the others."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[np.stack([leaves, parent[leaves]])]
