"""Pack tokenized documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

Each sequence has three capacity limits: tokens, documents and attention cost. With document-level attention masking,
the cost is the sum of the squared piece lengths. Pieces are hash-partitioned into shards of bounded size, so each shard
reflects the length distribution of the corpus. Each shard is then packed in descending order of length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.llm.arrays import offsets, row_indices, build_struct_lists
from waybill.llm.bpe import ByteBpe
from waybill.llm.frames import MATERIALIZE_CONF, make_text_udf
from waybill.session import settings
from waybill.storage import materialize_with_metric

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_ID_TYPE = np.dtype("<u4")
# Each distinct word is tokenized once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2 << 20

# A bin's `residual` after placement and a piece's `demand` are fractions of each capacity. The weighted sum is minimized.
SCORING_RULES = {
    "norm": lambda residual, demand: residual * residual,
    "dot": lambda residual, demand: residual * demand,
}


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits. `attention` defaults to the cost of a single full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.vector) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def vector(self) -> tuple[int, int, int]:
        """The limits as a (tokens, documents, attention cost) tuple."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.vector[2]))


def token_pieces(
    docs: DataFrame,
    tokenizer: ByteBpe,
    max_tokens: int = 2048,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `max_tokens` tokens.

    Returns one row per piece: the id, 0-based `piece`, `start`, `length`, and `ids` encoded as little-endian uint32.
    Only a document's first piece can be shorter than `max_tokens`. A null or empty text produces one piece containing
    only `end_id`. Rows with null or duplicate ids are processed normally, and other columns are not read. Empty input
    produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizer))
    tokenized = make_text_udf(
        partial(_tokenize_and_split, tokenizer_bc, max_tokens, end_id),
        _PIECES_SCHEMA,
        _CHUNK_BYTES,
    )(named(text_column))
    return docs.select(named(id_column), F.inline_outer(tokenized["pieces"]))


def pack(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    *,
    rule: str = "norm",
    weights: Sequence[float] = (1.0, 0.01, 0.01),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Pack pieces into sequences by `length`, adding `sequence_id` and `offset` columns.

    Among the sequences where a piece satisfies all three limits, it is assigned to the one whose residual capacity has
    the lowest weighted norm or weighted dot product with the piece, depending on `rule`. Ties go to the oldest sequence.
    Offsets are contiguous from 0. Raises ValueError if a piece has a null length or cannot fit in an empty sequence.

    Duplicate rows are packed separately, and empty input produces empty output. All input columns are preserved, except
    that existing `sequence_id` and `offset` columns are overwritten.
    """
    if rule not in SCORING_RULES:
        raise ValueError(f"the rule must be one of {', '.join(SCORING_RULES)}")
    length = F.col("length")
    # Each piece starts in its own sequence; a packed sequence inherits the id of its first piece.
    initial_df = pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    invalid_count_expr = F.count("*") - F.count_if(
        length.between(0, capacity.longest_piece)
    )
    counts = F.struct(F.count_if(length < capacity.tokens), invalid_count_expr)
    with settings(pieces.sparkSession, MATERIALIZE_CONF):
        staged_df, (partial_count, invalid_count) = materialize_with_metric(
            initial_df, counts
        )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 0 to {capacity.longest_piece}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        sequence_ids = shard["sequence_id"].to_numpy()
        order = np.lexsort((sequence_ids, -lengths))
        (bin_ids, token_offsets), inverse_order = best_fit(
            lengths[order], capacity, rule, weights
        ), np.argsort(order)
        updates = {
            "sequence_id": sequence_ids[order][bin_ids][inverse_order],
            "offset": token_offsets[inverse_order],
        }
        return pa.table(
            {name: updates.get(name, shard[name]) for name in shard.column_names}
        )

    shard_id = F.pmod(
        F.xxhash64("sequence_id"),
        F.lit(max(1, math.ceil(partial_count / shard_pieces))),
    )
    packed_df = (
        staged_df.filter(length < capacity.tokens)
        .groupBy(shard_id)
        .applyInArrow(pack_shard, staged_df.schema)
    )
    return staged_df.filter(length == capacity.tokens).union(packed_df)


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed `token_pieces` into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", named(id_column).alias("doc_id"), "ids"))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: str, weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order and return each one's bin id (the index of the bin's first piece) and token offset."""
    limits = np.array(capacity.vector)
    lengths = lengths.astype(np.int64)
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    # Bin `n` is opened by piece `n`. Unopened bins keep a negative capacity, so they are never selected.
    free_capacity = np.full((3, len(lengths)), -1)
    bin_ids = np.arange(len(lengths))
    token_offsets = np.zeros(len(lengths), np.int64)
    for piece, demand in enumerate(demands):
        bins = np.flatnonzero(free_capacity[0, :piece] >= demand[0])
        residual = free_capacity[:, bins].T - demand
        fits = residual.min(axis=1) >= 0
        if fits.any():
            best_bin = bins[fits][
                np.argmin(
                    SCORING_RULES[rule](residual[fits] / limits, demand / limits)
                    @ weights
                )
            ]
            bin_ids[piece], token_offsets[piece] = (
                best_bin,
                capacity.tokens - free_capacity[0, best_bin],
            )
            free_capacity[:, best_bin] -= demand
        else:
            free_capacity[:, piece] = limits - demand
    return bin_ids, token_offsets


def _tokenize_and_split(
    tokenizer: Broadcast, max_tokens: int, end_id: int, texts: pa.Array
) -> list[pa.Array]:
    ids, bounds = ByteBpe(*tokenizer.value).encode(texts, end_id)
    piece_bounds = offsets(-(-np.diff(bounds) // max_tokens))
    rows = row_indices(piece_bounds)
    piece_indices = np.arange(piece_bounds[-1])
    splits = np.append(
        0, bounds[rows + 1] - (piece_bounds[rows + 1] - piece_indices - 1) * max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(splits * _ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(_ID_TYPE, copy=False)),
    ]
    fields = {
        "piece": piece_indices - piece_bounds[rows],
        "start": splits[:-1] - bounds[rows],
        "length": np.diff(splits),
    }
    return [
        build_struct_lists(
            len(texts),
            rows,
            **fields,
            ids=pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
        )
    ]
