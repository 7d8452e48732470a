"""Exact top-k search by inner product, implemented as a Voronoi kNN join (Lu et al., 2012).

Queries and candidates are assigned to the cell of their nearest pivot. For a query within `r` of pivot `c` and a
candidate at distance `d` from pivot `p`, the Cauchy-Schwarz inequality gives

    |score - c.p| <= r |p| + (|c| + r) d.

Per-cell statistics therefore give a lower bound on the k-th best score of a cell's queries, and the minimum distance
from its own pivot at which a candidate can reach that bound. Only those candidates are replicated to a query group.
Groups are split into tiles of bounded size on both sides, so a skewed cell is distributed across many tasks.

Pruning depends on how well the vectors cluster. Without clusters, the search degrades to a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from waybill.functions.columns import named
from waybill.literals import create_local_df
from waybill.llm.arrays import changes, list_offsets, row_indices
from waybill.operators.skew import top_n_per_key
from waybill.storage import materialize

_SAMPLES_PER_PIVOT = 16
_LLOYD_STEPS = 5
_CANDIDATE_BATCH_SIZE = 512
# Bounds are widened by this relative tolerance, which far exceeds floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Squared norms below these limits guarantee that inner products do not overflow.
_MAX_SQUARED_NORM = {"bigint": 2.0**63, "double": 1e300}


@dataclass(frozen=True)
class Tiling:
    """Tuning parameters for memory use and pruning. They do not affect the result.

    Pivots are fitted on a sample of 16 candidates per pivot. The routing table has at most `pivots` squared rows.
    """

    pivots: int = 128
    tile_queries: int = 4096
    tile_candidates: int = 16_384


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, 1-based `rank`, candidate id and `score`.

    Ids must be integers. Ties are broken by ascending id, and a query with fewer than `k` candidates returns all of
    them. With `exclude_self`, the candidate with the query's id is excluded. Scores are exact bigints if both inputs
    have integer vectors.

    Rows are dropped if the id or vector is null, the vector contains a null or non-finite value, or its squared norm
    overflows. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are not read. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_dfs = [
        df.select(named(id_column), named(vector_column)).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    element_type = "bigint" if is_integral else "double"
    queries, candidates = (_clean_vectors(df, element_type) for df in input_dfs)

    pivots = _choose_pivots(candidates, tiling.pivots)
    assign_cells = partial(_place, pivots)
    schema = f"id bigint, vector array<{element_type}>, cell bigint, distance double"
    queries, candidates = (
        materialize(df.mapInArrow(assign_cells, schema)) for df in (queries, candidates)
    )
    query_tiles, candidate_tiles = _tiles(
        queries, candidates, pivots, k + exclude_self, tiling
    )

    tile_keys = ["group", "query_block", "candidate_block"]
    cogrouped = query_tiles.groupBy(*tile_keys).cogroup(
        candidate_tiles.groupBy(*tile_keys)
    )
    scored_df = cogrouped.applyInArrow(
        lambda query_tile, candidate_tile: _search_tile(
            query_tile, candidate_tile, pivots, k, exclude_self
        ),
        f"query_id bigint, id bigint, score {element_type}",
    )
    top_k_df = top_n_per_key(scored_df, ["query_id"], [F.desc("score"), "id"], k)
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _clean_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = rows.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[element_type])
    )
    vector = F.min(F.col("vector").cast(f"array<{element_type}>"))
    return valid_df.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        vector.alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    bounds = list_offsets(vectors)
    values = vectors.flatten().to_numpy()
    rows = row_indices(bounds)
    matrix = np.zeros((len(vectors), np.diff(bounds).max(initial=1)), values.dtype)
    matrix[rows, np.arange(len(values)) - bounds[rows]] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * points @ pivots.T, axis=1)


def _choose_pivots(candidates: DataFrame, pivot_count: int) -> np.ndarray:
    """Choose pivots by running a few k-means iterations on a fixed-size sample."""
    sample = (
        candidates.orderBy(F.xxhash64("id"))
        .limit(pivot_count * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 1))
    points = _to_matrix(sample["vector"]).astype(float)
    pivots = points[:pivot_count]
    for _ in range(_LLOYD_STEPS):
        cells = _nearest_pivots(points, pivots)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _place(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, centres = _pad_to_same_width(
            _to_matrix(batch["vector"]).astype(float), pivots
        )
        cells = _nearest_pivots(points, centres)
        distances = np.linalg.norm(points - centres[cells], axis=1)
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "distance", pa.array(distances)
        )


def _score_bounds(
    centres: np.ndarray, radii: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower and upper score bounds against each pivot for queries around each centre, and the slope in `d`."""
    centre_scores = centres @ pivots.T
    pivot_norms = np.linalg.norm(pivots, axis=1)
    slope = (np.linalg.norm(centres, axis=1) + radii)[:, None] * (
        1 + _ROUNDING_TOLERANCE
    ) + _ROUNDING_TOLERANCE
    margin = (radii[:, None] + _ROUNDING_TOLERANCE * slope) * pivot_norms
    return centre_scores - margin, centre_scores + margin, slope


def _tiles(
    queries: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    needed: int,
    tiling: Tiling,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both inputs into tiles, pairing each query with every candidate block required by its group."""
    query_counts, query_radii = _cell_stats(queries, len(pivots))
    candidate_counts, candidate_radii = _cell_stats(candidates, len(pivots))
    nearest = top_n_per_key(
        candidates.select("cell", "distance"), ["cell"], ["distance"], needed
    ).toArrow()
    nearest_cells = nearest["cell"].to_numpy()
    nearest_distances = nearest["distance"].to_numpy()

    lower, upper, slope = _score_bounds(pivots, query_radii, pivots)
    thresholds = np.full((len(pivots), 1), -np.inf)
    for cell in np.flatnonzero(query_counts) if len(nearest) >= needed else ():
        thresholds[cell] = np.partition(
            lower[cell, nearest_cells] - slope[cell] * nearest_distances, -needed
        )[-needed]
    min_distances = (thresholds - upper) / slope

    query_routes, candidate_routes = [], []
    for group, cells in enumerate(
        _group_cells(pivots, query_counts, tiling.tile_queries)
    ):
        cutoffs = min_distances[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (candidate_counts > 0) & (candidate_radii >= cutoffs)
        )
        query_blocks = math.ceil(query_counts[cells].sum() / tiling.tile_queries)
        candidate_blocks = max(
            1,
            math.ceil(candidate_counts[candidate_cells].sum() / tiling.tile_candidates),
        )
        query_routes += [
            (cell, 0.0, group, query_blocks, candidate_blocks) for cell in cells
        ]
        candidate_routes += [
            (cell, cutoffs[cell], group, query_blocks, candidate_blocks)
            for cell in candidate_cells
        ]

    def route_to_tiles(
        rows: DataFrame, routes: list[tuple], side: str, other_side: str
    ) -> DataFrame:
        schema = "cell bigint, least double, group bigint, query_blocks bigint, candidate_blocks bigint"
        routes_df = F.broadcast(create_local_df(rows.sparkSession, routes, schema))
        return (
            rows.join(routes_df, "cell")
            .filter(F.col("distance") >= F.col("least"))
            .select(
                *rows.columns,
                "group",
                F.pmod(F.xxhash64("id"), f"{side}_blocks").alias(f"{side}_block"),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
                ).alias(f"{other_side}_block"),
            )
        )

    query_tiles = route_to_tiles(queries, query_routes, "query", "candidate")
    return query_tiles, route_to_tiles(
        candidates, candidate_routes, "candidate", "query"
    )


def _cell_stats(assigned_df: DataFrame, cell_count: int) -> np.ndarray:
    """Return the row count and maximum pivot distance for each cell."""
    summary = np.zeros((2, cell_count))
    for cell, *stats in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary[:, cell] = stats
    return summary


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, queries_per_group: int
) -> Iterator[np.ndarray]:
    """Group neighbouring cells into about one tile of queries each, so they can share candidates."""
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(np.linalg.norm(pivots[remaining] - pivots[remaining[0]], axis=1))
        ]
        group_size = max(
            1,
            np.searchsorted(
                np.cumsum(query_counts[remaining]), queries_per_group, "right"
            ),
        )
        yield remaining[:group_size]
        remaining = remaining[group_size:]


class _TopKBuffer:
    """Track each query's running top `k` candidates and the (score, id) threshold a new candidate must beat."""

    def __init__(self, query_count: int, k: int, score_type: np.dtype) -> None:
        self.k = k
        self.floor = np.full(
            query_count,
            -np.inf if score_type.kind == "f" else np.iinfo(np.int64).min,
            score_type,
        )
        self.floor_id = np.zeros(query_count, np.int64)
        self._entries = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))
        ]
        self._unsorted = 0

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray | bool,
    ) -> None:
        """Buffer eligible scores that beat the threshold. `scores` has one row per query and one column per id."""
        threshold = self.floor[queries, None]
        beats_threshold = (scores > threshold) | (
            (scores == threshold) & (ids < self.floor_id[queries, None])
        )
        rows, columns = np.nonzero(beats_threshold & eligible)
        self._entries.append((queries[rows], ids[columns], scores[rows, columns]))
        self._unsorted += len(rows)
        if self._unsorted > self.k * len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compact the buffer to the top `k` per query and return the query indices, candidate ids and scores."""
        queries, ids, scores = map(np.concatenate, zip(*self._entries))
        order = np.lexsort((ids, -scores, queries))
        rank = (
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) + 1
        )
        top = order[rank <= self.k]
        kth = order[rank == self.k]
        self.floor[queries[kth]], self.floor_id[queries[kth]] = scores[kth], ids[kth]
        self._entries, self._unsorted = [(queries[top], ids[top], scores[top])], 0
        return self._entries[0]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using doubles for speed unless that could lose integer precision."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    score_bound = (
        np.abs(left_floats).max(initial=0)
        * np.abs(right_floats).max(initial=0)
        * left.shape[1]
    )
    return (
        (left_floats @ right_floats.T).astype(left.dtype)
        if score_bound < 2.0**53
        else left @ right.T
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    pivots: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Search one tile cell by cell, pruning cells whose upper bound is below a query's current k-th best score."""
    candidates = candidates.sort_by([("cell", "ascending"), ("id", "ascending")])
    ids, cells, distances = (
        candidates[name].to_numpy() for name in ("id", "cell", "distance")
    )
    query_ids = queries["id"].to_numpy()
    query_vecs, candidate_vecs, pivots = _pad_to_same_width(
        _to_matrix(queries["vector"]), _to_matrix(candidates["vector"]), pivots
    )
    _, upper, slope = _score_bounds(
        query_vecs.astype(float), np.zeros(len(query_vecs)), pivots
    )
    buffer = _TopKBuffer(len(query_vecs), k, query_vecs.dtype)
    starts = np.flatnonzero(
        changes(cells, np.arange(len(ids)) // _CANDIDATE_BATCH_SIZE)
    )
    for start, stop in pairwise([*starts, len(ids)]):
        max_scores = upper[:, cells[start]] + slope[:, 0] * distances[start:stop].max()
        active = np.flatnonzero(max_scores >= buffer.floor)
        eligible = query_ids[active, None] != ids[start:stop] if exclude_self else True
        buffer.offer(
            active,
            ids[start:stop],
            _inner_products(query_vecs[active], candidate_vecs[start:stop]),
            eligible,
        )
    query_indices, neighbour_ids, scores = buffer.settle()
    return pa.table(
        {"query_id": query_ids[query_indices], "id": neighbour_ids, "score": scores}
    )
