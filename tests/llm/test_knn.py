"""Test the Voronoi k-NN join against brute-force pairwise scoring."""

import math
from random import Random

import pytest

from tests.llm.support import brute_force_top_k, corpus
from tests.support.compare import assert_rows
from waybill.llm import knn
from waybill.llm.knn import Tiling, top_k

INTEGERS = "vec_id bigint, embedding array<bigint>"
FLOATS = "vec_id bigint, embedding array<double>"
SMALL_TILES = Tiling(pivots=24, tile_queries=16, tile_candidates=50)


def make_clustered_vectors(count):
    rng = Random(0)
    return {
        n: [100 * (axis == n % 6) + rng.randint(-4, 4) for axis in range(6)]
        for n in range(count)
    }


def test_clustered_search_is_exact_with_limited_replication(spark, monkeypatch):
    tiles, build_tiles = [], knn._tiles
    monkeypatch.setattr(
        knn, "_tiles", lambda *args: tiles.extend(build_tiles(*args)) or tiles
    )
    vectors = make_clustered_vectors(600)
    queries = {n: vector for n, vector in vectors.items() if n % 7 == 0}
    input_dfs = (corpus(spark, side.items(), INTEGERS) for side in (queries, vectors))
    assert_rows(
        top_k(*input_dfs, 5, tiling=SMALL_TILES), brute_force_top_k(queries, vectors, 5)
    )
    n_query_blocks = tiles[0].select("group", "query_block").distinct().count()
    assert tiles[1].count() < n_query_blocks * len(vectors) / 2


def test_handles_ties_skew_and_scores_beyond_double_precision(spark):
    rng = Random(1)
    vectors = {
        n: [2, 2, 2] if n % 3 else [rng.randint(-2, 2) for _ in range(3)]
        for n in range(-20, 130)
    }
    vectors |= {
        200: [2**30 + 1, 2**30, 1],
        201: [2**30 + 3, 2**30, 0],
        202: [2**30 + 3, 2**30, 1],
    }
    df = corpus(spark, vectors.items(), INTEGERS)
    assert_rows(
        top_k(df, df, 4, tiling=SMALL_TILES), brute_force_top_k(vectors, vectors, 4)
    )


@pytest.mark.parametrize("exclude_self", [True, False])
def test_edge_case_rows_and_fewer_than_k_candidates(spark, exclude_self):
    valid_vectors = {
        1: [0.5, -1.0],
        2: [2.0],
        3: [1.0, 1.0, 4.0],
        4: [],
        5: [-1.0, 0.25],
    }
    edge_cases = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [1.0]),
        (5, [3.0]),
        (2, [2.0]),
    ]
    df = corpus(spark, [*valid_vectors.items(), *edge_cases], FLOATS)
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(valid_vectors, valid_vectors, 20, exclude_self)
    ]
    assert_rows(top_k(df, df, 20, exclude_self=exclude_self), expected)


def test_empty_queries_or_candidates(spark):
    df = corpus(spark, [(1, [1])], INTEGERS)
    empty_df = corpus(spark, [], INTEGERS)
    assert (
        top_k(df, empty_df, 3).collect()
        == top_k(empty_df, df, 3).collect()
        == top_k(df, df, 3).collect()
        == []
    )
