"""Tests that skew-aware operators match their plain Spark equivalents without overloading one task with a hot key."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows,
    get_physical_plan,
    collect_shuffle_stats,
    table,
)
from waybill.operators.skew import (
    GROUP_ROWS_CONF,
    aggregate_by_group_and_key,
    get_latest_records,
    prepartitioned_lookup_join,
    lookup_join,
    top_n_per_key,
    with_positions,
)
from waybill.session import settings

NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false", GROUP_ROWS_CONF: "200"}


def largest_task_share(df):
    # Hashing all columns keeps the optimizer from dropping the join or window under test.
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.hash("*") != 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    return spark.range(0, 40_000, numPartitions=16).select(
        "id", F.expr("if(id % 2 = 0, 0, id)").alias("key")
    )


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    df = table(
        spark,
        "k string, n int, v string",
        ("a", 1, "old"),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 3, "y"),
    )
    assert_rows(get_latest_records(df, ["k"], "n"), [("a", 2, None), (None, 3, "y")])


def test_get_latest_records_shuffles_order_column_once_and_prunes_unused_columns(spark):
    df = make_skewed_df(spark).selectExpr(
        "*", "string(id) AS note", "-id AS amount", "id * 2 AS unused"
    )
    [(columns, row_count)] = collect_shuffle_stats(
        get_latest_records(df, ["key"], "id").select("key", "note", "amount")
    )
    assert sorted(columns) == ["amount", "id", "key", "note"]
    # Each of the 16 map tasks emits one row for the hot key.
    assert row_count == 20_000 + 16


def test_get_latest_records_handles_duplicates_null_order_values_and_quoted_column_names(
    spark,
):
    schema = "`k.1` string, n int, rank string, `v.1` int"
    rows = [
        ("a", 2, "", 1),
        ("a", 2, "", 1),
        ("a", None, "x", 2),
        ("a", -1, "y", 3),
        ("", None, "z", 4),
    ]
    latest = get_latest_records(table(spark, schema, *rows), ["k.1"], "n")
    assert latest.columns == ["k.1", "n", "rank", "v.1"]
    assert_rows(latest, [("a", 2, "", 1), ("", None, None, None)])
    assert_rows(get_latest_records(table(spark, schema), ["k.1"], "n"), [])


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    top_n = top_n_per_key(make_skewed_df(spark).filter("key < 2"), ["key"], ["id"], 2)
    assert_rows(top_n, [(0, 0, 1), (2, 0, 2), (1, 1, 1)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_n)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_plain_join(spark, at_scale, how, match_nulls):
    keys = [None] * 30 + [1] * 30 + [2] * 30 + [3, 4, 4]
    df = table(spark, "key int, id int", *zip(keys, range(len(keys)), strict=True))
    lookup = table(
        spark,
        "key bigint, label string",
        (None, "nothing"),
        (1, "hot"),
        (1, "twice"),
        (4, "cold"),
        (9, "x"),
    )
    condition = df.key.eqNullSafe(lookup.key) if match_nulls else df.key == lookup.key
    expected = df.join(lookup, condition, how).drop(lookup.key).collect()
    assert_rows(
        lookup_join(df, lookup, ["key"], how, match_nulls=match_nulls), expected
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, at_scale):
    lookup = spark.range(40_000).selectExpr("id AS key", "-id AS label")
    with settings(spark, NO_AQE_CONF):
        assert largest_task_share(make_skewed_df(spark).join(lookup, "key")) > 0.5
        assert (
            largest_task_share(lookup_join(make_skewed_df(spark), lookup, ["key"]))
            < 0.3
        )


def test_prepartitioned_lookup_join_spreads_hot_key_across_partitions(spark, at_scale):
    lookup = spark.range(40_000).selectExpr("id AS key", "-id AS label")
    with settings(spark, NO_AQE_CONF):
        assert (
            largest_task_share(
                prepartitioned_lookup_join(make_skewed_df(spark), lookup, ["key"])
            )
            < 0.3
        )


def test_lookup_join_broadcasts_only_small_tables(spark):
    small, large = (
        spark.range(size).selectExpr("id AS key", "-id AS label")
        for size in (10, 10**9)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark), small, ["key"])
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(make_skewed_df(spark), large, ["key"])
    )


@pytest.mark.parametrize("by", [["payee", "unit"], []])
@pytest.mark.parametrize("group_rows", ["1", "20", "5000"])
def test_aggregate_by_group_and_key_matches_plain_aggregation(
    spark, at_scale, by, group_rows
):
    rng = random.Random(5)
    rows = [
        (
            *map(
                rng.choice,
                ([None, "", "hot", f"p{n // 9}"], [None, "u"], [None, 0, n // 4]),
            ),
            n,
        )
        for n in range(600)
    ]
    df = table(spark, "payee string, unit string, key int, n int", *rows, *rows[:50])
    expected = df.groupBy("key", *by).agg(F.sum("n"), F.max_by("unit", "n")).collect()
    with settings(spark, {GROUP_ROWS_CONF: group_rows}):
        assert_rows(
            aggregate_by_group_and_key(
                df, by, "key", total=F.sum("n"), last=F.max_by("unit", "n")
            ),
            expected,
        )


def test_aggregate_by_group_and_key_spreads_hot_group_across_partitions(
    spark, at_scale
):
    with settings(spark, NO_AQE_CONF):
        assert (
            largest_task_share(
                aggregate_by_group_and_key(
                    make_skewed_df(spark), ["key"], "id", size=F.count("*")
                )
            )
            < 0.3
        )


def test_aggregate_by_group_and_key_spreads_hot_groups_beyond_salted_key_limit(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr("waybill.operators.skew._SALTED_KEYS", 1)
    df = make_skewed_df(spark).selectExpr("id", "id % 2 AS half")
    with settings(spark, NO_AQE_CONF):
        assert (
            largest_task_share(
                aggregate_by_group_and_key(df, ["half"], "id", size=F.count("*"))
            )
            < 0.3
        )


def test_aggregate_by_group_and_key_preaggregates_hot_key_before_shuffle(
    spark, at_scale
):
    df = make_skewed_df(spark).selectExpr("key", "-key AS payee")
    with settings(spark, NO_AQE_CONF):
        counts = aggregate_by_group_and_key(df, ["payee"], "key", size=F.count("*"))
        # Each of the 16 map tasks emits one row for the hot key.
        assert sorted(row_count for _, row_count in collect_shuffle_stats(counts)) == [
            16,
            20_000,
        ]


@pytest.mark.parametrize("group_rows", ["1", "7", "150"])
def test_with_positions_matches_plain_window(spark, at_scale, group_rows):
    rng = random.Random(3)
    timestamps = [None, datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1)]
    rows = [
        (
            rng.choice([None, "", "hot", "hot", f"k{n // 3}"]),
            rng.choice(timestamps),
            n,
            rng.choice([None, str(n)]),
        )
        for n in range(600)
    ]
    df = table(spark, "key string, at timestamp_ntz, id int, note string", *rows)
    window = Window.partitionBy("key").orderBy("at", "id")
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.lag("note").over(window),
        F.max("note").over(window),
    )
    with settings(
        spark, {GROUP_ROWS_CONF: group_rows, "spark.sql.shuffle.partitions": "40"}
    ):
        assert_rows(
            with_positions(df, ["key"], ["at", "id"], ["note"], ["note"]),
            expected.collect(),
        )


def test_with_positions_spreads_hot_key_across_partitions(spark, at_scale):
    with settings(spark, NO_AQE_CONF):
        numbered = with_positions(make_skewed_df(spark), ["key"], ["id"]).filter(
            "position > 0"
        )
        assert largest_task_share(numbered) < 0.3
        assert numbered.filter("key = 0 AND position != id / 2 + 1").isEmpty()


def test_with_positions_scans_input_at_most_three_times(spark, at_scale):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = make_skewed_df(spark).mapInArrow(count_rows, "id bigint, key bigint")
    assert (
        with_positions(df, ["key"], ["id"]).select(F.max("position")).first()[0]
        == 20_000
    )
    assert rows_scanned.value <= 3 * 40_000
