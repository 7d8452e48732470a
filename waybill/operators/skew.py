"""Skew-resistant per-key operations for data in which one key holds a large share of all rows.

In ERP data, one supplier, operating unit or placeholder value often dominates. Aggregations tolerate this because they
partially aggregate before the shuffle; joins and windows do not, so other operators use the versions in this module.

Two session settings control skew handling:

- `spark.waybill.smallBytes`: an input up to this size may be broadcast and needs no splitting.
- `spark.waybill.groupRows`: a key with more rows than this is distributed across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.storage import materialize

SMALL_BYTES_CONF = "spark.waybill.smallBytes"
GROUP_ROWS_CONF = "spark.waybill.groupRows"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    SMALL_BYTES_CONF: 8 << 20,
    GROUP_ROWS_CONF: 20_000,
    _SHUFFLE_PARTITIONS_CONF: 200,
}

# Maximum number of keys to salt. Any less frequent key holds under 0.1% of the rows and is joined without salting.
_SALTED_KEYS = 1_000
# Expected number of times a key with `groupRows` rows appears in the hot-key sample.
_SAMPLES_PER_GROUP = 100
# Salts and blocks are hash-partitioned, so use several per shuffle partition to even out collisions.
_SALTS_PER_PARTITION = 4
_BLOCKS_PER_PARTITION = 16
# The size of one file split, and the minimum input size that justifies a task.
_SPLIT_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10
# The size Spark reports when it has no estimate, and the partition cap unless the session configures more.
_UNKNOWN_BYTES = (1 << 63) - 1
_MAX_PARTITIONS = 1 << 15


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. An input of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough that no key can overload a task."""
    return input_bytes(df) <= _get_int_conf(df, SMALL_BYTES_CONF)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for data derived from `df`, so that each partition corresponds to a small input.

    Every core gets at least one partition. If the input size is unknown, use the session's shuffle partition count.
    """
    size_bytes = input_bytes(df)
    shuffle_partitions = _get_int_conf(df, _SHUFFLE_PARTITIONS_CONF)
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions
    estimate = (
        size_bytes // max(_get_int_conf(df, SMALL_BYTES_CONF), _MIN_TASK_BYTES) + 1
    )
    return max(
        min(estimate, max(_MAX_PARTITIONS, shuffle_partitions)),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the input and Spark's estimated output, which a join can inflate, are small."""
    if not is_small(df):
        return False
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_int_conf(df, SMALL_BYTES_CONF)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough to recompute."""
    return df if is_small(df) else materialize(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files before expensive per-row work. Larger inputs already have enough splits."""
    if df.isStreaming or (size_bytes := input_bytes(df)) > _SPLIT_BYTES:
        return df
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return df.repartition(num_tasks) if 0 < 2 * len(df.inputFiles()) < num_tasks else df


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, adding `aggs` computed over all rows of the key.

    `order_by` must not be null. Null keys are grouped like any other, and ties are broken arbitrarily. Each task
    deduplicates by key before the shuffle. If `order_by` is a column name, unused columns are pruned; if it is an
    expression, it is evaluated once for the whole row.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols and not aggs:
        return df.distinct()
    if isinstance(order_by, str) and not aggs:
        # A window group limit shuffles `order_by` once per row, whereas max_by shuffles a copy for every column.
        rank = F.row_number().over(
            Window.partitionBy(*map(named, keys)).orderBy(F.desc(order_by))
        )
        latest = df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
        # Match max_by, which returns null values when the ordering column is null.
        return latest.withColumns(
            {
                name: F.when(F.col(order_by).isNotNull(), named(name))
                for name in value_cols
            }
        )
    grouped = df.groupBy(*map(named, keys))
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    if isinstance(order_by, str):
        latest = grouped.agg(
            *[F.max_by(named(name), order_by).alias(name) for name in value_cols],
            *agg_cols,
        )
    else:
        latest = grouped.agg(
            F.max_by(F.struct(*map(named, value_cols)), order_by).alias("_row"),
            *agg_cols,
        ).select("*", "_row.*")
    return latest.select(*map(named, df.columns), *aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each key, with a 1-based `rank` column.

    Spark plans this as a window group limit, so each task keeps at most `n` rows per key before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, with a `lookup_df` of any size that has few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are detected by sampling and salted across all shuffle
    partitions, and only their lookup rows are replicated for each salt. `keys_like` is a cheaper DataFrame with the
    same hot keys, sampled instead of `df`. `how` is left, inner, left_semi or left_anti. Each join key must be a string
    on both sides or on neither.
    """
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    right = lookup_df.withColumnsRenamed(key_aliases)
    join_conditions = [
        (
            named(name).eqNullSafe(F.col(alias))
            if match_nulls
            else named(name) == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    if _fits_broadcast(lookup_df):
        right = F.broadcast(right)
    elif hot_hashes := _find_hot_key_hashes(df if keys_like is None else keys_like, on):
        num_salts = _SALTS_PER_PARTITION * _get_int_conf(df, _SHUFFLE_PARTITIONS_CONF)
        # Salt by input partition ID: it also spreads exact duplicates and is stable across task retries.
        salt = F.when(
            F.xxhash64(*map(named, on)).isin(hot_hashes),
            F.spark_partition_id() % num_salts,
        ).otherwise(0)
        typed_keys = [
            F.col(alias).try_cast(df.schema[name].dataType)
            for name, alias in key_aliases.items()
        ]
        max_salt = F.when(
            F.xxhash64(*typed_keys).isin(hot_hashes), num_salts - 1
        ).otherwise(0)
        df = df.withColumn("_salt", salt)
        right = right.withColumn(
            "_table_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_conditions.append(F.col("_salt") == F.col("_table_salt"))
    return df.join(right, join_conditions, how).drop(
        "_salt", "_table_salt", *key_aliases.values()
    )


def prepartitioned_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup_join` with a `lookup_df` already partitioned by key, e.g. by `get_latest_records`.

    Salting would reshuffle the whole lookup table, so hot keys are joined separately. Both sides are then scanned
    twice. Each join key must have the same type on both sides.
    """
    hot_hashes = [] if _fits_broadcast(lookup_df) else _find_hot_key_hashes(df, on)
    is_hot = F.xxhash64(*map(named, on)).isin(hot_hashes)
    # None of the remaining keys is hot, so there is no need to sample them.
    unskewed = lookup_join(
        df.filter(~is_hot), lookup_df, on, "inner", keys_like=df.limit(0)
    )
    return (
        unskewed.union(
            lookup_join(df.filter(is_hot), lookup_df.filter(is_hot), on, "inner")
        )
        if hot_hashes
        else unskewed
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    if df.isStreaming or is_small(df):
        return []
    skew_threshold = _get_int_conf(df, GROUP_ROWS_CONF)
    fraction = min(1.0, _SAMPLES_PER_GROUP / skew_threshold)
    sample = df.select(F.xxhash64(*map(named, keys)).alias("key_hash")).sample(
        fraction, seed=0
    )
    hot_keys = (
        sample.groupBy("key_hash")
        .count()
        .filter(F.col("count") > skew_threshold * fraction)
    )
    return [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(_SALTED_KEYS)
    ]


def aggregate_by_group_and_key(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    *,
    keys_like: DataFrame | None = None,
    **aggs: Column,
) -> DataFrame:
    """Compute `aggs`, each a single aggregate, per `key` and group, partitioned for a later aggregation by group.

    When few rows share a key, partial aggregation only increases the shuffle size. A large input is therefore
    repartitioned unaggregated by the first of `group_cols`, so a later aggregation by group shuffles about one row per
    group. Sampling detects hot groups, which are also partitioned by key, and hot keys within a group, which are
    partially aggregated first. `keys_like` is a cheaper DataFrame with the same hot groups and keys, sampled instead
    of `df`.
    """
    grouping_keys = [named(name) for name in (key, *group_cols)]

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*grouping_keys).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )

    if not group_cols or is_small(df):
        return aggregate(df)
    group_hash = F.xxhash64(named(group_cols[0]))
    key_hash = F.xxhash64(named(key))
    in_hot_group, has_hot_key = _build_skew_conditions(
        df if keys_like is None else keys_like, group_hash, key_hash
    )
    partition_key = F.when(in_hot_group, F.xxhash64(group_hash, key_hash)).otherwise(
        group_hash
    )
    # A window buffers a task's rows once; a groupBy after the shuffle would need two hash tables of all its keys.
    window = Window.partitionBy(*grouping_keys, partition_key).orderBy(named(key))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregated = (
        df.filter(~has_hot_key)
        .repartition(partition_key)
        .select(
            *grouping_keys,
            *[agg.over(unbounded_window).alias(name) for name, agg in aggs.items()],
            F.row_number().over(window).alias("_rank"),
        )
    )
    return (
        aggregated.filter(F.col("_rank") == 1)
        .drop("_rank")
        .union(aggregate(df.filter(has_hot_key)))
    )


def _build_skew_conditions(
    df: DataFrame, group_hash: Column, key_hash: Column
) -> tuple[Column, Column]:
    """Build two predicates from one sample: whether a row's group is hot, and whether its key is hot in any group."""
    skew_threshold = _get_int_conf(df, GROUP_ROWS_CONF)
    fraction = min(1.0, _SAMPLES_PER_GROUP / skew_threshold)
    sample = df.select(group_hash.alias("group"), key_hash.alias("key")).sample(
        fraction, seed=0
    )
    counts = sample.groupingSets([["group"], ["group", "key"]], "group", "key").count()
    hot_counts = (
        counts.filter(F.col("count") > skew_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_SALTED_KEYS)
    )
    # If the result hits the limit it may be incomplete, so treat every group as hot.
    in_hot_group = (
        F.lit(True)
        if len(hot_counts) == _SALTED_KEYS
        else group_hash.isin([row.group for row in hot_counts])
    )
    return in_hot_group, key_hash.isin(
        [row.key for row in hot_counts if row.key is not None]
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    highest: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `position`, lagged `previous_<name>` values and running maximums `highest_<name>` per key.

    Equivalent to row_number, lag and max over a window partitioned by `keys`, without sending a whole hot key to one
    task. The data is range-partitioned into blocks at sampled boundaries and each block is numbered independently.
    When a key spans a boundary, its running values carry over to the next block. `order_by` sorts ascending, nulls
    first, and must be unique within a key.
    """

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "position": F.row_number().over(window).cast("bigint"),
            **{f"previous_{name}": F.lag(name).over(window) for name in previous},
            **{f"highest_{name}": F.max(name).over(running_window) for name in highest},
        }

    sort_key = F.struct(
        F.struct(*keys).alias("key"), F.struct(*order_by).alias("order")
    )
    boundaries = _sample_block_boundaries(df, sort_key)
    if not boundaries:
        return df.withColumns(build_window_columns(*keys))

    blocks_df = _with_block_id(df.withColumn("_place", sort_key), boundaries)
    numbered = blocks_df.drop("_place").withColumns(
        build_window_columns(*keys, "_block")
    )
    # Only a boundary row's key can span that boundary, so there is one carryover row per boundary.
    joined = numbered.join(
        F.broadcast(_compute_block_carryover(blocks_df, boundaries, previous, highest)),
        "_block",
        "left",
    )
    position = F.col("position")
    carryover = F.when(F.col("_key") == F.struct(*keys), F.col("_handed"))
    adjusted = {"position": position + F.zeroifnull(carryover["rows"])}
    for name in previous:
        adjusted[f"previous_{name}"] = F.when(
            position == 1, carryover[f"last_{name}"]
        ).otherwise(F.col(f"previous_{name}"))
    for name in highest:
        adjusted[f"highest_{name}"] = F.greatest(
            f"highest_{name}", carryover[f"highest_{name}"]
        )
    return joined.select(
        *map(named, df.columns),
        *[column.alias(name) for name, column in adjusted.items()],
    )


def _compute_block_carryover(
    blocks_df: DataFrame,
    boundaries: pa.Array,
    previous: Sequence[str],
    highest: Sequence[str],
) -> DataFrame:
    """Return each `_block` with its first `_key` and that key's carryover from earlier blocks (`_handed`)."""
    block_id = F.col("_block")
    is_boundary_key = (
        F.col("_place.key")
        == F.get(_to_array_subquery(blocks_df, boundaries), block_id)["key"]
    )
    boundary_stats = (
        blocks_df.withColumn("_place", F.when(is_boundary_key, F.col("_place")))
        .groupBy(block_id)
        .agg(
            F.max("_place.key").alias("_key"),
            F.count("_place").alias("rows"),
            *[F.max_by(name, "_place").alias(f"last_{name}") for name in previous],
            *[
                F.max(F.when(F.col("_place").isNotNull(), F.col(name))).alias(
                    f"highest_{name}"
                )
                for name in highest
            ],
        )
    )
    running_window = Window.partitionBy("_key").orderBy(block_id)
    carryover = F.struct(
        F.sum("rows").over(running_window).alias("rows"),
        *[f"last_{name}" for name in previous],
        *[
            F.max(f"highest_{name}").over(running_window).alias(f"highest_{name}")
            for name in highest
        ],
    )
    return boundary_stats.select(
        "_key", carryover.alias("_handed"), (block_id + 1).alias("_block")
    )


def _sample_block_boundaries(df: DataFrame, sort_key: Column) -> pa.Array | None:
    """Sample sorted block boundaries. Collecting them to the driver gives every task and retry the same blocks."""
    if is_small(df):
        return None
    randomized = df.select(sort_key.alias("place"), F.rand(0).alias("lot"))
    candidates = randomized.filter(
        F.col("lot") * _get_int_conf(df, GROUP_ROWS_CONF) < 1
    )
    # Taking the lowest random values gives a uniform sample at any input size, so no row count is needed first.
    sample = candidates.orderBy("lot").limit(
        _BLOCKS_PER_PARTITION * _get_int_conf(df, _SHUFFLE_PARTITIONS_CONF)
    )
    return sample.select("place").orderBy("place").toArrow()["place"].combine_chunks()


def _with_block_id(df: DataFrame, boundaries: pa.Array) -> DataFrame:
    """Add `_block`, the number of boundaries at or before `_place`, by descending a binary search tree level by level.

    Do not filter on `_block` immediately afterwards: predicate pushdown would double the filter's size at every level.
    """
    block_id = F.col("_block")
    df = df.withColumn("_block", F.lit(0))
    for stride in (
        1 << power for power in reversed(range(len(boundaries).bit_length()))
    ):
        pivots = _to_array_subquery(df, boundaries[stride - 1 :: 2 * stride])
        df = df.withColumn(
            "_block",
            2 * block_id
            + F.when(F.get(pivots, block_id) <= F.col("_place"), 1).otherwise(0),
        )
    return df


def _to_array_subquery(df: DataFrame, values: pa.Array) -> Column:
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return df.sparkSession.createDataFrame(pa.table({"values": list_array})).scalar()
