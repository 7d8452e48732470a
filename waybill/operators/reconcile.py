"""Reconcile source data against the data actually loaded into the target.

Both sides are tagged, unioned and aggregated instead of joined. This needs only one shuffle, combines duplicate keys
map-side, and matches null groups without special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType

from waybill.functions.columns import (
    MONEY_TYPE,
    distinct_estimate,
    sum_money,
    named,
    format_as_string,
    total,
)
from waybill.functions.text import is_not_blank, normalized
from waybill.operators.ragged import union_by_name
from waybill.operators.skew import (
    aggregate_by_group_and_key,
    prepartitioned_lookup_join,
    lookup_join,
)
from waybill.storage import materialize

MAX_LISTED_KEYS = 50

# Keys are hashed into disjoint buckets with one sketch each. Bucket estimates are additive and their merges run in
# parallel. The 2^19 registers in total give a standard error of 0.14%.
_SKETCH_BUCKETS = 64
_SKETCH_LOG_REGISTERS = 13


def _union_sides(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union source and target with an `is_source` flag. Columns with mismatched types are cast to string."""

    def tag_side(df: DataFrame, is_source: bool) -> DataFrame:
        same_type = {
            name: source.schema[name].dataType == target.schema[name].dataType
            for name in columns
        }
        projection = [
            named(name) if same_type[name] else named(name).cast("string").alias(name)
            for name in columns
        ]
        return df.select(*projection, F.lit(is_source).alias("is_source"))

    return tag_side(source, True).union(tag_side(target, False))


def read_back(requests_df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the target record for each matching request, including repeats. `target` has one row per key."""
    same_type = requests_df.schema[key].dataType == target.schema[key].dataType
    join_key = (named(key) if same_type else named(key).cast("string")).alias("_wanted")
    # Null keys never match, and in large numbers they would be detected as a hot key.
    keyed_df = requests_df.filter(named(key).isNotNull())
    return prepartitioned_lookup_join(
        keyed_df.select(join_key), target.select("*", join_key), ["_wanted"]
    ).drop("_wanted")


def coverage(
    expected: DataFrame, target: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct keys found in and missing from the target for each group of `expected`."""
    target_keys_df = target.select(key).distinct().withColumn("_found", F.lit(True))
    # Deduplicate first so each key contributes only one row per group to the join.
    joined_df = expected.select(*by, key).distinct().join(target_keys_df, key, "left")
    expected_count = F.count(key)
    found_count = F.count("_found")
    return joined_df.groupBy(*by).agg(
        expected_count.alias("expected_count"),
        found_count.alias("found_count"),
        (expected_count - found_count).alias("gap_count"),
        F.try_divide(found_count, expected_count).alias("coverage"),
        (expected_count > found_count).alias("has_gap"),
    )


def match_state(in_source: Column, in_target: Column) -> Column:
    """Classify a key as 'loaded' if on both sides, 'missing' if only in the source, otherwise 'unexpected'."""
    return (
        F.when(in_source & in_target, "loaded")
        .when(in_source, "missing")
        .otherwise("unexpected")
    )


def match_keys(
    source: DataFrame, target: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and key, with `key_rows` (the row count across both sides) and `match_state`.

    Null keys cannot be reconciled and get the state 'null_key'.
    """
    state = match_state(F.bool_or("is_source"), ~F.bool_and("is_source"))
    return (
        _union_sides(source, target, [*by, key])
        .groupBy(*by, key)
        .agg(
            F.count("*").alias("key_rows"),
            F.when(named(key).isNull(), "null_key")
            .otherwise(state)
            .alias("match_state"),
        )
    )


def pair_records(
    source: DataFrame,
    revisions: DataFrame,
    key: str,
    fields: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Match keys as in `match_keys`, adding `fields` as `source` and `actual` structs (null where the key is absent).

    The source must have one row per non-null key. The target's `revisions` are deduplicated in the same aggregation,
    keeping the row with the highest `order_by` value.
    """
    record = F.struct(*map(named, fields))
    side_dfs = source.select(key, record.alias("source")), revisions.select(
        key, record.alias("actual"), order_by
    )
    source_record = F.any_value("source", True)
    target_record = F.max_by("actual", order_by)
    return (
        union_by_name(side_dfs)
        .groupBy(key)
        .agg(
            F.count("*").alias("key_rows"),
            match_state(source_record.isNotNull(), target_record.isNotNull()).alias(
                "match_state"
            ),
            source_record.alias("source"),
            target_record.alias("actual"),
        )
    )


def match_counts() -> Column:
    """Aggregate `match_keys` output into a struct of key counts by side and state, plus the null-key row count."""
    state = F.col("match_state")
    loaded, missing, unexpected = (
        F.count_if(state == name) for name in ("loaded", "missing", "unexpected")
    )
    return F.struct(
        (loaded + missing).alias("source_count"),
        (loaded + unexpected).alias("actual_count"),
        loaded.alias("loaded_count"),
        missing.alias("missing_count"),
        unexpected.alias("unexpected_count"),
        total(F.when(state == "null_key", F.col("key_rows"))).alias("null_key_rows"),
    )


def status(failed: Column | int = 0) -> Column:
    """Derive a status from `match_counts`: 'reconciled' if no errors, 'partial' if any key loaded, else 'failed'."""
    error_count = F.col("missing_count") + F.col("unexpected_count") + failed
    return (
        F.when(error_count == 0, "reconciled")
        .when(F.col("loaded_count") > 0, "partial")
        .otherwise("failed")
    )


def reconcile_groups(
    source: DataFrame, target: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return key counts and status per group. A key that moved between groups is a mismatch in both."""
    keys_df = match_keys(source, target, key, by).filter(named(key).isNotNull())
    counts_df = (
        keys_df.groupBy(*by).agg(match_counts().alias("counts")).select(*by, "counts.*")
    )
    return counts_df.drop("null_key_rows").withColumn("status", status())


def smallest_keys(
    keys: DataFrame, key: str, state: str, limit: int = MAX_LISTED_KEYS
) -> Column:
    """Return the first `limit` keys with the given match_state in lexicographic order, as an array for summaries."""
    key_strings_df = keys.filter(F.col("match_state") == state).select(
        named(key).cast("string").alias("text")
    )
    return (
        key_strings_df.orderBy("text")
        .limit(limit)
        .agg(F.sort_array(F.collect_list("text")))
        .scalar()
    )


def find_exceptions(
    source: DataFrame, target: DataFrame, key: str, source_id: str, target_id: str
) -> DataFrame:
    """Return the keys that are 'missing', 'unexpected' or 'doubled' in the target, deduplicating on key and ID."""
    side_dfs = (
        df.select(key, named(name).alias("_id"))
        for df, name in ((source, source_id), (target, target_id))
    )
    deduped_df = (
        _union_sides(*side_dfs, [key, "_id"]).filter(named(key).isNotNull()).distinct()
    )
    n_source = F.count_if("is_source")
    n_target = F.count_if(~F.col("is_source"))
    finding = (
        F.when(n_target == 0, "missing")
        .when(n_source == 0, "unexpected")
        .when(n_target > 1, "doubled")
    )
    keys_df = deduped_df.groupBy(key).agg(
        n_source.alias("source_rows"),
        n_target.alias("target_records"),
        finding.alias("finding"),
    )
    return keys_df.filter(F.col("finding").isNotNull())


def control_totals(
    source: DataFrame,
    target: DataFrame,
    by: Sequence[str],
    amount_col: str,
    tolerance: Decimal = Decimal(0),
) -> DataFrame:
    """Return each side's row count and exact total per group, the difference, and whether it is within `tolerance`."""
    is_source = F.col("is_source")
    source_total, target_total = (
        sum_money(F.when(side, named(amount_col))) for side in (is_source, ~is_source)
    )
    return (
        _union_sides(source, target, [*by, amount_col])
        .groupBy(*by)
        .agg(
            F.count_if(is_source).alias("source_count"),
            F.count_if(~is_source).alias("target_count"),
            source_total.alias("source_total"),
            target_total.alias("target_total"),
            (target_total - source_total).alias("difference"),
            (F.abs(target_total - source_total) <= F.lit(tolerance)).alias(
                "is_balanced"
            ),
        )
    )


def find_field_differences(
    source: DataFrame, target: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per matched key and differing field: field_name, expected_value and actual_value as strings.

    Both inputs must have one row per key.
    """

    def compare_field(name: str) -> Column:
        expected = F.col("_expected")[name]
        actual = F.col("_actual")[name]
        diff_struct = F.struct(
            F.lit(name).alias("field_name"),
            format_as_string(expected, source.schema[name].dataType).alias(
                "expected_value"
            ),
            format_as_string(actual, target.schema[name].dataType).alias(
                "actual_value"
            ),
        )
        return F.when(~expected.eqNullSafe(actual), diff_struct)

    record = F.struct(*map(named, fields))
    joined_df = source.select(key, record.alias("_expected")).join(
        target.select(key, record.alias("_actual")), key
    )
    return joined_df.select(key, F.inline(F.array(*map(compare_field, fields)))).filter(
        F.col("field_name").isNotNull()
    )


def classify_differences(
    diff_df: DataFrame, revisions: DataFrame, key: str
) -> DataFrame:
    """Add the first matching `cause` to each row of the `find_field_differences` output.

    The causes, in order, are an older source revision ('stale'), a null target value ('dropped'), a filled-in blank
    ('defaulted'), a change in case or surrounding whitespace ('normalized'), a shortened string ('truncated'), a
    decimal that differs by less than one ('rounded') and any date change ('shifted'). Anything else is 'replaced'.
    `revisions` must contain `key` and the compared fields for every source row.
    """
    fields = [field for field in revisions.schema if field.name != key]

    def has_type(type_class: type) -> Column:
        return F.col("field_name").isin(
            [field.name for field in fields if isinstance(field.dataType, type_class)]
        )

    diff_df = materialize(diff_df)
    affected_df = lookup_join(
        revisions, diff_df.select(key).distinct(), [key], "left_semi"
    )
    formatted_df = affected_df.select(
        key,
        *[format_as_string(named(f.name), f.dataType).alias(f.name) for f in fields],
    )
    history_df = formatted_df.unpivot(
        key, None, "field_name", "actual_value"
    ).distinct()
    flagged_df = lookup_join(
        diff_df,
        history_df.withColumn("_sent", F.lit(True)),
        history_df.columns,
        match_nulls=True,
    )
    expected = F.col("expected_value")
    actual = F.col("actual_value")
    cause = (
        F.when(F.col("_sent"), "stale")
        .when(actual.isNull(), "dropped")
        .when(expected.isNull() | ~is_not_blank(expected), "defaulted")
        .when(normalized(expected) == normalized(actual), "normalized")
        .when(has_type(StringType) & expected.startswith(actual), "truncated")
        .when(
            has_type(DecimalType)
            & (F.abs(expected.try_cast(MONEY_TYPE) - actual.try_cast(MONEY_TYPE)) < 1),
            "rounded",
        )
        .when(has_type(DateType), "shifted")
        .otherwise("replaced")
    )
    return flagged_df.withColumn("cause", cause).drop("_sent")


def compute_variance_breakdown(
    source: DataFrame,
    target: DataFrame,
    key: str,
    by: Sequence[str],
    amount_col: str,
    target_id: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Break down each group's source-to-target variance into missing, unexpected, duplicate and changed amounts.

    The source must have one row per non-null key. If a key has several target records, the highest `target_id` is the
    match and the rest are duplicates. `keys_like` is a cheaper DataFrame to scan for skewed groups; it must contain
    `key` and the first column of `by` as they appear on both sides.
    """
    aligned_source = source.withColumn(
        target_id, F.lit(None).cast(target.schema[target_id].dataType)
    )
    is_source = F.col("is_source")
    amount = F.zeroifnull(named(amount_col))
    key_amounts_df = aggregate_by_group_and_key(
        _union_sides(aligned_source, target, [*by, key, amount_col, target_id]),
        by,
        key,
        keys_like=keys_like,
        sent=F.max(F.when(is_source, amount)),
        held=F.sum(F.when(~is_source, amount)),
        matched=F.max_by(amount, target_id),
    )
    source_amount = F.col("sent")
    target_amount = F.col("held")
    matched_amount = F.col("matched")

    def sum_for_state(state: str, value: Column) -> Column:
        return sum_money(
            F.when(
                match_state(source_amount.isNotNull(), target_amount.isNotNull())
                == state,
                value,
            )
        )

    return key_amounts_df.groupBy(*by).agg(
        sum_money(source_amount).alias("source_total"),
        sum_for_state("missing", source_amount).alias("missing_amount"),
        sum_for_state("unexpected", target_amount).alias("unexpected_amount"),
        sum_for_state("loaded", target_amount - matched_amount).alias("doubled_amount"),
        sum_for_state("loaded", matched_amount - source_amount).alias("changed_amount"),
        sum_money(target_amount).alias("target_total"),
    )


def estimate_overlap(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Estimate reconciliation key counts with HLL sketches. Each task shuffles at most 1 MB of sketch data."""
    is_source = F.col("is_source")
    key_hash = F.when(named(key).isNotNull(), F.xxhash64(named(key)))
    source_hll, target_hll = (
        F.hll_sketch_agg(F.when(side, key_hash), _SKETCH_LOG_REGISTERS)
        for side in (is_source, ~is_source)
    )
    buckets_df = (
        _union_sides(source, target, [key])
        .groupBy(F.pmod(key_hash, F.lit(_SKETCH_BUCKETS)))
        .agg(
            F.count_if(is_source).alias("source_rows"),
            F.count_if(~is_source).alias("target_rows"),
            distinct_estimate(source_hll).alias("in_source"),
            distinct_estimate(target_hll).alias("in_target"),
            distinct_estimate(source_hll, target_hll).alias("in_either"),
        )
    )
    n_source, n_target, n_union = map(total, ("in_source", "in_target", "in_either"))
    n_loaded = F.greatest(
        F.least(n_source + n_target - n_union, n_source, n_target), F.lit(0)
    )
    return buckets_df.agg(
        total("source_rows").alias("source_rows"),
        total("target_rows").alias("target_rows"),
        n_source.alias("source_estimate"),
        n_target.alias("actual_estimate"),
        n_loaded.alias("loaded_estimate"),
        (n_source - n_loaded).alias("missing_estimate"),
        (n_target - n_loaded).alias("unexpected_estimate"),
    )
