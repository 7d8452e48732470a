"""Track changes across consecutive extractions, snapshots and jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.columns import labels_where, named, total
from waybill.operators.skew import (
    get_latest_records,
    lookup_join,
    materialize_if_large,
    with_positions,
)

_DATASET_KEY = ["workspace_id", "dataset_name"]


def changes(
    df: DataFrame, key: str, period_col: str, order_col: str, fields: Sequence[str]
) -> DataFrame:
    """Compare each key's latest record in a period with its latest record in the nearest earlier period.

    Returns the key, period, previous_<period_col>, changed_fields and change_type: 'new', 'changed' or 'unchanged'.
    """
    keyed = df.filter(named(key).isNotNull()).select(
        key, period_col, order_col, F.struct(*fields).alias("state")
    )
    # Deduplicating first limits each window partition to one row per period, however often the key is updated.
    window = Window.partitionBy(key).orderBy(period_col)
    lagged = get_latest_records(keyed, [key, period_col], order_col).withColumns(
        {
            f"previous_{period_col}": F.lag(period_col).over(window),
            "before": F.lag("state").over(window),
        }
    )
    current = F.col("state")
    previous = F.col("before")
    changed = labels_where(
        (name, previous.isNotNull() & ~current[name].eqNullSafe(previous[name]))
        for name in fields
    )
    change_type = (
        F.when(previous.isNull(), "new")
        .when(previous == current, "unchanged")
        .otherwise("changed")
    )
    return lagged.select(
        key,
        period_col,
        f"previous_{period_col}",
        changed.alias("changed_fields"),
        change_type.alias("change_type"),
    )


def find_late_arrivals(
    df: DataFrame, group_cols: Sequence[str], period_col: str, time_col: str
) -> DataFrame:
    """Count the rows per group and period that a watermark-based incremental extract would have missed.

    The watermark is the maximum `time_col` over all earlier periods. Returns row_count, undated_rows, late_rows (at
    or before the watermark) and most_days_late, the lookback needed to capture all late rows.
    """
    event_time = named(time_col)
    watermark = F.col("watermark")
    keys = [*group_cols, period_col]
    # Window partitions stay small: one row per period.
    prior_periods = (
        Window.partitionBy(*group_cols)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = df.groupBy(*keys).agg(
        F.max(F.max(event_time)).over(prior_periods).alias("watermark")
    )
    days_late = F.when(event_time <= watermark, F.datediff(watermark, event_time))
    return (
        lookup_join(df, materialize_if_large(watermarks), keys, match_nulls=True)
        .groupBy(*keys, watermark)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(event_time.isNull()).alias("undated_rows"),
            F.count(days_late).alias("late_rows"),
            F.max(days_late).alias("most_days_late"),
        )
    )


def detect_schema_drift(manifests: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Compare each dataset's consecutive manifests, adding snapshot_no, previous_fingerprint, drifted and row_change."""
    numbered = with_positions(
        manifests,
        _DATASET_KEY,
        order_cols,
        previous=["schema_fingerprint", "row_count"],
    )
    prev_fingerprint = F.col("previous_schema_fingerprint")
    return numbered.select(
        *manifests.columns,
        F.col("position").alias("snapshot_no"),
        prev_fingerprint.alias("previous_fingerprint"),
        (
            (F.col("position") > 1)
            & ~prev_fingerprint.eqNullSafe(F.col("schema_fingerprint"))
        ).alias("drifted"),
        (F.col("row_count") - F.col("previous_row_count")).alias("row_change"),
    )


def summarize_key_usage(manifests: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Summarize the Bronze data that depends on each key version per workspace. Bronze is never re-encrypted."""
    usage = manifests.groupBy(*_DATASET_KEY, "key_version").agg(
        F.count("*").alias("snapshots"),
        F.sum("row_count").alias("rows"),
        F.min("created_at").alias("first_used_at"),
        F.max("created_at").alias("last_used_at"),
        F.max(F.struct(*order_cols)).alias("newest"),
    )
    # Window partitions stay small: one row per key version.
    usage = usage.withColumn(
        "is_current",
        F.col("newest") == F.max("newest").over(Window.partitionBy(*_DATASET_KEY)),
    )
    return usage.groupBy("workspace_id", "key_version").agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("dataset_name").alias("datasets"),
        total("rows").alias("total_rows"),
        F.count_if("is_current").alias("current_snapshots"),
        F.min("first_used_at").alias("first_used_at"),
        F.max("last_used_at").alias("last_used_at"),
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_key: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of the non-null values per group, one column per entry in `percentiles`.

    Ranks the rows instead of using Spark's exact percentile, which holds a whole group in one task's memory.
    """
    values = materialize_if_large(
        df.filter(named(value_col).isNotNull()).select(*group_cols, value_col, row_key)
    )
    ranked = with_positions(values, group_cols, [value_col, row_key])
    joined = lookup_join(
        ranked,
        materialize_if_large(values.groupBy(*group_cols).count()),
        group_cols,
        match_nulls=True,
        keys_like=values,
    )
    agg_exprs = [
        F.min(
            F.when(
                F.col("position") * 100 >= F.col("count") * percentile, named(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return joined.groupBy(*group_cols).agg(*agg_exprs)
