"""Evaluate data-quality rules on a DataFrame. All row-level rules share a single scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from waybill.functions.columns import MONEY_TYPE, column_or_null, labels_where, named
from waybill.functions.validity import parse_epoch_seconds
from waybill.literals import create_local_df
from waybill.operators.rules import Rule
from waybill.operators.skew import (
    get_latest_records,
    lookup_join,
    repartition_small_input,
    top_n_per_key,
)
from waybill.session import run_concurrently

SAMPLE_ROWS = 5

_RESULT_SCHEMA = (
    "rule_id bigint, rule_type string, column_name string, passed bigint, failed bigint"
)


def _failed_row_rule_ids(df: DataFrame, rules: Sequence[Rule]) -> Column:
    return labels_where(
        (
            (rule.rule_id, rule.fails(df.schema))
            for rule in rules
            if not rule.spans_rows
        ),
        "bigint",
    )


def _get_duplicate_key_columns(
    df: DataFrame, rule: Rule, partition_by: Sequence[str] = ()
) -> list[str]:
    # A missing column is treated as all null, so it has no effect on the grouping.
    return [
        name
        for name in dict.fromkeys([*partition_by, *rule.key_columns])
        if name in df.columns
    ]


def _find_duplicate_groups(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the combinations of `columns` that occur more than once, with group_size and `agg_exprs`."""
    groups_df = df.groupBy(*map(named, columns)).agg(
        F.count("*").alias("group_size"), *agg_exprs
    )
    return groups_df.filter(F.col("group_size") > 1)


def _with_group_metrics(
    df: DataFrame, groups_df: DataFrame, columns: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """Add each row's group metrics from `_find_duplicate_groups`. The metrics are null for unique rows."""
    if not columns:
        return df.withColumns(
            {name: groups_df.select(name).scalar() for name in groups_df.columns}
        )
    return lookup_join(df, groups_df, columns, match_nulls=True, keys_like=keys_like)


def find_duplicates(df: DataFrame, columns: Sequence[str], row_key: str) -> DataFrame:
    """Return all rows duplicated on `columns` (null-safe), with `group_size` and `first_<row_key>`."""
    groups_df = _find_duplicate_groups(
        df, columns, F.min(row_key).alias(f"first_{row_key}")
    )
    return _with_group_metrics(df, groups_df, columns, df).filter(
        F.col("group_size").isNotNull()
    )


def with_failed_rules(
    df: DataFrame, rules: Sequence[Rule], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `failed_rule_ids`, sorted ascending. Duplicates are detected within each `partition_by` group."""
    rule_ids = F.col("failed_rule_ids")
    flagged_df = repartition_small_input(df).withColumn(
        "failed_rule_ids", _failed_row_rule_ids(df, rules)
    )
    for rule in (rule for rule in rules if rule.spans_rows):
        columns = _get_duplicate_key_columns(df, rule, partition_by)
        # Duplicate values may be sensitive (tax IDs, accounts), so they are never written to a scratch table.
        flagged_df = _with_group_metrics(
            flagged_df, _find_duplicate_groups(df, columns), columns, df
        )
        updated = F.when(F.col("group_size").isNull(), rule_ids).otherwise(
            F.concat(rule_ids, F.lit([rule.rule_id]))
        )
        flagged_df = flagged_df.withColumn("failed_rule_ids", updated).drop(
            "group_size"
        )
    return flagged_df.withColumn("failed_rule_ids", F.sort_array(rule_ids))


def find_violations(df: DataFrame, rules: Sequence[Rule], row_key: str) -> DataFrame:
    """Return rule_id and row_key for each violation of a row-level rule."""
    failed_rule_id = F.explode(_failed_row_rule_ids(df, rules)).alias("rule_id")
    return df.select(failed_rule_id, named(row_key).alias("row_key"))


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], row_key: str, sample_size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return one row per rule: rule_id, rule_type, column_name, passed, failed and sample_row_ids.

    The sample contains the `row_key` of the first failing rows; duplicates are ordered by group.

    Nothing is persisted. One scan computes the counts and samples for all row-level rules. Duplicate rule counts come
    from the group sizes, and one more scan fetches the rows of the sampled groups for all duplicate rules.
    """
    keys_by_rule = {
        rule.rule_id: _get_duplicate_key_columns(df, rule)
        for rule in rules
        if rule.spans_rows
    }
    finding_dfs = [
        find_violations(df, rules, row_key).selectExpr(
            "*", "1L AS group_size", "0L AS handle"
        )
    ]
    for rule_id, columns in keys_by_rule.items():
        groups_df = _find_duplicate_groups(
            df, columns, F.min(named(row_key)).alias("_first")
        )
        finding_dfs.append(
            groups_df.select(
                F.lit(rule_id), "_first", "group_size", _group_hash(columns)
            )
        )
    sample_df = _sample_findings(reduce(DataFrame.union, finding_dfs), sample_size)
    findings, row_count = run_concurrently(df.sparkSession, sample_df.collect, df.count)

    fail_counts = defaultdict(int, {row.rule_id: row.failed for row in findings})
    samples = defaultdict(list)
    sampled_failures = [row for row in findings if row.rule_id not in keys_by_rule]
    if sampled_groups := [row for row in findings if row.rule_id in keys_by_rule]:
        members_df = _get_group_members(df, sampled_groups, keys_by_rule, row_key)
        sampled_failures += top_n_per_key(
            members_df, ["rule_id"], ["group_rank", "row_key"], sample_size
        ).collect()
    for failure in sorted(sampled_failures, key=lambda failure: failure.rank):
        samples[failure.rule_id].append(failure.row_key)
    results = [
        (
            rule_id,
            rule.rule_type,
            rule.column,
            row_count - fail_counts[rule_id],
            fail_counts[rule_id],
            samples[rule_id],
        )
        for rule in rules
        for rule_id in [rule.rule_id]
    ]
    key_type = df.schema[row_key].dataType.simpleString()
    return create_local_df(
        df.sparkSession, results, f"{_RESULT_SCHEMA}, sample_row_ids array<{key_type}>"
    )


def _group_hash(columns: Sequence[str]) -> Column:
    """Hash the group key so a sampled group can be looked up without exposing its values in the query plan."""
    return F.xxhash64(
        F.lit(0),
        *[expr for name in columns for expr in (named(name).isNull(), named(name))],
    )


def _sample_findings(findings_df: DataFrame, sample_size: int) -> DataFrame:
    """Return each rule's first `sample_size` findings by row_key, with `rank` and the rule's total `failed` count.

    Each partition is sorted and assigned round-robin to `sample_size` buckets, so the bucket minimums are its first
    findings. A plain aggregation then yields both samples and counts, and each task shuffles at most `sample_size`
    rows per rule.
    """
    bucketed_df = findings_df.sortWithinPartitions("rule_id", "row_key").withColumns(
        {
            "task": F.spark_partition_id(),
            "slot": F.monotonically_increasing_id() % sample_size,
        }
    )
    bucket_stats_df = bucketed_df.groupBy("rule_id", "task", "slot").agg(
        F.sum("group_size").alias("failed"),
        F.min("row_key").alias("row_key"),
        F.min_by("handle", "row_key").alias("handle"),
    )
    totals_df = bucket_stats_df.withColumn(
        "failed", F.sum("failed").over(Window.partitionBy("rule_id"))
    )
    return top_n_per_key(totals_df, ["rule_id"], ["row_key"], sample_size)


def _get_group_members(
    df: DataFrame,
    groups: Sequence[Row],
    keys_by_rule: Mapping[int, Sequence[str]],
    row_key: str,
) -> DataFrame:
    """Return rule_id, group_rank and row_key for the rows in a few duplicate groups from `_sample_findings`."""
    rank_structs = []
    for rule_id in sorted({group.rule_id for group in groups}):
        hashes = [
            group.handle
            for group in sorted(groups, key=lambda group: group.rank)
            if group.rule_id == rule_id
        ]
        rank = F.array_position(
            F.lit(hashes).cast("array<bigint>"), _group_hash(keys_by_rule[rule_id])
        )
        rank_structs.append(
            F.struct(
                F.lit(rule_id).cast("bigint").alias("rule_id"), rank.alias("group_rank")
            )
        )
    return df.select(
        F.inline(F.array(*rank_structs)), named(row_key).alias("row_key")
    ).filter("group_rank > 0")


def with_sample_rows(results_df: DataFrame, df: DataFrame, row_key: str) -> DataFrame:
    """Add `sample_rows`, the full sampled rows serialized as JSON, to the output of `evaluate_rules`."""
    # Collects only one row per rule. Filtering on literal keys lets the scan skip all other row groups.
    results = results_df.collect()
    sample_keys = sorted(
        {key for result in results for key in result.sample_row_ids if key is not None}
    )
    row_json = F.to_json(
        F.struct(*map(named, df.columns)), {"ignoreNullFields": "false"}
    )
    json_df = df.filter(named(row_key).isin(sample_keys)).select(
        named(row_key).alias("key"), row_json.alias("content")
    )
    json_by_key = dict(get_latest_records(json_df, ["key"], "content").collect())
    enriched_rows = [
        (*result, [json_by_key.get(key) for key in result.sample_row_ids])
        for result in results
    ]
    return create_local_df(
        df.sparkSession,
        enriched_rows,
        f"{results_df.schema.toDDL()}, sample_rows array<string>",
    )


def count_rule_results(
    flagged_df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    *,
    amount: Column | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Count `passed` and `failed` per group and rule_id in the batch or streaming output of `with_failed_rules`.

    If `amount` is given, add its sum over the failing rows as failed_amount. If `row_key` is given, add the minimum
    failing key as first_failed_<row_key>.
    """
    outcomes_df = flagged_df.select(
        *by,
        "failed_rule_ids",
        F.lit(1).alias("_rows"),
        (F.lit(0) if amount is None else amount).alias("_amount"),
        (F.lit(0) if row_key is None else named(row_key)).alias("_key"),
    )
    if not flagged_df.isStreaming:
        # failed_rule_ids has low cardinality, so pre-aggregating on it reduces the work per rule.
        agg_exprs = [
            F.sum("_rows").alias("_rows"),
            F.sum("_amount").alias("_amount"),
            F.min("_key").alias("_key"),
        ]
        outcomes_df = outcomes_df.groupBy(*by, "failed_rule_ids").agg(*agg_exprs)

    def build_rule_metrics(rule_id: int | str) -> Column:
        filter_clause = (
            f"FILTER (WHERE array_contains(failed_rule_ids, bigint({rule_id})))"
        )
        failed_sql = f"coalesce(sum(_rows) {filter_clause}, 0)"
        fields = [
            f"bigint({rule_id}) AS rule_id",
            f"sum(_rows) - {failed_sql} AS passed",
            f"{failed_sql} AS failed",
        ]
        if amount is not None:
            fields.append(
                f"cast(coalesce(sum(_amount) {filter_clause}, 0) AS {MONEY_TYPE}) AS failed_amount"
            )
        if row_key is not None:
            fields.append(f"min(_key) {filter_clause} AS `first_failed_{row_key}`")
        return F.expr(f"struct({', '.join(fields)})")

    # If there are no rules, a NULL placeholder preserves the schema of the empty result.
    rule_metrics = F.array(
        *map(build_rule_metrics, [rule.rule_id for rule in rules] or ["NULL"])
    )
    counts_df = (
        outcomes_df.groupBy(*by)
        .agg(rule_metrics.alias("per_rule"))
        .select(*by, F.inline("per_rule"))
    )
    return counts_df.filter(F.col("rule_id").isNotNull())


def compute_failure_trend(
    df: DataFrame, rules: Sequence[Rule], period_col: str
) -> DataFrame:
    """Compare each rule's failure rate with the previous period's. Each period is evaluated independently."""
    counts_df = count_rule_results(
        with_failed_rules(df, rules, [period_col]), rules, [period_col]
    )
    row_count = F.col("passed") + F.col("failed")
    failed = F.col("failed")
    # Each window partition has only one row per period.
    window = Window.partitionBy("rule_id").orderBy(period_col)
    prev_row_count = F.lag(row_count).over(window)
    prev_failed = F.lag(failed).over(window)
    worsened = (
        failed.cast("decimal(19,0)") * prev_row_count
        > prev_failed.cast("decimal(19,0)") * row_count
    )
    return counts_df.select(
        "rule_id",
        period_col,
        row_count.alias("row_count"),
        "failed",
        (failed / row_count).alias("failure_rate"),
        (prev_failed / prev_row_count).alias("previous_rate"),
        F.coalesce(worsened, F.lit(False)).alias("worsened"),
    )


def compute_cleansing_priorities(flagged_df: DataFrame) -> DataFrame:
    """Compute the impact of fixing each rule's violations, given the output of `with_failed_rules`.

    released_rows counts the rows that fail only this rule. attributed_rows splits each failing row evenly across the
    rules it fails, so its sum over all rules equals the number of failing rows.
    """
    counts_df = flagged_df.groupBy("failed_rule_ids").count()
    failed_rule_count = F.size("failed_rule_ids")
    row_count = F.col("count")
    return (
        counts_df.select("*", F.explode("failed_rule_ids").alias("rule_id"))
        .groupBy("rule_id")
        .agg(
            F.sum(row_count).alias("failed"),
            F.sum(F.when(failed_rule_count == 1, row_count).otherwise(0)).alias(
                "released_rows"
            ),
            F.sum(row_count / failed_rule_count).alias("attributed_rows"),
        )
    )


def find_failing_values(
    df: DataFrame, rules: Sequence[Rule], row_key: str
) -> DataFrame:
    """List the distinct values to cleanse per rule_id: column_name, bad_value, row_count and first_<row_key>."""
    check_structs = [
        F.struct(
            F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
            F.lit(rule.column).alias("column_name"),
            column_or_null(df.schema, rule.column)[0].cast("string").alias("bad_value"),
            rule.fails(df.schema).alias("fails"),
        )
        for rule in rules
    ]
    failures_df = df.select(row_key, F.inline(F.array(*check_structs))).filter("fails")
    return failures_df.groupBy("rule_id", "column_name", "bad_value").agg(
        F.count("*").alias("row_count"), F.min(row_key).alias(f"first_{row_key}")
    )


def check_timestamps(df: DataFrame, column: str, timestamp_format: str) -> DataFrame:
    """Parse `column` into `epoch_seconds` and flag non-null values that do not match the format as `failed`."""
    parsed_df = df.withColumn(
        "epoch_seconds", parse_epoch_seconds(named(column), timestamp_format)
    )
    failed = named(column).isNotNull() & F.col("epoch_seconds").isNull()
    return parsed_df.select(
        *map(named, df.columns), failed.alias("failed"), "epoch_seconds"
    )


def find_overlong_values(
    df: DataFrame, max_lengths: Mapping[str, int], row_key: str
) -> DataFrame:
    """Return `row_key`, column_name, value_length and max_length for each value over its column's length limit."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(named(name)).alias("value_length"),
            F.lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    return (
        df.select(row_key, F.inline(F.array(*length_structs)))
        .filter("value_length > max_length")
        .distinct()
    )


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, row_key: str
) -> DataFrame:
    """Check referential integrity, returning orphan_id, row_count and first_<row_key> per unmatched foreign key.

    `parent_df` has a single column and can be any size. Both sides are deduplicated before the join to avoid skew.
    """
    if isinstance(df.schema[column].dataType, StringType) != isinstance(
        parent_df.schema[0].dataType, StringType
    ):
        raise TypeError(
            f"{column} and {parent_df.columns[0]} are never equal, as only one of them is text"
        )
    fk_df = df.groupBy(named(column).alias("orphan_id")).agg(
        F.count("*").alias("row_count"), F.min(row_key).alias(f"first_{row_key}")
    )
    return fk_df.filter(F.col("orphan_id").isNotNull()).join(
        parent_df.toDF("orphan_id").distinct(), "orphan_id", "left_anti"
    )
