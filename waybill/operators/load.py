"""Determine which submitted records a target accepts, and predict rejects before loading.

Submitted records have `idempotency_key`, which identifies the load, `submit_id`, which orders the submissions, and
`record_id`, which orders the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import (
    any_of,
    column_or_null,
    is_empty,
    is_unset,
    labels_where,
    named,
)
from waybill.operators.quality import SAMPLE_ROWS
from waybill.operators.ragged import union_by_name
from waybill.operators.skew import (
    lookup_join,
    materialize_if_large,
    top_n_per_key,
    with_positions,
)

SUBMISSION_KEY = ["idempotency_key", "submit_id"]


def validate(
    records: DataFrame, required: Sequence[str], key: str | None = None
) -> DataFrame:
    """Add `is_complete` and `missing_fields`: required fields that are null, '', zero or false, plus `key` if null."""
    is_missing = {
        name: is_unset(*column_or_null(records.schema, name)) for name in required
    }
    if key is not None:
        is_missing.setdefault(key, named(key).isNull())
    return records.withColumns(
        {
            "is_complete": ~any_of(is_missing.values()),
            "missing_fields": labels_where(is_missing.items()),
        }
    )


def error_text(missing_fields: Column | str) -> Column:
    """Build the error message for a rejected record, such as `missing ['supplier_name', 'tax_id']`."""
    return F.concat(
        F.lit("missing ['"), F.array_join(missing_fields, "', '"), F.lit("']")
    )


def submission_priority() -> Column:
    """Return a priority that is higher for earlier submissions. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not("submit_id")


def keep_first_submissions(records: DataFrame) -> DataFrame:
    """Deduplicate submissions, keeping only the records of the first submission per idempotency key."""
    first_submissions = records.groupBy("idempotency_key").agg(
        F.min("submit_id").alias("submit_id")
    )
    return lookup_join(records, first_submissions, SUBMISSION_KEY, "left_semi")


def find_conflicting_resubmissions(
    records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compare each resubmission of an idempotency key with the first submission, ignoring record order.

    A resubmission returns the original result, so payload changes are silently ignored. ignored_records counts
    records found only in the resubmission, and withdrawn_records those found only in the first submission.
    """
    submission_sizes = records.groupBy(*SUBMISSION_KEY).count()
    key_stats = submission_sizes.groupBy("idempotency_key").agg(
        F.min("submit_id").alias("first_submit_id"),
        F.min_by("count", "submit_id").alias("first_size"),
        F.count("*").alias("submissions"),
    )
    repeated = lookup_join(
        records, key_stats.filter("submissions > 1"), ["idempotency_key"], "inner"
    )
    record_counts = materialize_if_large(
        repeated.groupBy(
            *SUBMISSION_KEY, "first_submit_id", "first_size", *fields
        ).count()
    )
    join_keys = ["idempotency_key", *fields]
    is_first = F.col("submit_id") == F.col("first_submit_id")
    originals = record_counts.filter(is_first).select(
        *join_keys, F.col("count").alias("first_count")
    )
    compared = lookup_join(
        record_counts.filter(~is_first), originals, join_keys, match_nulls=True
    )
    submitted_count = F.sum("count")
    matched_count = F.sum(F.least("count", F.zeroifnull("first_count")))
    ignored_count = submitted_count - matched_count
    withdrawn_count = F.max("first_size") - matched_count
    return compared.groupBy(*SUBMISSION_KEY, "first_submit_id").agg(
        submitted_count.alias("records"),
        ignored_count.alias("ignored_records"),
        withdrawn_count.alias("withdrawn_records"),
        (ignored_count + withdrawn_count > 0).alias("is_conflict"),
    )


def predict_rejects(
    records: DataFrame,
    required: Sequence[str],
    group_cols: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run the null check on each required field per payload. Returns field_name, passed, failed, sample_record_ids."""
    checks = [
        F.struct(
            F.lit(name).alias("field_name"),
            is_empty(*column_or_null(records.schema, name)).alias("fails"),
        )
        for name in required
    ]
    results = records.select(*group_cols, "record_id", F.inline(F.array(*checks)))
    keys = [*group_cols, "field_name"]
    counts = results.groupBy(*keys).agg(
        F.count_if(~F.col("fails")).alias("passed"), F.count_if("fails").alias("failed")
    )
    first_failures = top_n_per_key(
        results.filter("fails"), keys, ["record_id"], sample_rows
    )
    samples = first_failures.groupBy(*keys).agg(
        F.sort_array(F.collect_list("record_id")).alias("sample_record_ids")
    )
    joined = lookup_join(counts, samples, keys, match_nulls=True)
    return joined.withColumn(
        "sample_record_ids", F.coalesce("sample_record_ids", F.array())
    )


def compare_predicted_rejects(
    records: DataFrame, required: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compare actual rejects per payload with those predicted by the null check, which allows zero and false."""
    predicted_count = F.count_if(
        any_of(is_empty(*column_or_null(records.schema, name)) for name in required)
    )
    rejected_count = F.count_if(~F.col("is_complete"))
    return (
        validate(records, required)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            predicted_count.alias("predicted"),
            rejected_count.alias("rejected"),
            (rejected_count - predicted_count).alias("unforeseen"),
            F.try_divide(predicted_count, rejected_count).alias("recall"),
        )
    )


def get_replay_outcomes(
    rejected: DataFrame, accepted: DataFrame, key: str
) -> DataFrame:
    """Determine each rejected record's outcome in later loads whose `replay_of` references its load.

    Adds `outcome`: 'recovered' if a replay accepted the same `key`, 'failed_again' if replays only rejected it,
    otherwise 'not_replayed'. Also adds `recovered_by`, the highest record_id among the accepted retries.

    Avoids joining rejects to retries by unioning them and sorting from newest to oldest submission, so each reject
    is preceded by exactly the retries that apply to it.
    """

    def with_sort_keys(df: DataFrame, load_col: str, is_retry: bool) -> DataFrame:
        return df.withColumns(
            {
                "load": F.col(load_col),
                "age": submission_priority(),
                "is_retry": F.lit(is_retry),
            }
        )

    attempts = union_by_name(
        [rejected, accepted.withColumn("accepted_id", F.col("record_id"))]
    )
    retries = attempts.dropna(subset=["replay_of", key]).select(
        "replay_of", key, "submit_id", "record_id", "accepted_id"
    )
    timeline = materialize_if_large(
        union_by_name(
            [
                with_sort_keys(rejected, "idempotency_key", False),
                with_sort_keys(retries, "replay_of", True),
            ]
        )
    )
    ranked = with_positions(
        timeline,
        ["load", key],
        ["age", "is_retry", "record_id"],
        highest=["is_retry", "accepted_id"],
    )
    recovered_by = F.col("highest_accepted_id")
    outcome = F.when(recovered_by.isNotNull(), "recovered").when(
        F.col("highest_is_retry"), "failed_again"
    )
    return ranked.filter(~F.col("is_retry")).select(
        *rejected.columns,
        outcome.otherwise("not_replayed").alias("outcome"),
        recovered_by.alias("recovered_by"),
    )


def merge_actions(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Return each key's upserted `fields` and its `merge_action`: 'inserted', 'updated', 'unchanged' or 'untouched'.

    `updates` must have one row per key. In `existing`, a key's current version is the row with the highest `order_col`.
    """
    record = F.struct(*map(named, fields))
    inputs = [
        existing.select(key, record.alias("_before"), order_col),
        updates.select(key, record.alias("_after")),
    ]
    before = F.max_by("_before", order_col)
    after = F.any_value("_after", True)
    action = (
        F.when(after.isNull(), "untouched")
        .when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
    )
    grouped = union_by_name(inputs).groupBy(key)
    merged = grouped.agg(
        F.coalesce(after, before).alias("_record"),
        action.otherwise("updated").alias("merge_action"),
    )
    return merged.select("_record.*", "merge_action")
