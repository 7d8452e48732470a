"""Versioned reconciliation evidence for an approver to review before sign-off.

    <folder>/<version>/summary/          one row: counts, the first unmatched keys and the status
    <folder>/<version>/unmatched_keys/   every missing or unexpected key
    <folder>/<version>/control_totals/   if provided

Every reconciliation re-reads the source and target. A new version is written only if the results differ from the
latest version, so the evidence from both before and after a replay is retained.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill import storage
from waybill.literals import create_local_df
from waybill.operators import reconcile
from waybill.session import run_concurrently

SUMMARY_SCHEMA = """
    source_count bigint, actual_count bigint, loaded_count bigint, failed_count bigint, unmatched_count bigint,
    missing_keys array<string>, unexpected_keys array<string>, null_key_rows bigint, status string"""


def reconcile_with_evidence(
    source: DataFrame,
    actual: DataFrame,
    key: str,
    folder: str,
    *,
    failed: int = 0,
    control_totals: DataFrame | None = None,
) -> DataFrame:
    """Reconcile two key sets, store the evidence in `folder`, and return the stored summary.

    `actual` must be re-read from the target, since the load response does not report silently dropped records.
    `failed` is the number of records that the load rejected.
    """
    keys = reconcile.match_keys(source, actual, key)
    return store_evidence(
        keys, key, folder, failed=failed, control_totals=control_totals
    )


def store_evidence(
    keys: DataFrame,
    key: str,
    folder: str,
    *,
    failed: int = 0,
    control_totals: DataFrame | None = None,
) -> DataFrame:
    """Like `reconcile_with_evidence`, but takes already matched keys with key_rows and match_state columns."""
    spark = keys.sparkSession
    version_count = len(storage.list_child_names(spark, folder))
    if not version_count or not _matches_latest_evidence(
        keys, key, failed, control_totals, folder
    ):
        with storage.staged(spark, f"{folder}/{version_count + 1:06d}") as staging_dir:
            writes = [partial(_write_findings, keys, key, failed, staging_dir)]
            if control_totals is not None:
                writes.append(
                    partial(
                        storage.write_table,
                        control_totals,
                        f"{staging_dir}/control_totals",
                    )
                )
            run_concurrently(spark, *writes)
    return read_summary(spark, folder)


def get_latest_evidence_path(spark: SparkSession, folder: str) -> str:
    """Return the directory of the latest evidence version."""
    return f"{folder}/{len(storage.list_child_names(spark, folder)):06d}"


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the single-row summary of the latest evidence version."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(
        f"{get_latest_evidence_path(spark, folder)}/summary"
    )


def _is_unmatched() -> Column:
    return F.col("match_state").isin("missing", "unexpected")


def _matches_latest_evidence(
    keys: DataFrame,
    key: str,
    failed: int,
    control_totals: DataFrame | None,
    folder: str,
) -> bool:
    """Return whether this reconciliation's results match the latest stored version."""
    spark = keys.sparkSession
    summary, (counts,) = (
        read_summary(spark, folder).first(),
        keys.select(reconcile.match_counts()).first(),
    )
    metrics = {**counts.asDict(), "failed_count": failed}
    if any(
        summary[name] != value for name, value in metrics.items() if name in summary
    ):
        return False

    def matches_stored_table(df: DataFrame | None, name: str) -> bool:
        path = f"{get_latest_evidence_path(spark, folder)}/{name}"
        if not storage.exists(spark, path):
            return df is None
        return df is not None and storage.same_rows(df, spark.read.parquet(path))

    unmatched = keys.filter(_is_unmatched()).select(key, "match_state")
    return matches_stored_table(
        control_totals, "control_totals"
    ) and matches_stored_table(unmatched, "unmatched_keys")


def _write_findings(keys: DataFrame, key: str, failed: int, folder: str) -> None:
    # Collect the counts with an Observation during the write, so source and target are matched only once.
    observation = Observation()
    observed_keys = keys.observe(observation, reconcile.match_counts().alias("counts"))
    unmatched = storage.publish(
        observed_keys.filter(_is_unmatched()).select(key, "match_state"),
        f"{folder}/unmatched_keys",
    )
    counts = observation.get["counts"]
    summary = create_local_df(
        keys.sparkSession,
        [counts],
        ", ".join(f"{name} bigint" for name in counts.asDict()),
    ).select(
        "source_count",
        "actual_count",
        "loaded_count",
        F.lit(failed).cast("bigint").alias("failed_count"),
        (F.col("missing_count") + F.col("unexpected_count")).alias("unmatched_count"),
        reconcile.smallest_keys(unmatched, key, "missing").alias("missing_keys"),
        reconcile.smallest_keys(unmatched, key, "unexpected").alias("unexpected_keys"),
        "null_key_rows",
        reconcile.status(failed).alias("status"),
    )
    storage.write_table(summary, f"{folder}/summary")
