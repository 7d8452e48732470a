"""Run log reports for migration operators and approvers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.columns import labels_where, total
from waybill.operators import audit, explain, history, load
from waybill.operators.skew import get_latest_records
from waybill.plans.loading import SUPPLIER_REQUIRED
from waybill.sources.tables import read_table

# Workflow stages in execution order.
STAGES = ("extract", "dq", "map", "simulate", "load", "readback", "reconcile")


def recent_jobs(spark: SparkSession, data_dir: str, *, count: int = 50) -> DataFrame:
    """List the most recent jobs."""
    newest_first = [F.desc("created_at"), F.asc("job_id")]
    recent = read_table(spark, data_dir, "job_runs").orderBy(*newest_first).limit(count)
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return recent.select(
        "job_id",
        rank.alias("recency_rank"),
        "job_type",
        "status",
        "attempt",
        "created_at",
    )


def job_stage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, run times and extracted volume per stage and month, for planning the cutover window."""
    succeeded = F.col("status") == "succeeded"
    failed = F.col("status") == "failed"
    duration_seconds = (F.col("completed_at") - F.col("started_at")).cast(
        "decimal(18,6)"
    )
    jobs = read_table(spark, data_dir, "job_runs").withColumns(
        {
            "job_month": F.trunc(F.col("created_at").cast("date"), "month"),
            "seconds": F.when(
                succeeded & (duration_seconds >= 0), duration_seconds.cast("double")
            ),
        }
    )
    group_keys = ["job_type", "job_month"]
    counts = jobs.groupBy(*group_keys).agg(
        F.count("*").alias("jobs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & (F.col("attempt") >= F.col("max_attempts"))).alias(
            "exhausted"
        ),
        total("manifest.row_count").alias("extracted_rows"),
    )
    percentiles = history.exact_percentiles(
        jobs, group_keys, "seconds", "job_id", {"median_seconds": 50, "p95_seconds": 95}
    )
    return counts.join(percentiles, group_keys, "left").select(
        *group_keys,
        "jobs",
        "succeeded",
        "failed",
        "exhausted",
        "median_seconds",
        "p95_seconds",
        "extracted_rows",
    )


def workflow_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workflows are ready for sign-off and the stage from which the others must resume.

    A workflow is ready once the latest job of every stage in its latest version succeeded and its audit chain is valid.
    """
    jobs = read_table(spark, data_dir, "job_runs").filter(
        F.col("workflow_id").isNotNull()
    )
    latest_jobs = get_latest_records(
        jobs,
        ["workflow_id", "version_no", "job_type"],
        F.struct("created_at", "job_id"),
    )
    job_type = F.col("job_type")
    succeeded = F.col("status") == "succeeded"
    open_stages = labels_where(
        (stage, F.count_if(succeeded & (job_type == stage)) == 0) for stage in STAGES
    )
    versions = latest_jobs.groupBy("workflow_id", "version_no").agg(
        open_stages.alias("open_stages")
    )
    # Wrap version_no in a struct so that a trial run's null version sorts lowest instead of being skipped.
    latest_versions = get_latest_records(
        versions, ["workflow_id"], F.struct("version_no")
    )
    chains = audit.verify_chains(
        read_table(spark, data_dir, "audit_log")
    ).withColumnRenamed("chain_id", "workflow_id")
    chain_valid = F.col("is_valid").eqNullSafe(True)
    open_stage_count = F.size("open_stages")
    return latest_versions.join(chains, "workflow_id", "left").select(
        "workflow_id",
        "version_no",
        (len(STAGES) - open_stage_count).alias("stages_done"),
        F.get("open_stages", 0).alias("resume_stage"),
        F.zeroifnull("entries").alias("audit_entries"),
        chain_valid.alias("chain_valid"),
        (chain_valid & (open_stage_count == 0)).alias("is_ready"),
    )


def explain_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed jobs and rejected records by cause, and explain each cause without exposing source values."""
    failed_jobs = (
        read_table(spark, data_dir, "job_runs")
        .filter(F.col("status") == "failed")
        .select(
            F.lit("job").alias("origin"),
            F.col("job_type").alias("stage"),
            F.col("job_id").alias("failure_id"),
            F.coalesce("completed_at", "created_at").alias("failed_at"),
            F.col("error_text").alias("message"),
            F.lit(None).cast("string").alias("detail"),
        )
    )
    records = load.keep_first_submissions(read_table(spark, data_dir, "load_records"))
    rejected_records = (
        load.validate(records, SUPPLIER_REQUIRED)
        .filter("NOT is_complete")
        .select(
            F.lit("record").alias("origin"),
            F.lit("load").alias("stage"),
            F.col("record_id").alias("failure_id"),
            F.col("submitted_at").alias("failed_at"),
            load.error_text("missing_fields").alias("message"),
            F.array_join("missing_fields", ", ").alias("detail"),
        )
    )
    return explain.explain_failures(
        failed_jobs.unionByName(rejected_records), ["origin", "stage"]
    )
