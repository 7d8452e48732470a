"""Append to, verify and anchor the tamper-evident audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import audit
from waybill.sources.audit_trail import AuditTrail
from waybill.sources.logs import KeyedTable
from waybill.sources.tables import read_table
from waybill.storage import publish, new_work_folder


def audit_append(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append completed jobs to their workflows' hash chains in a stored copy of the log, and return the new entries."""
    completed_jobs = read_table(spark, data_dir, "job_runs").dropna(
        subset=["workflow_id", "completed_at"]
    )
    events = completed_jobs.select(
        F.col("workflow_id").alias("chain_id"),
        F.col("job_id").alias("event_id"),
        "workspace_id",
        F.col("job_type").alias("action_name"),
        F.concat(F.lit("job-"), "job_id").alias("object_ref"),
        F.to_json(F.struct("attempt", "status")).alias("details"),
        F.col("completed_at").alias("created_at"),
    )
    trail = AuditTrail(spark, f"{out or new_work_folder(spark, 'audit')}/log")
    trail.adopt(read_table(spark, data_dir, "audit_log"))
    trail.append(events, order=["created_at", "event_id"])
    appended = trail.entries().filter(F.col("event_id").isNotNull())
    return appended.select(
        F.col("event_id").alias("job_id"), "chain_id", "seq", "prev_hash", "entry_hash"
    )


def audit_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every audit chain and report where it first breaks."""
    return audit.verify_chains(read_table(spark, data_dir, "audit_log"))


def audit_broken_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tampered or unlinked audit entry with its expected hashes."""
    broken_entries = audit.check_entries(
        read_table(spark, data_dir, "audit_log")
    ).filter(audit.is_broken())
    return broken_entries.select(
        "audit_id",
        "chain_id",
        "seq",
        "link_ok",
        "content_ok",
        "expected_prev_hash",
        "recomputed_hash",
    )


def audit_anchor_emit(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Record each chain's daily head in a table separate from the log, so that later tampering can be detected.

    If a day's head has changed since the last run, the new anchor is appended and the old one is retained.
    """
    anchor_table = open_anchor_table(spark, out or new_work_folder(spark, "audit"))
    anchor_table.upsert_changes(
        audit.build_daily_anchors(read_table(spark, data_dir, "audit_log"))
    )
    return anchor_table.read()


def open_anchor_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the anchor table that `audit_anchor_emit` writes to its output directory."""
    return KeyedTable(
        spark, f"{output_dir}/anchors", audit.ANCHOR_SCHEMA, ["chain_id", "anchor_date"]
    )


def verify_anchors(anchors: DataFrame, audit_log: DataFrame, out: str) -> DataFrame:
    """Write a finding for each daily anchor, and report the day up to which each chain in `audit_log` still matches."""
    return audit.summarize_anchor_checks(
        publish(audit.check_anchors(anchors, audit_log), f"{out}/anchor_findings")
    )


def check_emitted_anchors(
    spark: SparkSession, data_dir: str, *, emitted: str, out: str | None = None
) -> DataFrame:
    """Check the audit log against every anchor that `audit_anchor_emit` has written to the `emitted` directory."""
    anchor_changelog = open_anchor_table(spark, emitted).changes
    if not anchor_changelog.parts():
        raise FileNotFoundError(f"no anchors have been emitted into {emitted}")
    audit_log = read_table(spark, data_dir, "audit_log")
    return verify_anchors(
        anchor_changelog.read().drop("part"),
        audit_log,
        out or new_work_folder(spark, "audit"),
    )


def audit_anchor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check anchors recorded by jobs to detect truncated, deleted or rewritten chains that still pass verification."""
    jobs = read_table(spark, data_dir, "job_runs")
    anchors = jobs.selectExpr(
        "job_id",
        "workflow_id AS chain_id",
        "anchor_audit_id AS audit_id",
        "anchor_hash",
    )
    findings = audit.check_anchors(
        anchors.dropna(), read_table(spark, data_dir, "audit_log")
    )
    return findings.select(
        "job_id",
        "chain_id",
        F.col("audit_id").alias("anchor_audit_id"),
        "found_hash",
        "verdict",
    )
