"""Repair missing or mismatched records from an earlier load, reconciling before and after."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import reconcile
from waybill.operators.mapping import conform_to_schema
from waybill.operators.ragged import union_by_name
from waybill.plans.inputs import INVOICES, get_latest_revisions
from waybill.plans.loading import INVOICE_REQUIRED
from waybill.plans.reconciliation import HEADER_FIELDS
from waybill.session import run_concurrently
from waybill.sources.tables import read_table
from waybill.sources.target import Target
from waybill.storage import publish, safe_name, new_work_folder
from waybill.workflows import Run


def run_repair(
    invoices: DataFrame, target_invoices: DataFrame, *, idempotency_key: str, out: str
) -> DataFrame:
    """Reconcile, submit only the missing and differing invoices to a copy of the target, and reconcile again.

    The matched keys and per-operating-unit counts of both phases are written to `out`. Rerunning with the same
    idempotency key loads nothing and returns the same counts. Corrected invoices need a new key, and are then
    reconciled against the target's current state.
    """
    spark = invoices.sparkSession
    run = Run(spark, out, safe_name(idempotency_key))
    schema = target_invoices.schema.toNullable()
    target = Target(spark, f"{out}/target", schema, "invoice_id", INVOICE_REQUIRED)
    source, _ = run_concurrently(
        spark,
        partial(
            publish,
            conform_to_schema(get_latest_revisions(invoices, target.key), schema),
            f"{out}/source/{run.batch}",
        ),
        partial(
            target.seed, get_latest_revisions(target_invoices, target.key, "target_id")
        ),
    )

    def reconcile_target() -> DataFrame:
        pairs = reconcile.pair_records(
            source, target.revisions(), target.key, HEADER_FIELDS, "part"
        )
        is_mismatch = (F.col("match_state") == "loaded") & (
            F.col("source") != F.col("actual")
        )
        finding = (
            F.when(is_mismatch, "differing")
            .otherwise(F.col("match_state"))
            .alias("finding")
        )
        return pairs.select(
            target.key,
            F.coalesce("source", "actual")["org_code"].alias("org_code"),
            finding,
        )

    keys_before = run.table("keys_before", reconcile_target)
    repair_keys = keys_before.filter(F.col("finding").isin("missing", "differing"))
    load_result = run.load(
        target,
        run.table("payload", lambda: source.join(repair_keys, target.key, "left_semi")),
        target.key,
    )
    keys_after = run.table("keys_after", reconcile_target)
    rejected = target.errors(load_result.job_id).select(
        "org_code", F.lit("failed").alias("finding")
    )
    phases = {"before": keys_before, "after": union_by_name([keys_after, rejected])}
    findings = union_by_name(
        df.withColumn("phase", F.lit(phase)) for phase, df in phases.items()
    )
    return run.table("summary", partial(_count_by_operating_unit, findings))


def _count_by_operating_unit(findings: DataFrame) -> DataFrame:
    def count_findings(name: str, *finding_types: str) -> Column:
        return F.count_if(F.col("finding").isin(*finding_types or [name])).alias(
            f"{name}_count"
        )

    counts = findings.groupBy("phase", "org_code").agg(
        count_findings("source", "loaded", "differing", "missing"),
        count_findings("actual", "loaded", "differing", "unexpected"),
        count_findings("loaded", "loaded", "differing"),
        *map(count_findings, ("missing", "differing", "unexpected", "failed")),
    )
    return counts.withColumn("status", reconcile.status(F.col("failed_count")))


def reconcile_repair_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    idempotency_key: str = "repair-1",
    out: str | None = None,
) -> DataFrame:
    """Resubmit only the invoices that are missing or differ in the target, and reconcile before and after."""
    tables = (
        read_table(spark, data_dir, name) for name in (INVOICES, "target_invoices")
    )
    return run_repair(
        *tables,
        idempotency_key=idempotency_key,
        out=out or new_work_folder(spark, "repair"),
    )
