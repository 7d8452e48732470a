"""Reconcile target data against the source."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import code_form
from waybill.operators import reconcile
from waybill.operators.ragged import union_by_name
from waybill.plans.inputs import INVOICES, read_current_invoices, read_target_invoices
from waybill.sources.evidence import reconcile_with_evidence
from waybill.sources.tables import read_table
from waybill.storage import publish, new_work_folder

HEADER_FIELDS = (
    "vendor_id",
    "invoice_num",
    "org_code",
    "currency",
    "amount",
    "invoice_date",
)
COMPARED_FIELDS = (*HEADER_FIELDS, "description")


def _rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read all rows of the source and target invoice tables."""
    return read_table(spark, data_dir, INVOICES), read_table(
        spark, data_dir, "target_invoices"
    )


def _read_source_and_target(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Read the current source invoices and all distinct target records, with currency codes normalized."""
    source = read_current_invoices(spark, data_dir).select(
        "currency", "amount", *columns
    )
    target = (
        read_table(spark, data_dir, "target_invoices")
        .select("target_id", *source.columns)
        .distinct()
    )
    return [df.withColumn("currency", code_form("currency")) for df in (source, target)]


def target_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the matching target record for each extracted invoice row."""
    target = read_target_invoices(spark, data_dir).select(
        "invoice_id", "target_id", *HEADER_FIELDS, "stored_at"
    )
    return reconcile.read_back(
        read_table(spark, data_dir, INVOICES), target, "invoice_id"
    )


def readback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many invoices from each extraction were found in the target."""
    return reconcile.coverage(*_rows(spark, data_dir), "invoice_id", by=["extract_no"])


def reconcile_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    failed: int = 0,
    control_totals: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Reconcile source and target invoice ids, write the evidence and return the status."""
    folder = f"{out or new_work_folder(spark, 'reconcile')}/evidence"
    source, target = _rows(spark, data_dir)
    return reconcile_with_evidence(
        source,
        target,
        "invoice_id",
        folder,
        failed=failed,
        control_totals=control_totals,
    )


def reconcile_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of source and target keys, as an early warning before the exact reconciliation."""
    return reconcile.estimate_overlap(*_rows(spark, data_dir), "invoice_id")


def reconcile_unmatched_keys(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the full exception list: every invoice that is missing, unexpected or duplicated in the target."""
    exceptions = reconcile.find_exceptions(
        *_rows(spark, data_dir), "invoice_id", "row_id", "target_id"
    )
    return publish(
        exceptions, f"{out or new_work_folder(spark, 'reconcile')}/exceptions"
    )


def reconcile_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile by operating unit so that each unit can be signed off separately."""
    target = read_table(spark, data_dir, "target_invoices")
    return reconcile.reconcile_groups(
        read_current_invoices(spark, data_dir), target, "invoice_id", ["org_code"]
    )


def reconcile_control_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = Decimal("0.01"),
    out: str | None = None,
) -> DataFrame:
    """Compare and save source and target control totals by operating unit, currency and month."""
    invoice_dfs = _read_source_and_target(spark, data_dir, "org_code", "invoice_date")
    source, target = (
        df.withColumn("invoice_month", F.trunc("invoice_date", "month"))
        for df in invoice_dfs
    )
    totals = reconcile.control_totals(
        source, target, ["org_code", "currency", "invoice_month"], "amount", tolerance
    )
    return publish(
        totals, f"{out or new_work_folder(spark, 'reconcile')}/control_totals"
    )


def reconcile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched invoices field by field to detect defaulted, modified or stale values in the target."""
    source = read_current_invoices(spark, data_dir)
    target = read_target_invoices(spark, data_dir)
    return reconcile.find_field_differences(
        source, target, "invoice_id", COMPARED_FIELDS
    )


def reconcile_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate differences by field and root cause, so that each cause only needs to be fixed once."""
    revisions = read_table(spark, data_dir, INVOICES).select(
        "invoice_id", *COMPARED_FIELDS
    )
    classified = reconcile.classify_differences(
        reconcile_fields(spark, data_dir), revisions, "invoice_id"
    )
    return classified.groupBy("field_name", "cause").agg(
        F.count("*").alias("invoices"), F.min("invoice_id").alias("first_invoice_id")
    )


def reconcile_supplier_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each supplier's amount variance into missing, unexpected, duplicated and changed invoices."""
    source, target = _read_source_and_target(spark, data_dir, "vendor_id", "invoice_id")
    group_keys = ["vendor_id", "currency"]
    raw_invoices = union_by_name(_rows(spark, data_dir))
    return reconcile.compute_variance_breakdown(
        source,
        target,
        "invoice_id",
        group_keys,
        "amount",
        "target_id",
        keys_like=raw_invoices,
    )
