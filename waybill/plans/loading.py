"""Predict load failures, prepare payloads and load records into the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.columns import sum_money, total
from waybill.functions.text import is_not_blank
from waybill.operators import graph, load
from waybill.operators.skew import lookup_join, materialize_if_large
from waybill.plans.inputs import (
    INVOICES,
    read_current_invoices,
    read_current_suppliers,
    read_target_invoices,
)
from waybill.sources import payload_files
from waybill.sources.tables import read_table
from waybill.sources.target import Target
from waybill.storage import StaleOutputError, new_work_folder

SUPPLIER_RECORD_SCHEMA = """
    supplier_number string, supplier_name string, tax_id string, country string, credit_limit decimal(18,2)"""
SUPPLIER_KEY = "supplier_number"
SUPPLIER_REQUIRED = ("supplier_number", "supplier_name", "tax_id", "credit_limit")

INVOICE_RECORD_SCHEMA = """
    invoice_id bigint, vendor_id bigint, invoice_num string, org_code string, currency string, amount decimal(18,2),
    invoice_date date"""
INVOICE_REQUIRED = ("invoice_id", "amount", "currency")

PAYLOAD_FIELDS = (
    "invoice_id",
    "vendor_id",
    "invoice_num",
    "currency",
    "amount",
    "invoice_date",
    "description",
)


def open_supplier_target(
    spark: SparkSession,
    folder: str,
    key: str = SUPPLIER_KEY,
    required: Sequence[str] = SUPPLIER_REQUIRED,
) -> Target:
    """Open the target supplier table stored in `folder`."""
    return Target(
        spark, folder, StructType.fromDDL(SUPPLIER_RECORD_SCHEMA), key, required
    )


def open_invoice_target(spark: SparkSession, folder: str) -> Target:
    """Open the target invoice table stored in `folder`."""
    return Target(
        spark,
        folder,
        StructType.fromDDL(INVOICE_RECORD_SCHEMA),
        "invoice_id",
        INVOICE_REQUIRED,
    )


def predict_load_rejects(
    spark: SparkSession, data_dir: str, *, required: Sequence[str] = SUPPLIER_REQUIRED
) -> DataFrame:
    """Count the records missing each required field, per payload, before submission."""
    return load.predict_rejects(
        read_table(spark, data_dir, "load_records"), required, ["submit_id"]
    )


def predict_reject_gap(
    spark: SparkSession, data_dir: str, *, required: Sequence[str] = SUPPLIER_REQUIRED
) -> DataFrame:
    """Compare predicted and actual rejects for each load to show what the prediction misses."""
    records = load.keep_first_submissions(read_table(spark, data_dir, "load_records"))
    return load.compare_predicted_rejects(records, required, ["idempotency_key"])


def predict_blocked_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices blocked by a missing or invalid supplier, so fixes can be prioritized by amount."""
    invoice_totals = (
        read_current_invoices(spark, data_dir)
        .groupBy("vendor_id", "currency")
        .agg(
            F.count("*").alias("invoices"),
            sum_money("amount").alias("blocked_amount"),
            F.min("invoice_date").alias("oldest_invoice_date"),
        )
    )
    suppliers = read_current_suppliers(spark, data_dir).select(
        "vendor_id",
        is_not_blank("vendor_name").eqNullSafe(True).alias("has_name"),
        (F.col("tax_id") != "").eqNullSafe(True).alias("has_tax_id"),
    )
    reason = (
        F.when(F.col("vendor_id").isNull(), "no_vendor")
        .when(F.col("has_name").isNull(), "unknown_supplier")
        .when(~F.col("has_name"), "missing_name")
        .when(~F.col("has_tax_id"), "missing_tax_id")
    )
    # Pre-aggregating limits the join input to one row per supplier and currency, regardless of invoice count.
    classified = invoice_totals.join(suppliers, "vendor_id", "left").select(
        "vendor_id",
        "currency",
        reason.alias("reason"),
        "invoices",
        "blocked_amount",
        "oldest_invoice_date",
    )
    return classified.filter(F.col("reason").isNotNull())


def supplier_load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign suppliers to waves so that parents load before children, and flag orphans and cycles."""
    edges = materialize_if_large(
        read_current_suppliers(spark, data_dir).select("vendor_id", "parent_vendor_id")
    )
    has_parent = F.col("parent_vendor_id").isNotNull()
    roots = edges.filter(~has_parent).selectExpr("vendor_id AS top", "true AS rooted")
    hierarchy = lookup_join(graph.climb(edges.filter(has_parent)), roots, ["top"])
    hierarchy = hierarchy.unionByName(
        roots.selectExpr("*", "top AS node", "0L AS steps")
    )
    top_ancestor = F.col("top")
    has_root = F.col("rooted")
    return hierarchy.select(
        F.col("node").alias("vendor_id"),
        F.when(has_root, "ok")
        .when(top_ancestor.isNull(), "cycle")
        .otherwise("orphan")
        .alias("link_state"),
        F.when(has_root, top_ancestor).alias("root_vendor_id"),
        F.when(has_root, F.col("steps").cast("int")).alias("wave"),
        F.when(has_root.isNull(), top_ancestor).alias("missing_parent_id"),
    )


def load_submit(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = SUPPLIER_KEY,
    required: Sequence[str] = SUPPLIER_REQUIRED,
    out: str | None = None,
) -> DataFrame:
    """Load the submitted supplier payloads once per idempotency key and return each submission's result."""
    records = read_table(spark, data_dir, "load_records")
    target = open_supplier_target(
        spark, out or new_work_folder(spark, "load"), key, required
    )
    target.submit_all(records)
    ledger = target.ledger().withColumnRenamed("submit_id", "effective_id")
    surviving_counts = target.records().groupBy(*load.SUBMISSION_KEY).count()
    submissions = lookup_join(
        records.select(*load.SUBMISSION_KEY).distinct(), ledger, ["idempotency_key"]
    )
    return submissions.join(surviving_counts, load.SUBMISSION_KEY, "left").select(
        "submit_id",
        "idempotency_key",
        "job_id",
        "file_id",
        "accepted",
        "rejected",
        (F.col("submit_id") != F.col("effective_id")).alias("is_repeat"),
        F.zeroifnull("count").alias("surviving"),
    )


def load_conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions that reused an idempotency key with a different payload and were silently ignored."""
    fields = StructType.fromDDL(SUPPLIER_RECORD_SCHEMA).names
    return load.find_conflicting_resubmissions(
        read_table(spark, data_dir, "load_records"), fields
    )


def load_error_log(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load the supplier payloads and return rejected records with their missing fields, optionally for one job."""
    target = open_supplier_target(spark, out or new_work_folder(spark, "load"))
    target.submit_all(read_table(spark, data_dir, "load_records"))
    errors = target.errors(job_id)
    return errors.select(
        "record_id",
        "job_id",
        "supplier_number",
        "supplier_name",
        "missing_fields",
        "error_text",
    )


def load_replay_failed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load initial submissions and their replays, and report which rejected records a replay recovered."""
    records = read_table(spark, data_dir, "load_records")
    target = open_supplier_target(spark, out or new_work_folder(spark, "load"))
    target.submit_all(records)
    replays = target.validate(records.filter(F.col("replay_of").isNotNull())).filter(
        "is_complete"
    )
    accepted = lookup_join(
        replays,
        target.ledger().select(*load.SUBMISSION_KEY),
        load.SUBMISSION_KEY,
        "left_semi",
    )
    outcomes = load.get_replay_outcomes(target.errors(), accepted, target.key)
    return outcomes.select(
        "record_id", "idempotency_key", "supplier_number", "outcome", "recovered_by"
    )


def load_merge_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    idempotency_key: str = "merge-invoices",
    out: str | None = None,
) -> DataFrame:
    """Upsert the extracted invoices into a copy of the populated target and return each record's merge action.

    Changed invoices require a new `idempotency_key`; reusing a key for them raises StaleOutputError.
    """
    out = out or new_work_folder(spark, "merge")
    invoices = read_table(spark, data_dir, INVOICES)
    target = open_invoice_target(spark, out)
    if target.conflicts(invoices, idempotency_key, order_by="row_id"):
        raise StaleOutputError(f"the load {idempotency_key!r} in {out}")
    target.seed(read_target_invoices(spark, data_dir))
    return target.merge_actions(
        target.submit(invoices, idempotency_key, order_by="row_id").first().submit_id
    )


def load_payload_files(
    spark: SparkSession,
    data_dir: str,
    *,
    records_per_file: int = payload_files.RECORDS_PER_FILE,
    out: str | None = None,
) -> DataFrame:
    """Write invoices to row-limited CSV import files per operating unit, then read them back for per-file totals."""
    invoices = read_current_invoices(spark, data_dir).select(
        "org_code", *PAYLOAD_FIELDS
    )
    folder = f"{out or new_work_folder(spark, 'load')}/payloads"
    payload_files.write_payloads(
        invoices, folder, "org_code", "invoice_id", records_per_file
    )
    return (
        payload_files.read_payloads(spark, folder, invoices.schema, "org_code")
        .groupBy("org_code", "file_no")
        .agg(
            F.count("*").alias("records"),
            F.min("invoice_id").alias("first_invoice_id"),
            F.max("invoice_id").alias("last_invoice_id"),
            sum_money("amount").alias("amount_total"),
            total(F.length("description")).alias("description_chars"),
        )
    )
