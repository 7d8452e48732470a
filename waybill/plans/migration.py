"""End-to-end migrations: extract to Bronze, validate, map, load, read back, reconcile and audit.

The `run_` functions take DataFrames from any source, a keyring and an output folder. Calling one again with the same
folder resumes the run.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.columns import sum_money, total
from waybill.functions.text import trimmed
from waybill.keys import Keyring
from waybill.operators import quality
from waybill.operators.mapping import (
    FieldMapping,
    apply_mappings,
    load_approved_mappings,
    conform_to_schema,
    resolve,
)
from waybill.operators.protect import AEAD, AEAD_BLIND_INDEX
from waybill.operators.ragged import union_by_name
from waybill.operators.reconcile import pair_records
from waybill.operators.rules import load_rules
from waybill.operators.skew import repartition_small_input
from waybill.plans.inputs import (
    CURRENT_VERSION,
    INVOICES,
    SUPPLIERS,
    get_latest_revisions,
)
from waybill.plans.loading import open_invoice_target
from waybill.session import background, run_concurrently
from waybill.sources.bronze import Bronze
from waybill.sources.evidence import get_latest_evidence_path
from waybill.sources.tables import read_table
from waybill.sources.target import Target
from waybill.storage import StaleOutputError, publish, new_work_folder
from waybill.workflows import Run

SUPPLIER_PROTECTION_MODES = {"vendor_name": AEAD, "tax_id": AEAD_BLIND_INDEX}
SUPPLIER_REQUIRED = ("supplier_name", "tax_id")

INVOICE_PROTECTION_MODES = {"remit_iban": AEAD}
INVOICE_GOLD_SCHEMA = "invoice_id bigint, invoice_num string, currency string, amount decimal(18,2), supplier_number string"
INVOICE_REQUIRED = ("invoice_num", "currency", "amount", "supplier_number")

_MAX_CONCURRENT_BATCHES = 3


def run_supplier_migration(
    source: DataFrame,
    *,
    dq_rules: DataFrame,
    field_mappings: DataFrame,
    xrefs: DataFrame,
    version: int,
    keys: Keyring,
    out: str,
) -> DataFrame:
    """Migrate suppliers into an empty target keyed by name and return run metrics. Rule failures are non-blocking."""
    spark = source.sparkSession
    run = Run(spark, out)
    rules = load_rules(dq_rules, SUPPLIERS)
    mappings = load_approved_mappings(field_mappings, SUPPLIERS, version)
    run.freeze({"version": version, "rules": rules, "mappings": mappings})
    bronze, xrefs = run_concurrently(
        spark,
        partial(
            run.extract,
            repartition_small_input(source),
            "suppliers",
            SUPPLIER_PROTECTION_MODES,
            keys,
        ),
        partial(publish, xrefs, f"{out}/configuration/xrefs"),
    )
    suppliers = bronze.read_plain(keys, run.batch)

    def run_quality_checks() -> DataFrame:
        return run.table(
            "rule_results",
            lambda: quality.evaluate_rules(suppliers, rules, "row_id").coalesce(1),
        )

    def build_gold() -> DataFrame:
        # Unmapped required fields default to null, so the load rejects the records and reports the reason.
        return apply_mappings(
            suppliers,
            [*map(FieldMapping, SUPPLIER_REQUIRED), *mappings],
            xrefs,
            keep=["row_id"],
        )

    def load_and_reconcile() -> dict[str, Row]:
        gold = run.table("gold", build_gold)
        target = Target(
            spark,
            f"{out}/target",
            gold.drop("row_id").schema,
            "supplier_name",
            SUPPLIER_REQUIRED,
        )
        load_result = run.load(target, gold, order_by="row_id")
        # Records are never deleted, so the stored revisions have the same keys as the merged records.
        summary = run.reconcile(
            gold, target.revisions(), target.key, load_result.rejected
        )
        return {"load": load_result, "reconcile": summary.first()}

    rule_results, stage_results, manifest = run_concurrently(
        spark, run_quality_checks, load_and_reconcile, bronze.manifests().first
    )
    run.audit("suppliers", {"extract": manifest, **stage_results})
    return run.summary().select(
        F.lit(manifest.row_count).cast("bigint").alias("bronze_rows"),
        rule_results.agg(total("failed")).scalar().alias("rule_failures"),
        *[
            F.lit(stage_results["load"][name]).cast("bigint").alias(name)
            for name in ("accepted", "rejected")
        ],
        "source_count",
        "loaded_count",
        "unmatched_count",
        "status",
        run.trail.verify().select("is_valid").scalar().alias("audit_ok"),
    )


def run_invoice_migration(
    invoices: DataFrame,
    suppliers: DataFrame,
    target_invoices: DataFrame,
    *,
    keys: Keyring,
    out: str,
) -> DataFrame:
    """Migrate invoices into a target seeded with `target_invoices` and return the stored control totals per currency.

    The target schema is the union of the Gold and existing schemas, so records that are not replaced keep all fields.
    """
    spark = invoices.sparkSession
    run = Run(spark, out)
    schema = StructType.fromDDL(INVOICE_GOLD_SCHEMA)
    schema = StructType(
        [
            *schema,
            *(
                field
                for field in target_invoices.schema.toNullable()
                if field.name not in schema.names
            ),
        ]
    )
    target = Target(spark, f"{out}/target", schema, "invoice_id", INVOICE_REQUIRED)
    existing = conform_to_schema(
        get_latest_revisions(target_invoices, target.key, "target_id"), schema
    )
    invoice_bronze, supplier_bronze, _ = run_concurrently(
        spark,
        lambda: run.extract(
            repartition_small_input(invoices),
            "invoices",
            INVOICE_PROTECTION_MODES,
            keys,
        ),
        lambda: run.extract(
            suppliers.select("row_id", "vendor_id", "vendor_number"),
            "supplier_numbers",
            {},
            keys,
        ),
        lambda: run.seed(target, existing),
    )
    # No Gold field is encrypted, so Bronze is read as stored and remit_iban is never decrypted.
    extracted = invoice_bronze.read()

    def build_gold() -> DataFrame:
        latest_suppliers = get_latest_revisions(supplier_bronze.read(), "vendor_id")
        supplier_lookup = latest_suppliers.selectExpr(
            "vendor_id", "vendor_number AS supplier_number"
        )
        normalized_columns = {
            "invoice_num": trimmed("invoice_num"),
            "currency": F.upper("currency"),
        }
        latest_invoices = get_latest_revisions(extracted, target.key).withColumns(
            normalized_columns
        )
        return conform_to_schema(
            resolve(latest_invoices, supplier_lookup, "vendor_id", keys_like=extracted),
            INVOICE_GOLD_SCHEMA,
        )

    def find_null_key_rows() -> DataFrame:
        return extracted.filter(F.col(target.key).isNull()).withColumn(
            "reason", F.lit("no invoice_id")
        )

    gold, _, manifest = run_concurrently(
        spark,
        lambda: run.table("gold", build_gold),
        lambda: run.table("unkeyed", find_null_key_rows),
        invoice_bronze.manifests().first,
    )
    load_result = run.load(target, conform_to_schema(gold, schema), order_by=target.key)
    compared_fields = ["currency", "amount"]
    pairs = run.table(
        "read_back",
        lambda: pair_records(
            gold, target.revisions(), target.key, compared_fields, "part"
        ),
    )
    totals = _compute_totals_by_currency(pairs, target.errors())
    summary = run.prove(pairs, target.key, load_result.rejected, totals)
    run.audit(
        "invoices",
        {"extract": manifest, "load": load_result, "reconcile": summary.first()},
    )
    return spark.read.schema(totals.schema).parquet(
        f"{get_latest_evidence_path(spark, run.evidence)}/control_totals"
    )


def _compute_totals_by_currency(pairs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Compute control totals by each record's own currency. Records are matched by id, regardless of currency."""

    def build_side_struct(side: str, other_side: str) -> Column:
        record = F.struct(
            F.lit(side).alias("side"),
            f"{side}.currency",
            f"{side}.amount",
            F.isnull(other_side).alias("alone"),
        )
        return F.when(F.col(side).isNotNull(), record)

    records = pairs.select(
        F.inline(
            F.array(
                build_side_struct("source", "actual"),
                build_side_struct("actual", "source"),
            )
        )
    ).dropna(subset="side")
    records = union_by_name(
        [records, rejected.select(F.lit("rejected").alias("side"), "currency")]
    )
    is_source = F.col("side") == "source"
    is_actual = F.col("side") == "actual"
    source_total, actual_total = (
        sum_money(F.when(condition, F.col("amount")))
        for condition in (is_source, is_actual)
    )
    return records.groupBy("currency").agg(
        F.count_if(is_source).alias("source_count"),
        source_total.alias("source_total"),
        F.count_if(F.col("side") == "rejected").alias("rejected_count"),
        F.count_if(is_source & F.col("alone")).alias("missing_count"),
        F.count_if(is_actual).alias("actual_count"),
        actual_total.alias("actual_total"),
        F.count_if(is_actual & F.col("alone")).alias("unexpected_count"),
        (actual_total - source_total).alias("difference"),
    )


def run_staged_migration(
    invoices: DataFrame,
    *,
    keys: Keyring,
    out: str,
    on_stored: Callable[[int], None] | None = None,
) -> DataFrame:
    """Extract, load and reconcile one batch per extract_no, and return a summary of each stored batch.

    Batches load strictly in ascending order. In the background, later batches are extracted and earlier ones are
    reconciled against the target as of their own load. `on_stored` is called with the extract_no after a batch is
    written to the target but before it is recorded in the ledger. Raises StaleOutputError if the row count of a
    completed batch has changed.
    """
    spark = invoices.sparkSession
    target = open_invoice_target(spark, f"{out}/target")
    # Collects only one row per batch.
    batch_sizes = dict(sorted(invoices.groupBy("extract_no").count().collect()))
    runs = {
        extract_no: Run(spark, out, batch=f"extract-{extract_no}")
        for extract_no in batch_sizes
    }
    bronze = Bronze(spark, out, "invoices")
    completed_sizes = {
        run.batch: batch_sizes[extract_no]
        for extract_no, run in runs.items()
        if run.has_reconciled()
    }
    if (
        completed_sizes
        and dict(
            bronze.manifests(*completed_sizes)
            .select("version_id", "row_count")
            .collect()
        )
        != completed_sizes
    ):
        raise StaleOutputError(out)

    def extract_batch(extract_no: int) -> DataFrame:
        run = runs[extract_no]
        df = invoices.filter(F.col("extract_no") == extract_no)
        return run.extract(df, "invoices", INVOICE_PROTECTION_MODES, keys).read(
            run.batch
        )

    def reconcile_batch(run: Run, batch: DataFrame, load_result: Row) -> None:
        run.reconcile(
            batch,
            target.read_back(batch, as_of=load_result.submit_id),
            target.key,
            load_result.rejected,
        )

    with background(spark, _MAX_CONCURRENT_BATCHES) as submit:
        extract_futures = {
            extract_no: submit(extract_batch, extract_no)
            for extract_no, run in runs.items()
            if not run.has_reconciled()
        }
        reconcile_futures = []
        for extract_no, extract_future in extract_futures.items():
            run, batch = runs[extract_no], extract_future.result()
            load_result = run.load(
                target, batch, "row_id", on_stored and partial(on_stored, extract_no)
            )
            reconcile_futures.append(submit(reconcile_batch, run, batch, load_result))
    for reconcile_future in reconcile_futures:
        reconcile_future.result()
    return _summarize_stored_batches(bronze, target)


def _summarize_stored_batches(bronze: Bronze, target: Target) -> DataFrame:
    combined = union_by_name(
        [
            bronze.manifests().selectExpr(
                "version_id AS idempotency_key", "snapshot_path"
            ),
            target.ledger().select("idempotency_key", "accepted", "rejected"),
            target.records().select("idempotency_key", "invoice_id", "amount"),
        ]
    )
    extract_no = (
        F.replace("idempotency_key", F.lit("extract-")).cast("int").alias("extract_no")
    )
    return combined.groupBy(extract_no).agg(
        F.count("snapshot_path").alias("snapshots"),
        F.count("accepted").alias("ledger_entries"),
        total("accepted").alias("accepted"),
        total("rejected").alias("rejected"),
        F.count("invoice_id").alias("stored_count"),
        sum_money("amount").alias("stored_total"),
    )


def migrate_suppliers(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int = CURRENT_VERSION,
    keys: Keyring | None = None,
    out: str | None = None,
) -> DataFrame:
    """Migrate the supplier master end to end, from encrypted Bronze to a verified audit chain."""
    config = {
        name: read_table(spark, data_dir, name)
        for name in ("dq_rules", "field_mappings", "xrefs")
    }
    source = read_table(spark, data_dir, SUPPLIERS)
    out = out or new_work_folder(spark, "migration")
    return run_supplier_migration(
        source,
        **config,
        version=version,
        keys=keys or Keyring.from_environment(),
        out=out,
    )


def migrate_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Keyring | None = None,
    out: str | None = None,
) -> DataFrame:
    """Migrate the invoices into a populated target and reconcile the result with control totals per currency."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (INVOICES, SUPPLIERS, "target_invoices")
    )
    keys = keys or Keyring.from_environment()
    out = out or new_work_folder(spark, "migration")
    return run_invoice_migration(*tables, keys=keys, out=out)


class SimulatedCrashError(Exception):
    """Raised to deliberately abort a run when testing crash recovery."""


def migration_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Keyring | None = None,
    out: str | None = None,
) -> DataFrame:
    """Simulate a crash in a staged migration, restart it and return a summary of the stored batches.

    The crash is injected at the worst-case point: after the last batch is written but before the ledger records it.
    """
    invoices = read_table(spark, data_dir, INVOICES)
    crash_points = set(invoices.agg(F.max("extract_no")).first())

    def crash_once(extract_no: int) -> None:
        if extract_no in crash_points:
            crash_points.clear()
            raise SimulatedCrashError

    keys = keys or Keyring.from_environment()
    out = out or new_work_folder(spark, "migration")
    run_migration = partial(
        run_staged_migration, invoices, keys=keys, out=out, on_stored=crash_once
    )
    with suppress(SimulatedCrashError):
        run_migration()
    return run_migration()
