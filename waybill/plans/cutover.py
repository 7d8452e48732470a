"""Streaming jobs that keep migration results up to date as extracts arrive during cutover.

Each job streams its source tables in place and stops once all available data is processed. Restarted with the same
`out`, it reads only new files. A backlog is processed in micro-batches of `batch_bytes`; the batch size does not
affect the results.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import sum_money
from waybill.functions.text import normalized
from waybill.keys import Keyring
from waybill.literals import create_local_df
from waybill.operators.mapping import load_approved_mappings, conform_to_schema
from waybill.operators.protect import AEAD
from waybill.operators.rules import load_rules
from waybill.plans.inputs import CURRENT_VERSION, INVOICES, SUPPLIERS
from waybill.plans.loading import open_supplier_target
from waybill.session import run_concurrently
from waybill.sources.bronze import Bronze
from waybill.sources.tables import SCHEMAS, read_table, table_path
from waybill.storage import publish, new_work_folder
from waybill.streaming import stages
from waybill.streaming.feeds import BATCH_BYTES, ParquetSource, run_available_now

LIVE_SUPPLIER_GOLD_SCHEMA = """
    vendor_id bigint, row_id bigint, revisions bigint, supplier_number string, supplier_name string, tax_id string,
    email string, country string, supplier_type string, status string"""


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None
) -> DataFrame:
    return ParquetSource(spark, table_path(data_dir, table), SCHEMAS[table]).stream(
        batch_bytes
    )


def _read_config_snapshot(
    spark: SparkSession, data_dir: str, table: str, out: str
) -> DataFrame:
    """Read a config table as of the run's first start, since state is not compatible across config versions."""
    return publish(
        read_table(spark, data_dir, table), f"{out}/frozen/{table}", keep_existing=True
    )


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Keyring | None = None,
    batch_bytes: int = BATCH_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Ingest incoming invoices into encrypted Bronze exactly once, then read them back and total each extraction."""
    out = out or new_work_folder(spark, "cutover")
    keys = keys or Keyring.from_environment()
    invoices = _read_table_stream(spark, data_dir, INVOICES, batch_bytes)
    bronze = Bronze(spark, out, "invoices")
    run_available_now(
        stages.ingest_to_bronze(invoices, bronze, {"remit_iban": AEAD}, keys, out)
    )
    decrypted = (
        bronze.read_plain(keys)
        if bronze.versions()
        else create_local_df(spark, [], invoices.schema)
    )
    return decrypted.groupBy("extract_no").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_id").alias("distinct_rows"),
        sum_money("amount").alias("amount_total"),
        F.count("remit_iban").alias("protected_cells"),
        F.count_distinct("remit_iban").alias("distinct_ibans"),
    )


def stream_dq_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Maintain running invoice data-quality counts per rule and day, using the rules snapshot from the first start."""
    out = out or new_work_folder(spark, "cutover")
    invoices = _read_table_stream(spark, data_dir, INVOICES, batch_bytes)
    dated_invoices = invoices.withColumn(
        "update_day", F.col("last_update_date").cast("date")
    )
    rules = load_rules(
        _read_config_snapshot(spark, data_dir, "dq_rules", out), INVOICES
    )
    counts = stages.count_rule_failures(
        dated_invoices, rules, ["update_day"], "row_id", out
    )
    run_available_now(counts.writer)
    return counts.table.read().select(
        "rule_id", "update_day", "passed", "failed", "first_failed_row_id"
    )


def stream_duplicate_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Alert when a supplier's invoice number appears under a second invoice ID, regardless of the time between them."""
    out = out or new_work_folder(spark, "cutover")
    invoices = _read_table_stream(spark, data_dir, INVOICES, batch_bytes)
    keyed_invoices = invoices.dropna(subset=["invoice_id", "vendor_id"])
    candidates = keyed_invoices.withColumn(
        "match_num", normalized("invoice_num")
    ).filter(F.col("match_num") != "")
    alerts = stages.alert_on_duplicates(
        candidates, ["vendor_id", "match_num"], "invoice_id", "last_update_date", out
    )
    run_available_now(alerts.writer)
    return alerts.table.read().withColumnsRenamed(
        {"distinct_keys": "invoices", "last_seen": "last_update"}
    )


def stream_map_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int = CURRENT_VERSION,
    batch_bytes: int = BATCH_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Upsert incoming revisions into one Gold record per supplier, using the mappings snapshot from the first start."""
    out = out or new_work_folder(spark, "cutover")
    suppliers = _read_table_stream(spark, data_dir, SUPPLIERS, batch_bytes)
    field_mappings, xrefs = run_concurrently(
        spark,
        *[
            partial(_read_config_snapshot, spark, data_dir, table, out)
            for table in ("field_mappings", "xrefs")
        ],
    )
    mappings = load_approved_mappings(field_mappings, SUPPLIERS, version)
    gold = stages.upsert_gold_records(
        suppliers, mappings, xrefs, "vendor_id", "row_id", f"{out}/gold"
    )
    quarantine = stages.quarantine_null_keys(
        suppliers, "vendor_id", f"{out}/quarantine"
    )
    run_available_now(gold.writer, quarantine)
    return conform_to_schema(gold.table.read(), LIVE_SUPPLIER_GOLD_SCHEMA)


def stream_load_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Upsert incoming supplier submissions once per idempotency key, and return the final target records.

    Submissions must arrive complete and in order, so by default a batch includes all available data. Set `batch_bytes`
    only if that guarantee also holds from file to file.
    """
    out = out or new_work_folder(spark, "cutover")
    target = open_supplier_target(spark, f"{out}/target")
    run_available_now(
        stages.load_submissions(
            _read_table_stream(spark, data_dir, "load_records", batch_bytes),
            target,
            out,
        )
    )
    return target.records().select(*target.fields, "record_id", "idempotency_key")


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Reconcile source invoices with records read back from the target, regardless of which side arrives first."""
    out = out or new_work_folder(spark, "cutover")
    source, target = (
        _read_table_stream(spark, data_dir, table, batch_bytes)
        for table in (INVOICES, "target_invoices")
    )
    matches = stages.reconcile_streams(
        source.selectExpr("invoice_id", "row_id AS revision", "amount AS value"),
        target.selectExpr("invoice_id", "target_id AS revision", "amount AS value"),
        "invoice_id",
        out,
    )
    run_available_now(matches.writer)
    return matches.table.read().toDF(
        "invoice_id", "match_state", "last_row_id", "last_target_id", "amount_ok"
    )


def stream_audit_verify(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Verify audit entries as they are appended, tracking the last trusted entry of each chain.

    A chain's entries must arrive in order, so by default a batch includes all available data. Set `batch_bytes` only if
    entries are also ordered across files.
    """
    out = out or new_work_folder(spark, "cutover")
    chains = stages.track_audit_chains(
        _read_table_stream(spark, data_dir, "audit_log", batch_bytes), out
    )
    run_available_now(chains.writer)
    return chains.table.read()
