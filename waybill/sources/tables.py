"""Schemas and read helpers for the ERP migration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "erp_suppliers": """
        row_id bigint, extract_no int, vendor_id bigint, parent_vendor_id bigint, vendor_number string,
        vendor_name string, tax_id string, iban string, email string, address string, country string,
        vendor_type string, status string, start_date string, employees string, credit_limit string, notes string,
        flex_json string, last_update_date timestamp_ntz""",
    "erp_invoices": """
        row_id bigint, extract_no int, invoice_id bigint, vendor_id bigint, invoice_num string, org_code string,
        invoice_type string, currency string, amount decimal(18,2), discount_pct double, exchange_rate string,
        invoice_date date, due_date string, terms string, remit_iban string, description string,
        last_update_date timestamp_ntz""",
    "target_invoices": """
        target_id bigint, invoice_id bigint, vendor_id bigint, invoice_num string, org_code string, currency string,
        amount decimal(18,2), invoice_date date, description string, stored_at timestamp_ntz""",
    "load_records": """
        record_id bigint, submit_id bigint, idempotency_key string, replay_of string, supplier_number string,
        supplier_name string, tax_id string, country string, credit_limit decimal(18,2), submitted_at timestamp_ntz""",
    "xrefs": "xref_id bigint, xref_name string, source_value string, target_value string",
    "dq_rules": "rule_id bigint, dataset string, rule_type string, params string",
    "field_mappings": """
        mapping_id bigint, dataset string, version_no int, source_field string, target_field string, kind string,
        transform_json string, approved_by string, approved_at timestamp_ntz""",
    "dict_columns": """
        owner_name string, table_name string, column_name string, data_type string, data_length int,
        data_precision int, data_scale int, nullable_flag string, column_no int, comment_text string""",
    "dict_constraints": """
        owner_name string, constraint_name string, constraint_type string, table_name string,
        column_names array<string>, r_owner_name string, r_constraint_name string""",
    "audit_log": """
        audit_id bigint, chain_id bigint, workspace_id bigint, actor string, action_name string, object_ref string,
        details string, prev_hash string, entry_hash string, created_at timestamp_ntz""",
    "job_runs": """
        job_id bigint, workflow_id bigint, workspace_id bigint, version_no int, job_type string, status string,
        attempt int, max_attempts int, sql_text string, error_text string,
        manifest struct<dataset_name: string, file_path: string, file_sha256: string, row_count: bigint,
                        schema_fingerprint: string, key_version: string>,
        anchor_audit_id bigint, anchor_hash string, created_at timestamp_ntz, started_at timestamp_ntz,
        completed_at timestamp_ntz""",
    "suggestions": """
        suggestion_id bigint, workflow_id bigint, kind string, model_ref string, body_json string, confidence double,
        decision string, decided_by string, t_generated_ms int, t_review_ms int, created_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
