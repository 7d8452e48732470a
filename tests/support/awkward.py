"""Generate schema-valid tables full of edge cases. All data quality issues are synthetic.

Any nullable column may contain nulls or edge-case values, each hot key has one value covering a third of the rows,
the invoice tables contain many exact duplicates, and each table is written in random order across several files.
"""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import Tables
from waybill.sources.tables import SCHEMAS, table_path

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\u3000Ünï\xa0",
    'a"b,\\c',
    "two\r\nlines\r",
    "😀e\u0301",
    "0",
    "null",
    "٤٢",
    "|",
    "a/b=c%",
]
EDGE_CASE_AMOUNTS = [Decimal("0.00"), Decimal("-0.01"), Decimal("9999999999999999.99")]

NON_NULL_COLUMNS = {
    "erp_suppliers": "row_id extract_no",
    "erp_invoices": "row_id extract_no",
    "target_invoices": "target_id",
    "load_records": "record_id submit_id idempotency_key submitted_at",
    "dict_columns": "owner_name table_name column_name data_length",
    "dict_constraints": "owner_name constraint_name table_name",
    "audit_log": "audit_id chain_id action_name details entry_hash created_at",
    "job_runs": "job_id job_type status attempt max_attempts created_at",
    "suggestions": "suggestion_id kind body_json created_at",
}

HOT_KEYS = {
    "erp_suppliers": "vendor_id parent_vendor_id tax_id iban",
    "erp_invoices": "invoice_id vendor_id invoice_num",
    "target_invoices": "invoice_id vendor_id",
    "load_records": "supplier_number",
    "job_runs": "workflow_id created_at",
}

TABLES_WITH_DUPLICATES = ("erp_invoices", "target_invoices")
FILES_PER_TABLE = 3


def _inject_edge_cases(table_name, rows, rng):
    for column in HOT_KEYS.get(table_name, "").split():
        hot_value = rng.choice([row[column] for row in rows if row[column]])
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_value
    for row in rows:
        for column, value in row.items():
            if column in NON_NULL_COLUMNS[table_name].split() or rng.random() > 0.08:
                continue
            edge_cases = {
                str: EDGE_CASE_TEXTS,
                Decimal: EDGE_CASE_AMOUNTS,
                int: [0, -5],
            }.get(type(value), [None])
            row[column] = rng.choice([None, rng.choice(edge_cases)])
    if table_name in TABLES_WITH_DUPLICATES:
        first_row_by_key = {}
        rows = [
            first_row_by_key.setdefault(next(iter(row.values())), row) for row in rows
        ]
        rows += [rows[7]] * (len(rows) // 2)
    return rows


def write_edge_case_tables(sample: Tables, output_dir: Path) -> Tables:
    rng = random.Random(7)
    for name in SCHEMAS:
        source = sample.arrow(name)
        rows = (
            _inject_edge_cases(name, source.to_pylist(), rng)
            if name in NON_NULL_COLUMNS
            else source.to_pylist()
        )
        rng.shuffle(rows)
        path = Path(table_path(str(output_dir), name))
        path.mkdir()
        for file_index in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[file_index::FILES_PER_TABLE], source.schema),
                path / f"part-{file_index}.parquet",
            )
    return Tables(output_dir, deliveries=FILES_PER_TABLE)
