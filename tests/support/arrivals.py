"""Simulate incremental file arrivals, restarting a streaming job with default arguments after each batch."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from waybill.sources.tables import SCHEMAS, table_path

# The column that determines the arrival order of each table's rows.
ARRIVAL_ORDER = {
    "erp_suppliers": "row_id",
    "erp_invoices": "row_id",
    "target_invoices": "target_id",
    "load_records": "submit_id",
    "audit_log": "audit_id",
}


def follow(job, spark, tables, work_dir):
    """Run the job after each batch and return its final report. Job state is stored in `<work_dir>/run`."""
    out = f"{work_dir}/run"
    if not tables.deliveries:
        return job(spark, tables.folder, out=out)
    for batch_index in range(tables.deliveries):
        for name in ARRIVAL_ORDER if batch_index else SCHEMAS:
            rows = tables.arrow(name)
            if order_column := ARRIVAL_ORDER.get(name):
                batch_keys = np.array_split(
                    np.unique(rows[order_column]), tables.deliveries
                )[batch_index]
                rows = rows.filter(pc.is_in(rows[order_column], pa.array(batch_keys)))
            path = Path(table_path(f"{work_dir}/growing", name))
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, path / f"arrival-{batch_index}.parquet")
        report = job(spark, f"{work_dir}/growing", out=out)
    return report
