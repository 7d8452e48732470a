"""Tests that rerunning a job against an existing output directory never returns stale results."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support.compare import Tables, assert_rows, file_contents, table
from waybill.plans import (
    auditing,
    loading,
    migration,
    quality,
    reconciliation,
    repair,
    get_reference_sql,
)
from waybill.sources.tables import SCHEMAS, table_path
from waybill.storage import ScratchTables, StaleOutputError, publish, same_rows


@pytest.fixture(scope="module")
def thinned(sample, tmp_path_factory):
    """Copy the sample tables, keeping every second row of the large ones to simulate an earlier snapshot."""
    data_dir = tmp_path_factory.mktemp("thinned")
    for name in SCHEMAS:
        arrow_table = sample.arrow(name)
        step = 2 if name in ("erp_suppliers", "erp_invoices", "audit_log") else 1
        pq.write_table(arrow_table[::step], table_path(data_dir, name))
    return Tables(data_dir)


def test_same_rows_compares_content_ignoring_row_and_column_order(spark):
    make_df = partial(table, spark, "a string, b string, at timestamp_ntz")
    row1 = ("x", None, datetime(2024, 1, 1))
    row2 = (None, "x", datetime(2024, 1, 1))
    assert same_rows(
        make_df(row1, row2), make_df(row2, row1).select("at", "b", "a")
    ) and same_rows(make_df(), make_df())
    for different_df in (
        make_df(row2),
        make_df(row1, row1),
        make_df(("x", None, datetime(2024, 1, 1, 0, 0, 0, 1))),
        spark.range(1),
    ):
        assert not same_rows(make_df(row1), different_df)


def test_republishing_keeps_existing_output_or_raises(spark, out):
    publish(spark.range(3), out)
    files_before = file_contents(out)
    assert (
        publish(spark.range(3), out).count()
        == publish(spark.range(9), out, keep_existing=True).count()
        == 3
    )
    with pytest.raises(StaleOutputError):
        publish(spark.range(1, 4), out)
    assert file_contents(out) == files_before


def test_scratch_discards_only_its_own_tables(spark, out):
    scratch = ScratchTables()
    published = publish(spark.range(3), out)
    stored = scratch.store(published)
    scratch_dir = stored.inputFiles()[0].removeprefix("file:").rpartition("/")[0]
    assert file_contents(scratch_dir)
    scratch.discard(stored)
    assert not file_contents(scratch_dir)
    with pytest.raises(KeyError):
        scratch.discard(published)
    assert published.count() == 3


@pytest.mark.parametrize(
    "job",
    [
        auditing.audit_append,
        loading.load_merge_invoices,
        loading.load_payload_files,
        migration.migrate_invoices,
        quality.dq_quarantine,
    ],
)
def test_rerun_with_changed_input_raises_and_leaves_output_unchanged(
    spark, sample, thinned, out, job
):
    job(spark, thinned.folder, out=out)
    files_before = file_contents(out)
    with pytest.raises(StaleOutputError):
        job(spark, sample.folder, out=out)
    assert file_contents(out) == files_before


def test_reconciliation_rerun_adds_new_version(spark, sample, thinned, out):
    reconciliation.reconcile_invoices(spark, thinned.folder, out=out)
    expected = sample.sql(get_reference_sql("reconcile_invoices"))
    assert_rows(
        reconciliation.reconcile_invoices(spark, sample.folder, out=out), expected
    )
    assert (
        reconciliation.reconcile_invoices(spark, sample.folder, failed=7, out=out)
        .first()
        .failed_count
        == 7
    )


def test_changed_invoices_merge_with_new_idempotency_key(spark, sample, thinned, out):
    first_result = loading.load_merge_invoices(spark, thinned.folder, out=out).collect()
    merged = loading.load_merge_invoices(
        spark, sample.folder, idempotency_key="second", out=out
    )
    expected = sample.sql(
        f"SELECT * EXCLUDE merge_action FROM ({get_reference_sql('load_merge_invoices')})"
    )
    assert_rows(merged.drop("merge_action"), expected)
    assert_rows(
        loading.load_merge_invoices(spark, thinned.folder, out=out), first_result
    )


def test_repair_is_idempotent_and_submits_only_missing_or_differing_records(
    spark, sample, out
):
    counts = repair.reconcile_repair_cycle(spark, sample.folder, out=out).collect()
    files_before = file_contents(out)
    assert_rows(repair.reconcile_repair_cycle(spark, sample.folder, out=out), counts)
    assert file_contents(out) == files_before
    mismatch_count = sum(
        row.missing_count + row.differing_count
        for row in counts
        if row.phase == "before"
    )
    failed_count = sum(row.failed_count for row in counts)
    assert (
        spark.read.parquet(f"{out}/target/store/changes/part=1").count()
        == mismatch_count - failed_count
    )
    assert (
        spark.read.parquet(f"{out}/target/errors")
        .filter("size(missing_fields) > 0")
        .count()
        == failed_count
    )


@pytest.mark.parametrize(
    "job", [migration.migrate_invoices, repair.reconcile_repair_cycle]
)
def test_target_copy_preserves_all_columns(spark, sample, out, job):
    job(spark, sample.folder, out=out)
    expected = sample.sql(
        """FROM target_invoices WHERE invoice_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1"""
    )
    assert_rows(
        spark.read.parquet(f"{out}/target/store/changes/part=0").select(*expected[0]),
        expected,
    )
