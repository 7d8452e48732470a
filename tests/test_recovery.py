"""Tests that batch and streaming jobs produce the same results after failures, restarts and batch replays."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows,
    file_contents,
    read_parquet_strings,
    table,
)
from waybill import storage
from waybill.keys import Keyring
from waybill.operators.mapping import FieldMapping
from waybill.operators.protect import AEAD
from waybill.operators.rules import Rule
from waybill.plans import cutover, migration, get_reference_sql
from waybill.sources.audit_trail import AuditTrail
from waybill.sources.bronze import Bronze
from waybill.sources.journal import Journal, StageRetriesExhaustedError
from waybill.sources.tables import SCHEMAS, read_table, table_path
from waybill.streaming import stages
from waybill.streaming.feeds import ParquetSource, run_available_now
from waybill.workflows import Run


def deliver(source, batch_number, *rows):
    source.deliver(table(source.spark, source.schema, *rows), batch_number)


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after the sink wrote the batch."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output_dir, "checkpoint/commits", name).unlink()


def test_stage_reruns_until_success_or_retries_are_exhausted(spark, out):
    divisors = [0, 1, 0]
    with pytest.raises(ZeroDivisionError):
        Journal(spark, out).run("flaky", lambda: 1 / divisors.pop())
    for _ in range(2):
        Journal(spark, out).run("flaky", lambda: 1 / divisors.pop())
    expected = [
        (1, "running", None),
        (1, "failed", "ZeroDivisionError"),
        (2, "running", None),
        (2, "succeeded", None),
    ]
    assert_rows(
        Journal(spark, out).history().select("attempt", "status", "error_type"),
        expected,
    )
    for error in [ZeroDivisionError] * 3 + [StageRetriesExhaustedError]:
        with pytest.raises(error):
            Journal(spark, out).run("hopeless", lambda: 1 / 0)


@pytest.mark.parametrize(
    "job", [migration.migrate_suppliers, migration.migrate_invoices]
)
def test_migration_is_idempotent(spark, sample, out, job):
    expected = job(spark, sample.folder, out=out).collect()
    files_before = file_contents(out)
    assert_rows(job(spark, sample.folder, out=out), expected)
    assert file_contents(out) == files_before
    trail = AuditTrail(spark, f"{out}/audit/full")
    assert_rows(
        trail.entries().select("seq", "action_name"),
        [(1, "extract"), (2, "load"), (3, "reconcile")],
    )
    assert trail.verify().first().is_valid


def test_staged_migration_recovers_from_failure_in_each_stage(
    spark, sample, out, monkeypatch
):
    invoices = read_table(spark, sample.folder, "erp_invoices")
    two_batch_invoices = invoices.withColumn(
        "extract_no", F.least("extract_no", F.lit(2))
    )
    run_migration = partial(
        migration.run_staged_migration,
        two_batch_invoices,
        keys=Keyring.for_rehearsal("v1"),
    )
    expected = run_migration(out=f"{out}/calm").collect()
    fail_paths = [
        "invoices/extract-2",
        "errors/part=2",
        "ledger/part=3",
        "evidence/extract-2/000001",
    ]
    move = storage.move

    def flaky_move(session, source, destination):
        if fail_paths and destination.endswith(fail_paths[0]):
            raise ConnectionError(fail_paths.pop(0))
        move(session, source, destination)

    monkeypatch.setattr(storage, "move", flaky_move)
    while fail_paths:
        with pytest.raises(ConnectionError):
            run_migration(out=f"{out}/rough")
    assert_rows(run_migration(out=f"{out}/rough"), expected)
    for batch in ("extract-1", "extract-2"):
        baseline, recovered = (
            Run(spark, f"{out}/{run}", batch).summary() for run in ("calm", "rough")
        )
        assert_rows(recovered, baseline.collect())


def test_run_cannot_resume_with_changed_rules(spark, out):
    for _ in range(2):
        Run(spark, out).freeze({"rules": [Rule(1, "null", {"column": "name"})]})
    with pytest.raises(ValueError, match="another configuration"):
        Run(spark, out).freeze({"rules": [Rule(1, "null", {"column": "tax_id"})]})


def test_replayed_batch_is_written_to_bronze_once(spark, out):
    source = ParquetSource(spark, f"{out}/feed", "iban string")
    bronze = Bronze(spark, out, "bills")
    keyring = Keyring.for_rehearsal("v1")
    writer = stages.ingest_to_bronze(
        source.stream(), bronze, {"iban": AEAD}, keyring, out
    )
    deliver(source, 0, "XZ1", "XZ1")
    run_available_now(writer)
    delete_checkpoint_commit(out, 0)
    deliver(source, 1, "XZ2", None)
    run_available_now(writer)
    assert_rows(bronze.read_plain(keyring), [("XZ1",), ("XZ1",), ("XZ2",), (None,)])
    assert bronze.read().filter("iban IN ('XZ1', 'XZ2')").isEmpty()


def test_restarted_job_reads_only_new_files(spark, sample, tmp_path, out):
    invoices = read_table(spark, sample.folder, "erp_invoices")
    source = ParquetSource(
        spark, table_path(str(tmp_path), "erp_invoices"), invoices.schema
    )
    for i, (predicate, key_versions) in enumerate(
        [("extract_no > 1", ["v1"]), ("extract_no = 1", ["v1", "v2"])]
    ):
        source.deliver(invoices.filter(predicate), i)
        keyring = Keyring.for_rehearsal(*key_versions)
        totals = cutover.stream_bronze_ingest(
            spark, str(tmp_path), keys=keyring, out=out
        )
    assert_rows(totals, sample.sql(get_reference_sql("stream_bronze_ingest")))
    ibans = {
        row["remit_iban"]
        for row in sample.rows("erp_invoices")
        if len(row["remit_iban"] or "") > 8
    }
    assert ibans and ibans.isdisjoint(read_parquet_strings(out))


def test_backlog_is_processed_in_bounded_batches(spark, awkward, out):
    matches = cutover.stream_reconcile(spark, awkward.folder, batch_bytes=1, out=out)
    assert_rows(matches, awkward.sql(get_reference_sql("stream_reconcile")))
    assert storage.list_child_names(spark, f"{out}/checkpoint/commits") == [
        "0",
        "1",
        "2",
    ]


def test_stream_includes_partition_column(spark, out):
    df = table(
        spark, "id int, day string, code string", (1, "mon", None), (2, "tue", "x")
    )
    storage.publish(df, f"{out}/rows", partition_by=["day"])
    stream = ParquetSource(spark, f"{out}/rows", df.schema).stream()
    counts = stages.count_rule_failures(
        stream, [Rule(7, "null", {"column": "code"})], ["day"], "id", out
    )
    run_available_now(counts.writer)
    assert_rows(counts.table.read(), [("mon", 7, 0, 1, 1), ("tue", 7, 1, 0, None)])


def test_replayed_batch_is_counted_once(spark, out):
    source = ParquetSource(spark, f"{out}/feed", "id int, day string, code string")
    counts = stages.count_rule_failures(
        source.stream(), [Rule(7, "null", {"column": "code"})], ["day"], "id", out
    )
    deliver(source, 0, (5, "mon", None), (6, None, "x"))
    run_available_now(counts.writer)
    assert_rows(counts.table.read(), [("mon", 7, 0, 1, 5), (None, 7, 1, 0, None)])
    delete_checkpoint_commit(out, 0)
    deliver(source, 1, (2, "mon", ""))
    run_available_now(counts.writer)
    assert_rows(counts.table.read(), [("mon", 7, 0, 2, 2), (None, 7, 1, 0, None)])


def test_duplicate_alert_fires_on_second_distinct_id_even_if_late(spark, out):
    source = ParquetSource(
        spark, f"{out}/feed", "number string, id int, at timestamp_ntz"
    )
    alerts = stages.alert_on_duplicates(source.stream(), ["number"], "id", "at", out)
    deliver(source, 0, ("a", 4, None), ("a", 4, datetime(2025, 1, 1)), ("b", 5, None))
    run_available_now(alerts.writer)
    assert_rows(alerts.table.read(), [])
    deliver(source, 1, ("a", 3, datetime(1999, 1, 1)), ("a", 4, None), ("b", 5, None))
    run_available_now(alerts.writer)
    assert_rows(alerts.table.read(), [("a", 2, 3, 4, datetime(2025, 1, 1))])


def test_late_older_revision_does_not_overwrite_gold(spark, out):
    source = ParquetSource(spark, f"{out}/feed", "id int, revision int, name string")
    mappings = [FieldMapping("shown", "name", transform={"op": "upper"})]
    gold = stages.upsert_gold_records(
        source.stream(), mappings, table(spark, SCHEMAS["xrefs"]), "id", "revision", out
    )
    for i, rows in enumerate(
        [
            [(1, 9, None), (2, 1, "old")],
            [(1, 3, "stale"), (2, 2, "new"), (None, 4, "x")],
        ]
    ):
        deliver(source, i, *rows)
        run_available_now(gold.writer)
    assert_rows(gold.table.read(), [(1, 9, 2, None), (2, 2, 2, "NEW")])


def test_stream_reconciliation_handles_either_side_arriving_first(spark, out):
    source, target = (
        ParquetSource(spark, f"{out}/{side}", "id int, revision int, value int")
        for side in ("sent", "held")
    )
    matches = stages.reconcile_streams(
        source.stream(batch_bytes=1), target.stream(), "id", out
    )
    deliver(source, 0, (1, 1, 10))
    deliver(target, 0, (2, 7, None))
    run_available_now(matches.writer)
    assert_rows(
        matches.table.read(),
        [(1, "missing", 1, None, None), (2, "unexpected", None, 7, None)],
    )
    deliver(source, 1, (2, 3, None), (2, 2, 5))
    deliver(target, 1, (1, 8, 11))
    run_available_now(matches.writer)
    assert_rows(
        matches.table.read(), [(1, "loaded", 1, 8, False), (2, "loaded", 3, 7, True)]
    )
