"""Tests for idempotent loads, replays, read-back and reconciliation."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows, file_contents, table
from waybill.operators import reconcile
from waybill.plans import loading, reconciliation
from waybill.sources.evidence import get_latest_evidence_path, reconcile_with_evidence
from waybill.sources.logs import KeyedTable
from waybill.sources.target import Target

RECORD_SCHEMA = "name string, tax_id string"


@pytest.fixture
def target(spark, out):
    return Target(
        spark, out, StructType.fromDDL(RECORD_SCHEMA), "name", ["name", "tax_id"]
    )


def payload(spark, *records):
    return table(
        spark,
        f"line int, {RECORD_SCHEMA}",
        *[(line, *record) for line, record in enumerate(records)],
    )


def held(target):
    return target.records().select(*target.fields)


def test_partial_success_then_replay(spark, target):
    initial_df = payload(
        spark,
        ("Alder", "old"),
        ("Alder", "X1"),
        ("Alder", ""),
        ("Birch", None),
        (None, ""),
    )
    result_df = target.submit(initial_df, "k1", "line")
    assert_rows(
        result_df.select("job_id", "file_id", "accepted", "rejected"),
        [("job-k1", "file-k1", 2, 3)],
    )
    errors = [
        ("Alder", "missing ['tax_id']"),
        ("Birch", "missing ['tax_id']"),
        (None, "missing ['name', 'tax_id']"),
    ]
    assert_rows(target.read_back(initial_df).select("tax_id"), [("X1",)] * 3)

    target.replay_failed("job-k1", payload(spark, ("Birch", " ")), "k2", "line")
    assert_rows(
        target.records().select("name", "replay_of"), [("Alder", None), ("Birch", "k1")]
    )
    assert_rows(target.errors("job-k1").select("name", "error_text"), errors)
    assert_rows(target.errors("job-unknown"), [])


def test_payload_with_ordering_ties_does_not_conflict_with_itself(spark, target):
    tied_df = table(
        spark, f"line int, {RECORD_SCHEMA}", (1, "Alder", "X1"), (1, "Alder", "X2")
    ).coalesce(1)
    target.submit(tied_df, "k1", "line")
    assert not target.conflicts(tied_df, "k1", "line")


def test_reused_idempotency_key_is_noop_regardless_of_payload(spark, target, out):
    result = target.submit(payload(spark), "k1", "line").collect()
    files_before = file_contents(out)
    assert_rows(target.submit(payload(spark, ("Alder", "X1")), "k1", "line"), result)
    assert (result[0].accepted, result[0].rejected) == (0, 0)
    assert file_contents(out) == files_before


def test_load_can_be_retried_after_failure_before_ledger_commit(spark, target):
    def raise_connection_error():
        raise ConnectionError

    payload_df = payload(spark, ("Alder", "X1"), ("Birch", None))
    with pytest.raises(ConnectionError):
        target.submit(payload_df, "k1", "line", on_stored=raise_connection_error)
    assert target.ledger().isEmpty() and target.errors().isEmpty()
    target.submit(payload_df, "k1", "line")
    assert (target.ledger().count(), target.errors().count()) == (1, 1)
    assert_rows(held(target), [("Alder", "X1")])


def test_rejects_fields_that_collide_with_metadata_columns(spark, out):
    with pytest.raises(ValueError, match="JOB_ID"):
        Target(spark, out, StructType.fromDDL("name string, JOB_ID int"), "name")


def test_load_submit_is_idempotent(spark, sample, out):
    results = loading.load_submit(spark, sample.folder, out=out).collect()
    files_before = file_contents(out)
    assert_rows(loading.load_submit(spark, sample.folder, out=out), results)
    assert file_contents(out) == files_before


def test_keyed_table_supports_time_travel_after_compaction(spark, out):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, out, schema, ["key"], compact_after=2)
    batches = [
        [("a", 1), (None, 1)],
        [("a", None)],
        [("b", 3)],
        [(None, 4)],
        [("b", 5)],
    ]
    for part, rows in enumerate(batches):
        keyed_table.upsert(table(spark, schema, *rows), part)
    keyed_table.upsert(table(spark, schema, ("late", 0)), part=4)
    for part in range(-1, len(batches)):
        assert_rows(
            keyed_table.read(as_of=part), dict(sum(batches[: part + 1], [])).items()
        )
    assert not any("part=0" in path for path in keyed_table.read().inputFiles())


def test_upsert_changes_writes_only_changed_rows(spark, out):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, out, schema, ["key"])
    for value in (1, 1, 2):
        keyed_table.upsert_changes(
            table(spark, schema, ("steady", None), ("moving", value))
        )
    assert_rows(
        keyed_table.changes.read(),
        [("steady", None, 0), ("moving", 1, 0), ("moving", 2, 1)],
    )


@pytest.mark.parametrize(
    ("source", "actual", "failed", "expected"),
    [
        ([], [], 0, (0, 0, 0, 0, 0, [], [], 0, "reconciled")),
        ([1, 1, None], ["1", None], 0, (1, 1, 1, 0, 0, [], [], 2, "reconciled")),
        ([1], ["1"], 3, (1, 1, 1, 3, 0, [], [], 0, "partial")),
        (
            [1, 702, 1000],
            ["1", "01"],
            0,
            (3, 2, 1, 0, 3, ["1000", "702"], ["01"], 0, "partial"),
        ),
        ([1], [], 0, (1, 0, 0, 0, 1, ["1"], [], 0, "failed")),
    ],
)
def test_reconciliation_summary(spark, out, source, actual, failed, expected):
    input_dfs = table(spark, "id int", *source), table(spark, "id string", *actual)
    assert_rows(
        reconcile_with_evidence(*input_dfs, "id", out, failed=failed), [expected]
    )


def test_evidence_includes_all_unmatched_keys_and_control_totals(spark, out):
    totals_df = table(
        spark, "currency string, total decimal(38,2)", ("QMD", Decimal("1.25"))
    )
    summary_df = reconcile_with_evidence(
        spark.range(200), spark.range(199, 201), "id", out, control_totals=totals_df
    )
    assert summary_df.first().missing_keys == sorted(map(str, range(199)))[:50]
    unmatched = [*((key, "missing") for key in range(199)), (200, "unexpected")]
    assert_rows(
        spark.read.parquet(f"{get_latest_evidence_path(spark, out)}/unmatched_keys"),
        unmatched,
    )
    assert_rows(
        spark.read.parquet(f"{get_latest_evidence_path(spark, out)}/control_totals"),
        totals_df.collect(),
    )


def test_reconciliation_retains_evidence_from_before_and_after_replay(
    spark, target, out
):
    df = payload(spark, ("Alder", "X1"), ("Birch", None))
    evidence_dir = f"{out}/evidence"
    target.submit(df, "k1", "line")
    assert (
        reconcile_with_evidence(df, target.records(), "name", evidence_dir, failed=1)
        .first()
        .status
        == "partial"
    )
    target.replay_failed("job-k1", payload(spark, ("Birch", "X2")), "k2", "line")
    for _ in range(2):
        assert (
            reconcile_with_evidence(df, target.records(), "name", evidence_dir)
            .first()
            .status
            == "reconciled"
        )
    summaries_df = spark.read.parquet(f"{evidence_dir}/0*/summary").select(
        "status", "missing_keys"
    )
    assert_rows(summaries_df, [("partial", ["Birch"]), ("reconciled", [])])


def assert_estimates(estimates, loaded, missing, unexpected):
    exact_counts = (loaded + missing, loaded + unexpected, loaded, missing, unexpected)
    assert estimates[2:] == pytest.approx(
        exact_counts, abs=(loaded + missing + unexpected) / 100 + 2
    )
    assert (
        estimates.source_estimate
        == estimates.loaded_estimate + estimates.missing_estimate
    )
    assert (
        estimates.actual_estimate
        == estimates.loaded_estimate + estimates.unexpected_estimate
    )


def test_overlap_estimate(spark, tables):
    id_lists = [
        [row["invoice_id"] for row in tables.rows(name)]
        for name in ("erp_invoices", "target_invoices")
    ]
    src_ids, target_ids = (set(ids) - {None} for ids in id_lists)
    estimates = reconciliation.reconcile_estimate(spark, tables.folder).first()
    assert estimates[:2] == tuple(map(len, id_lists))
    assert_estimates(
        estimates,
        len(src_ids & target_ids),
        len(src_ids - target_ids),
        len(target_ids - src_ids),
    )


def test_overlap_estimate_when_cardinality_exceeds_sketch_size(spark):
    estimates = reconcile.estimate_overlap(
        spark.range(3_000_000), spark.range(500_000, 3_100_000), "id"
    ).first()
    assert_estimates(estimates, 2_500_000, 500_000, 100_000)
