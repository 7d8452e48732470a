"""Tests for the reporting operators, using small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import (
    LARGE_SCALE_CONF,
    assert_rows,
    collect_shuffle_stats,
    table,
)
from waybill.operators import audit, history, load, matching, reconcile
from waybill.operators.skew import GROUP_ROWS_CONF, get_latest_records
from waybill.session import settings


def test_variance_breakdown_reconciles_source_and_target_totals(spark):
    source = table(
        spark,
        "id int, payee string, amount int",
        (1, "a", 100),
        (2, "a", 20),
        (3, "a", None),
        (4, "b", 7),
    )
    target_rows = [
        (10, 1, "a", 100),
        (11, 1, "a", 103),
        (12, 3, "a", 1),
        (13, 4, None, 7),
        (14, None, "a", 5),
    ]
    target = table(
        spark, "target_id int, id int, payee string, amount int", *target_rows
    )
    # Per payee: source total, missing, unexpected, duplicated, changed and target total.
    expected = [
        ("a", 120, 20, 5, 100, 4, 209),
        ("b", 7, 7, 0, 0, 0, 0),
        (None, 0, 0, 7, 0, 0, 7),
    ]
    assert_rows(
        reconcile.compute_variance_breakdown(
            source, target, "id", ["payee"], "amount", "target_id"
        ),
        expected,
    )


@pytest.mark.parametrize("size", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_variance_breakdown_handles_nulls_duplicates_and_empty_inputs(spark, size):
    source_rows = [
        (1, "a", 10),
        (1, "a", 10),
        (2, None, None),
        (3, "", 4),
        (None, "b", 6),
    ]
    target_rows = [(n, 1, "a", n) for n in range(1, 13)]
    target_rows += [
        (20, 2, None, 5),
        (20, 2, None, 5),
        (21, None, "", None),
        (22, None, "b", 8),
    ]
    source = table(spark, "id int, payee string, amount int", *source_rows)
    target = table(
        spark, "target_id int, id int, payee string, amount int", *target_rows
    )

    def compute_breakdown(*dfs):
        return reconcile.compute_variance_breakdown(
            *dfs, "id", ["payee"], "amount", "target_id"
        )

    with settings(spark, size):
        expected = [
            ("a", 10, 0, 0, 66, 2, 78),
            (None, 0, 0, 0, 5, 5, 10),
            ("", 4, 4, 0, 0, 0, 0),
        ]
        assert_rows(
            compute_breakdown(source, target), [*expected, ("b", 6, 0, 0, 0, 2, 8)]
        )
        assert_rows(
            compute_breakdown(source.filter("id = 1"), target.limit(0)),
            [("a", 10, 10, 0, 0, 0, 0)],
        )
        assert_rows(
            compute_breakdown(source.limit(0), target.filter("id = 1")),
            [("a", 0, 0, 78, 0, 0, 78)],
        )
        assert_rows(compute_breakdown(source.limit(0), target.limit(0)), [])


def test_variance_breakdown_shuffles_required_columns_then_one_row_per_group(
    spark, at_scale
):
    source = spark.range(4_000).selectExpr("id", "id % 200 AS payee", "id AS amount")
    target = source.selectExpr("*", "-id AS target_id")
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", GROUP_ROWS_CONF: "100"}
    ):
        totals_shuffle, records_shuffle = collect_shuffle_stats(
            reconcile.compute_variance_breakdown(
                source, target, "id", ["payee"], "amount", "target_id"
            )
        )
    assert totals_shuffle[1] == 200
    assert records_shuffle == (
        ["payee", "id", "amount", "target_id", "is_source"],
        8_000,
    )


@pytest.mark.parametrize("size", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
@pytest.mark.parametrize("key_type", ["int", "string"])
def test_read_back_returns_one_row_per_matching_request(spark, size, key_type):
    requested_ids = table(spark, "id int", *[None] * 20, *[1] * 20, *[9] * 20, 2, 2, 8)
    requests = requested_ids.select(requested_ids.id.cast(key_type))
    target = table(
        spark,
        "id int, note string",
        (None, "no key"),
        (1, ""),
        (2, None),
        (3, "not asked for"),
    )
    with settings(spark, size):
        assert_rows(
            reconcile.read_back(requests, target, "id"),
            [(1, "")] * 20 + [(2, None)] * 2,
        )
        assert_rows(reconcile.read_back(requests.limit(0), target, "id"), [])
        assert_rows(reconcile.read_back(requests, target.limit(0), "id"), [])


@pytest.mark.parametrize("frequent, most_rows", [("NULL", 6_000), ("1", 8_100)])
def test_read_back_avoids_full_reshuffle_for_hot_key(
    spark, at_scale, frequent, most_rows
):
    requests = spark.range(4_000).selectExpr(f"if(id % 2 = 0, {frequent}, id) AS key")
    target = get_latest_records(
        spark.range(4_000).selectExpr("id", "id + 1 AS key", "-id AS note"),
        ["key"],
        "id",
    )
    with settings(spark, {GROUP_ROWS_CONF: "100"}):
        shuffles = collect_shuffle_stats(reconcile.read_back(requests, target, "key"))
    # Each record and each non-null request is shuffled once, plus a few replicas of the hot key's record.
    assert 0 < sum(row_count for _, row_count in shuffles) <= most_rows


def test_differences_are_classified_by_first_matching_cause(spark):
    schema = "id int, note string, amount decimal(18,2), day date"
    day = date(2024, 5, 2)
    amount = Decimal("9.60")
    notes = {
        1: ("new", "old"),
        2: ("text", None),
        3: (" ", "n/a"),
        4: ("Mixed ", "MIXED"),
        5: ("a long note", "a lo"),
    }
    source_rows = [(key, note, amount, day) for key, (note, _) in notes.items()]
    source_rows += [(6, "x", amount, day), (7, "x", amount, day)]
    target_rows = [(key, note, amount, day) for key, (_, note) in notes.items()]
    target_rows += [
        (6, "y", Decimal("10.00"), date(2024, 5, 1)),
        (7, "x", Decimal("96.00"), day),
    ]
    dfs = table(spark, schema, *source_rows), table(spark, schema, *target_rows)
    diffs = reconcile.find_field_differences(*dfs, "id", ["note", "amount", "day"])
    causes = reconcile.classify_differences(
        diffs, table(spark, schema, *source_rows, (1, "old", amount, day)), "id"
    )
    expected = list(
        zip(
            range(1, 7),
            ["note"] * 6,
            "stale dropped defaulted normalized truncated replaced".split(),
        )
    )
    expected += [
        (6, "amount", "rounded"),
        (6, "day", "shifted"),
        (7, "amount", "replaced"),
    ]
    assert_rows(causes.select("id", "field_name", "cause"), expected)


def test_resubmission_conflicts_when_records_differ_ignoring_order(spark):
    payloads = {
        ("k", 1): ["a", "a", None],
        ("k", 2): [None, "a", "a"],
        ("k", 5): ["a", "b"],
        ("once", 3): ["a"],
    }
    records = [
        (*submission, name) for submission, names in payloads.items() for name in names
    ]
    submitted = table(
        spark, "idempotency_key string, submit_id int, name string", *records
    )
    expected = [("k", 2, 1, 3, 0, 0, False), ("k", 5, 1, 2, 1, 2, True)]
    assert_rows(load.find_conflicting_resubmissions(submitted, ["name"]), expected)


def test_rejected_record_is_recovered_only_by_later_replay_of_same_load(spark):
    schema = "record_id bigint, submit_id bigint, idempotency_key string, replay_of string, name string"
    rejected = [
        (n, 5, "first", None, name)
        for n, name in enumerate(["fixed", "stuck", "early", "other", None])
    ]
    rejected += [(10, 6, "retry", "first", "stuck"), (11, 6, "retry", "first", None)]
    accepted = [(20, 6, "retry", "first", "fixed"), (21, 7, "again", "first", "fixed")]
    accepted += [
        (22, 4, "premature", "first", "early"),
        (23, 8, "unrelated", "elsewhere", "other"),
    ]
    outcomes = load.get_replay_outcomes(
        table(spark, schema, *rejected), table(spark, schema, *accepted), "name"
    )
    not_replayed = [
        (record_id, "not_replayed", None) for record_id in (2, 3, 4, 10, 11)
    ]
    expected = [(0, "recovered", 21), (1, "failed_again", None), *not_replayed]
    assert_rows(outcomes.select("record_id", "outcome", "recovered_by"), expected)


def test_merge_actions_compare_against_latest_existing_revision(spark):
    revisions = [
        (1, "old", 0),
        (1, "same", 1),
        (2, "same", 0),
        (2, "newer", 1),
        (3, None, 0),
        (4, "kept", 0),
    ]
    existing = table(spark, "id int, note string, part int", *revisions, (6, "x", 0))
    incoming = table(
        spark,
        "id int, note string",
        (1, "same"),
        (2, "same"),
        (3, None),
        (5, None),
        (6, None),
    )
    merged = load.merge_actions(existing, incoming, "id", incoming.columns, "part")
    expected = [
        (1, "same", "unchanged"),
        (2, "same", "updated"),
        (3, None, "unchanged"),
        (4, "kept", "untouched"),
    ]
    assert_rows(merged, [*expected, (5, None, "inserted"), (6, None, "updated")])


def test_check_ownership_classifies_claims_as_own_other_or_unknown(spark):
    schema = "blind_index string, payee int"
    owners = table(
        spark, schema, ("shared", 7), ("shared", 7), ("shared", 3), ("ownerless", None)
    )
    claims = table(
        spark,
        schema,
        ("shared", 7),
        ("shared", 9),
        ("shared", None),
        ("ownerless", 7),
        ("new", 7),
    )
    expected = [
        ("shared", 7, 2, 3, "own"),
        ("shared", 9, 2, 3, "other"),
        ("shared", None, 2, 3, "other"),
    ]
    expected += [("ownerless", 7, 0, None, "unknown"), ("new", 7, 0, None, "unknown")]
    assert_rows(matching.check_ownership(claims, owners, "payee"), expected)


def test_rows_at_or_before_previous_high_watermark_are_late(spark):
    def in_march(day):
        return day and datetime(2024, 3, day)

    days = [(1, 2), (1, 10), (2, 10), (2, 3), (2, None), (4, 9), (4, 11)]
    df = table(
        spark,
        "dataset string, number int, at timestamp_ntz",
        *[("d", n, in_march(day)) for n, day in days],
    )
    expected = [
        ("d", 1, None, 2, 0, 0, None),
        ("d", 2, in_march(10), 3, 1, 2, 7),
        ("d", 4, in_march(10), 2, 0, 1, 1),
    ]
    assert_rows(history.find_late_arrivals(df, ["dataset"], "number", "at"), expected)


def test_key_usage_is_summarized_per_workspace_and_key_version(spark):
    schema = "workspace_id int, dataset_name string, key_version string, row_count bigint, created_at int"
    snapshots = [
        (1, "bills", "v1", 10, 1),
        (1, "bills", "v1", None, 2),
        (1, "bills", "v2", 30, 3),
    ]
    snapshots += [(1, "payees", "v1", 5, 4), (2, "bills", None, None, 5)]
    # Per workspace and key version: counts of snapshots, datasets, rows and current snapshots, then first and last use.
    expected = [
        (1, "v1", 3, 2, 15, 1, 1, 4),
        (1, "v2", 1, 1, 30, 1, 3, 3),
        (2, None, 1, 1, 0, 1, 5, 5),
    ]
    assert_rows(
        history.summarize_key_usage(table(spark, schema, *snapshots), ["created_at"]),
        expected,
    )


def test_audit_chain_is_verified_up_to_first_failed_anchor(spark):
    schema = (
        "chain_id bigint, audit_id bigint, entry_hash string, created_at timestamp_ntz"
    )
    log = table(
        spark,
        schema,
        *[
            (chain, day, "h", datetime(2024, 3, day))
            for chain in range(4)
            for day in (1, 2, 3)
        ],
    )
    tampered_log = log.filter(
        "NOT (chain_id = 1 AND audit_id = 3 OR chain_id = 2 AND audit_id = 2 OR chain_id = 3)"
    )
    findings = audit.check_anchors(audit.build_daily_anchors(log), tampered_log)
    assert_rows(
        findings.filter("chain_id = 2").select("verdict"),
        [("ok",), ("entry_missing",), ("moved",)],
    )
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    expected = [(0, 3, 0, None, "ok", day3), (1, 3, 1, day3, "truncated", day2)]
    expected += [
        (2, 3, 2, day2, "entry_missing", day1),
        (3, 3, 3, day1, "chain_missing", None),
    ]
    assert_rows(audit.summarize_anchor_checks(findings), expected)
