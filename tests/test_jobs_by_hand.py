"""Tests comparing jobs driven by stored rules, mappings or hashes with row-by-row reference implementations."""

import json
from collections import Counter
from fractions import Fraction
from itertools import takewhile

from tests.support import by_hand
from tests.support.arrivals import follow
from tests.support.by_hand import DATASETS, GENESIS_HASH, group_rows
from tests.support.compare import assert_rows
from waybill.plans import auditing, cutover, migration, operations, profiling, quality


def evaluate_dataset_rules(tables, dataset):
    rules = by_hand.load_rules(tables, dataset)
    return rules, by_hand.evaluate_rules(tables.rows(dataset), rules)


def failing_rows(rows, rule):
    return [row for row in rows if rule["rule_id"] in row["failed"]]


def gold_rows(tables, dataset):
    """Return each source row's keys and mapped Gold fields, sorted by row_id."""
    columns = by_hand.gold_columns(tables, dataset, 2)
    rows = [
        {
            "row_id": row["row_id"],
            "vendor_id": row["vendor_id"],
            **{col: values[i] for col, values in columns.items()},
        }
        for i, row in enumerate(tables.rows(dataset))
    ]
    return sorted(rows, key=lambda row: row["row_id"])


def assert_projected_rows(df, expected_rows):
    assert_rows(df, [tuple(map(row.get, df.columns)) for row in expected_rows])


def test_rule_results(spark, tables, out):
    expected = []
    for dataset in DATASETS:
        rules, rows = evaluate_dataset_rules(tables, dataset)
        for rule in rules:
            failed = failing_rows(rows, rule)
            if rule["rule_type"] == "duplicate":
                failed = sum(
                    group_rows(
                        failed, lambda row, rule=rule: by_hand.duplicate_key(rule, row)
                    ).values(),
                    [],
                )
            rule_info = (
                rule["rule_id"],
                dataset,
                rule["rule_type"],
                rule.get("column"),
            )
            expected.append(
                (
                    *rule_info,
                    len(rows) - len(failed),
                    len(failed),
                    [row["row_id"] for row in failed[:5]],
                )
            )
    assert_rows(quality.dq_evaluate_rules(spark, tables.folder, out=out), expected)
    assert_rows(quality.dq_evaluate_rules(spark, tables.folder, out=out), expected)
    for result in spark.read.parquet(f"{out}/results").collect():
        samples = [json.loads(row) for row in result.sample_rows]
        assert [row["row_id"] for row in samples] == result.sample_row_ids
        assert all("last_update_date" in row for row in samples)


def test_quarantine(spark, tables, out):
    _, rows = evaluate_dataset_rules(tables, "erp_invoices")
    row_counts = Counter(
        (row["row_id"], row["invoice_id"], tuple(row["failed"]))
        for row in rows
        if row["failed"]
    )
    expected = [
        (row_id, invoice_id, count, rule_ids)
        for (row_id, invoice_id, rule_ids), count in row_counts.items()
    ]
    assert_rows(quality.dq_quarantine(spark, tables.folder, out=out), expected)
    clean_df = spark.read.parquet(f"{out}/invoices/verdict=clean").select(
        *tables.arrow("erp_invoices").column_names
    )
    assert_projected_rows(clean_df, [row for row in rows if not row["failed"]])


def test_rule_results_by_org(spark, tables):
    rules, rows = evaluate_dataset_rules(tables, "erp_invoices")
    expected = [
        (
            org,
            rule["rule_id"],
            len(org_rows) - len(failed),
            len(failed),
            sum(abs(row["amount"] or 0) for row in failed),
        )
        for org, org_rows in group_rows(rows, "org_code").items()
        for rule in rules
        for failed in [failing_rows(org_rows, rule)]
    ]
    assert_rows(quality.dq_results_by_org(spark, tables.folder), expected)


def test_failure_rate_trend_by_extract(spark, tables):
    expected, rates = [], {}
    for dataset in DATASETS:
        rules = by_hand.load_rules(tables, dataset)
        for extract_no, rows in sorted(
            group_rows(tables.rows(dataset), "extract_no").items()
        ):
            rows = by_hand.evaluate_rules(rows, rules)
            for rule in rules:
                failed_count = len(failing_rows(rows, rule))
                previous_rate = rates.get(rule["rule_id"])
                rate = rates[rule["rule_id"]] = Fraction(failed_count, len(rows))
                comparison = (
                    (None, False)
                    if previous_rate is None
                    else (float(previous_rate), rate > previous_rate)
                )
                expected.append(
                    (
                        rule["rule_id"],
                        extract_no,
                        len(rows),
                        failed_count,
                        float(rate),
                        *comparison,
                    )
                )
    assert_rows(quality.dq_trend_by_extract(spark, tables.folder), expected)


def test_cleansing_priorities(spark, tables):
    expected = []
    for dataset in DATASETS:
        rules, rows = evaluate_dataset_rules(tables, dataset)
        for rule in rules:
            if failure_counts := [
                len(row["failed"]) for row in failing_rows(rows, rule)
            ]:
                impact = (
                    len(failure_counts),
                    failure_counts.count(1),
                    sum(1 / count for count in failure_counts),
                )
                expected.append((dataset, rule["rule_id"], *impact))
    assert_rows(quality.dq_cleansing_priorities(spark, tables.folder), expected)


def test_suggested_rules_report_accurate_failure_counts(spark, tables):
    suggestions = profiling.suggest_rules_from_data(
        spark, tables.folder, min_support=0.8
    ).collect()
    rows = {dataset: tables.rows(dataset) for dataset in DATASETS}
    for suggestion in suggestions:
        rule = {
            "rule_id": 1,
            "rule_type": suggestion.rule_type,
            **json.loads(suggestion.params),
        }
        assert (
            len(
                failing_rows(
                    by_hand.evaluate_rules(rows[suggestion.dataset], [rule]), rule
                )
            )
            == suggestion.would_fail
        )
    inferred_types = {
        tuple(json.loads(s.params).values())
        for s in suggestions
        if s.rule_type in ("datatype", "date")
    }
    assert inferred_types >= {
        ("exchange_rate", "number"),
        ("start_date", "date"),
        ("due_date", "%d/%m/%Y"),
    }
    assert not any(column in ("vendor_name", "amount") for column, _ in inferred_types)


def test_streaming_daily_rule_counts(spark, tables, out):
    rules, rows = evaluate_dataset_rules(tables, "erp_invoices")
    expected = [
        (
            rule["rule_id"],
            day,
            len(day_rows) - len(failed),
            len(failed),
            failed[0]["row_id"] if failed else None,
        )
        for day, day_rows in group_rows(
            rows, lambda r: r["last_update_date"] and r["last_update_date"].date()
        ).items()
        for rule in rules
        if rule["rule_type"] != "duplicate"
        for failed in [failing_rows(day_rows, rule)]
    ]
    assert_rows(follow(cutover.stream_dq_daily, spark, tables, out), expected)


def test_readiness_report(spark, tables):
    expected = []
    for dataset in DATASETS:
        rules, rows = evaluate_dataset_rules(tables, dataset)
        for col in tables.arrow(dataset).column_names:
            values = [row[col] for row in rows]
            distinct = {"nan" if value != value else value for value in values} - {None}
            rule_ids = {
                rule["rule_id"]
                for rule in rules
                if col in by_hand.compared_columns(rule)
            }
            failed = sum(bool(rule_ids.intersection(row["failed"])) for row in rows)
            stats = (len(rows), values.count(None) + values.count(""), len(distinct))
            expected.append(
                (
                    dataset,
                    col,
                    *stats,
                    len(rule_ids),
                    failed,
                    1 - failed / len(rows) if rule_ids else None,
                )
            )
    assert_rows(profiling.readiness_report(spark, tables.folder), expected)


def test_iso_start_dates(spark, tables):
    expected = [
        (
            row["row_id"],
            raw_date,
            raw_date is not None and parsed_date is None,
            parsed_date,
        )
        for row in tables.rows("erp_suppliers")
        for raw_date in [row["start_date"]]
        for parsed_date in [by_hand.iso_day(raw_date or "")]
    ]
    assert_rows(quality.dq_iso_dates(spark, tables.folder), expected)


def test_streaming_gold_suppliers(spark, tables, out):
    suppliers = group_rows(gold_rows(tables, "erp_suppliers"), "vendor_id")
    null_key_rows = suppliers.pop(None, [])
    latest_rows = [
        {**revisions[-1], "revisions": len(revisions)}
        for revisions in suppliers.values()
    ]
    assert_projected_rows(
        follow(cutover.stream_map_to_gold, spark, tables, out), latest_rows
    )
    assert_projected_rows(
        spark.read.schema("row_id bigint").parquet(f"{out}/run/quarantine/rows"),
        null_key_rows,
    )


def test_supplier_migration(spark, tables):
    gold = gold_rows(tables, "erp_suppliers")
    accepted = [
        row["supplier_name"] for row in gold if row["supplier_name"] and row["tax_id"]
    ]
    n_keys = len({row["supplier_name"] for row in gold} - {None})
    n_loaded = len(set(accepted))
    n_failures = sum(
        len(row["failed"]) for row in evaluate_dataset_rules(tables, "erp_suppliers")[1]
    )
    expected = (
        len(gold),
        n_failures,
        len(accepted),
        len(gold) - len(accepted),
        n_keys,
        n_loaded,
        n_keys - n_loaded,
    )
    assert_rows(
        migration.migrate_suppliers(spark, tables.folder),
        [(*expected, "partial", True)],
    )


def test_audit_chain_verification(spark, tables):
    expected = [
        (
            chain_id,
            len(entries),
            len(broken),
            min(broken, default=None),
            entries[-1]["entry_hash"],
            not broken,
        )
        for chain_id, entries in by_hand.verify_chains(tables.rows("audit_log")).items()
        for broken in [[entry["audit_id"] for entry in entries if not entry["sound"]]]
    ]
    assert_rows(auditing.audit_verify(spark, tables.folder), expected)


def test_audit_broken_entries(spark, tables):
    chains = by_hand.verify_chains(tables.rows("audit_log")).values()
    broken_entries = [
        entry for entries in chains for entry in entries if not entry["sound"]
    ]
    assert_projected_rows(
        auditing.audit_broken_entries(spark, tables.folder), broken_entries
    )


def test_streaming_audit_tracks_last_verified_entry(spark, tables, out):
    expected = []
    for chain_id, entries in by_hand.verify_chains(tables.rows("audit_log")).items():
        verified = list(takewhile(lambda entry: entry["sound"], entries))
        last_verified = (
            (verified[-1]["audit_id"], verified[-1]["entry_hash"])
            if verified
            else (None, GENESIS_HASH)
        )
        first_broken_id = next(
            (entry["audit_id"] for entry in entries[len(verified) :]), None
        )
        expected.append(
            (chain_id, len(entries), len(verified), *last_verified, first_broken_id)
        )
    assert_rows(follow(cutover.stream_audit_verify, spark, tables, out), expected)


def test_workflow_signoff(spark, tables):
    chains = by_hand.verify_chains(tables.rows("audit_log"))
    expected = []
    run_log = sorted(
        tables.rows("job_runs"), key=lambda job: (job["created_at"], job["job_id"])
    )
    workflows = group_rows(run_log, "workflow_id")
    workflows.pop(None, None)
    for workflow_id, jobs in workflows.items():
        version = max({job["version_no"] for job in jobs} - {None}, default=None)
        status_by_stage = {
            job["job_type"]: job["status"]
            for job in jobs
            if job["version_no"] == version
        }
        remaining = [
            stage
            for stage in operations.STAGES
            if status_by_stage.get(stage) != "succeeded"
        ]
        entries = chains[workflow_id]
        chain_valid = bool(entries) and all(entry["sound"] for entry in entries)
        progress = (7 - len(remaining), next(iter(remaining), None))
        expected.append(
            (
                workflow_id,
                version,
                *progress,
                len(entries),
                chain_valid,
                chain_valid and not remaining,
            )
        )
    assert_rows(operations.workflow_signoff(spark, tables.folder), expected)
