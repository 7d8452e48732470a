"""Tests for data quality rule semantics and data profiling."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.by_hand import group_rows
from tests.support.compare import assert_rows, file_contents, get_physical_plan, table
from waybill.operators import profile, quality
from waybill.operators.rules import Rule, load_rules
from waybill.plans import profiling
from waybill.plans.inputs import SUPPLIERS, read_dataset_rules
from waybill.sources.tables import SCHEMAS, read_table

SCHEMA = "id bigint, code string, amount decimal(18,2), share double, day date, at timestamp_ntz"
ROWS = [
    (1, "7", Decimal("0.10"), -0.0, date(2024, 2, 29), datetime(2024, 1, 1)),
    (2, "", Decimal("0.00"), math.nan, None, None),
    (3, None, None, None, None, None),
    (4, " ", Decimal("-3.00"), math.inf, date(2024, 2, 29), None),
]

# Each case is (rule type, rule params, IDs of the rows expected to fail).
CASES = [
    ("null", {"column": "code"}, [2, 3]),
    ("null", {"column": "share"}, [3]),
    ("null", {"column": "CODE"}, [1, 2, 3, 4]),
    ("datatype", {"column": "code", "datatype": "int"}, [2, 4]),
    ("datatype", {"column": "amount", "datatype": "int"}, [1, 2, 4]),
    ("datatype", {"column": "share", "datatype": "number"}, []),
    ("datatype", {"column": "day", "datatype": "number"}, [1, 4]),
    ("datatype", {"column": "day", "datatype": "date", "format": "%d"}, []),
    ("datatype", {"column": "code", "datatype": "flag"}, []),
    ("date", {"column": "at"}, [1]),
    ("date", {"column": "at", "format": "%Y-%m-%d %H:%M:%S"}, []),
    ("date", {"column": "day", "format": "%d/%m/%Y"}, [1, 4]),
    ("length", {"column": "amount", "max": 4}, [4]),
    ("length", {"column": "code", "max": "0"}, [1, 4]),
    ("length", {"column": "code", "max": "wide"}, []),
    ("length", {"column": "absent", "max": 0}, []),
    ("ri", {"column": "code", "reference": [7, "", None]}, [1, 4]),
    ("ri", {"column": "id", "reference": ["1", 2, 3.0, 4.5]}, [1, 4]),
    ("ri", {"column": "share", "reference": list(range(20))}, [2, 4]),
    ("ri", {"column": "code"}, [1, 2, 4]),
    ("ri", {"column": "id", "reference": 3}, [1, 2, 4]),
    ("business", {"column": "amount", "op": "ge", "value": 0.1}, [2, 3, 4]),
    ("business", {"column": "amount", "op": "ne", "value": 0}, [2]),
    ("business", {"column": "amount", "op": "lt", "value": 1e300}, [3]),
    ("business", {"column": "share", "op": "gt", "value": -1}, [2, 3]),
    ("business", {"column": "share", "op": "ne", "value": 0}, [1]),
    ("business", {"column": "share", "op": "eq", "value": math.nan}, [1, 2, 3, 4]),
    ("business", {"column": "code", "op": "gt", "value": 0}, [1, 2, 3, 4]),
    ("business", {"column": "code", "op": "gt", "value": 0, "coerce": True}, [2, 3, 4]),
    ("business", {"column": "code", "op": "ne", "value": 7}, []),
    ("business", {"column": "code", "op": "le", "value": " "}, [1, 3]),
    ("business", {"column": "code", "op": "eq", "value": None}, [1, 2, 4]),
    ("business", {"column": "code", "op": "ne", "value": None}, [3]),
    ("business", {"column": "code", "op": "ge", "value": None}, [1, 2, 3, 4]),
    ("business", {"column": "code", "op": "like", "value": "7"}, []),
    ("duplicate", {"column": "day"}, [1, 4, 2, 3]),
    ("duplicate", {"column": "day", "columns": ["at", "day", "absent"]}, [2, 3]),
    ("duplicate", {"column": "code"}, []),
    ("duplicate", {"columns": "id"}, []),
    ("duplicate", {}, [1, 2, 3, 4]),
    ("pattern", {"column": "code"}, []),
]
RULES = [
    Rule(rule_id, rule_type, params)
    for rule_id, (rule_type, params, _) in enumerate(CASES)
]


def test_rule_semantics(spark):
    results = quality.evaluate_rules(table(spark, SCHEMA, *ROWS), RULES, "id")
    expected = [
        (rule_id, len(ROWS) - len(ids), len(ids), ids)
        for rule_id, (*_, ids) in enumerate(CASES)
    ]
    assert_rows(
        results.select("rule_id", "passed", "failed", "sample_row_ids"), expected
    )


def test_rows_are_flagged_with_failed_rule_ids(spark):
    flagged = quality.with_failed_rules(table(spark, SCHEMA, *ROWS), RULES)
    expected = [
        (row[0], [rule_id for rule_id, (*_, ids) in enumerate(CASES) if row[0] in ids])
        for row in ROWS
    ]
    assert_rows(flagged.select("id", "failed_rule_ids"), expected)


def test_handles_empty_input_and_empty_rule_list(spark):
    results = quality.evaluate_rules(table(spark, SCHEMA), [RULES[0], RULES[-2]], "id")
    assert_rows(results.select("passed", "failed", "sample_row_ids"), [(0, 0, [])] * 2)
    df = table(spark, SCHEMA, *ROWS)
    assert_rows(quality.evaluate_rules(df, [], "id"), [])
    assert_rows(quality.compute_failure_trend(df, [], "day"), [])


def test_strict_loading_rejects_invalid_rules(spark):
    rows = [(1, "t", "pattern", "{}"), (2, "t", "length", "[1"), (3, "u", "null", "")]
    rules_df = table(spark, SCHEMAS["dq_rules"], *rows)
    assert [rule.rule_id for rule in load_rules(rules_df, "t")] == [1, 2]
    with pytest.raises(
        ValueError, match="rule 1: unknown rule type 'pattern'; rule 2: no max"
    ):
        load_rules(rules_df, "t", strict=True)


def test_row_rules_share_one_pruned_scan(spark, sample):
    rules = [
        rule
        for rule in read_dataset_rules(spark, sample.folder, "erp_invoices")
        if not rule.spans_rows
    ]
    plan = get_physical_plan(
        quality.find_violations(
            read_table(spark, sample.folder, "erp_invoices"), rules, "row_id"
        )
    )
    assert plan.count("FileScan") == 1
    assert not any(word in plan for word in ("Exchange", "Python", "remit_iban"))


def test_rule_evaluation_limits_scans_and_leaves_no_scratch_files(
    spark, sample, at_scale
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    suppliers = read_table(spark, sample.folder, SUPPLIERS)
    rules = read_dataset_rules(spark, sample.folder, SUPPLIERS)
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = file_contents(scratch_dir).keys()
    quality.evaluate_rules(
        suppliers.mapInArrow(count_rows, suppliers.schema), rules, "row_id"
    ).collect()
    profile.readiness(suppliers, rules).collect()
    quality.compute_failure_trend(suppliers, rules, "extract_no").collect()
    # One scan each for the row count, all row-level rules and all duplicate samples, plus one per duplicate rule.
    assert rows_scanned.value <= suppliers.count() * (
        3 + sum(rule.spans_rows for rule in rules)
    )
    assert file_contents(scratch_dir).keys() == files_before


def test_samples_are_first_failures_across_partitions(spark):
    df = spark.range(0, 600, numPartitions=7).selectExpr(
        "(id * 37) % 300 AS id", "(id * 37) % 100 AS code"
    )
    rules = [
        Rule(1, "business", {"column": "id", "op": "lt", "value": 9}),
        Rule(2, "duplicate", {"column": "code"}),
    ]
    results = quality.evaluate_rules(df, rules, "id").select(
        "rule_id", "failed", "sample_row_ids"
    )
    assert_rows(
        results, [(1, 582, [9, 9, 10, 10, 11]), (2, 600, [0, 0, 100, 100, 200])]
    )


def test_load_rules_handles_large_rule_sets(spark):
    rules_df = spark.range(10_050).selectExpr(
        "id AS rule_id", "'t' AS dataset", "'null' AS rule_type", "'{}' AS params"
    )
    assert len(load_rules(rules_df, "t")) == 10_050


def test_find_orphans_ignores_null_and_duplicate_parent_keys(spark):
    df = table(spark, "id int, parent int", (1, 5), (2, 6), (3, 6), (4, None))
    assert_rows(
        quality.find_orphans(df, "parent", table(spark, "k int", 5, 5, None), "id"),
        [(6, 2, 2)],
    )
    assert_rows(
        quality.find_orphans(df, "parent", table(spark, "k int"), "id"),
        [(5, 1, 1), (6, 2, 2)],
    )
    with pytest.raises(TypeError, match="never equal"):
        quality.find_orphans(df, "parent", table(spark, "k string", "5"), "id")


def test_profile_handles_special_floats_and_quoted_column_names(spark):
    df = table(
        spark, "`a.b` double", 0.0, -0.0, math.nan, math.nan, -math.inf, 2.5, None
    )
    assert_rows(
        profile.profile_table(df),
        [("a.b", 7, 1, 0, 4, 0.0, 2.5, None, None, None, None)],
    )
    assert_rows(profile.profile_table(df.limit(0)), [("a.b", 0, 0, 0, 0, *[None] * 6)])


@pytest.mark.parametrize("size", [100_000, 500_000])
def test_value_counts_partition_size_is_bounded(spark, at_scale, size):
    counts = profile.value_counts(spark.range(size))
    partition_sizes = [
        row["count"] for row in counts.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 20_000


def test_chunked_value_counts_are_exact(spark, at_scale):
    df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, null, repeat('x', 900)) AS hot"
    )
    counts = profile.value_counts(df)
    assert "Aggregate" not in get_physical_plan(counts).rpartition("Exchange")[2]
    id_counts = [("id", str(n), 1) for n in range(90_000)]
    assert_rows(counts, [("hot", None, 30_000), ("hot", "x" * 900, 60_000), *id_counts])
    assert 2 < profile._count_values_per_chunk(df.select("hot")).count() < 10


def test_profile_at_scale_handles_special_values_and_quoted_column_names(
    spark, at_scale
):
    rows = [
        (0.0, ""),
        (-0.0, "é"),
        (math.nan, "é"),
        (math.nan, "a\0"),
        (2.5, "a"),
        (None, None),
    ]
    # Spark has no size estimate for a DataFrame created from a Python list.
    df = spark.createDataFrame(rows, "`a.b` double, `c``d` string").withColumn(
        "none", F.lit(None).cast("date")
    )
    expected = [
        ("a.b", 6, 1, 0, 3, 0.0, 2.5, None, None, None, None),
        ("c`d", 6, 1, 1, 4, None, None, "", "é", 0, 2),
        ("none", 6, 6, 0, 0, *[None] * 6),
    ]
    assert_rows(profile.profile_table(df), expected)
    assert_rows(
        profile.profile_table(df.limit(0)),
        [(name, 0, 0, 0, 0, *[None] * 6) for name in df.columns],
    )


def test_approximate_distinct_is_within_tolerance(spark, tables):
    exact_counts = {}
    for dataset in ("erp_suppliers", "erp_invoices"):
        rows = tables.rows(dataset)
        for scope, scope_rows in {
            **group_rows(rows, "extract_no"),
            "all": rows,
        }.items():
            for column in rows[0]:
                non_null_values = (
                    row[column] for row in scope_rows if row[column] is not None
                )
                values = [
                    "nan" if value != value else value for value in non_null_values
                ]
                exact_counts[dataset, column, str(scope)] = len(values), len(
                    set(values)
                )
    estimates = profiling.profile_distinct_approx(spark, tables.folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        non_null_count, distinct_count = exact_counts[row[:3]]
        assert row.filled_count == non_null_count
        assert abs(row.distinct_estimate - distinct_count) <= 0.05 * distinct_count + 2


def test_approximate_distinct_ignores_duplicates_and_order_at_high_cardinality(spark):
    df = spark.range(0, 200_000, numPartitions=1).withColumn("batch", F.lit(1))
    estimate, estimate_with_duplicates = (
        profile.approximate_distinct(input_df, "batch")
        .filter("column_name = 'id'")
        .first()
        .distinct_estimate
        for input_df in (df, df.union(df.repartition(3)))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)


def test_amount_percentiles(spark, tables):
    rows_with_amount = [
        row for row in tables.rows("erp_invoices") if row["amount"] is not None
    ]
    rows_by_currency = group_rows(
        rows_with_amount,
        lambda row: row["currency"] and row["currency"].strip().upper(),
    )
    estimates = profiling.profile_amount_quantiles(spark, tables.folder).collect()
    assert len(estimates) == 5 * len(rows_by_currency)
    for currency, percentile, count, estimate in estimates:
        amounts = sorted(row["amount"] for row in rows_by_currency[currency])
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        tolerance = count / 1000 + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_amount_percentiles_on_large_input(spark):
    df = spark.range(1, 2_000_001).selectExpr(
        "'all' AS scope", "cast(id AS decimal(18,2)) AS amount"
    )
    for row in profile.approximate_quantiles(
        df, ["scope"], "amount", [1, 50, 99]
    ).collect():
        assert abs(row.amount_estimate - row.pct * 20_000) <= 2_000
