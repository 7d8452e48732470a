"""Run data quality checks on the extracted tables and produce reports for data cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import storage
from waybill.functions.validity import formatted_date, iso_date
from waybill.operators import quality
from waybill.operators.rules import Rule
from waybill.operators.skew import materialize_if_large
from waybill.plans.inputs import (
    INVOICES,
    SUPPLIERS,
    read_current_invoices,
    union_dataset_reports,
    read_dataset_rules,
)
from waybill.sources.tables import read_table

# Numeric columns extracted as strings, mapped to the type the target expects.
NUMERIC_TEXT_COLUMNS = {
    SUPPLIERS: {"employees": "int", "credit_limit": "number"},
    INVOICES: {"exchange_rate": "number"},
}

# The target's field widths in code points.
FIELD_WIDTHS = {
    SUPPLIERS: {"vendor_name": 60, "country": 2, "notes": 1000},
    INVOICES: {"invoice_num": 30, "description": 240},
}

# Each table's foreign key to the supplier master.
SUPPLIER_FOREIGN_KEYS = {SUPPLIERS: "parent_vendor_id", INVOICES: "vendor_id"}


def dq_evaluate_rules(
    spark: SparkSession, data_dir: str, *, run_id: str = "1", out: str | None = None
) -> DataFrame:
    """Evaluate the stored rules on the extracted tables and save pass/fail counts and sample rows per rule."""

    def evaluate_dataset(dataset: str, df: DataFrame) -> DataFrame:
        rule_results = quality.evaluate_rules(
            df, read_dataset_rules(spark, data_dir, dataset), "row_id"
        )
        return quality.with_sample_rows(rule_results, df, "row_id")

    path = f"{out or storage.new_work_folder(spark, 'quality')}/results/run_id={storage.safe_name(run_id)}"
    # The output has only one row per rule, so coalesce it to a single file.
    stored = storage.publish(
        union_dataset_reports(spark, data_dir, evaluate_dataset).coalesce(1), path
    )
    return stored.select(
        "rule_id",
        "dataset",
        "rule_type",
        "column_name",
        "passed",
        "failed",
        "sample_row_ids",
    )


def dq_quarantine(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write invoices to clean and quarantine partitions, and return the quarantined rows with their failed rules."""
    invoices = read_table(spark, data_dir, INVOICES)
    flagged = quality.with_failed_rules(
        invoices, read_dataset_rules(spark, data_dir, INVOICES)
    )
    verdict = F.when(F.size("failed_rule_ids") == 0, "clean").otherwise("quarantine")
    path = f"{out or storage.new_work_folder(spark, 'quality')}/invoices"
    stored = storage.publish(
        flagged.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )
    quarantined = (
        stored.filter(F.col("verdict") == "quarantine")
        .groupBy("row_id", "invoice_id", "failed_rule_ids")
        .count()
    )
    return quarantined.select(
        "row_id", "invoice_id", F.col("count").alias("copies"), "failed_rule_ids"
    )


def dq_results_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice rule results and affected amounts by operating unit."""
    rules = read_dataset_rules(spark, data_dir, INVOICES)
    flagged = quality.with_failed_rules(read_table(spark, data_dir, INVOICES), rules)
    return quality.count_rule_results(
        flagged, rules, ["org_code"], amount=F.abs("amount")
    )


def dq_trend_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each rule's failure rate from one extraction to the next."""

    def compute_trend(dataset: str, df: DataFrame) -> DataFrame:
        return quality.compute_failure_trend(
            df, read_dataset_rules(spark, data_dir, dataset), "extract_no"
        )

    return union_dataset_reports(spark, data_dir, compute_trend).drop("dataset")


def dq_cleansing_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, count the rows that fail only that rule, so cleansing can be prioritized by impact."""

    def compute_priorities(dataset: str, df: DataFrame) -> DataFrame:
        return quality.compute_cleansing_priorities(
            quality.with_failed_rules(df, read_dataset_rules(spark, data_dir, dataset))
        )

    return union_dataset_reports(spark, data_dir, compute_priorities)


def dq_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values that cannot be converted to the numeric types the target expects."""

    def find_invalid_numbers(dataset: str, df: DataFrame) -> DataFrame:
        expected_types = enumerate(NUMERIC_TEXT_COLUMNS[dataset].items())
        rules = [
            Rule(rule_id, "datatype", {"column": name, "datatype": datatype})
            for rule_id, (name, datatype) in expected_types
        ]
        return quality.find_failing_values(df, rules, "row_id").drop("rule_id")

    return union_dataset_reports(spark, data_dir, find_invalid_numbers)


def dq_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate supplier start dates strictly against the ISO formats and return the parsed date where valid."""
    parsed = read_table(spark, data_dir, SUPPLIERS).withColumn(
        "parsed_date", iso_date(F.col("start_date"))
    )
    failed = F.col("start_date").isNotNull() & F.col("parsed_date").isNull()
    return parsed.select("row_id", "start_date", failed.alias("failed"), "parsed_date")


def dq_formatted_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "due_date",
    date_format: str = "%d/%m/%Y",
) -> DataFrame:
    """Validate each distinct date string in an invoice column against `date_format` and report its row count."""
    date_string = F.col(column)
    value_counts = (
        read_table(spark, data_dir, INVOICES)
        .filter(date_string.isNotNull())
        .groupBy(column)
        .count()
    )
    return value_counts.withColumn(
        "parsed_date", formatted_date(date_string, date_format)
    ).select(
        column,
        F.col("parsed_date").isNull().alias("failed"),
        "parsed_date",
        F.col("count").alias("row_count"),
    )


def dq_overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the target's field widths and would be truncated or rejected."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset, df: quality.find_overlong_values(
            df, FIELD_WIDTHS[dataset], "row_id"
        ),
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier ids referenced by invoices or other suppliers but missing from the supplier master."""
    supplier_ids = read_table(spark, data_dir, SUPPLIERS).select("vendor_id")

    def find_dataset_orphans(dataset: str, df: DataFrame) -> DataFrame:
        foreign_key = SUPPLIER_FOREIGN_KEYS[dataset]
        orphans = quality.find_orphans(df, foreign_key, supplier_ids, "row_id")
        return orphans.select(
            "orphan_id",
            F.lit(foreign_key).alias("column_name"),
            "row_count",
            "first_row_id",
        )

    return union_dataset_reports(spark, data_dir, find_dataset_orphans)


def dq_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices with different ids, which would be migrated and paid twice."""
    invoices = materialize_if_large(
        read_current_invoices(spark, data_dir).select(
            "invoice_id", "vendor_id", "invoice_num", "amount"
        )
    )
    return quality.find_duplicates(invoices, ["vendor_id", "invoice_num"], "invoice_id")
