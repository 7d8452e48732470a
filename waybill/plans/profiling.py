"""Profile the extracted data before mapping and loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.text import code_form
from waybill.operators import profile, suggest
from waybill.plans.inputs import (
    INVOICES,
    SUPPLIERS,
    save_for_review,
    union_dataset_reports,
    read_dataset_rules,
)
from waybill.sources.tables import read_table
from waybill.storage import publish, new_work_folder

KEY_AND_CODE_COLUMNS = {
    SUPPLIERS: ("country", "vendor_type", "status", "parent_vendor_id"),
    INVOICES: (
        "vendor_id",
        "invoice_num",
        "org_code",
        "invoice_type",
        "currency",
        "amount",
        "terms",
    ),
}

FORMATTED_COLUMNS = {
    SUPPLIERS: ("tax_id", "iban", "vendor_number", "start_date"),
    INVOICES: ("remit_iban", "due_date"),
}


def readiness_report(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Score each source column from its profile and rule results. The saved report contains no source values."""
    report = union_dataset_reports(
        spark,
        data_dir,
        lambda dataset, df: profile.readiness(
            df, read_dataset_rules(spark, data_dir, dataset)
        ),
    )
    return publish(report, f"{out or new_work_folder(spark, 'readiness')}/report")


def suggest_rules_from_data(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.9,
    out: str | None = None,
) -> DataFrame:
    """Infer candidate rules from dominant value patterns, detecting numbers and dates stored as strings."""
    proposals = union_dataset_reports(
        spark, data_dir, lambda _, df: suggest.infer_rules(df, min_support)
    )
    return save_for_review(proposals, "dq_rule_from_data", out)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the extracted tables: null, empty and distinct counts, ranges and lengths."""
    return union_dataset_reports(
        spark, data_dir, lambda _, df: profile.profile_table(df)
    )


def profile_top_values(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most frequent values of key and code columns to reveal skew, defaults and unexpected codes."""

    def get_dataset_top_values(dataset: str, df: DataFrame) -> DataFrame:
        return profile.get_top_values(df.select(*KEY_AND_CODE_COLUMNS[dataset]), count)

    return union_dataset_reports(spark, data_dir, get_dataset_top_values)


def profile_masked_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile identifier and date formats as masked patterns, without exposing source values."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset, df: profile.profile_patterns(
            df.select(*FORMATTED_COLUMNS[dataset])
        ),
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, per extraction and overall, to profile very large sources quickly."""
    estimates = union_dataset_reports(
        spark, data_dir, lambda _, df: profile.approximate_distinct(df, "extract_no")
    )
    return estimates.withColumnRenamed("scope", "extract_scope")


def profile_amount_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate invoice amount percentiles per currency to help set business rule thresholds."""
    amounts = read_table(spark, data_dir, INVOICES).select(
        code_form("currency").alias("currency"), "amount"
    )
    return profile.approximate_quantiles(amounts, ["currency"], "amount", percents)
