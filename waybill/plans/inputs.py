"""Shared job defaults and helpers, including readers for the current records of each table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.rules import Rule, load_rules
from waybill.operators.skew import get_latest_records
from waybill.session import run_concurrently
from waybill.sources.tables import read_table
from waybill.storage import publish, new_work_folder

SUPPLIERS = "erp_suppliers"
INVOICES = "erp_invoices"

# The active mapping version.
CURRENT_VERSION = 2


def get_latest_revisions(
    df: DataFrame, key: str, order_by: str = "row_id"
) -> DataFrame:
    """Return the latest revision of each non-null key."""
    return get_latest_records(df.filter(F.col(key).isNotNull()), [key], order_by)


def read_current_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each supplier."""
    return get_latest_revisions(read_table(spark, data_dir, SUPPLIERS), "vendor_id")


def read_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each source invoice."""
    return get_latest_revisions(read_table(spark, data_dir, INVOICES), "invoice_id")


def read_target_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each invoice in the target."""
    return get_latest_revisions(
        read_table(spark, data_dir, "target_invoices"), "invoice_id", "target_id"
    )


def read_dataset_rules(spark: SparkSession, data_dir: str, dataset: str) -> list[Rule]:
    """Read a dataset's stored data-quality rules."""
    return load_rules(read_table(spark, data_dir, "dq_rules"), dataset)


def extraction_version() -> Column:
    """Return an expression for the Bronze version that stores a row's extraction."""
    return F.concat(F.lit("extract-"), "extract_no")


def save_for_review(suggestions: DataFrame, kind: str, out: str | None) -> DataFrame:
    """Write suggestions with null decision columns, then read them back with their original columns."""
    pending = suggestions.withColumns(
        {name: F.lit(None).cast("string") for name in ("decision", "decided_by")}
    )
    output_dir = out or new_work_folder(suggestions.sparkSession, "proposals")
    return publish(pending, f"{output_dir}/{kind}").select(*suggestions.columns)


def union_dataset_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[str, DataFrame], DataFrame],
    datasets: Iterable[str] = (SUPPLIERS, INVOICES),
) -> DataFrame:
    """Union the results of `report_fn(name, df)` for each extracted table, with a leading `dataset` column."""

    def build_report(name: str) -> DataFrame:
        return report_fn(name, read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(build_report, name) for name in datasets]),
    )
