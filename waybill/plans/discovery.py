"""Explore the source database's data dictionary and suggest how to migrate it. No source rows are read.

The dictionary is read from `data_dir` or, if a job is given a `source`, harvested from that source's catalog views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import catalog, suggest
from waybill.plans.inputs import save_for_review
from waybill.sources.dictionary import ALL_OWNERS, harvest_dictionary
from waybill.sources.relational import Source
from waybill.sources.tables import read_table
from waybill.storage import new_work_folder


def _load_dictionary(
    spark: SparkSession,
    data_dir: str,
    source: Source | None,
    owner: str | None,
    table: str | None = None,
) -> list[DataFrame]:
    """Load columns and constraints. With a `source`, `owner` defaults to the connected account; '*' selects all."""
    if source:
        views = harvest_dictionary(
            spark, source, owner, new_work_folder(spark, "dictionary")
        )
    else:
        views = [
            read_table(spark, data_dir, name)
            for name in ("dict_columns", "dict_constraints")
        ]
    owner_filter = None if owner == ALL_OWNERS else owner
    return [
        catalog.with_account_owner(catalog.filter_dictionary(view, owner_filter, table))
        for view in views
    ]


def harvest_catalog(
    spark: SparkSession, data_dir: str, *, source: Source, owner: str | None = None
) -> DataFrame:
    """Copy a source's data dictionary into `data_dir`, and list each column with the constraints that include it.

    If `owner` is omitted, the connected account's own views are read. Pass '*' for all owners.
    """
    columns, constraints = harvest_dictionary(spark, source, owner, data_dir)
    column_metadata = columns.select(
        *catalog.COLUMN_KEY, "column_no", "data_type", "comment_text"
    )
    return catalog.with_constraint_names(column_metadata, constraints)


def discover_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build the column dictionary, with primary keys, lengths and a suggested encryption mode for each column.

    If `table` is given, its columns are sorted by ordinal position.
    """
    column_metadata = catalog.describe_columns(
        *_load_dictionary(spark, data_dir, source, owner, table)
    )
    return (
        column_metadata.orderBy("owner_name", F.asc_nulls_last("column_no"))
        if table
        else column_metadata
    )


def catalog_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
) -> DataFrame:
    """List each owner's tables in name order, with their column count and primary key."""
    return catalog.list_tables(*_load_dictionary(spark, data_dir, source, owner))


def catalog_load_order(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Order all tables into migration waves by foreign key dependency, and flag those blocked by cycles."""
    return catalog.compute_load_order(*_load_dictionary(spark, data_dir, source, owner))


def catalog_extraction_scope(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
) -> DataFrame:
    """For each table, list all tables that must be extracted with it."""
    return catalog.compute_extraction_scope(
        *_load_dictionary(spark, data_dir, source, owner)
    )


def suggest_mappings(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Suggest a target field, with a confidence score, for every source column."""
    return save_for_review(
        suggest.mappings(*_load_dictionary(spark, data_dir, source, owner)),
        "mapping",
        out,
    )


def suggest_dq_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Suggest data-quality rules from each table's keys and column types, and save them with ready-to-run params."""
    return save_for_review(
        suggest.rules(*_load_dictionary(spark, data_dir, source, owner)), "dq_rule", out
    ).drop("params")


def suggest_extraction_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    owner: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Generate a read-only extraction statement for every table, with partitioning and encryption hints."""
    return save_for_review(
        suggest.build_extraction_statements(
            *_load_dictionary(spark, data_dir, source, owner)
        ),
        "sql",
        out,
    )
