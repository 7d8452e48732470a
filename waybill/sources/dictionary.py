"""Extract a source database's data dictionary from its catalog views, for all tables at once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.catalog import COLUMN_KEY, CONSTRAINT_KEY
from waybill.operators.mapping import conform_to_schema
from waybill.session import run_concurrently
from waybill.sources.relational import Source
from waybill.sources.tables import SCHEMAS, table_path
from waybill.storage import publish

ALL_OWNERS = "*"

# Columns to read from each catalog view, in addition to `owner`, which only the ALL_ views have.
VIEWS = {
    "tab_columns": "table_name column_name data_type data_length data_precision data_scale nullable column_id",
    "col_comments": "table_name column_name comments",
    "constraints": "constraint_name constraint_type table_name r_owner r_constraint_name",
    "cons_columns": "constraint_name column_name position",
}

# Catalog columns that have different names in `dict_columns` and `dict_constraints`.
_COLUMN_RENAMES = {
    "owner": "owner_name",
    "r_owner": "r_owner_name",
    "nullable": "nullable_flag",
    "column_id": "column_no",
    "comments": "comment_text",
}


def read_dictionary(
    spark: SparkSession, source: Source, owner: str | None = None
) -> dict[str, DataFrame]:
    """Return `dict_columns` and `dict_constraints` for one owner (trimmed and uppercased) or for ALL_OWNERS.

    Without an owner, reads the connected account's USER_ views and returns null in place of that account's name.
    """
    owner = (owner or "").strip().upper()

    def read_view(name: str) -> DataFrame:
        columns = ["owner"] * bool(owner) + VIEWS[name].split()
        select_list = ", ".join(
            "NULLIF(r_owner, USER) AS r_owner" if c == "r_owner" and not owner else c
            for c in columns
        )
        raw_df = source.query(
            spark, f"SELECT {select_list} FROM {'all' if owner else 'user'}_{name}"
        )
        df = raw_df.toDF(*[_COLUMN_RENAMES.get(column, column) for column in columns])
        return (
            df if owner in ("", ALL_OWNERS) else df.filter(F.col("owner_name") == owner)
        )

    column_key, constraint_key = (
        names if owner else names[1:] for names in (COLUMN_KEY, CONSTRAINT_KEY)
    )
    # collect_list is safe here: databases limit a constraint to a few dozen columns.
    ordered_columns = F.sort_array(F.collect_list(F.struct("position", "column_name")))[
        "column_name"
    ]
    constraint_columns = (
        read_view("cons_columns")
        .groupBy(*constraint_key)
        .agg(ordered_columns.alias("column_names"))
    )
    tables = {
        "dict_columns": read_view("tab_columns").join(
            read_view("col_comments"), column_key, "left"
        ),
        "dict_constraints": read_view("constraints").join(
            constraint_columns, constraint_key, "left"
        ),
    }
    return {name: conform_to_schema(df, SCHEMAS[name]) for name, df in tables.items()}


def harvest_dictionary(
    spark: SparkSession, source: Source, owner: str | None, folder: str
) -> list[DataFrame]:
    """Write both `read_dictionary` tables to `folder` for the discovery jobs, and return them read back from storage."""
    tables = read_dictionary(spark, source, owner)
    return run_concurrently(
        spark,
        *[
            partial(publish, df, table_path(folder, name))
            for name, df in tables.items()
        ],
    )
