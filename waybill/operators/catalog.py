"""Query a source database's data dictionary for all owners and tables in one job.

`columns` has one row per column and `constraints` one row per constraint, matching `dict_columns` and
`dict_constraints` in `sources.tables`. Names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import code_form
from waybill.operators import graph
from waybill.operators.protect import suggest_protection_mode
from waybill.operators.skew import lookup_join, materialize_if_large, with_positions

TABLE_KEY = ["owner_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
CONSTRAINT_KEY = ["owner_name", "constraint_name"]
# Placeholder owner that reports use for the account's own tables, which have no owner in the data dictionary.
ACCOUNT_OWNER = ""


def with_account_owner(dictionary: DataFrame) -> DataFrame:
    """Fill null owner columns with ACCOUNT_OWNER for the account's own tables."""
    owner_cols = [
        name for name in ("owner_name", "r_owner_name") if name in dictionary.columns
    ]
    default_owner = F.when(F.col("owner_name").isNull(), ACCOUNT_OWNER)
    return dictionary.withColumns(
        {name: F.coalesce(name, default_owner) for name in owner_cols}
    )


def filter_dictionary(
    dictionary: DataFrame, owner: str | None = None, table: str | None = None
) -> DataFrame:
    """Filter by owner or table, normalizing user input because unquoted identifiers are stored in upper case."""
    for column, name in zip(TABLE_KEY, (owner, table), strict=True):
        if name:
            dictionary = dictionary.filter(F.col(column) == code_form(F.lit(name)))
    return dictionary


def with_primary_keys(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add `is_pk` and `column_order`, a sort key that orders a table's columns by position with hidden columns last."""
    pk_constraints = constraints.filter(F.col("constraint_type") == "P")
    pk_columns = pk_constraints.select(
        *TABLE_KEY, F.explode("column_names").alias("column_name")
    ).distinct()
    flagged = columns.join(
        pk_columns.withColumn("is_pk", F.lit(True)), COLUMN_KEY, "left"
    )
    sort_key = F.struct(
        F.col("column_no").isNull().alias("hidden"), "column_no", "column_name"
    )
    return flagged.withColumns(
        {"is_pk": F.col("is_pk").isNotNull(), "column_order": sort_key}
    )


def describe_columns(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return column metadata with display length, nullability, primary key flag and suggested encryption."""
    has_precision = (
        F.upper("data_type").startswith("NUMBER") & F.col("data_precision").isNotNull()
    )
    precision_and_scale = F.concat_ws(
        ",", "data_precision", F.coalesce("data_scale", F.lit(0))
    )
    return with_primary_keys(columns, constraints).select(
        *COLUMN_KEY,
        "column_no",
        "data_type",
        F.when(has_precision, precision_and_scale)
        .otherwise(F.col("data_length").cast("string"))
        .alias("length_text"),
        F.col("nullable_flag").eqNullSafe("Y").alias("is_nullable"),
        "is_pk",
        F.col("comment_text").alias("description"),
        suggest_protection_mode("column_name").alias("encryption"),
    )


def with_constraint_names(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add each column's sorted `constraint_names` and its `is_pk` flag. The join is null-safe, so null owners match."""
    exploded = constraints.select("*", F.explode("column_names").alias("column_name"))
    per_column = exploded.groupBy(F.struct(*COLUMN_KEY).alias("_column")).agg(
        F.sort_array(F.collect_set("constraint_name")).alias("constraint_names"),
        F.bool_or(F.col("constraint_type") == "P").alias("is_pk"),
    )
    joined = (
        columns.withColumn("_column", F.struct(*COLUMN_KEY))
        .join(per_column, "_column", "left")
        .drop("_column")
    )
    return joined.fillna({"is_pk": False}).withColumn(
        "constraint_names", F.coalesce("constraint_names", F.array())
    )


def describe_tables(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return one row per table with column_count and pk_columns (in column order)."""
    pk_columns = F.sort_array(
        F.collect_list(F.when(F.col("is_pk"), F.col("column_order")))
    )["column_name"]
    tables = with_primary_keys(columns, constraints).groupBy(*TABLE_KEY)
    return tables.agg(
        F.count("*").alias("column_count"), pk_columns.alias("pk_columns")
    )


def list_tables(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return `describe_tables` plus table_no, the table's row number within its owner, ordered by name."""
    numbered = with_positions(
        columns.select(*TABLE_KEY).distinct(), ["owner_name"], ["table_name"]
    )
    return numbered.withColumnRenamed("position", "table_no").join(
        describe_tables(columns, constraints), TABLE_KEY
    )


def get_table_dependencies(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return distinct foreign key edges (child, parent) as structs, excluding self-references and unknown tables."""
    in_scope = lookup_join(
        constraints, columns.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
    )
    table = F.struct(*TABLE_KEY)
    join_keys = ["r_owner_name", "r_constraint_name"]
    foreign_keys = in_scope.filter(F.col("constraint_type") == "R").select(
        *join_keys, table.alias("child")
    )
    parent_constraints = in_scope.select(*CONSTRAINT_KEY, table).toDF(
        *join_keys, "parent"
    )
    edges = lookup_join(
        foreign_keys, parent_constraints, join_keys, "inner", keys_like=constraints
    )
    return edges.select("child", "parent").filter("child != parent").distinct()


def compute_load_order(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Assign each table the load wave after its parents. Tables in or downstream of a cycle are blocked (null wave)."""
    edges = materialize_if_large(get_table_dependencies(columns, constraints))
    depths = graph.dependency_depths(edges).select("node.*", "depth")
    parent_counts = edges.select("child.*").groupBy(*TABLE_KEY).count()
    wave = F.when(F.col("count").isNull(), 0).otherwise(F.col("depth")).cast("int")
    tables = (
        columns.select(*TABLE_KEY)
        .distinct()
        .join(parent_counts, TABLE_KEY, "left")
        .join(depths, TABLE_KEY, "left")
    )
    return tables.select(
        *TABLE_KEY,
        F.coalesce("count", F.lit(0)).alias("parents"),
        wave.isNull().alias("is_blocked"),
        wave.alias("wave"),
    )


def compute_extraction_scope(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependencies: needed_owner, needed_table and hops."""
    return graph.reachable(get_table_dependencies(columns, constraints)).selectExpr(
        "node.*",
        "reached.owner_name AS needed_owner",
        "reached.table_name AS needed_table",
        "hops",
    )
