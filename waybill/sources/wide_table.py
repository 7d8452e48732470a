"""Store JSON records with varying schemas as an arbitrarily wide table with one column per field.

    <folder>/fields/            each field's original name, position, counts and column name
    <folder>/columns/group-<n>/ the row key and one group of field columns, for every row

Parquet allocates a write buffer per column, so the columns are split into groups that join on the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import storage
from waybill.functions.columns import named
from waybill.literals import create_local_df
from waybill.operators import ragged
from waybill.session import background

COLUMNS_PER_GROUP = 500

_MAX_CONCURRENT_GROUPS = 4
_FIELDS_SCHEMA = """
    field_name string, field_no int, first_row_id bigint, present_rows bigint, filled_rows bigint, group_no int,
    column_name string"""


def write_wide_table(
    df: DataFrame,
    json_col: str,
    row_key: str,
    folder: str,
    group_size: int = COLUMNS_PER_GROUP,
) -> DataFrame:
    """Write the fields of `json_col` in first-seen order by the integer `row_key`, and return the `fields` table."""
    # Collects one row per output column.
    fields = sorted(
        ragged.discover_fields(df, json_col, row_key).collect(),
        key=lambda field: field.first_seen,
    )
    field_names = [field.field_name for field in fields]
    columns = list(
        zip(field_names, ragged.column_names(field_names, [row_key]), strict=True)
    )

    def write_group(offset: int) -> list[int]:
        group_df = ragged.expand_json_fields(
            df, json_col, dict(columns[offset : offset + group_size]), [row_key]
        )
        stored_df = storage.publish(
            group_df, f"{folder}/columns/group-{offset // group_size}"
        )
        aliases = [f"c{index}" for index in range(len(stored_df.columns))]
        return (
            stored_df.toDF(*aliases)
            .selectExpr(*[f"count({alias})" for alias in aliases])
            .first()[1:]
        )

    with background(df.sparkSession, _MAX_CONCURRENT_GROUPS) as submit:
        futures = [
            submit(write_group, offset)
            for offset in range(0, max(1, len(columns)), group_size)
        ]
    non_null_counts = [count for future in futures for count in future.result()]
    metadata = [
        (
            name,
            index + 1,
            field.first_seen.row_key,
            field.present_rows,
            count,
            index // group_size,
            column,
        )
        for index, (field, count, (name, column)) in enumerate(
            zip(fields, non_null_counts, columns, strict=True)
        )
    ]
    return storage.publish(
        create_local_df(df.sparkSession, metadata, _FIELDS_SCHEMA).coalesce(1),
        f"{folder}/fields",
    )


def read_field(spark: SparkSession, folder: str, field_name: str) -> DataFrame:
    """Return the row key and `value` for a field, matched by exact name. Raise KeyError if it does not exist."""
    field = (
        spark.read.schema(_FIELDS_SCHEMA)
        .parquet(f"{folder}/fields")
        .filter(F.col("field_name") == field_name)
        .first()
    )
    if field is None:
        raise KeyError(field_name)
    group_df = spark.read.parquet(f"{folder}/columns/group-{field.group_no}")
    return group_df.select(
        named(group_df.columns[0]), named(field.column_name).alias("value")
    )
