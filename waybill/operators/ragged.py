"""Combine records with varying schemas into a single DataFrame containing all their fields."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from waybill.functions.columns import named

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping columns in first-seen order and filling missing ones with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _parse_json_object(json_col: str, schema: DataType) -> Column:
    """Parse a JSON object with the given schema, returning null for any other input."""
    # from_json ignores trailing content. Wrapping the value in an array ending in a sentinel makes that a syntax error.
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": uuid.uuid4().hex}
    parsed_array = F.from_json(
        F.concat(F.lit("["), named(json_col), F.lit(",{}]")), ArrayType(schema), options
    )
    return F.when(F.array_size(parsed_array) == 2, F.get(parsed_array, 0))


def discover_fields(df: DataFrame, json_col: str, row_key: str) -> DataFrame:
    """List the fields in a column of JSON objects: field_name, first_seen (row key and position) and present_rows."""
    json_keys = F.map_keys(
        _parse_json_object(json_col, MapType(StringType(), StringType()))
    )
    exploded_keys = F.posexplode_outer(F.array_distinct(json_keys)).alias(
        "position", "field_name"
    )
    occurrences_df = df.select(named(row_key).alias("row_key"), exploded_keys)
    fields_df = occurrences_df.groupBy("field_name").agg(
        F.min(F.struct("row_key", "position")).alias("first_seen"),
        F.count("field_name").alias("present_rows"),
    )
    return fields_df.filter(F.col("present_rows") > 0)


def column_names(fields: Sequence[str], reserved_names: Sequence[str]) -> list[str]:
    """Return a unique column name per field, appending `#<position>` on collision (case-insensitive, as in Spark)."""
    used_names = {"", *map(str.lower, reserved_names)}
    names = []
    for position, name in enumerate(fields, start=1):
        while name.lower() in used_names:
            name += f"#{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def expand_json_fields(
    df: DataFrame, json_col: str, column_map: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Select the `keep` columns, then one string column per entry in `column_map` (JSON field to column name).

    Each record is parsed only once. If a JSON key is repeated, its last value is used.
    """
    parsed = _parse_json_object(json_col, _build_string_schema(column_map)).cast(
        _build_string_schema(column_map.values())
    )
    return df.select(*map(named, keep), parsed.alias("_fields")).select(
        *map(named, keep), "_fields.*"
    )


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
