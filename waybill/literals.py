"""Helpers for passing small tables between Python and Spark: configuration, keys and summaries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: str | StructType) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a local DataFrame that has size statistics and can be scanned without a Python worker."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parse_json_object(text: str | None) -> dict[str, Any]:
    """Parse stored JSON settings, returning an empty dict if the input is not a valid JSON object."""
    try:
        parsed = json.loads(text or "{}")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}
