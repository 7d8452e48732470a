"""Helpers for adding operator results to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from waybill.functions.columns import named
from waybill.llm.arrays import slice_by_size
from waybill.storage import materialize

# Intermediate arrays use tens of bytes per byte of text, so a task processes each batch in chunks of this size.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16

# Session config for the steps that an operator runs eagerly. Each Arrow batch sent to Python has several copies outside
# the JVM heap, and once a step's output is materialised, its shuffle files only waste disk space.
MATERIALIZE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice an array of non-null texts into chunks of about `chunk_bytes`. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
    )


def make_text_udf(
    compute: Callable[..., Sequence[Any]], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF from `compute(texts, *extra_columns)`, which returns one sequence per field of `schema`.

    `compute` receives Arrow arrays one chunk at a time, with null texts replaced by '' and invalid UTF-8 by U+FFFD.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        output_chunks = [pa.array([], pa.struct(fields))]
        for chunk in text_chunks(texts, chunk_bytes):
            results = compute(texts[chunk], *(column[chunk] for column in columns[1:]))
            field_arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, fields, strict=True)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=fields)
            )
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(output_chunks)

    udf = F.arrow_udf(apply, return_type)
    return lambda text, *extra_columns: udf(
        F.make_valid_utf8(text.cast("string")), *extra_columns
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it differs from every lower-cased column name in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct `result` as top-level columns, replacing any input columns with the same names."""
    temp_column = unique_column_name(df, "result")
    df = df.withColumn(temp_column, result)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_row_key(df: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """Add a unique, stable bigint key in ascending id order, nulls last. Return the DataFrame and the key's name.

    A unique, non-null integer id is used directly. Otherwise a surrogate key is materialised in a scratch table.
    """
    key_column = unique_column_name(df, "row_key")
    row_id = named(id_column)
    is_integer = isinstance(df.select(row_id).schema[0].dataType, IntegralType)
    if is_integer and df.select(F.count("*") == F.count_distinct(row_id)).first()[0]:
        return df.withColumn(key_column, row_id.cast("bigint")), key_column
    # The first generated id is only a tiebreaker that lets the sort spread a skewed id across several tasks.
    sorted_df = df.withColumn(key_column, F.monotonically_increasing_id()).orderBy(
        row_id.asc_nulls_last(), key_column
    )
    return (
        materialize(sorted_df.withColumn(key_column, F.monotonically_increasing_id())),
        key_column,
    )
