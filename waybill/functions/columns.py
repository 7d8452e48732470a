"""Column lookup by exact name and type-aware column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY_TYPE = "decimal(38,2)"
FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (TimestampType, TimestampNTZType)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_or_null(schema: StructType, name: str | None) -> tuple[Column, DataType]:
    """Return a column and its type, falling back to a null string column if it is not in the schema."""
    if name in schema.names:
        return named(name), schema[name].dataType
    return F.lit(None).cast("string"), StringType()


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Cast a value to string for display and validation, truncating timestamps to whole seconds."""
    if isinstance(data_type, StringType):
        return value
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1) if isinstance(data_type, TIME_TYPES) else text
    )


def is_empty(value: Column, data_type: DataType) -> Column:
    """Check whether a value is null or an empty string."""
    return (
        value.isNull() | (value == "")
        if isinstance(data_type, StringType)
        else value.isNull()
    )


def is_unset(value: Column, data_type: DataType) -> Column:
    """Check whether the target system treats a value as missing: null, '', zero, false or an empty collection."""
    if isinstance(data_type, NumericType):
        return value.isNull() | (value == 0)
    if isinstance(data_type, BooleanType):
        return value.isNull() | ~value
    if isinstance(data_type, (ArrayType, MapType)):
        return value.isNull() | (F.size(value) == 0)
    if isinstance(data_type, BinaryType):
        return value.isNull() | (F.length(value) == 0)
    return is_empty(value, data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def labels_where(
    conditions: Iterable[tuple[Any, Column]], label_type: str = "string"
) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    array_type = f"array<{label_type}>"
    candidates = F.array(
        *[F.when(condition, label) for label, condition in conditions]
    ).cast(array_type)
    # Unlike array_compact, array_except supports codegen.
    return F.array_except(candidates, F.array(F.lit(None)).cast(array_type))


def distinct_estimate(sketch: Column, other: Column | None = None) -> Column:
    """Estimate the distinct count of an HLL sketch, or of the union of two sketches."""
    # A union, even of a sketch with itself, discards state that depends on insertion order.
    return F.hll_sketch_estimate(
        F.hll_union(sketch, sketch if other is None else other)
    )


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts as exact decimals, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE))


def total(count: Column | str) -> Column:
    """Sum the non-null counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))
