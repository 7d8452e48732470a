"""Data-quality rule definitions and their failure conditions.

| type      | params                        | a row fails if its value                                        |
|-----------|-------------------------------|-----------------------------------------------------------------|
| null      | column                        | is null or ''                                                   |
| datatype  | column, datatype              | cannot be parsed as `int`, `number` or ISO `date`               |
| length    | column, max                   | has more than `max` code points                                 |
| date      | column, format (optional)     | is not a valid date in that format (default: ISO 8601)          |
| ri        | column, reference             | is not in the reference list                                    |
| business  | column, op, value             | does not satisfy gt, ge, lt, le, eq or ne against `value`       |
| duplicate | columns, or else column       | also appears in another row                                     |

Nulls pass the datatype, length, date and ri checks. A missing column is treated as all null. A string never equals a
number unless a business rule sets `coerce` to parse it as one. An invalid row-level rule passes every row;
`Rule.problem` describes the error, and strict loading rejects the rule.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from waybill.functions import validity
from waybill.functions.columns import (
    FLOAT_TYPES,
    column_or_null,
    is_empty,
    format_as_string,
)
from waybill.literals import parse_json_object

DATATYPES = ("int", "number", "date")
COMPARISONS = ("gt", "ge", "lt", "le", "eq", "ne")

_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class Rule:
    """A data-quality rule as stored in the rules table."""

    rule_id: int
    rule_type: str
    params: Mapping[str, Any] = field(default_factory=dict)

    @property
    def column(self) -> str | None:
        """The name of the column to validate."""
        name = self.params.get("column")
        return name if isinstance(name, str) else None

    @property
    def spans_rows(self) -> bool:
        """Whether a row's result depends on other rows."""
        return self.rule_type == "duplicate"

    @property
    def key_columns(self) -> list[str]:
        """The key columns used to detect duplicates."""
        return _as_list(self.params.get("columns") or self.column)

    def concerns(self, column: str) -> bool:
        """Return whether the rule's parameters reference `column`."""
        return column == self.column or column in self.key_columns

    @property
    def problem(self) -> str | None:
        """The configuration error that prevents evaluation, or None if the rule is valid."""
        get_param = self.params.get
        if not self.spans_rows and self.rule_type not in _ROW_CHECKS:
            return f"unknown rule type {self.rule_type!r}"
        if self.rule_type == "datatype" and get_param("datatype") not in DATATYPES:
            return f"unknown datatype {get_param('datatype')!r}"
        if self.rule_type == "business" and get_param("op") not in COMPARISONS:
            return f"unknown op {get_param('op')!r}"
        if self.rule_type == "length" and not re.fullmatch(
            r"-?[0-9]+(\.[0-9]*)?", str(get_param("max"))
        ):
            return "no max"
        if self.rule_type == "date" and not isinstance(get_param("format") or "", str):
            return "a format that is not text"
        return (
            validity.get_format_error(get_param("format") or "")
            if self.rule_type == "date"
            else None
        )

    def fails(self, schema: StructType) -> Column:
        """Return a non-null predicate that is true for failing rows. Use `operators.quality` for duplicate rules."""
        if self.spans_rows:
            raise ValueError(
                f"rule {self.rule_id} compares rows and cannot be judged row by row"
            )
        if self.problem:
            return F.lit(False)
        value, data_type = column_or_null(schema, self.column)
        return F.coalesce(
            _ROW_CHECKS[self.rule_type](value, data_type, self.params), F.lit(False)
        )


def load_rules(
    rules_df: DataFrame, dataset: str, *, strict: bool = False
) -> list[Rule]:
    """Load a dataset's rules, ordered by rule_id. If `strict`, raise ValueError on invalid rules."""
    rows = rules_df.filter(F.col("dataset") == dataset).collect()
    rules = [
        Rule(row.rule_id, row.rule_type, parse_json_object(row.params)) for row in rows
    ]
    if strict and (
        errors := [
            f"rule {rule.rule_id}: {rule.problem}" for rule in rules if rule.problem
        ]
    ):
        raise ValueError("; ".join(errors))
    return sorted(rules, key=lambda rule: rule.rule_id)


def _as_list(value: Any) -> list[Any]:
    """Normalize a parameter to a list, wrapping scalars and treating None as empty."""
    if value is None:
        return []
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def _is_missing(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    return is_empty(value, data_type)


def _has_wrong_type(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    expected_type = params["datatype"]
    if expected_type == "date":
        return _is_invalid_date(value, data_type, {})
    if isinstance(data_type, IntegralType if expected_type == "int" else NumericType):
        return F.lit(False)
    is_parseable = validity.is_integer if expected_type == "int" else validity.is_number
    return ~is_parseable(format_as_string(value, data_type))


def _is_too_long(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    return F.length(format_as_string(value, data_type)) > int(float(params["max"]))


def _is_invalid_date(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    date_format = params.get("format")
    if isinstance(data_type, DateType) and not date_format:
        return ~F.year(value).between(1, 9999)
    date_string = format_as_string(value, data_type)
    parsed_date = (
        validity.formatted_date(date_string, date_format)
        if date_format
        else validity.iso_date(date_string)
    )
    return value.isNotNull() & parsed_date.isNull()


def _is_not_allowed(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    reference_values = (
        _coerce_constant(entry, data_type)
        for entry in _as_list(params.get("reference"))
    )
    allowed_values = [entry for entry in reference_values if entry is not None]
    return ~value.isin(allowed_values) if allowed_values else value.isNotNull()


def _violates_condition(
    value: Column, data_type: DataType, params: Mapping[str, Any]
) -> Column:
    if params.get("coerce") and isinstance(data_type, StringType):
        value = validity.parse_number(value)
        data_type = DoubleType()
    negated = params["op"] == "ne"
    op = "eq" if negated else params["op"]
    operand = _coerce_constant(params.get("value"), data_type)
    if operand is None:
        condition = (
            value.isNull()
            if op == "eq" and params.get("value") is None
            else F.lit(False)
        )
    else:
        condition = value.isNotNull() & getattr(operator, op)(value, F.lit(operand))
        if isinstance(data_type, FLOAT_TYPES):
            # Spark orders NaN above every number, but rules treat it as not comparable.
            condition &= ~F.isnan(value)
    return condition if negated else ~condition


def _coerce_constant(constant: Any, data_type: DataType) -> Any:
    """Coerce a constant for exact comparison with a `data_type` column, or return None if they are incompatible."""
    if isinstance(constant, str):
        return constant if isinstance(data_type, StringType) else None
    if isinstance(constant, bool):
        return constant if isinstance(data_type, BooleanType) else None
    if not isinstance(constant, (int, float, Decimal)) or not isinstance(
        data_type, NumericType
    ):
        return None
    if math.isnan(constant):
        return None
    decimal_string = format(Decimal(str(constant)), "f")
    if (
        isinstance(data_type, FLOAT_TYPES)
        or math.isinf(constant)
        or len(decimal_string) > _DECIMAL_DIGITS
    ):
        return float(constant)
    return Decimal(decimal_string)


_ROW_CHECKS = {
    "null": _is_missing,
    "datatype": _has_wrong_type,
    "length": _is_too_long,
    "date": _is_invalid_date,
    "ri": _is_not_allowed,
    "business": _violates_condition,
}
