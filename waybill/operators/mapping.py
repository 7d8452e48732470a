"""Transform source rows into Gold records using approved, versioned field mappings.

| kind         | transform             | Gold value                                                              |
|--------------|-----------------------|-------------------------------------------------------------------------|
| static       | value                 | the configured literal                                                  |
| xref, lookup | xref, default         | the source value's match in the cross-reference named by `xref` (or by  |
|              |                       | the source field if unset), or `default` if there is no match           |
| any other    | op                    | the source value, with `op` applied if it is `upper`, `lower` or `trim` |

Missing source columns are treated as null. Applying mappings never drops or duplicates rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from waybill.functions.columns import column_or_null, named, format_as_string
from waybill.functions.text import normalized, trimmed
from waybill.literals import to_struct_type, parse_json_object, create_local_df
from waybill.operators.profile import value_counts
from waybill.operators.skew import get_latest_records, lookup_join

MAPPING_KINDS = ("one_to_one", "one_to_many", "static", "xref", "lookup")

_TEXT_OPS = {"upper": F.upper, "lower": F.lower, "trim": trimmed}

# Map literal lookups are linear scans, so a hash join is faster above this many entries.
_MAX_INLINE_ENTRIES = 200
# (xref_name, source_field)
_Lookup = tuple[str, str]

_IMPACT_SCHEMA = """
    target_field string, presence string, same_rows bigint, changed_rows bigint, filled_rows bigint,
    emptied_rows bigint"""
_XREF_GAPS_SCHEMA = "mapping_id bigint, source_value string, xref_name string, row_count bigint, likely_target string"


@dataclass(frozen=True)
class FieldMapping:
    """The source-to-target mapping for a single Gold field."""

    target_field: str
    source_field: str | None = None
    kind: str = "one_to_one"
    transform: Mapping[str, Any] = field(default_factory=dict)
    mapping_id: int | None = None

    @property
    def xref_name(self) -> str | None:
        """The name of the cross-reference to use, or None if this mapping does not perform a lookup."""
        return (
            (self.transform.get("xref") or self.source_field)
            if self.kind in ("xref", "lookup")
            else None
        )

    @property
    def problem(self) -> str | None:
        """The validation error for an unknown kind or op (which falls back to a plain copy), or None if valid."""
        if self.kind not in MAPPING_KINDS:
            return f"unknown kind {self.kind!r}"
        op = self.transform.get("op")
        return f"unknown op {op!r}" if op and op not in _TEXT_OPS else None


def load_approved_mappings(
    mappings_df: DataFrame, dataset: str, version: int, *, strict: bool = False
) -> list[FieldMapping]:
    """Load the approved mappings for a dataset version, keeping the highest mapping_id per target field.

    If `strict` is set, raise ValueError when there are no approved mappings or any has an unknown kind or op.
    """
    version_filter = (F.col("dataset") == dataset) & (F.col("version_no") == version)
    approved_rows = mappings_df.filter(
        version_filter & F.col("approved_at").isNotNull()
    ).collect()
    mappings = _deduplicate_by_target(
        [
            FieldMapping(
                row.target_field,
                row.source_field,
                row.kind,
                parse_json_object(row.transform_json),
                row.mapping_id,
            )
            for row in sorted(approved_rows, key=lambda row: row.mapping_id)
        ]
    )
    errors = [
        f"mapping {mapping.mapping_id}: {mapping.problem}"
        for mapping in mappings
        if mapping.problem
    ]
    if strict and (errors or not mappings):
        raise ValueError(
            "; ".join(errors)
            or f"version {version} of {dataset} has no approved mapping"
        )
    return mappings


def _deduplicate_by_target(mappings: Sequence[FieldMapping]) -> list[FieldMapping]:
    return list({mapping.target_field: mapping for mapping in mappings}.values())


def apply_mappings(
    rows: DataFrame,
    mappings: Sequence[FieldMapping],
    xrefs: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns and the mapped fields from `rows`, using the last mapping for each target field.

    `xrefs` has columns xref_id, xref_name, source_value and target_value and can be any size. Duplicate entries resolve
    to the highest xref_id. Small cross-references are inlined as map literals; large ones are joined once per
    (xref_name, source_field) pair.
    """
    mappings = _deduplicate_by_target(mappings)
    string_columns = [
        column.name for column in rows.schema if isinstance(column.dataType, StringType)
    ]
    lookups = {
        (m.xref_name, m.source_field)
        for m in mappings
        if m.xref_name and m.source_field in string_columns
    }
    joined_df, matches = (
        _resolve_lookups(rows, sorted(lookups), xrefs)
        if lookups and xrefs is not None
        else (rows, {})
    )
    gold_columns = [
        _build_gold_column(
            m, rows.schema, matches.get((m.xref_name, m.source_field))
        ).alias(m.target_field)
        for m in mappings
    ]
    return joined_df.select(*map(named, keep), *gold_columns)


def _resolve_lookups(
    rows: DataFrame, lookups: Sequence[_Lookup], xrefs: DataFrame
) -> tuple[DataFrame, dict[_Lookup, Column]]:
    """Resolve each lookup to a struct column. The struct distinguishes a match with a null target from no match."""
    used_xrefs_df = xrefs.filter(
        F.col("xref_name").isin([xref_name for xref_name, _ in lookups])
    )
    entries = sorted(
        used_xrefs_df.take(_MAX_INLINE_ENTRIES + 1), key=lambda entry: entry.xref_id
    )
    # Map keys cannot be null, so a null source value requires a join.
    can_inline = len(entries) <= _MAX_INLINE_ENTRIES and all(
        entry.source_value is not None for entry in entries
    )
    joined_df, matches = rows, {}
    for i, (xref_name, source_field) in enumerate(lookups):
        if can_inline:
            xref_map = {
                e.source_value: {"target_value": e.target_value}
                for e in entries
                if e.xref_name == xref_name
            }
            map_literal = F.from_json(
                F.lit(json.dumps(xref_map)), "map<string, struct<target_value: string>>"
            )
            matches[xref_name, source_field] = F.try_element_at(
                map_literal, named(source_field)
            )
        else:
            grouped = used_xrefs_df.filter(F.col("xref_name") == xref_name).groupBy(
                F.col("source_value").alias(source_field)
            )
            lookup_df = grouped.agg(
                F.max_by(F.struct("target_value"), "xref_id").alias(f"_hit_{i}")
            )
            joined_df = lookup_join(
                joined_df, lookup_df, [source_field], match_nulls=True, keys_like=rows
            )
            matches[xref_name, source_field] = F.col(f"_hit_{i}")
    return joined_df, matches


def _build_gold_column(
    mapping: FieldMapping, schema: StructType, xref_match: Column | None
) -> Column:
    transform = mapping.transform
    if mapping.kind == "static":
        return _to_literal(transform.get("value"))
    if mapping.xref_name is not None:
        default = _to_literal(transform.get("default")).cast("string")
        return (
            default
            if xref_match is None
            else F.when(xref_match.isNull(), default).otherwise(
                xref_match["target_value"]
            )
        )
    value, data_type = column_or_null(schema, mapping.source_field)
    return (
        _TEXT_OPS[transform["op"]](format_as_string(value, data_type))
        if transform.get("op") in _TEXT_OPS
        else value
    )


def _to_literal(value: Any) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    return F.lit(json.dumps(value) if isinstance(value, (dict, list)) else value)


def conform_to_schema(gold_df: DataFrame, target_schema: str | StructType) -> DataFrame:
    """Select and cast columns to match `target_schema`, filling missing columns with null."""
    columns = []
    for target_field in to_struct_type(target_schema):
        value, data_type = column_or_null(gold_df.schema, target_field.name)
        value = (
            format_as_string(value, data_type)
            if isinstance(target_field.dataType, StringType)
            else value
        )
        columns.append(value.cast(target_field.dataType).alias(target_field.name))
    return gold_df.select(*columns)


def resolve(
    rows: DataFrame,
    master_df: DataFrame,
    join_key: str,
    default: str | None = None,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join `master_df`, which must be unique on `join_key`, filling its columns with `default` for unmatched rows.

    If `rows` is expensive to compute, pass a plain scan with the same hot keys as `keys_like`.
    """
    master_columns = [name for name in master_df.columns if name != join_key]
    joined_df = lookup_join(
        rows,
        master_df.select(join_key, F.struct(*master_columns).alias("_master")),
        [join_key],
        keys_like=keys_like,
    )
    master_record = F.col("_master")
    resolved_columns = {
        name: F.when(master_record.isNull(), default).otherwise(master_record[name])
        for name in master_columns
    }
    return joined_df.withColumns(resolved_columns).drop("_master")


def split_field(
    rows: DataFrame, source_field: str, separator: str, target_fields: Sequence[str]
) -> DataFrame:
    """Split a delimited field into `target_fields` in order, padding with nulls, and add `piece_count`."""
    if not separator:
        raise ValueError("the separator must not be empty")
    parts = F.split(
        named(source_field),
        "".join(f"\\x{{{ord(character):x}}}" for character in separator),
        -1,
    )
    target_columns = {
        name: F.get(parts, index) for index, name in enumerate(target_fields)
    }
    return rows.withColumns(
        {**target_columns, "piece_count": F.coalesce(F.array_size(parts), F.lit(0))}
    )


def compare_mapping_versions(
    rows: DataFrame,
    old_mappings: Sequence[FieldMapping],
    new_mappings: Sequence[FieldMapping],
    xrefs: DataFrame,
) -> DataFrame:
    """Count the unchanged, changed, filled and emptied Gold values per target field between two mapping versions.

    Both versions are applied in a single scan, so no Gold output has to be written or joined.
    """
    versions = {"old": old_mappings, "new": new_mappings}
    prefixed_mappings = [
        replace(m, target_field=f"{version}:{m.target_field}")
        for version, mappings in versions.items()
        for m in mappings
    ]
    if not prefixed_mappings:
        return create_local_df(rows.sparkSession, [], _IMPACT_SCHEMA)
    gold_df = apply_mappings(rows, prefixed_mappings, xrefs)

    def classify_change(name: str) -> Column:
        old_value, new_value = (
            format_as_string(*column_or_null(gold_df.schema, f"{version}:{name}"))
            for version in versions
        )
        change_type = (
            F.when(old_value.isNull(), "filled")
            .when(new_value.isNull(), "emptied")
            .otherwise("changed")
        )
        return F.when(old_value.eqNullSafe(new_value), "same").otherwise(change_type)

    def classify_presence(name: str) -> str:
        in_old, in_new = (
            f"{version}:{name}" in gold_df.columns for version in versions
        )
        return "both" if in_old and in_new else "added" if in_new else "removed"

    target_fields = list(
        dict.fromkeys(
            mapping.target_field for mapping in [*old_mappings, *new_mappings]
        )
    )
    counts_df = gold_df.groupBy(
        F.array(*map(classify_change, target_fields)).alias("outcomes")
    ).count()
    # Add a zero-count placeholder so every field appears in the result even if the input is empty.
    counts_df = counts_df.union(
        create_local_df(
            rows.sparkSession, [(["same"] * len(target_fields), 0)], counts_df.schema
        )
    )
    grouped_by_field = counts_df.select(
        "count", F.posexplode("outcomes").alias("index", "outcome")
    ).groupBy(
        F.get(F.lit(target_fields), "index").alias("target_field"),
        F.get(
            F.lit([classify_presence(name) for name in target_fields]), "index"
        ).alias("presence"),
    )
    return grouped_by_field.agg(
        *[
            F.sum(
                F.when(F.col("outcome") == change_type, F.col("count")).otherwise(0)
            ).alias(f"{change_type}_rows")
            for change_type in ("same", "changed", "filled", "emptied")
        ]
    )


def find_xref_gaps(
    rows: DataFrame, mappings: Sequence[FieldMapping], xrefs: DataFrame
) -> DataFrame:
    """Return the source values that have no match in their mapping's cross-reference, with their row_count.

    likely_target is the target value that would match if case and leading or trailing whitespace were ignored.
    """
    lookup_mappings = [
        m for m in mappings if m.xref_name and m.source_field in rows.columns
    ]
    if not lookup_mappings:
        return create_local_df(rows.sparkSession, [], _XREF_GAPS_SCHEMA)
    mappings_df = create_local_df(
        rows.sparkSession,
        [
            (
                m.mapping_id,
                m.source_field,
                m.xref_name,
                isinstance(rows.schema[m.source_field].dataType, StringType),
            )
            for m in lookup_mappings
        ],
        "mapping_id bigint, column_name string, xref_name string, is_text boolean",
    )
    counts_df = value_counts(
        rows.select(*map(named, dict.fromkeys(m.source_field for m in lookup_mappings)))
    )
    source_values_df = counts_df.withColumnRenamed("value_text", "source_value").filter(
        F.col("source_value").isNotNull()
    )
    xref_keys_df = xrefs.select(
        "xref_name", "source_value", F.lit(True).alias("is_text")
    ).distinct()
    unmatched_df = source_values_df.join(F.broadcast(mappings_df), "column_name").join(
        xref_keys_df, xref_keys_df.columns, "left_anti"
    )
    normalized_xrefs_df = xrefs.select(
        "xref_id",
        "xref_name",
        normalized("source_value").alias("loose"),
        "target_value",
    )
    suggestions_df = get_latest_records(
        normalized_xrefs_df, ["xref_name", "loose"], "xref_id"
    )
    return lookup_join(
        unmatched_df.withColumn("loose", normalized("source_value")),
        suggestions_df,
        ["xref_name", "loose"],
    ).select(
        "mapping_id",
        "source_value",
        "xref_name",
        "row_count",
        F.col("target_value").alias("likely_target"),
    )
