"""Tests for mapping types, mapping approval, composite field splitting and variable-schema records."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows, get_physical_plan, table
from waybill.operators import ragged
from waybill.operators.mapping import (
    FieldMapping,
    apply_mappings,
    load_approved_mappings,
    resolve,
    split_field,
)
from waybill.sources.tables import SCHEMAS
from waybill.sources.wide_table import read_field, write_wide_table

APPROVED_AT = datetime(2024, 5, 1)


def test_direct_transform_and_static_mappings(spark):
    df = table(
        spark,
        "name string, amount decimal(18,2)",
        ("\xa0Straße ", Decimal("2.50")),
        (None, None),
    )
    mappings = [
        FieldMapping("first", "amount"),
        *(
            FieldMapping(op, "name", transform={"op": op})
            for op in ("upper", "lower", "trim", "title")
        ),
        FieldMapping("as.text", "amount", transform={"op": "trim"}),
        FieldMapping("typed", "amount", "one_to_many"),
        FieldMapping("absent", "NAME"),
        FieldMapping(
            "first", kind="static", transform={"value": "LEGACY", "op": "lower"}
        ),
    ]
    gold_df = apply_mappings(df, mappings)
    assert gold_df.columns[0] == "first"
    expected_row = (
        "LEGACY",
        "\xa0STRASSE ",
        "\xa0straße ",
        "Straße",
        "\xa0Straße ",
        "2.50",
        Decimal("2.50"),
        None,
    )
    assert_rows(gold_df, [expected_row, ("LEGACY", *[None] * 7)])


@pytest.mark.parametrize(("padding", "joins"), [(0, 0), (500, 1)])
def test_lookups_with_small_and_large_xref_tables(spark, padding, joins):
    entries = [
        (4, "land", "XA", "XAR"),
        (1, "land", "XA", "old"),
        (2, "land", "XB", None),
        (3, "Land", "XC", "XCR"),
    ]
    entries += [
        (5, "size", "3", "small"),
        *((9 + n, "land", f"unused{n}", "") for n in range(padding)),
    ]
    xrefs_df = table(spark, SCHEMAS["xrefs"], *entries)
    df = table(
        spark,
        "land string, size int",
        ("XA", 3),
        ("XB", 3),
        ("XC", 3),
        ("xa", 3),
        (None, 3),
    )
    mappings = [
        FieldMapping("by_field", "land", "xref", {"xref": "", "default": "?"}),
        FieldMapping("no_default", "land", "lookup"),
        FieldMapping("no_list", "land", "lookup", {"xref": "risk", "default": "?"}),
        FieldMapping("not_text", "size", "xref", {"default": "?"}),
    ]
    gold_df = apply_mappings(df, mappings, xrefs_df, keep=["land"])
    assert get_physical_plan(gold_df).count("Join") == joins
    unmatched_rows = [(country, "?", None, "?", "?") for country in ("XC", "xa", None)]
    assert_rows(
        gold_df,
        [("XA", "XAR", "XAR", "?", "?"), ("XB", None, None, "?", "?"), *unmatched_rows],
    )


def test_lookup_matches_null_key(spark):
    xrefs_df = table(spark, SCHEMAS["xrefs"], (1, "land", None, "none given"))
    gold_df = apply_mappings(
        table(spark, "land string", None, ""),
        [FieldMapping("shown", "land", "xref")],
        xrefs_df,
    )
    assert_rows(gold_df, [("none given",), (None,)])


def test_loads_only_approved_mappings_for_version(spark):
    mappings_df = table(
        spark,
        SCHEMAS["field_mappings"],
        (2, "t", 1, "b", "x", "magic", "{}", "ann", APPROVED_AT),
        (1, "t", 1, "a", "x", "one_to_one", "{}", "ann", APPROVED_AT),
        (3, "t", 1, "c", "x", "one_to_one", "{}", "ann", None),
        (4, "t", 2, "d", "x", "one_to_one", "{}", None, None),
    )
    assert [
        mapping.source_field for mapping in load_approved_mappings(mappings_df, "t", 1)
    ] == ["b"]
    assert load_approved_mappings(mappings_df, "t", 2) == []
    for version, error_message in (
        (1, "unknown kind 'magic'"),
        (2, "no approved mapping"),
    ):
        with pytest.raises(ValueError, match=error_message):
            load_approved_mappings(mappings_df, "t", version, strict=True)


def test_resolve_distinguishes_unmatched_key_from_null_value(spark):
    master_df = table(
        spark, "id int, number string", (1, "V1"), (2, None), (None, "V0")
    )
    resolved_df = resolve(
        table(spark, "id int", 1, 1, 2, 3, None), master_df, "id", default="?"
    )
    assert_rows(resolved_df, [(1, "V1"), (1, "V1"), (2, None), (3, "?"), (None, "?")])


def test_split_field_treats_separator_as_literal(spark):
    df = table(spark, "path string", "a.*b.*.*", "abc", "", None)
    split_df = split_field(df, "path", ".*", ["one", "two", "three"]).drop("path")
    assert_rows(
        split_df,
        [
            ("a", "b", "", 4),
            ("abc", None, None, 1),
            ("", None, None, 1),
            (None, None, None, 0),
        ],
    )


def test_union_by_name_handles_different_schemas(spark):
    union_df = ragged.union_by_name(
        [table(spark, "a int", 1), table(spark, "b string, a int", ("x", 2))]
    )
    assert_rows(union_df, [{"a": 1, "b": None}, {"a": 2, "b": "x"}])


def test_wide_table_handles_name_collisions_and_malformed_json(spark, out):
    # Synthetic records; all but the first two are deliberately not valid JSON objects.
    records = [
        '{"z": "1", "a.b`": null, "z": "2"}',
        '{"Z": "", "id": "x", "": "é", "z": null}',
    ]
    records += [
        None,
        "",
        "[1]",
        '[{"q": "1"}]',
        '{"q": "1"} x',
        '{"q": "1"},{}',
        '{"q": "1", ',
        "{'q': '1'}",
        "7",
    ]
    df = table(spark, "id int, record string", *enumerate(records))
    fields_df = ragged.discover_fields(df, "record", "id").orderBy("first_seen")
    assert_rows(
        fields_df,
        [
            ("z", (0, 0), 2),
            ("a.b`", (0, 1), 1),
            ("Z", (1, 0), 1),
            ("id", (1, 1), 1),
            ("", (1, 2), 1),
        ],
    )
    write_wide_table(df, "record", "id", out)
    assert_rows(read_field(spark, out, "z").dropna(), [(0, "2")])
    assert_rows(read_field(spark, out, "Z").dropna(), [(1, "")])
    wide_df = spark.read.parquet(f"{out}/columns/group-0")
    assert wide_df.columns == ["id", "z", "a.b`", "Z#3", "id#4", "#5"]
    null_rows = [(row_id, *[None] * 5) for row_id in range(2, len(records))]
    assert_rows(
        wide_df,
        [(0, "2", None, None, None, None), (1, None, None, "", "x", "é"), *null_rows],
    )


def test_wide_table_handles_over_ten_thousand_fields(spark, out):
    records = [
        json.dumps({f"f{field}": f"{row}" for field in range(row, 10_020, row + 1)})
        for row in range(3)
    ]
    fields_df = write_wide_table(
        table(spark, "id int, record string", *enumerate(records)), "record", "id", out
    )
    expected = [
        (f"f{field}", field + 1, 1 + (field % 2 == 1) + (field % 3 == 2))
        for field in range(10_020)
    ]
    assert_rows(fields_df.select("field_name", "field_no", "filled_rows"), expected)
    assert_rows(read_field(spark, out, "f10017"), [(0, "0"), (1, "1"), (2, None)])


def test_wide_table_handles_records_without_fields(spark, out):
    assert_rows(
        write_wide_table(
            table(spark, "id int, record string", (1, None)), "record", "id", out
        ),
        [],
    )
    assert_rows(spark.read.parquet(f"{out}/columns/group-0"), [(1,)])
