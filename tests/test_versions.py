"""Tests for reviewed rules and frozen workflow versions, using synthetic reviews and configurations."""

import hashlib
import json
from datetime import datetime
from functools import partial

import pytest

from tests.support.compare import assert_rows, file_contents, table
from waybill.keys import Keyring
from waybill.operators.protect import AEAD
from waybill.plans.review import DECISION_SCHEMA, run_reviewed_rules
from waybill.sources.bronze import Bronze
from waybill.sources.tables import SCHEMAS
from waybill.storage import StaleOutputError
from waybill.versions import WorkflowVersion

BILLS = "line bigint, id string, due string"
ROWS = [
    (1, "7", "31/12/2024"),
    (2, "7", "2024-12-31"),
    (3, None, None),
    (3, None, None),
]


def test_runs_only_approved_or_edited_rules(spark, out):
    types = {"line": "NUMBER", "id": "NUMBER", "due": "DATE"}
    column_rows = [
        ("AP", "bills", name, types[name], 9, None, None, "Y", n, None)
        for n, name in enumerate(types)
    ]
    columns = table(spark, SCHEMAS["dict_columns"], *column_rows)
    keys = table(
        spark,
        SCHEMAS["dict_constraints"],
        ("AP", "PK", "P", "bills", ["id"], None, None),
    )
    run = partial(
        run_reviewed_rules,
        {"bills": table(spark, BILLS, *ROWS)},
        columns,
        keys,
        row_key="line",
        out=out,
    )

    def build_decisions(date_format):
        edited_params = json.dumps({"format": date_format, "column": "due"})
        decisions = [
            ("id", "null", "rejected", None),
            ("id", "duplicate", "approved", None),
        ]
        decisions += [("due", "date", "edited", edited_params)]
        return table(
            spark, DECISION_SCHEMA, *[("bills", *decision) for decision in decisions]
        )

    expected = [
        (1, "datatype", '{"column":"line","datatype":"number"}', None, None, None),
        (2, "null", '{"column":"id"}', "rejected", None, None),
        (3, "duplicate", '{"columns":["id"]}', "approved", 0, 4),
        (4, "datatype", '{"column":"id","datatype":"number"}', None, None, None),
        (5, "date", '{"column":"due","format":"%d/%m/%Y"}', "edited", 3, 1),
    ]
    assert_rows(run(build_decisions("%d/%m/%Y"), version=1).drop("dataset"), expected)
    results = spark.read.parquet(f"{out}/version_no=1/results")
    assert_rows(
        results.selectExpr("sample_row_ids", "size(sample_rows)"),
        [([1, 2, 3, 3], 4), ([2], 1)],
    )
    with pytest.raises(StaleOutputError):
        run(build_decisions("%Y"), version=1)
    with pytest.raises(ValueError, match="unknown directive '%Q'"):
        run(build_decisions("%Q"), version=2)


def test_frozen_version_is_reproducible(spark, out):
    keys = Keyring.for_rehearsal("v1")
    bronze = Bronze(spark, out, "bills")
    approved_at = datetime(2024, 5, 1)
    bronze.write(table(spark, BILLS, *ROWS), "monday", {"id": AEAD}, keys)
    rules = [
        (1, "bills", "null", '{"column": "id"}'),
        (2, "bills", "null", '{"column": "line"}'),
    ]
    rules += [(3, "another dataset", "null", "{}")]
    mappings = [(1, "bills", 2, "id", "code", "xref", "{}", "me", approved_at)]
    mappings += [(3, "bills", 2, "due", "unapproved", "one_to_one", "{}", None, None)]
    mappings += [
        (2, "bills", 2, "gone", "unfilled", "one_to_one", "{}", "me", approved_at)
    ]
    config = {
        "dq_rules": rules,
        "field_mappings": mappings,
        "xrefs": [(1, "id", "7", "sévèn")],
    }
    config = {name: table(spark, SCHEMAS[name], *rows) for name, rows in config.items()}
    version = WorkflowVersion(bronze, out, 2)
    version.freeze("monday", "line", **config)
    version.run("first", keys)
    first_run_files = file_contents(f"{version.folder}/runs/first")

    with pytest.raises(StaleOutputError):
        version.freeze(
            "monday", "line", **config | {"dq_rules": table(spark, SCHEMAS["dq_rules"])}
        )
    version.run("again", keys)
    assert file_contents(f"{version.folder}/runs/first") == first_run_files
    lines_by_item = {
        "rule:1": ["3", "3"],
        "rule:2": [],
        "field:code": ["1|sévèn", "2|sévèn"],
        "field:unfilled": [],
    }
    expected = [
        (
            name,
            item,
            len(lines),
            sum(
                int(hashlib.sha256(line.encode()).hexdigest()[:8], 16) for line in lines
            ),
            True,
        )
        for name in ("first", "again")
        for item, lines in lines_by_item.items()
    ]
    assert_rows(version.compare("first", "again"), expected)

    spark.read.parquet(f"{version.folder}/runs/first/gold").write.parquet(
        f"{version.folder}/runs/again/gold", "append"
    )
    assert_rows(
        version.compare("again", "first").filter("NOT reproduced").select("item"),
        [("field:code",)] * 2,
    )
