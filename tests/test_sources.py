"""Tests for read-only SQL validation, SQL over Parquet, the JDBC source and CSV payload files."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, get_physical_plan, table
from waybill.sources.payload_files import read_payloads, write_payloads
from waybill.sources.relational import JdbcSource
from waybill.storage import publish

# Synthetic SQL statements mapped to their rejection reason, or None if allowed. They are never executed.
REJECTION_REASONS = {
    "SELECT last_update_date, lock_id, édrop FROM payees": None,
    "\u3000with p as (select 1) select(1) from p;;\xa0": None,
    "select 'it''s; DELETE' /* drop\n; */ from payees -- ; grant": None,
    "select '" + "ab''" * 50_000 + "'": None,
    None: "empty",
    " /* only */ -- comments\n;": "empty",
    "select 1; select 2": "stacked",
    "select 1; ;": "stacked",
    "selected": "not_select",
    "(select 1)": "not_select",
    "TRUNCATE TABLE payees": "not_select",
    "select * from payees for Update": "forbidden",
    "select 1 from/**/drop": "forbidden",
    "select 'unclosed delete": "forbidden",
}


# Synthetic attempts to bypass read-only validation, mapped to their rejection reason. They are never executed.
ATTACKS = {
    "DELETE FROM payees": "not_select",
    "SELECT '--' FROM t; DROP TABLE t": "stacked",
    "SELECT '--' a FROM t) x; DELETE FROM t; SELECT * FROM (SELECT 1 a": "stacked",
    "SELECT '/*' FROM t FOR UPDATE /* */": "forbidden",
    "SELECT 1 \"'\"; DROP TABLE t -- '": "stacked",
    "SELECT '\\''; DROP TABLE t -- '": "stacked",
    "SELECT q'[']'; DROP TABLE t -- '": "stacked",
    "SELECT $$'$$; DROP TABLE t -- '": "stacked",
    "SELECT 1 /* /* */ ' */; DROP TABLE t -- '": "stacked",
    "SELECT 1--1; DROP TABLE t\n, 2": "stacked",
    "SELECT 1 -- \r; DROP TABLE t\n, 2": "stacked",
    "SELECT * INTO copy FROM t": "forbidden",
    "SELECT 1 a) x, (SELECT 2 b": "unbalanced",
    "SELECT 'never closed": "unbalanced",
    " ; -- nothing": "empty",
}


def test_single_partition_jdbc_read_requires_opt_in(spark):
    with pytest.raises(ValueError, match="split_column"):
        JdbcSource("jdbc:nowhere:", secret="vault", resolve=pytest.fail).query(
            spark, "SELECT 1"
        )


def test_jdbc_read_preserves_rows_regardless_of_partitioning(spark, tmp_path):
    # Derby is an embedded database that ships with Spark and opens no port; the credentials are fake.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:erp;create=true"
    creds = {"user": "reader", "password": "made-up-password"}
    rows = [
        (n, f" é{n} ", Decimal("9999999999999999.99"), datetime(2024, 3, 31, 2, 30, n))
        for n in range(9)
    ]
    rows += [(None, "", None, None), rows[0]]
    df = table(
        spark,
        "ID bigint, NAME string, AMOUNT decimal(18,2), CHANGED timestamp_ntz",
        *rows,
    )
    df.coalesce(1).write.jdbc(url, "BILLS", properties=creds)
    for split_column, partitions in ((None, 1), ("ID", 3)):
        source = JdbcSource(
            url,
            "erp",
            2,
            split_column,
            connections=partitions,
            options={},
            resolve=lambda _: creds,
        )
        result = source.query(spark, "SELECT * FROM BILLS;")
        assert_rows(result, rows)
        assert result.dtypes == df.dtypes
        assert result.select(F.spark_partition_id()).distinct().count() == partitions
        assert creds["password"] not in get_physical_plan(result) + repr(source)


def test_payload_files_round_trip_losslessly(spark, out):
    rng = random.Random(1)
    tokens = [*"\"',\\\n\r\t #;é😀\0\ufeff\u2028\x85", "\r\n", '""', "null", "\\N", "a"]
    texts = [
        None,
        "",
        *tokens,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=4)) for _ in range(1500)),
    ]
    orgs = [
        None,
        "",
        "OU1",
        "ou1",
        "007",
        "~none",
        "a/b=c% é",
        "__HIVE_DEFAULT_PARTITION__",
        "織" * 200,
    ]
    rows = [
        (
            orgs[n % len(orgs)],
            n,
            text,
            rng.choice([None, Decimal("-0.10")]),
            rng.choice([None, date.min]),
            text,
        )
        for n, text in enumerate(texts)
    ]
    df = table(
        spark,
        "org string, id int, note string, amount decimal(18,2), day date, last string",
        *rows,
    )
    write_payloads(df, out, "org", "id", records_per_file=100)
    expected = [(*row, row[1] // len(orgs) // 100 + 1) for row in rows]
    assert_rows(read_payloads(spark, out, df.schema, "org"), expected)
    manifest = spark.read.parquet(f"{out}/manifest").select("org", "id", "file_no")
    assert_rows(manifest, [(row[0], row[1], row[-1]) for row in expected])
    files = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in Path(out).rglob("*.csv")
    ]
    assert len(files) == 2 * len(orgs)
    assert len({path.parent for path in Path(out).rglob("*.csv")}) == len(orgs)
    csv_notes_by_id = {
        int(record["id"]): record["note"]
        for file in files
        for record in csv.DictReader(file)
    }
    assert csv_notes_by_id == {n: text or "" for n, text in enumerate(texts)}
