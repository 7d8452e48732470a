"""Read tables without Spark, and compare results regardless of row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from waybill.literals import create_local_df
from waybill.operators.skew import GROUP_ROWS_CONF, SMALL_BYTES_CONF
from waybill.sources.tables import SCHEMAS, table_path

# Force small inputs through the large-scale code paths: disable broadcasts, salt joins and split windows into blocks.
LARGE_SCALE_CONF = {
    SMALL_BYTES_CONF: "0",
    GROUP_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Tables:
    """A directory of migration tables. If set, `deliveries` is the number of batches used by `arrivals.follow`."""

    def __init__(self, folder, deliveries=None):
        self.folder = str(folder)
        self.deliveries = deliveries

    def arrow(self, name):
        return pq.read_table(table_path(self.folder, name))

    def rows(self, name):
        return self.arrow(name).to_pylist()

    def sql(self, statement, table_names=SCHEMAS):
        with duckdb.connect() as connection:
            for name in table_names:
                connection.register(name, self.arrow(name))
            result = connection.sql(statement)
            return [
                dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
            ]


def table(spark, schema, *rows):
    """Create a DataFrame from the given rows. Single-column rows may be passed as scalars."""
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows. Pass tuples, or dicts to also check column names and order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0]), f"columns are {df.columns}"
    actual_counts = Counter(map(_normalize_value, df.collect()))
    expected_counts = Counter(map(_normalize_value, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def file_contents(directory):
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Execute `df` and return the column names and row count of each shuffle, from last to first."""

    def find_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        shuffles = [
            shuffle
            for n in range(node.children().size())
            for shuffle in find_shuffles(node.children().apply(n))
        ]
        if node.nodeName() == "Exchange":
            shuffles.insert(
                0,
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                ),
            )
        return shuffles

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


def read_parquet_strings(directory):
    """Return the distinct values of all string columns in the Parquet files under a directory."""
    files = filter(Path.is_file, Path(directory).rglob("*.parquet"))
    columns = (
        column for path in files for column in pq.ParquetFile(path).read().columns
    )
    return {
        value
        for column in columns
        if column.type == "string"
        for value in column.to_pylist()
    }
