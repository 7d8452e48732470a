"""Sources that run read-only SQL queries against a database or named Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from numbers import Number
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from waybill.keys import SecretResolver, resolve_secret
from waybill.operators.statements import read_only_query

READ_ONLY_SESSION = {"sessionInitStatement": "SET TRANSACTION READ ONLY"}


class Source(Protocol):
    """Interface for data sources that support SQL extraction."""

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Return the full result of a single read-only statement. Raise UnsafeStatementError for any other SQL."""


def _as_subquery(statement: str) -> str:
    return f"({read_only_query(statement)}\n) extraction"


@dataclass(frozen=True)
class ParquetSource:
    """Parquet datasets that can be queried by name, such as Bronze snapshots or database exports."""

    paths: Mapping[str, str]
    schemas: Mapping[str, str] = field(default_factory=dict)

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Run Spark SQL over the datasets. They are exposed as CTEs, so their names are scoped to this statement."""
        subquery = _as_subquery(statement).replace("{", "{{").replace("}", "}}")
        if not self.paths or not all(name.isidentifier() for name in self.paths):
            raise ValueError(
                "give at least one dataset, each with a plain identifier as its name"
            )
        tables = {f"table_{name}": self._read(spark, name) for name in self.paths}
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in self.paths
        )
        return spark.sql(f"WITH {ctes} SELECT * FROM {subquery}", **tables)

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.load(self.paths[name], "parquet", self.schemas.get(name))


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database source. The database account should have read-only privileges.

    `secret` references `{"user": ..., "password": ...}`, which is resolved per query and never cached. With a numeric,
    date or timestamp `split_column`, the read is partitioned into `connections` equal ranges of that column, so a
    uniformly distributed key works best. Without one, the read runs in a single task, which requires an explicit
    `connections=1`. `options` are passed to Spark's JDBC reader. The defaults make each transaction read-only; override
    them for databases that do not support SET TRANSACTION READ ONLY.
    """

    url: str
    secret: str | None = None
    fetch_size: int = 1000
    split_column: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=READ_ONLY_SESSION.copy)
    resolve: SecretResolver = field(default=resolve_secret, repr=False)

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Validate the statement, then connect. Filters and projections on the result are pushed down."""
        subquery = _as_subquery(statement)
        if not self.split_column and self.connections != 1:
            raise ValueError(
                "give a split_column to divide the fetch, or connections=1 to send it through one task"
            )
        options = {
            **self.options,
            "url": self.url,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": True,
        }
        if self.secret:
            credentials = self.resolve(self.secret)
            options.update(user=credentials["user"], password=credentials["password"])

        def read(table: str, **extra_options: object) -> DataFrame:
            return (
                spark.read.format("jdbc")
                .options(**options, dbtable=table, **extra_options)
                .load()
            )

        if column := self.split_column:
            low, high = read(
                f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {subquery}) bounds"
            ).first()
            if low is not None:
                # The first and last partitions are open-ended, so the bounds only set the stride and filter no rows.
                low, high = (
                    int(bound) if isinstance(bound, Number) else bound
                    for bound in (low, high)
                )
                return read(
                    subquery,
                    partitionColumn=column,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return read(subquery)
