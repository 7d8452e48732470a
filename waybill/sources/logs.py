"""Append-only Parquet tables written in whole, numbered partitions. Each table supports one writer at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from waybill import storage
from waybill.functions.columns import named
from waybill.literals import to_struct_type, create_local_df
from waybill.operators.skew import get_latest_records


class AppendLog:
    """A table partitioned by `part`. Rewriting an existing partition is a no-op, which makes retries idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = to_struct_type(schema)

    def parts(self) -> list[int]:
        """List the committed partition numbers in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in storage.list_child_names(self.spark, self.folder)
        )

    def has(self, part: int) -> bool:
        """Return whether the partition has been committed."""
        return storage.exists(self.spark, self.path(part))

    def next_part(self) -> int:
        """Return the highest partition number plus one, or 0 if there are no partitions."""
        return max(self.parts(), default=-1) + 1

    def path(self, part: int) -> str:
        """Return the partition's directory."""
        return f"{self.folder}/part={part}"

    def append(
        self, df: DataFrame, part: int | None = None, *, keep_existing: bool = True
    ) -> DataFrame:
        """Write `df` as partition `part` (default: the next one) and read it back. See `storage.publish`."""
        path = self.path(self.next_part() if part is None else part)
        return storage.publish(
            df.select(*map(named, self.schema.names)), path, keep_existing=keep_existing
        )

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, including the `part` column. Defaults to all that exist at call time."""
        paths = [self.path(part) for part in (self.parts() if parts is None else parts)]
        schema = StructType([*self.schema, StructField("part", LongType())])
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only its own rows, and a read takes each key's row from its latest partition. Upsert cost thus
    scales with batch size rather than table size, and every earlier version stays readable. After `compact_after`
    upserts the current state is compacted into a snapshot, which bounds the number of partitions a read must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self.keys = list(keys)
        self.compact_after = compact_after
        self.changes = AppendLog(spark, f"{folder}/changes", schema)
        self._states = AppendLog(spark, f"{folder}/states", self.changes.schema)

    def upsert(self, df: DataFrame, part: int) -> None:
        """Insert or replace whole rows as partition `part`. `df` must have at most one row per key."""
        self.changes.append(df, part)
        _, change_parts = self._parts_of(part)
        if len(change_parts) >= self.compact_after:
            self._states.append(self.read(part), part)

    def upsert_changes(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows in `df`, skipping the write if there are none."""
        part = self.changes.next_part()
        if part:
            df = storage.materialize(df.subtract(self.read()))
            if df.isEmpty():
                return
        self.upsert(df, part)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of partition `as_of` (inclusive)."""
        df = self.revisions(as_of)
        return (
            get_latest_records(df, self.keys, "part")
            if sum(map(len, self._parts_of(as_of))) > 1
            else df
        ).drop("part")

    def revisions(self, as_of: int | None = None) -> DataFrame:
        """Return rows before deduplication, for callers that already group by key. A key's highest `part` is current."""
        snapshot_parts, change_parts = self._parts_of(as_of)
        changes_df = self.changes.read(change_parts)
        return (
            changes_df.unionByName(self._states.read(snapshot_parts))
            if snapshot_parts
            else changes_df
        )

    def _parts_of(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot partition, if any, and the change partitions after it, up to `as_of`."""
        max_part = float("inf") if as_of is None else as_of
        snapshot_parts = [part for part in self._states.parts() if part <= max_part][
            -1:
        ]
        return snapshot_parts, [
            part
            for part in self.changes.parts()
            if max(snapshot_parts, default=-1) < part <= max_part
        ]
