"""Write-once output and scratch tables on the cluster's shared file system.

Output is written to a hidden staging directory and then renamed into place, so any path that exists is complete. Like
Spark's streaming checkpoints, this requires atomic directory renames. Files are never overwritten. Only scratch tables
and oversized staged output are deleted, and only by the code that created them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.columns import named

# Checksumming reads each whole file in a single task, which Spark limits to 2 GB.
MAX_FILE_BYTES = 256 << 20

WORK_DIR_ENV_VAR = "WAYBILL_WORK_DIR"

_SAFE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class StaleOutputError(FileExistsError):
    """Raised when a write-once output already exists but was produced from different input or parameters."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"{path} was written from other input or parameters; use a new folder or version"
        )


def safe_name(name: str) -> str:
    """Return `name` if it is safe to use as a single path component, otherwise raise ValueError."""
    if not _SAFE_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '.', '_' and '-'"
        )
    return name


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then works under $WAYBILL_WORK_DIR, or else in its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            os.environ.get(WORK_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/waybill.work"
        )
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _get_file_system_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Raise FileExistsError if the destination already exists."""
    file_system, target_path = _get_file_system_and_path(spark, destination)
    if file_system.exists(target_path):
        raise FileExistsError(f"{destination} is write-once and already exists")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_file_system_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {destination}")


def new_staging_path(folder: str) -> str:
    """Return a unique staging path inside `folder` that is hidden from its readers."""
    return f"{folder}/_staging/{uuid.uuid4().hex}"


@contextmanager
def staged(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging path and rename it to `destination` if the block succeeds."""
    staging_path = new_staging_path(qualify_path(spark, destination).rpartition("/")[0])
    yield staging_path
    move(spark, staging_path, destination)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    with staged(spark, path) as staging_path:
        file_system, hadoop_path = _get_file_system_and_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> None:
    """Write zstd-compressed Parquet, failing if the path already exists."""
    writer = rows.write.mode("errorifexists").options(compression="zstd", **options)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_bounded_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a table with files of at most `file_bytes`, except for single-row files. `rows` is evaluated once.

    Spark can only limit files by row count, so oversized staged output is rewritten with fewer rows per file.
    """
    spark = rows.sparkSession
    parent = path.rpartition("/")[0]
    staging_path = new_staging_path(parent)
    write_table(rows, staging_path, partition_by)
    while max_rows := _estimate_rows_per_file(spark, staging_path, file_bytes):
        oversized_path = staging_path
        staging_path = new_staging_path(parent)
        write_table(
            spark.read.schema(rows.schema).parquet(oversized_path),
            staging_path,
            partition_by,
            maxRecordsPerFile=max_rows,
        )
        _delete(spark, oversized_path)
    move(spark, staging_path, path)


def _estimate_rows_per_file(
    spark: SparkSession, folder: str, file_bytes: int
) -> int | None:
    """Estimate the row limit that shrinks oversized files to half of `file_bytes`. Return None if there are none."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    if file_system.getContentSummary(hadoop_path).getLength() <= file_bytes:
        return None
    metadata_df = (
        spark.read.schema(StructType())
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    file_stats_df = metadata_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    oversized_df = file_stats_df.filter(
        (F.col("file_size") > file_bytes) & (F.col("count") > 1)
    )
    return oversized_df.select(
        F.min(F.ceil(F.col("count") / F.col("file_size") * file_bytes / 2))
    ).first()[0]


def _delete(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, own_path)
    file_system.delete(hadoop_path, True)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same columns and rows in any order, using row counts and hash sums."""
    if sorted(left.columns) != sorted(right.columns):
        return False
    row_hash = F.xxhash64(
        F.to_json(F.struct(*map(named, left.columns)), _JSON_TIMESTAMP_OPTIONS)
    ).cast("decimal(28,0)")
    signed_df = (
        left.select(F.lit(1), row_hash)
        .union(right.select(F.lit(-1), -row_hash))
        .toDF("rows", "hashes")
    )
    return not any(signed_df.select(F.sum("rows"), F.sum("hashes")).first())


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    keep_existing: bool = False,
) -> DataFrame:
    """Write a table once and return a DataFrame that reads it back.

    Republishing the same rows is a no-op. Different rows raise StaleOutputError unless `keep_existing` is set, in
    which case the existing table is always used, e.g. when a step is retried after a crash.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        with staged(spark, path) as staging_path:
            write_table(rows, staging_path, partition_by)
    elif not keep_existing:
        # An empty partitioned table has no files to infer the schema from.
        if not same_rows(
            rows,
            spark.read.load(path, "parquet", rows.schema if partition_by else None),
        ):
            raise StaleOutputError(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """Intermediate tables for one computation. They truncate lineage, survive executor loss and have a known size."""

    def __init__(self) -> None:
        self._written: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new scratch directory and return a DataFrame that reads it back."""
        path = new_work_folder(rows.sparkSession, "scratch")
        write_table(rows, path)
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._written[stored_df] = path
        return stored_df

    def store_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Store `rows` and compute an aggregate metric in the same pass."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, metric.alias("measure")))
        return stored_df, observation.get["measure"]

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`, which must not be read again. Raise KeyError for any other table."""
        for table in tables:
            _delete(table.sparkSession, self._written.pop(table))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table that is not cleaned up, because a lazily evaluated result will read it."""
    return ScratchTables().store(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute an aggregate metric in the same pass."""
    return ScratchTables().store_measuring(rows, metric)
