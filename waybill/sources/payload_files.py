"""CSV import files with a per-file record limit, for targets that load from files.

    <folder>/files/unit=<unit>/   a unit's CSV files, each with a header
    <folder>/manifest/            the unit and file_no of each record
    <folder>/index/               the directory and file name for each unit and file_no

Strings are quoted per RFC 4180. An empty field is null and `""` is the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import storage
from waybill.functions.columns import named
from waybill.operators.skew import with_positions
from waybill.session import run_concurrently

RECORDS_PER_FILE = 2000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which would drop a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _folder_name(unit: Column) -> Column:
    """Return a unique directory name per unit: the value itself if it is a path-safe code, otherwise its hash."""
    name = F.when(unit.rlike(r"\A[A-Z0-9][A-Z0-9_-]{0,63}\z"), unit).otherwise(
        F.concat(F.lit("~"), F.sha2(unit, 256))
    )
    return F.coalesce(name, F.lit("~none"))


def write_payloads(
    records: DataFrame,
    folder: str,
    unit_col: str,
    key_col: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Split each unit's records into CSV files, ordered by the unique key `key_col`.

    Work is partitioned by file, so a large unit is written by many tasks. If `folder` already exists, it must contain
    the same files, or StaleOutputError is raised.
    """
    spark = records.sparkSession
    scratch = storage.ScratchTables()
    materialized_df = scratch.store(records)
    file_no = F.expr(f"(position - 1) div {records_per_file:d} + 1")
    numbered_df = scratch.store(
        with_positions(materialized_df, [unit_col], [key_col]).withColumns(
            {"unit": _folder_name(named(unit_col)), "file_no": file_no}
        )
    )
    try:
        if not storage.exists(spark, folder):
            with storage.staged(spark, folder) as staging_dir:
                _write_files(
                    numbered_df,
                    records.schema,
                    staging_dir,
                    unit_col,
                    key_col,
                    records_per_file,
                )
        elif not storage.same_rows(
            numbered_df.drop("position", "unit"),
            read_payloads(spark, folder, records.schema, unit_col),
        ):
            raise storage.StaleOutputError(folder)
    finally:
        scratch.discard(materialized_df, numbered_df)


def _write_files(
    numbered_df: DataFrame,
    schema: StructType,
    folder: str,
    unit_col: str,
    key_col: str,
    records_per_file: int,
) -> None:
    # Each task gets whole files and only a unit's last file can be partial, so maxRecordsPerFile splits exactly on
    # file_no boundaries.
    partitioned_df = numbered_df.repartition("unit", "file_no").sortWithinPartitions(
        "unit", key_col
    )
    payload_df = partitioned_df.select(
        "unit", *[named(name) for name in schema.names if name != unit_col]
    )
    writer = payload_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    ).partitionBy("unit")
    manifest = numbered_df.select(key_col, unit_col, "unit", "file_no")
    run_concurrently(
        numbered_df.sparkSession,
        lambda: writer.csv(f"{folder}/files"),
        lambda: storage.write_table(manifest, f"{folder}/manifest"),
    )
    written_df = _read_files(numbered_df.sparkSession, folder, schema, unit_col)
    file_min_keys = written_df.groupBy("unit", "file_name").agg(
        F.min(key_col).alias(key_col)
    )
    first_records = numbered_df.filter(
        (F.col("position") - 1) % records_per_file == 0
    ).select(*manifest.columns)
    storage.write_table(
        file_min_keys.join(first_records, ["unit", key_col]).drop(key_col),
        f"{folder}/index",
    )


def _read_files(
    spark: SparkSession, folder: str, schema: StructType, unit_col: str
) -> DataFrame:
    csv_schema = StructType([field for field in schema if field.name != unit_col]).add(
        "unit", "string"
    )
    # Spark reads a quoted value as null if it equals nullValue (default: empty string), so use a random sentinel.
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(f"{folder}/files").select("*", "_metadata.file_name")


def read_payloads(
    spark: SparkSession, folder: str, schema: StructType, unit_col: str
) -> DataFrame:
    """Read the payload files into a DataFrame with the columns of `schema` plus file_no."""
    index_schema = f"unit string, file_name string, `{unit_col}` string, file_no bigint"
    index = spark.read.schema(index_schema).parquet(f"{folder}/index")
    records = _read_files(spark, folder, schema, unit_col).join(
        index, ["unit", "file_name"], "left"
    )
    return records.select(*map(named, schema.names), "file_no")
