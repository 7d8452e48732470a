"""Bronze layer: immutable snapshots of extracted data, with optional column encryption and per-file checksums.

    <root>/<workspace>/bronze/<dataset>/<version>/data/       zstd Parquet
    <root>/<workspace>/bronze/<dataset>/<version>/manifest/   one row per data file

Each version is committed together with its manifest in a single atomic rename.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import storage
from waybill.functions.columns import total
from waybill.keys import Keyring
from waybill.operators.protect import get_encrypted_columns, protect, decrypt_table
from waybill.operators.ragged import union_by_name

DEFAULT_WORKSPACE = "default"

MANIFEST_SCHEMA = """
    workspace_id string, dataset_name string, version_id string, key_version string, schema_fingerprint string,
    source_schema string, choices map<string, string>, created_at timestamp, file_path string, file_rows bigint,
    file_bytes bigint, file_sha256 string"""

# Partition column that separates versions in the staging directory.
_VERSION_COLUMN = "bronze_version"


def schema_fingerprint(schema: StructType) -> str:
    """Return a 16-character hex hash of the schema's column names, types and order."""
    signature = ",".join(field.simpleString() for field in schema)
    return hashlib.sha256(signature.encode()).hexdigest()[:16]


class Bronze:
    """Versioned snapshots of one dataset, stored in files of at most `file_bytes` bytes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str,
        workspace: str = DEFAULT_WORKSPACE,
        file_bytes: int = storage.MAX_FILE_BYTES,
    ) -> None:
        self.spark = spark
        self.file_bytes = file_bytes
        self.workspace = storage.safe_name(workspace)
        self.dataset = storage.safe_name(dataset)
        self.folder = storage.qualify_path(
            spark, f"{root}/{workspace}/bronze/{dataset}"
        )
        self._written: dict[str, StructType] = {}

    def versions(self) -> list[str]:
        """List the committed snapshot versions, sorted by name."""
        return storage.list_child_names(self.spark, self.folder)

    def has(self, version: str) -> bool:
        """Return whether `version` has been committed."""
        return storage.exists(self.spark, f"{self.folder}/{storage.safe_name(version)}")

    def data_path(self, version: str) -> str:
        """Return the directory containing a snapshot's Parquet files."""
        return f"{self.folder}/{version}/data"

    def manifest_path(self, version: str) -> str:
        """Return the directory containing a snapshot's manifest."""
        return f"{self.folder}/{version}/manifest"

    def write(
        self,
        df: DataFrame,
        version: str,
        policies: Mapping[str, str] | None = None,
        keys: Keyring | None = None,
    ) -> None:
        """Apply the protection `policies` and write `df` as a new snapshot. Raises FileExistsError if `version` exists."""
        self._refuse_taken([version])
        protected_df = protect(df, policies or {}, keys or Keyring())
        staging_dir = storage.new_staging_path(self.folder)
        storage.write_bounded_files(
            protected_df,
            f"{staging_dir}/data/{_VERSION_COLUMN}={version}",
            file_bytes=self.file_bytes,
        )
        self._seal(
            staging_dir, [version], df.schema, protected_df.schema, policies or {}, keys
        )

    def write_each(
        self,
        df: DataFrame,
        version_col: Column,
        policies: Mapping[str, str] | None = None,
        keys: Keyring | None = None,
    ) -> list[str]:
        """Write one snapshot per value of `version_col` in a single pass over `df`, and return the versions."""
        protected_df = protect(
            df.withColumn(_VERSION_COLUMN, version_col),
            policies or {},
            keys or Keyring(),
        )
        staging_dir = storage.new_staging_path(self.folder)
        storage.write_bounded_files(
            protected_df, f"{staging_dir}/data", [_VERSION_COLUMN], self.file_bytes
        )
        versions = [
            name.partition("=")[2]
            for name in storage.list_child_names(self.spark, f"{staging_dir}/data")
        ]
        self._refuse_taken(versions)
        self._seal(
            staging_dir,
            versions,
            df.schema,
            protected_df.drop(_VERSION_COLUMN).schema,
            policies or {},
            keys,
        )
        return versions

    def _refuse_taken(self, versions: Sequence[str]) -> None:
        if existing := list(filter(self.has, versions)):
            raise FileExistsError(
                f"Bronze is write-once, and {self.dataset} already has {', '.join(existing)}"
            )

    def _seal(
        self,
        staging_dir: str,
        versions: Sequence[str],
        source_schema: StructType,
        stored_schema: StructType,
        policies: Mapping[str, str],
        keys: Keyring | None,
    ) -> None:
        """Build the manifests from the staged files, then commit each version to its final path."""
        key_version = (
            keys.active_version
            if get_encrypted_columns(source_schema.names, policies)
            else None
        )
        manifests = self._measure(f"{staging_dir}/data").select(
            _VERSION_COLUMN,
            F.lit(self.workspace).alias("workspace_id"),
            F.lit(self.dataset).alias("dataset_name"),
            F.col(_VERSION_COLUMN).alias("version_id"),
            F.lit(key_version).cast("string").alias("key_version"),
            F.lit(schema_fingerprint(stored_schema)).alias("schema_fingerprint"),
            F.lit(source_schema.json()).alias("source_schema"),
            F.from_json(F.lit(json.dumps(dict(policies))), "map<string, string>").alias(
                "choices"
            ),
            F.current_timestamp().alias("created_at"),
            F.concat(F.lit("data/"), "file_name").alias("file_path"),
            "file_rows",
            "file_bytes",
            "file_sha256",
        )
        storage.write_table(manifests, f"{staging_dir}/manifest", [_VERSION_COLUMN])
        for version in versions:
            with storage.staged(self.spark, f"{self.folder}/{version}") as snapshot_dir:
                for subdir in ("data", "manifest"):
                    storage.move(
                        self.spark,
                        f"{staging_dir}/{subdir}/{_VERSION_COLUMN}={version}",
                        f"{snapshot_dir}/{subdir}",
                    )
            self._written[self.data_path(version)] = stored_schema

    def _measure(self, data_dir: str) -> DataFrame:
        """Return the checksum, size and Parquet footer row count of each staged file."""
        footers = (
            self.spark.read.schema(StructType())
            .option("recursiveFileLookup", True)
            .parquet(data_dir)
        )
        row_counts = footers.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.count("*").alias("file_rows")
        )
        stats = self._checksums([data_dir]).unionByName(
            row_counts, allowMissingColumns=True
        )
        version = F.regexp_extract("path", f"/{_VERSION_COLUMN}=([^/]+)/[^/]+$", 1)
        return stats.groupBy(
            version.alias(_VERSION_COLUMN),
            F.substring_index("path", "/", -1).alias("file_name"),
        ).agg(
            total("file_rows").alias("file_rows"),
            F.max("file_bytes").alias("file_bytes"),
            F.max("file_sha256").alias("file_sha256"),
        )

    def _files(self, paths: Sequence[str], **options: bool) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, **options)
            .load(list(paths))
        )

    def _checksums(self, paths: Sequence[str], **options: bool) -> DataFrame:
        files = self._files(paths, **options)
        return files.select(
            "path",
            F.col("length").alias("file_bytes"),
            F.sha2("content", 256).alias("file_sha256"),
        )

    def read(self, *versions: str) -> DataFrame:
        """Read snapshots as stored, including ciphertext and index columns. Defaults to all versions."""
        paths = [self.data_path(version) for version in versions or self.versions()]
        cached_schema = self._written.get(paths[0]) if len(paths) == 1 else None
        return self.spark.read.load(
            paths, "parquet", cached_schema, mergeSchema=len(paths) > 1
        )

    def read_plain(self, keys: Keyring, *versions: str) -> DataFrame:
        """Read snapshots, decrypting each with the key version in its manifest. Defaults to all versions."""
        versions = versions or self.versions()
        policies_json = F.to_json("choices").alias("choices")
        headers = self.file_manifests(*versions).select(
            "version_id", "key_version", "source_schema", policies_json
        )
        # Snapshots with the same key, schema and policies share one scan, so the query plan grows with key rotations
        # rather than with the number of batches.
        version_groups = defaultdict(list)
        for version, *header in (
            headers.take(1) if len(versions) == 1 else headers.distinct().collect()
        ):
            version_groups[tuple(header)].append(version)
        return union_by_name(
            self._revealed(self.read(*group), keys, *header)
            for header, group in version_groups.items()
        )

    def _revealed(
        self,
        protected_df: DataFrame,
        keys: Keyring,
        key_version: str | None,
        schema_json: str,
        policies_json: str,
    ) -> DataFrame:
        if key_version is None:
            return protected_df
        source_schema = StructType.fromJson(json.loads(schema_json))
        encrypted_columns = get_encrypted_columns(
            source_schema.names, json.loads(policies_json)
        )
        return decrypt_table(
            protected_df,
            source_schema,
            encrypted_columns,
            keys.data_key(self.spark, key_version),
        )

    def file_manifests(self, *versions: str) -> DataFrame:
        """Return one row per data file, with file_path relative to its snapshot. Defaults to all existing manifests."""
        paths = (
            map(self.manifest_path, versions)
            if versions
            else self._present(self.manifest_path)
        )
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(*paths)

    def _present(self, get_path: Callable[[str], str]) -> list[str]:
        """Return `get_path(version)` for each snapshot, skipping missing paths, which `verify` reports."""
        return [
            path
            for path in map(get_path, self.versions())
            if storage.exists(self.spark, path)
        ]

    def manifests(self, *versions: str) -> DataFrame:
        """Return one row per snapshot, with its row_count, file_count and snapshot_path."""
        group_cols = [
            "workspace_id",
            "dataset_name",
            "version_id",
            "key_version",
            "schema_fingerprint",
            "created_at",
        ]
        snapshots = self.file_manifests(*(versions or self.versions())).groupBy(
            *group_cols
        )
        totals = snapshots.agg(
            total("file_rows").alias("row_count"), F.count("*").alias("file_count")
        )
        return totals.withColumn(
            "snapshot_path",
            F.format_string("%s/%s/data", F.lit(self.folder), "version_id"),
        )

    def verify(self) -> DataFrame:
        """Recompute each data file's checksum and compare it with the manifests. This check is read-only.

        Returns one row per file: version_id, file_path, file_rows and a finding of 'ok', 'changed', 'missing' or 'extra'.
        """
        data_paths = self._present(self.data_path)
        # File systems with built-in checksums fail when reading a corrupt file. Such a file is listed but not
        # hashed, so it is reported as changed.
        checksums = self._checksums(data_paths, ignoreCorruptFiles=True)
        listed_files = (
            self._files(data_paths)
            .select("path")
            .unionByName(checksums, allowMissingColumns=True)
        )
        path_parts = F.split(F.substring_index("path", f"{self.folder}/", -1), "/", 2)
        actual_files = listed_files.groupBy(
            path_parts[0].alias("version_id"), path_parts[1].alias("file_path")
        ).agg(F.lit(True).alias("present"), F.max("file_sha256").alias("found_sha256"))
        finding = (
            F.when(F.col("present").isNull(), "missing")
            .when(F.col("file_sha256").isNull(), "extra")
            .when(F.col("file_sha256") == F.col("found_sha256"), "ok")
            .otherwise("changed")
        )
        files = self.file_manifests().join(
            actual_files, ["version_id", "file_path"], "full"
        )
        return files.select(
            "version_id", "file_path", "file_rows", finding.alias("finding")
        )


def summarize_integrity(findings: DataFrame) -> DataFrame:
    """Aggregate the findings of `Bronze.verify` by snapshot."""
    finding = F.col("finding")
    return findings.groupBy("version_id").agg(
        total("file_rows").alias("row_count"),
        *[
            F.count_if(finding == status).alias(f"{status}_files")
            for status in ("changed", "missing", "extra", "ok")
        ],
        F.bool_and(finding == "ok").alias("is_intact"),
    )
