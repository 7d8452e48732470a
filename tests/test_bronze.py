"""Tests that Bronze snapshots are immutable, atomic and verifiable. Any file corruption here is simulated."""

import hashlib
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, file_contents, table
from waybill import storage
from waybill.keys import Keyring, MissingKeyError
from waybill.operators.protect import AEAD_BLIND_INDEX
from waybill.sources.bronze import Bronze, schema_fingerprint


def data_files(out, version):
    return sorted(Path(out, "default/bronze/items", version, "data").glob("*.parquet"))


def test_manifest_matches_data_files(spark, out):
    bronze = Bronze(spark, out, "items")
    bronze.write(spark.range(0, 10, numPartitions=2), "007")
    expected = [
        (
            "007",
            f"data/{path.name}",
            5,
            path.stat().st_size,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in data_files(out, "007")
    ]
    files_df = bronze.file_manifests().select(
        "version_id", "file_path", "file_rows", "file_bytes", "file_sha256"
    )
    assert_rows(files_df, expected)
    assert all(".zstd." in path.name for path in data_files(out, "007"))
    manifest = bronze.manifests().first()
    assert (manifest.row_count, manifest.file_count, manifest.key_version) == (
        10,
        2,
        None,
    )
    assert spark.read.parquet(manifest.snapshot_path).count() == 10


def test_wide_rows_respect_file_size_limit(spark, out):
    note_expr = "array_join(transform(sequence(0, if(id < 30, 60, 0)), n -> sha2(concat(id, ':', n), 256)), '') AS note"
    df = spark.range(0, 200, numPartitions=1).selectExpr("id", note_expr)
    bronze = Bronze(spark, out, "items", file_bytes=20_000)
    bronze.write(df, "one")
    bronze.write_each(df, F.lit("007"))
    for version in ("one", "007"):
        assert max(path.stat().st_size for path in data_files(out, version)) <= 20_000
        assert_rows(bronze.read(version), df.collect())
    assert_rows(bronze.manifests().select("row_count"), [(200,), (200,)])
    assert not [
        path
        for path in file_contents(out)
        if "_staging" in path and path.endswith(".parquet")
    ]


def test_schema_fingerprint_includes_column_names_and_types(spark):
    schema = table(spark, "id bigint, amount decimal(18,2), at timestamp_ntz").schema
    signature = b"id:bigint,amount:decimal(18,2),at:timestamp_ntz"
    assert schema_fingerprint(schema) == hashlib.sha256(signature).hexdigest()[:16]


def test_write_rejects_existing_or_invalid_version(spark, out):
    bronze = Bronze(spark, out, "items")
    bronze.write(spark.range(3), "v0")
    files_before = file_contents(out)
    with pytest.raises(FileExistsError):
        bronze.write(spark.range(9), "v0")
    assert file_contents(out) == files_before
    with pytest.raises(FileExistsError):
        bronze.write_each(spark.range(2), F.concat(F.lit("v"), "id"))
    with pytest.raises(ValueError, match="must start with"):
        bronze.write(spark.range(1), "../v1")
    assert bronze.versions() == ["v0"]


def test_write_failure_or_missing_key_commits_no_version(spark, out):
    bronze = Bronze(spark, out, "items")
    with pytest.raises(Exception, match="source lost"):
        bronze.write(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('source lost'), id) AS id"
            ),
            "v1",
        )
    with pytest.raises(MissingKeyError):
        bronze.write(spark.range(8), "v1", {"id": AEAD_BLIND_INDEX})
    assert bronze.versions() == []
    bronze.write(spark.range(0), "v1")
    assert bronze.read().columns == ["id"]
    assert bronze.manifests().first().row_count == 0


def test_old_snapshots_remain_readable_after_key_rotation(spark, out):
    bronze = Bronze(spark, out, "items")
    keyring = Keyring.for_rehearsal("v1", "v2")
    bronze.write(
        spark.range(1), "first", {"id": AEAD_BLIND_INDEX}, Keyring.for_rehearsal("v1")
    )
    bronze.write(spark.range(1), "second", {"id": AEAD_BLIND_INDEX}, keyring)
    assert_rows(
        bronze.manifests().select("version_id", "key_version"),
        [("first", "v1"), ("second", "v2")],
    )
    assert_rows(bronze.read_plain(keyring), [(0,), (0,)])
    assert bronze.read().select("id_bidx").distinct().count() == 1
    with pytest.raises(MissingKeyError):
        bronze.read_plain(Keyring.for_rehearsal("v2"), "first")


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder(mock_spark, "scratch")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
