"""Write pages to WARC archives, and read archives back, recovering valid records from corrupt files."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill import storage
from waybill.functions.columns import named
from waybill.llm.warc_records import (
    CorruptRange,
    Record,
    encode_record,
    compress_gzip_member,
    recover_records,
)
from waybill.operators.skew import lookup_join

_ROW_SCHEMA = """
    archive string, offset bigint, length bigint, problem string, record_type string, record_id string,
    refers_to_record string, date string, url string, page_id bigint, payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Approximate size of each run (batch of consecutive records) transferred between Python and Spark.
_RUN_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to archives of about `archive_bytes` in a new directory, published on completion.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated: the row
    with the smallest integer id is written as a response, and rows with other ids as revisit records. If `gzip_level`
    is None, the archives are not compressed.

    A row without an id is always a response, and a null id or URL is omitted from its record. Duplicate rows produce
    duplicate records, and long pages are not split. Other columns are ignored. Empty input produces no records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(named(html_column).cast("binary"), F.lit(b""))
    df = pages.select(
        named(id_column).cast("bigint"),
        F.make_valid_utf8(named(url_column).cast("string")),
        payload,
    )
    df = df.toDF("page_id", "url", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )
    digest_groups = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    scratch = storage.ScratchTables()
    originals_df = scratch.store(
        digest_groups.where("first_id != last_id").drop("last_id")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_bytes = min(_RUN_BYTES, archive_bytes)
    encode = partial(_encode_runs, date, gzip_level, run_bytes)
    runs_df = lookup_join(df, originals_df, ["digest"]).mapInArrow(encode, "run binary")
    # Spark's text writer preserves raw bytes and commits them safely on any file system. It appends a line separator
    # to each value, so each run is emitted without its last byte, and that byte is passed as the separator.
    last_byte, suffix = ("\n", ".warc") if gzip_level is None else ("\0", ".warc.gz")
    writer = runs_df.select(F.col("run").cast("string")).write.option(
        "maxRecordsPerFile", archive_bytes // run_bytes
    )
    with storage.staged(spark, output_dir) as staging_dir:
        writer.text(staging_dir, compression="none", lineSep=last_byte)
        for name in storage.list_child_names(spark, staging_dir):
            storage.move(
                spark,
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}{suffix}",
            )
    scratch.discard(originals_df)


def read_archives(
    spark: SparkSession, path: str, *, whole_bytes: int = 128 << 20
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a path. Each file is read by a single task.

    Every row has `archive`, `offset` and `length`. A valid record has `record_type`, `record_id`, `date` and
    `payload`, plus `refers_to_record`, `url` and `page_id` if present. A corrupt byte range has only a `problem`;
    those rows form the quarantine log. Corruption never fails the read. An empty file produces no rows.

    Spark loads files of up to `whole_bytes` fully into memory. Larger files are streamed, with the same result,
    through PyArrow's file systems, which must have access to the same storage.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(path)
    is_small = F.col("length") <= whole_bytes
    schema = StructType.fromDDL(_ROW_SCHEMA)
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select(
        "path", F.col("_metadata.file_path").alias("uri")
    )
    archives = large_files.unionByName(small_files, allowMissingColumns=True)
    return archives.mapInArrow(partial(_read, to_arrow_schema(schema)), schema)


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the `archive`, `offset`, `length` and `problem` of each corrupt range reported by `read_archives`."""
    return df.where("problem IS NOT NULL").select(
        "archive", "offset", "length", "problem"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add `original`, a struct of `columns` from the response a revisit refers to, or null if there is no match.

    The input is scanned twice, so select only the required columns and materialize it first.
    """
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals_df = responses.agg(
        F.min(F.struct(*map(named, columns))).alias("original")
    )
    records = records.drop("original")
    has_reference = F.col("refers_to_record").isNotNull()
    resolved_df = lookup_join(
        records.where(has_reference), originals_df, ["refers_to_record"]
    )
    return resolved_df.unionByName(
        records.where(~has_reference), allowMissingColumns=True
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_page(date: str, page: dict) -> bytes:
    is_revisit = page["page_id"] is not None and page["first_id"] not in (
        None,
        page["page_id"],
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER % len(page["payload"])
    return encode_record(fields, header if is_revisit else header + page["payload"])


def _encode_runs(
    date: str, gzip_level: int | None, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_trimmed_batch(run: bytearray) -> pa.RecordBatch:
        # The dropped byte must match the separator. A gzip member ends with its uncompressed size, whose last byte is
        # zero below 16 MiB. After a larger member, append an empty one so the run still ends in zero.
        if gzip_level is not None and run[-1]:
            run += compress_gzip_member(b"", gzip_level)
        return pa.record_batch({"run": [bytes(run[:-1])]})

    run = bytearray()
    for page in (page for batch in batches for page in batch.to_pylist()):
        record = _encode_page(date, page)
        run += (
            record if gzip_level is None else compress_gzip_member(record, gzip_level)
        )
        if len(run) >= run_bytes:
            yield build_trimmed_batch(run)
            run = bytearray()
    if run:
        yield build_trimmed_batch(run)


def _row(item: Record | CorruptRange) -> dict:
    if isinstance(item, CorruptRange):
        return item._asdict()
    page_id = item.fields.get("page-id", "")
    is_bigint = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "offset": item.offset,
        "length": item.length,
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "refers_to_record": item.fields.get("warc-refers-to"),
        "date": item.fields["warc-date"],
        "url": item.fields.get("warc-target-uri"),
        "page_id": int(page_id) if is_bigint else None,
        "payload": item.payload,
    }


def _open(uri: pa.Scalar, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    # Normalize the URI for PyArrow: Hadoop uses its own S3 schemes and leaves non-ASCII characters unescaped.
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri.as_py()), string.punctuation)
    )
    return file_system.open_input_stream(path, compression=None)


def _read(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, *source in (
        file
        for batch in batches
        for file in zip(batch["path"], batch["uri"], batch["content"])
    ):
        archive_path, rows, buffered_bytes = path.as_py(), [], 0
        with _open(*source) as archive:
            for item in recover_records(archive):
                rows.append({"archive": archive_path, **_row(item)})
                buffered_bytes += sum(
                    len(value)
                    for value in rows[-1].values()
                    if isinstance(value, (str, bytes))
                )
                if buffered_bytes >= _RUN_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
