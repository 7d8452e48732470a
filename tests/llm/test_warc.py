"""Test WARC round trips and record recovery from corrupt archives. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from io import BytesIO
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import corpus, random_text
from tests.support.compare import assert_rows
from waybill.llm.warc import (
    get_quarantined_rows,
    read_archives,
    resolve_revisits,
    write_archives,
)
from waybill.llm.warc_records import (
    CorruptRange,
    Record,
    encode_record,
    compress_gzip_member,
    recover_records,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(
        fields, random_text(record_id, 20).encode() if block is None else block
    )


class OneByteStream(BytesIO):
    """A stream that returns one byte per read."""

    def read(self, size):
        return super().read(1)


def scan_archive_bytes(archive):
    """Return an archive's records and corrupt ranges, asserting that they do not depend on the read size."""
    items = list(recover_records(BytesIO(archive)))
    assert list(recover_records(OneByteStream(archive))) == items
    return items


@pytest.mark.parametrize("gzip_level", [1, None])
def test_round_trip_with_revisits_and_edge_cases(spark, at_scale, out, gzip_level):
    shared = "é" * 50
    small = "x" * 99
    nested = record(1).decode()
    rows = [(n, f"https://example.org/{n}", shared) for n in range(5, 45)]
    rows += [
        (50, None, small),
        (51, "u", small),
        (52, "u", None),
        (53, "u", ""),
        (None, "u", shared),
        (5, "u", shared),
    ]
    rows += [
        (54, "u", nested),
        (54, "u", nested),
        (55, "u", "long " * 3_500_000),
        (56, "u", "\r\n\r\n\x00\n"),
    ]
    write_archives(
        corpus(spark, rows, PAGES_SCHEMA),
        out,
        gzip_level=gzip_level,
        archive_bytes=4000,
    )
    assert len(list(Path(out).glob("part-*.warc*"))) > 2

    records_df = resolve_revisits(read_archives(spark, out), ["page_id", "payload"])
    payload_hash_expr = "md5(coalesce(original.payload, payload))"
    actual_df = records_df.selectExpr(
        "page_id", "url", payload_hash_expr, "original.page_id", "problem"
    )
    expected = [
        (
            n,
            url,
            hashlib.md5((html or "").encode()).hexdigest(),
            5 if n in range(6, 45) else None,
            None,
        )
        for n, url, html in rows
    ]
    assert_rows(actual_df, expected)


def test_writes_standard_gzip_and_prevents_header_injection_via_url(spark, out):
    write_archives(
        corpus(spark, [(1, "u\r\nWARC-Type: revisit", "<p>hi</p>")], PAGES_SCHEMA), out
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(out).glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Target-URI: u%0D%0AWARC-Type: revisit\r\n" in content
    assert content.endswith(b"\r\n\r\n<p>hi</p>\r\n\r\n")


@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=20),
)
@settings(deadline=None, database=None, max_examples=400)
def test_recovers_intact_records_and_accounts_for_every_byte(
    compressed, corrupt_index, offset_fraction, num_deleted, noise
):
    parts = [
        compress_gzip_member(record(n), 1) if compressed else record(n)
        for n in range(5)
    ]
    offset = int(offset_fraction * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + noise
        + parts[corrupt_index][offset + num_deleted :]
    )
    items = scan_archive_bytes(b"".join(parts))

    blocks = {item.block for item in items if isinstance(item, Record)}
    originals = [random_text(n, 20) for n in range(5)]
    assert (
        set(originals) - {originals[corrupt_index]}
        <= {block.decode() for block in blocks}
        <= set(originals)
    )
    end_offsets = [0, *(item.offset + item.length for item in items)]
    assert end_offsets == [*(item.offset for item in items), sum(map(len, parts))]


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    raw_record = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"Note: folded\r\n line\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    ).encode()
    first, corrupt_range, last = scan_archive_bytes(
        gzip.compress(raw_record + raw_record.replace(b"body", b"bodY") + raw_record)
    )
    assert (first.payload, first.fields["note"], last.payload) == (
        b"body",
        "folded line",
        b"body",
    )
    assert corrupt_range == CorruptRange(
        0, first.length, "block does not have its digest"
    )
    assert [item.fields for item in scan_archive_bytes(raw_record * 2)] == [
        first.fields
    ] * 2


def test_memory_usage_is_bounded_for_large_corrupt_archives():
    valid_record = record(1, b"x" * 100_000)
    bad_length_record = record(2, b"x").replace(b"Length: 1", b"Length: 99999999999")
    archive = BytesIO(
        valid_record * 200
        + bad_length_record
        + bytes(20 << 20)
        + compress_gzip_member(valid_record, 0) * 200
    )
    tracemalloc.start()
    item_types = [type(item) for item in recover_records(archive)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert item_types == [*[Record] * 200, CorruptRange, *[Record] * 200]
    assert peak < 6 << 20


@pytest.mark.parametrize(
    "whole_bytes", [1 << 20, 500, 0], ids=["fetched", "mixed", "streamed"]
)
def test_quarantine_log_reports_skipped_byte_ranges(spark, tmp_path, whole_bytes):
    first, second, third = (compress_gzip_member(record(n), 1) for n in range(3))
    (tmp_path / "a.warc.gz").write_bytes(
        first + second[:-6] + b"\xff" * 6 + third + third[:30]
    )
    (tmp_path / "b 100% é.warc").write_bytes(b"junk" + record(3))
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), whole_bytes=whole_bytes)
    assert_rows(
        records_df.select("record_id").dropna(),
        [("<urn:test:0>",), ("<urn:test:2>",), ("<urn:test:3>",)],
    )
    assert_rows(
        get_quarantined_rows(records_df).drop("archive"),
        [
            (len(first), len(second), "gzip member is corrupt"),
            (len(first + second + third), 30, "gzip member is cut short"),
            (0, 4, "no version line"),
        ],
    )


def test_invalid_utf8_is_replaced_in_url_and_preserved_in_payload(spark, out):
    write_archives(
        spark.sql(
            "SELECT 1 AS page_id, string(X'75FF') AS url, string(X'68FF') AS html"
        ),
        out,
    )
    assert [(row.url, row.payload) for row in read_archives(spark, out).collect()] == [
        ("u\ufffd", b"h\xff")
    ]


def test_writes_empty_table_and_rejects_existing_output_directory(spark, out):
    write_archives(corpus(spark, [], PAGES_SCHEMA), out)
    assert read_archives(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(corpus(spark, [], PAGES_SCHEMA), out)
