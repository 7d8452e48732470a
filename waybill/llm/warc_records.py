"""Encode and parse WARC 1.1 records (ISO 28500), and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_MEMBER_START = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_MEMBER_START) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_FOLDED_LINE = re.compile(rb"[^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+")
_FIELD = re.compile(rb"([!-9;-~]++):(%b)\r\n" % _FOLDED_LINE.pattern)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_CHUNK_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
# A record must fit in a single column value.
_MAX_RECORD_BYTES = 1 << 30


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block, without its HTTP header if it has one. Transfer and content encodings are not decoded."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range containing no valid record, with the validation error raised at its start."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _Cursor:
    """A buffered stream reader with a current `offset` and a lookahead buffer, `ahead`."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.offset = 0
        self.ahead = bytearray()

    def sees(self, num_bytes: int) -> bool:
        """Fill the buffer to at least `num_bytes`. Return False if the stream ends first."""
        while len(self.ahead) < num_bytes and (
            chunk := self.stream.read(_READ_CHUNK_BYTES)
        ):
            self.ahead += chunk
        return len(self.ahead) >= num_bytes

    def sees_line(self, start: int) -> bool:
        """Try to buffer the header line at `start`, its CRLF, and one more byte to rule out a continuation line."""
        while len(self.ahead) < (
            required_bytes := _FOLDED_LINE.match(self.ahead, start).end()
            + len(b"\r\n ")
        ):
            if required_bytes > _MAX_RECORD_BYTES or not self.sees(required_bytes):
                return False
        return True

    def skip(self, num_bytes: int) -> None:
        """Advance past `num_bytes` bytes, which must already be buffered."""
        del self.ahead[:num_bytes]
        self.offset += num_bytes

    def skip_to_next(self, start_pattern: re.Pattern[bytes]) -> None:
        """Advance to the next possible start of a record or gzip member, or to EOF."""
        self.skip(1)
        while not (match := start_pattern.search(self.ahead)):
            self.skip(max(0, len(self.ahead) - _MAX_START_MARKER_BYTES))
            if not self.sees(len(self.ahead) + 1):
                break
        self.skip(match.start() if match else len(self.ahead))


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record with its length and block digest. Omit null fields and percent-encode control characters."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped_lines = (
        (
            line
            if line.isprintable()
            else re.sub(r"[\x00-\x1f\x7f]", _percent_encode, line)
        )
        for line in lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + _RECORD_END
    )


def _percent_encode(found: re.Match) -> str:
    return f"%{ord(found[0]):02X}"


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress `content` as one gzip member. Archives use one member per record to isolate corruption."""
    return zlib.compress(content, level, _GZIP_WBITS)


def recover_records(
    archive: BinaryIO, *, may_be_compressed: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield plain or gzipped records in order. On corruption, yield the range and resume at the next valid record.

    Records are validated on their version line, required fields, declared length, trailing CRLFs and any block digest,
    and gzip members on their checksum. Corruption inside a valid member is reported with that member's offset and
    length. The archive is read in a single pass, holding only the current record or member in memory.
    """
    start_pattern = _START_MARKER if may_be_compressed else _VERSION_LINE
    cursor, corrupt_range = _Cursor(archive), None
    while cursor.sees(1):
        offset = cursor.offset
        try:
            if (
                may_be_compressed
                and cursor.sees(len(_MEMBER_START))
                and cursor.ahead.startswith(_MEMBER_START)
            ):
                content, length = _decompress_member(cursor)
                items = recover_records(BytesIO(content), may_be_compressed=False)
            else:
                items = [_parse_record(cursor)]
                length = items[0].length
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            cursor.skip_to_next(start_pattern)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        cursor.skip(length)
        yield from (item._replace(offset=offset, length=length) for item in items)
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=cursor.offset - corrupt_range.offset)


def _decompress_member(cursor: _Cursor) -> tuple[bytearray, int]:
    """Decompress the gzip member at the cursor, returning its content and compressed length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    bytes_read = 0
    while not decompressor.eof:
        if not cursor.sees(bytes_read + 1):
            raise _CorruptRecordError("gzip member is cut short")
        chunk = cursor.ahead[bytes_read : bytes_read + _INFLATE_CHUNK_BYTES]
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        bytes_read += len(chunk)
        if max(len(content), bytes_read) > _MAX_RECORD_BYTES:
            raise _CorruptRecordError("gzip member holds more than 1 GiB")
    return content, bytes_read - len(decompressor.unused_data)


def _parse_record(cursor: _Cursor) -> Record:
    buffer = cursor.ahead
    if not (
        cursor.sees(_MAX_START_MARKER_BYTES)
        and (version := _VERSION_LINE.match(buffer))
    ):
        raise _CorruptRecordError("no version line")
    fields, offset = {}, version.end()
    while cursor.sees_line(offset) and (field := _FIELD.match(buffer, offset)):
        name = field[1].decode().lower()
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("header runs into another record")
        fields[name], offset = (
            field[2].replace(b"\r\n", b"").strip().decode(errors="replace"),
            field.end(),
        )
    if not buffer.startswith(b"\r\n", offset):
        raise _CorruptRecordError("header is malformed")
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("header lacks a required field")
    block_end = offset + 2 + int(fields["content-length"])
    if block_end > _MAX_RECORD_BYTES:
        raise _CorruptRecordError("record declares more than 1 GiB")
    if not (
        cursor.sees(block_end + len(_RECORD_END))
        and buffer.startswith(_RECORD_END, block_end)
    ):
        raise _CorruptRecordError("block does not have its declared length")
    block = bytes(buffer[offset + 2 : block_end])
    if not _digest_matches(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("block does not have its digest")
    return Record(cursor.offset, block_end + len(_RECORD_END), fields, block)


def _digest_matches(block: bytes, digest_header: str) -> bool:
    """Verify a hex or Base32 digest. Return True if the digest is missing or its algorithm is unsupported."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
