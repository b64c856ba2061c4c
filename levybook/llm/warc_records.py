"""Serialise WARC records (ISO 28500) and recover intact records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from levybook.llm.byte_streams import ByteWindow

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
CHECKED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
MAX_HEADER_BYTES = 1 << 20
VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
INFLATE_STEP = 1 << 14

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_LINE = re.compile(r"([!-9;-~]+):(.*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_TRANSFER_CODING = re.compile(rb"(?im)^transfer-encoding:")


@dataclass(frozen=True)
class WarcRecord:
    """A validated record and its byte range in the archive."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """An archive byte range with no valid record, and the first validation error in it."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(ValueError):
    """Raised when a record or its gzip member fails validation."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(header_value: str) -> tuple[str, bytes] | None:
    """Parse a base16 or base32 digest into (algorithm, value), or None for an unknown algorithm."""
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm not in CHECKED_DIGESTS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError("malformed digest") from error


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the block's digest and length and omitting headers set to None."""
    computed = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **computed}.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a record's block into its HTTP headers (empty if absent) and its payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return b"", block
    http_headers, _, payload = block.partition(BLANK_LINE)
    return http_headers, payload


def recover_records(
    chunks: Iterable[bytes], max_bytes: int, open_members: bool = True
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the intact records and corrupt ranges of a plain or gzipped archive, in order.

    After a validation failure, scanning resumes at the next byte, not at the corrupt record's
    declared end, and continues to the next gzip member or version line that passes validation. With
    one record per member, the results cover each byte exactly once. Multiple results from the same
    member all share its offset and length. A member whose decompressed size exceeds ``max_bytes``
    is reported as a corrupt range, as is a record whose declared block length exceeds it.

    ``chunks`` may be of any size. Only the member or record being validated is buffered.
    """
    window = ByteWindow(chunks)
    position = 0
    corrupt_range = None
    while window.advance(position):
        try:
            result = _read_at(window, position, max_bytes, open_members)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = window.skip_to(_RECORD_START, position + 1, VERSION_LINE_BYTES)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=position - corrupt_range.offset)
        items, position, corrupt_range = *result, None
        yield from items
    if corrupt_range:
        yield replace(corrupt_range, length=position - corrupt_range.offset)


def _read_at(
    window: ByteWindow, start: int, max_bytes: int, open_members: bool
) -> tuple[Iterable[WarcRecord | CorruptRange], int]:
    """Read the gzip member or plain record at ``start`` and return its items and end offset."""
    if not open_members or window.read(start, len(GZIP_MAGIC)) != GZIP_MAGIC:
        record = _parse_record(window, start, max_bytes)
        return [record], start + record.length
    content, end = _inflate(window, start, max_bytes)
    member_items = recover_records(content, max_bytes, open_members=False)
    return (
        replace(item, offset=start, length=end - start) for item in member_items
    ), end


def _inflate(window: ByteWindow, start: int, limit: int) -> tuple[list[bytes], int]:
    """Return a gzip member's content and end offset, verifying its checksum and length."""
    decompressor = zlib.decompressobj(GZIP_FRAMING)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = window.read(position, INFLATE_STEP)
        if not chunk:
            raise CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk, limit + 1))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        position = position + len(chunk)
        limit = limit - len(parts[-1])
        if limit < 0:
            raise CorruptRecordError("oversized gzip member")
    return parts, position - len(decompressor.unused_data)


def _parse_record(window: ByteWindow, start: int, max_bytes: int) -> WarcRecord:
    if not _VERSION_LINE.match(window.read(start, VERSION_LINE_BYTES)):
        raise CorruptRecordError("no version line")
    header_end = window.find(BLANK_LINE, start, MAX_HEADER_BYTES)
    if header_end is None:
        raise CorruptRecordError("unterminated headers")
    headers = _parse_headers(
        window.read(start, header_end - start)[VERSION_LINE_BYTES:]
    )
    block_start = header_end + len(BLANK_LINE)
    length = int(headers["content-length"])
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    block_end = block_start + length
    if window.read(block_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    block = window.read(block_start, length)
    _check_digest(headers, block)
    return WarcRecord(start, block_end + len(BLANK_LINE) - start, headers, block)


def _check_digest(headers: Mapping[str, str], block: bytes) -> None:
    """Verify the block digest or, if none is available, the digest of a complete payload.

    The payload digest is not checked for revisit, truncated, segmented or chunked records, because
    it may describe different bytes from those stored.
    """
    if digest := parse_digest(headers.get("warc-block-digest", "")):
        if hashlib.new(digest[0], block).digest() != digest[1]:
            raise CorruptRecordError("wrong block digest")
        return
    http_headers, payload = split_block(headers, block)
    partial_markers = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        headers["warc-type"] == "revisit"
        or partial_markers
        or _TRANSFER_CODING.search(http_headers)
    ):
        return
    digest = parse_digest(headers.get("warc-payload-digest", ""))
    if digest and hashlib.new(digest[0], payload).digest() != digest[1]:
        raise CorruptRecordError("wrong payload digest")


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, keeping the last value of duplicates."""
    lines = _HEADER_CONTINUATION.sub(" ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = list(map(_HEADER_LINE.fullmatch, lines))
    if not all(fields):
        raise CorruptRecordError("malformed header")
    names = [field[1].lower() for field in fields]
    # Truncated headers run into the next record's headers, which can duplicate required names.
    if any(names.count(name) != 1 for name in REQUIRED_HEADERS):
        raise CorruptRecordError("missing or repeated header")
    headers = {
        name: field[2].strip(" \t") for name, field in zip(names, fields, strict=True)
    }
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("wrong content length")
    return headers
