"""Write pages to ``.warc.gz`` web archives and recover records from possibly corrupt archives.

Reads and writes use Spark's built-in file sources, so they work on any storage Spark supports,
and a failed or re-executed task leaves no partial or duplicate archive.
"""

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from levybook.llm.byte_streams import read_file_chunks, reassemble_files
from levybook.llm.text import iter_text_slices
from levybook.llm.warc_records import (
    GZIP_FRAMING,
    CorruptRecordError,
    CorruptRange,
    WarcRecord,
    format_record,
    format_digest,
    parse_digest,
    recover_records,
    split_block,
)
from levybook.operators.joins import build_lookup_table
from levybook.storage.files import drafts_in
from levybook.storage.scratch import WorkingTable, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_DELIMITERS = ":/?#[]@!$&'()*+,;=%"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BATCH_BYTES = 8 << 20

ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\b")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_archive: int = 20_000,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    The payload is the UTF-8 encoded HTML, and each record is a separate gzip member. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    the response, and the rest are revisit records that reference it and have no payload. The
    directory is committed atomically. Raises `FileExistsError` if it already has content.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Invalid URI
    characters are percent-encoded. A page with a null id is always a response and is never
    referenced by a revisit. Duplicate rows each get a record with the same type and record id.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"], BATCH_BYTES):
                records = (
                    _build_page_record(**page, date=date)
                    for page in batch[row_slice].to_pylist()
                )
                yield pa.record_batch(
                    {
                        "line": [
                            _gzip_for_text_writer(r, compression_level) for r in records
                        ]
                    }
                )

    parent_dir = posixpath.dirname(output_dir.rstrip("/")) or "."
    with drafts_in(
        pages.sparkSession, parent_dir
    ) as staging, WorkingTable() as digest_table:
        if staging.any_name_in(output_dir):
            raise FileExistsError(f"{output_dir} already has content")
        df = _with_originals(pages, min_revisit_bytes, digest_table)
        writer = (
            df.mapInArrow(serialise, "line binary").selectExpr("string(line)").write
        )
        writer.option("maxRecordsPerFile", records_per_archive).text(
            staging.path, "none", "\0"
        )
        for i, name in enumerate(staging.names_in(staging.path, "part-")):
            staging.publish(
                f"{staging.path}/{name}", f"{staging.path}/pages-{i:06}.warc.gz"
            )
        staging.publish(staging.path, output_dir)


def _with_originals(
    pages: DataFrame, min_revisit_bytes: int, digest_table: WorkingTable
) -> DataFrame:
    """Add an ``original`` column with the page id that each revisit references.

    Only digests are aggregated; full pages are joined by id.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("digest", unhex(sha1("payload")))
    eligible_df = df.where(length("payload") >= min_revisit_bytes)
    digests_df = digest_table.store(eligible_df.select("page_id", "digest"))
    originals_df = build_lookup_table(
        digests_df, ["digest"], F.max("page_id").alias("original")
    )
    revisits_df = (
        digests_df.join(originals_df, "digest").where("page_id != original").distinct()
    )
    return df.join(revisits_df, ["page_id", "digest"], "left")


def _make_record_id(page_id: int | None, digest: bytes, url: str = "") -> str:
    """Build a deterministic record id that a revisit can derive without reading the response."""
    name = f"{url if page_id is None else page_id}/{digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(
    page_id: int | None,
    digest: bytes,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    target_uri = quote(url or "about:blank", safe=URI_DELIMITERS)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, target_uri),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = HTTP_HEAD % len(payload)
    if original is None:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "Refers-To-Page-ID": original,
    }
    return format_record(headers | revisit_headers, http_headers)


def _gzip_for_text_writer(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero for records under
    16 MiB. For larger records, an empty gzip member is appended so the last byte is still zero.
    """
    member = zlib.compress(record, level, GZIP_FRAMING)
    if member[-1]:
        member += zlib.compress(b"", level, GZIP_FRAMING)
    return member[:-1]


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 512 << 20
) -> DataFrame:
    """Read the archives at ``path`` as one `ENTRY_SCHEMA` row per intact record or corrupt range.

    Corrupt data never fails the job; see `recover_records`. A corrupt range populates only
    ``archive``, ``offset``, ``length`` and ``damage`` (the failure reason). ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) describe the full payload. Revisits have no payload, so these
    values come from their headers. Offsets exclude any byte order mark at the start of a file.

    Each archive is streamed through a single task regardless of size. The task buffers one batch of
    bytes plus the gzip member or record being validated. A member or record larger than
    ``max_member_bytes`` is reported as a corrupt range.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for archive, chunks in reassemble_files(batches):
            for item in recover_records(chunks, max_member_bytes):
                location = {
                    "archive": archive,
                    "offset": item.offset,
                    "length": item.length,
                }
                entries.append(location | _describe(item))
                buffered_bytes += len(entries[-1].get("payload", b"")) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
                    entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)

    chunks_df = read_file_chunks(spark, path, (".warc", ".warc.gz"))
    return chunks_df.mapInArrow(parse_archives, from_arrow_schema(ENTRY_SCHEMA))


def get_intact_records(entries_df: DataFrame) -> DataFrame:
    """Filter the output of `read_archives` to intact records."""
    return entries_df.where("damage IS NULL").drop("damage")


def get_quarantine_log(entries_df: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges that `read_archives` skipped, with the reason for each."""
    return entries_df.where("damage IS NOT NULL").select(
        "archive", "offset", "length", "damage"
    )


def find_orphaned_revisits(entries_df: DataFrame) -> DataFrame:
    """Find revisits whose payload is not in any intact record, i.e. pages lost to corruption.

    Revisits without a SHA-1 digest cannot be matched and are also included. Returns ``archive``,
    ``offset``, ``page_id``, ``url``, ``refers_to`` and ``payload_digest``. The archives are read
    once, and payloads are never shuffled.
    """
    output_columns = [
        "archive",
        "offset",
        "page_id",
        "url",
        "refers_to",
        "payload_digest",
    ]
    records_df = materialize(
        get_intact_records(entries_df).select("record_type", *output_columns)
    )
    originals_df = records_df.where("record_type != 'revisit'")
    digests_df = build_lookup_table(
        originals_df, ["payload_digest"], count("*").alias("holders")
    )
    revisits_df = records_df.where("record_type = 'revisit'")
    return revisits_df.join(digests_df, "payload_digest", "left_anti").select(
        output_columns
    )


def _describe(item: WarcRecord | CorruptRange) -> dict[str, object]:
    if isinstance(item, CorruptRange):
        return {"damage": item.reason}
    headers = item.headers
    http_headers, payload = split_block(headers, item.block)
    entry = {
        "record_type": headers["warc-type"],
        "page_id": _parse_long(headers.get("page-id", "")),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_long(headers.get("refers-to-page-id", "")),
        "headers": list(headers.items()),
    }
    if headers["warc-type"] != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        return entry | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    if length_match := _CONTENT_LENGTH.search(http_headers):
        entry["payload_bytes"] = int(length_match[1])
    with suppress(CorruptRecordError):
        declared_digest = parse_digest(headers.get("warc-payload-digest", ""))
        if declared_digest and declared_digest[0] == "sha1":
            entry["payload_digest"] = declared_digest[1].hex()
    return entry


def _parse_long(text: str) -> int | None:
    is_valid = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None
