"""Tests for lossless WARC round trips and corruption recovery. All corruption is synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import accumulate, chain, repeat

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from levybook.llm.warc import (
    get_intact_records,
    find_orphaned_revisits,
    get_quarantine_log,
    read_archives,
    write_archives,
)
from levybook.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    format_record,
    recover_records,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.support.compare import collect_by_key, collect_sorted

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
)
SIZE_LIMIT_BYTES = 1 << 20


def record(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return format_record(headers, block)


BLOCKS = [random_text(seed, 40).encode() for seed in range(12)]
PLAIN_RECORDS = [record(block) for block in BLOCKS]
GZIPPED_RECORDS = [
    gzip.compress(record_bytes, mtime=0) for record_bytes in PLAIN_RECORDS
]


def collect_parse_results(*chunks, limit=SIZE_LIMIT_BYTES):
    entries = recover_records(chunks, limit)
    return [
        entry.reason if isinstance(entry, CorruptRange) else entry.block
        for entry in entries
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"stray \x1f\x8b\x08 bytes WARC/1.0\r\n", "no version line"),
        (
            PLAIN_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 1"),
            "wrong content length",
        ),
        (
            PLAIN_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"),
            "wrong content length",
        ),
        (PLAIN_RECORDS[1].replace(BLOCKS[1], BLOCKS[1].upper()), "wrong block digest"),
        (PLAIN_RECORDS[1].replace(b"sha1:", b"sha1:!"), "malformed digest"),
        (PLAIN_RECORDS[1].replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (PLAIN_RECORDS[1][:25], "missing or repeated header"),
        (PLAIN_RECORDS[1][:-30], "wrong content length"),
        (GZIPPED_RECORDS[1][:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(bytes(2 * SIZE_LIMIT_BYTES)), "oversized gzip member"),
        (
            PLAIN_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 99999"),
            "oversized record",
        ),
    ],
)
def test_quarantines_corrupt_range_and_recovers_subsequent_records(damaged, reason):
    assert collect_parse_results(
        GZIPPED_RECORDS[0], damaged, PLAIN_RECORDS[2], GZIPPED_RECORDS[3]
    ) == [BLOCKS[0], reason, *BLOCKS[2:4]]


@pytest.mark.parametrize("units", [PLAIN_RECORDS, GZIPPED_RECORDS])
@pytest.mark.parametrize("seed", range(30))
def test_random_corruption_loses_only_affected_records(units, seed):
    rng, parts = random.Random(seed), list(units)
    corrupted_indices = rng.sample(range(len(parts)), 4)
    for index in corrupted_indices:
        start = rng.randrange(len(parts[index]))
        stop = start + rng.randrange(1, 99)
        parts[index] = parts[index][:start] + rng.randbytes(seed) + parts[index][stop:]
    archive = b"".join(parts)
    entries = list(recover_records([archive], SIZE_LIMIT_BYTES))
    for size in (1, 7, 500):
        chunks = (
            archive[start : start + size] for start in range(0, len(archive), size)
        )
        assert list(recover_records(chunks, SIZE_LIMIT_BYTES)) == entries
    recovered = {entry.block for entry in entries if isinstance(entry, WarcRecord)}
    assert (
        set(BLOCKS) - {BLOCKS[index] for index in corrupted_indices}
        <= recovered
        <= set(BLOCKS)
    )
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert boundaries == [*(entry.offset for entry in entries), sum(map(len, parts))]


def test_memory_stays_bounded_for_large_archives_and_corrupt_ranges():
    large_record = record(bytes(100_000))
    chunks = chain(
        repeat(large_record, 300), repeat(bytes(100_000), 300), [large_record]
    )
    tracemalloc.start()
    try:
        type_counts = Counter(map(type, recover_records(chunks, SIZE_LIMIT_BYTES)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert type_counts == {WarcRecord: 301, CorruptRange: 1}
    assert peak_bytes < 5 * SIZE_LIMIT_BYTES


def test_parses_truncated_and_single_member_gzip_archives():
    assert collect_parse_results(GZIPPED_RECORDS[0], GZIPPED_RECORDS[1][:-1]) == [
        BLOCKS[0],
        "truncated gzip member",
    ]
    archive = gzip.compress(PLAIN_RECORDS[0] + b"noise" + PLAIN_RECORDS[1])
    assert collect_parse_results(archive) == [BLOCKS[0], "no version line", BLOCKS[1]]


def test_archive_nested_in_intact_record_is_treated_as_payload():
    assert collect_parse_results(record(PLAIN_RECORDS[0] + GZIPPED_RECORDS[1])) == [
        PLAIN_RECORDS[0] + GZIPPED_RECORDS[1]
    ]


def test_accepts_folded_mixed_case_headers_and_hex_digests():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    head = b"WARC/1.0\r\nwarc-type:\r\n  metadata\r\nWARC-RECORD-ID: <a>\r\nWARC-Date: 2024\r\n"
    tail = (
        b"WARC-Block-Digest: SHA256:%s\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n" % digest
    )
    (entry,) = recover_records([head + tail], SIZE_LIMIT_BYTES)
    assert (entry.headers["warc-type"], entry.block) == ("metadata", b"abc")


def with_payload_digest_only(body, kind=b"response", warc_header=b"", http_header=b""):
    """Build a record that declares the payload digest of ``abc``, regardless of ``body``."""
    block = b"HTTP/1.1 200 OK\r\n%s\r\n%s" % (http_header, body)
    base_headers = (
        b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2024\r\n"
        % kind
    )
    digest_header = (
        b"WARC-Payload-Digest: sha1:%s\r\n" % hashlib.sha1(b"abc").hexdigest().encode()
    )
    content_headers = (
        b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n" % len(block)
    )
    return (
        base_headers
        + warc_header
        + digest_header
        + content_headers
        + block
        + b"\r\n\r\n"
    )


def test_falls_back_to_payload_digest_when_block_digest_is_missing():
    intact, corrupted = map(with_payload_digest_only, (b"abc", b"abd"))
    assert collect_parse_results(corrupted, intact) == [
        "wrong payload digest",
        b"HTTP/1.1 200 OK\r\n\r\nabc",
    ]


@pytest.mark.parametrize(
    "body, form",
    [
        (b"", {"kind": b"revisit"}),
        (b"ab", {"warc_header": b"WARC-Truncated: length\r\n"}),
        (b"ab", {"warc_header": b"WARC-Segment-Number: 1\r\n"}),
        (b"3\r\nabc\r\n0\r\n\r\n", {"http_header": b"Transfer-Encoding: chunked\r\n"}),
    ],
)
def test_payload_not_stored_verbatim_is_treated_as_intact(body, form):
    (entry,) = recover_records(
        [with_payload_digest_only(body, **form)], SIZE_LIMIT_BYTES
    )
    assert isinstance(entry, WarcRecord)


def round_trip(spark, tmp_path, rows, **options):
    pages_df = make_df(spark, PAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["payload", "digest"], lit(0))
    )
    write_archives(pages_df, str(tmp_path / "archives"), **options)
    entries_df = read_archives(spark, str(tmp_path / "archives"))
    assert not collect_sorted(get_quarantine_log(entries_df))
    return get_intact_records(entries_df)


def test_edge_case_pages_round_trip_losslessly_through_standard_gzip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, PLAIN_RECORDS[0].decode(), "\r\n\r\n", "y" * 17_000_000]
    urls = [
        None,
        "",
        "http://a.example/é \r\nPage-ID: 9",
        *["http://b.example/?q=%20"] * 9,
    ]
    records_by_id = collect_by_key(
        round_trip(spark, tmp_path, zip(range(99), texts, urls)), "page_id"
    )
    for page_id, text in enumerate(texts):
        payload = (text or "").encode()
        row = records_by_id[page_id]
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
    escaped_url = "http://a.example/%C3%A9%20%0D%0APage-ID:%209"
    assert [records_by_id[page_id].url for page_id in range(4)] == [
        *["about:blank"] * 2,
        escaped_url,
        urls[3],
    ]
    files = tmp_path.glob("archives/*.warc.gz")
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(texts)


def test_duplicate_1000_byte_payloads_become_revisits_of_last_page(spark, tmp_path):
    large_html, small_html = "é" * 500, "e" * 999
    rows = [
        (None, large_html),
        (1, large_html),
        (1, large_html),
        (2, large_html),
        (3, large_html),
        (4, small_html),
        (5, small_html),
    ]
    records_df = round_trip(spark, tmp_path, rows, records_per_archive=2)
    assert collect_sorted(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "response", None, 1000),
        *((page_id, "revisit", 3, 1000) for page_id in (1, 1, 2)),
        (3, "response", None, 1000),
        (4, "response", None, 999),
        (5, "response", None, 999),
    ]
    revisit, response = (
        records_df.where("page_id IN (2, 3)").orderBy("page_id").collect()
    )
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert (revisit.payload, revisit.payload_digest) == (None, response.payload_digest)
    with pytest.raises(FileExistsError):
        round_trip(spark, tmp_path, rows)


def test_quarantine_log_reports_file_and_byte_range(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][9:] + GZIPPED_RECORDS[2]
    )
    (tmp_path / "b.warc").write_bytes(PLAIN_RECORDS[3])
    (tmp_path / "empty.warc").touch()
    entries_df = read_archives(spark, str(tmp_path))
    assert {row.payload for row in get_intact_records(entries_df).collect()} == {
        BLOCKS[0],
        *BLOCKS[2:4],
    }
    assert collect_sorted(get_quarantine_log(entries_df)) == [
        (
            f"file:{tmp_path}/a.warc.gz",
            len(GZIPPED_RECORDS[0]),
            len(GZIPPED_RECORDS[1]) - 9,
            "no version line",
        )
    ]


def test_corrupt_response_orphans_only_its_own_revisits(spark, tmp_path):
    rows = [(page_id, "ab"[page_id // 3] * 1000) for page_id in range(6)]
    (response,) = round_trip(spark, tmp_path, rows).where("page_id = 2").collect()
    assert not collect_sorted(
        find_orphaned_revisits(read_archives(spark, str(tmp_path / "archives")))
    )
    (tmp_path / "damaged").mkdir()
    for file in tmp_path.glob("archives/*.warc.gz"):
        content = bytearray(file.read_bytes())
        if response.archive.endswith(file.name):
            content[response.offset + response.length - 5] ^= 1
        (tmp_path / "damaged" / file.name).write_bytes(content)
    orphans_df = find_orphaned_revisits(read_archives(spark, str(tmp_path / "damaged")))
    assert collect_sorted(orphans_df, "page_id", "refers_to") == [(0, 2), (1, 2)]
