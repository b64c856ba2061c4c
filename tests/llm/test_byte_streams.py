"""Tests for byte-exact reassembly of files from chunks. All file contents are synthetic."""

import gzip
import random
import re

from levybook.llm.byte_streams import (
    BYTE_ORDER_MARK,
    ByteWindow,
    read_file_chunks,
    reassemble_files,
)


def read_reassembled_files(spark, directory):
    batches = (
        read_file_chunks(spark, str(directory), (".bin", ".bin.gz"))
        .toArrow()
        .to_batches(5)
    )
    return {
        path.removeprefix(f"file:{directory}/"): b"".join(chunks)
        for path, chunks in reassemble_files(batches)
    }


def test_arbitrary_bytes_round_trip_without_decompression(spark, tmp_path):
    rng = random.Random(0)
    contents = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"a\r\n",
        b"\r\na",
        b"a\r\r\n\r",
        b"\xff\x00",
    ]
    contents += [bytes(rng.choices(b"\r\r\n\xff", k=150_000)) for _ in range(6)]
    files = {f"{index}.bin": content for index, content in enumerate(contents)}
    files["day=1/a b%20+.bin.gz"] = gzip.compress(rng.randbytes(1 << 20))
    (tmp_path / "day=1").mkdir()
    for name, content in (files | {"empty.bin": b"", "other.txt": b"a"}).items():
        (tmp_path / name).write_bytes(content)
    assert read_reassembled_files(spark, tmp_path) == files


def test_strips_only_leading_byte_order_mark(spark, tmp_path):
    files = {"open.bin": b"a\r\n" + BYTE_ORDER_MARK, "closed.bin": b"a\r\n"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(BYTE_ORDER_MARK + content)
    assert read_reassembled_files(spark, tmp_path) == files


def test_large_file_is_chunked_within_single_partition(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "large.bin").write_bytes(b"some bytes\r\n" * 1000)
    chunks_df = read_file_chunks(
        spark, str(tmp_path / "large.bin"), (".bin", ".bin.gz")
    )
    task_counts_df = (
        chunks_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [row["count"] for row in task_counts_df.collect()] == [1000]


def test_byte_window_finds_matches_across_chunks():
    window = ByteWindow([b"..a", b"", b"b", b"c..a", b"bc."])
    pattern = re.compile(b"abc")
    assert (window.find(b"abc", 0, 4), window.skip_to(pattern, 0, 3)) == (None, 2)
    assert (window.skip_to(pattern, 3, 3), window.read(7, 99)) == (7, b"abc.")
    assert (window.skip_to(pattern, 8, 3), window.advance(11)) == (11, False)
