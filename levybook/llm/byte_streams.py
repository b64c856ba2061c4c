"""Stream files of any size into tasks with bounded memory, from any storage Spark supports.

Spark's binary file source loads a whole file into one row and is limited to 2 GiB. The text source
streams, so it is used here to split raw bytes on a two-byte separator for the task to reassemble.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# CRLF terminates WARC header lines and occurs about every 64 KiB in compressed data.
SEPARATOR = b"\r\n"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Config keys for the suffix Hadoop's PassthroughCodec handles. The shaded client renames the key.
SUFFIX_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_file_chunks(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Recursively read files matching ``suffixes`` from ``path`` as chunks for `reassemble_files`.

    Registering a pass-through codec for each suffix stops Spark from decompressing or splitting
    the files, so all chunks of a file reach one task, in order.
    """

    def read_by_suffix(suffix: str) -> DataFrame:
        codec_options = {
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            **dict.fromkeys(SUFFIX_SETTINGS, suffix),
        }
        lines = spark.read.options(**codec_options).text(
            path,
            lineSep=SEPARATOR.decode(),
            pathGlobFilter=f"*{suffix}",
            recursiveFileLookup=True,
        )
        return lines.selectExpr(
            "_metadata.file_path",
            "if(_metadata.file_block_length = _metadata.file_size, _metadata.file_size,"
            " raise_error('Split in spite of its codec: ' || _metadata.file_path)) AS file_size",
            "binary(value) AS piece",
        )

    return reduce(DataFrame.union, map(read_by_suffix, suffixes))


def reassemble_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte chunks of each file in a partition of `read_file_chunks`.

    Empty files are skipped. A leading byte order mark is omitted because Spark strips it.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    for (uri, size), file_rows in groupby(rows, itemgetter(0, 1)):
        yield unquote(uri), _restore_separators(map(itemgetter(2), file_rows), size)


def _restore_separators(
    segments: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Reinsert separators. A trailing separator can only be inferred from the file size."""
    for index, segment in enumerate(segments):
        chunk = SEPARATOR + segment if index else segment
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes in (len(SEPARATOR), len(BYTE_ORDER_MARK + SEPARATOR)):
        yield SEPARATOR


class ByteWindow:
    """A sliding buffer over a chunked file, addressed by offset. Holds only the range in use."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._first = 0

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, or fewer at EOF."""
        self._reaches(start + length)
        return bytes(self._held[start - self._first : start - self._first + length])

    def find(self, target: bytes, start: int, max_bytes: int) -> int | None:
        """Return the first offset of ``target`` within ``max_bytes`` from ``start``, or None."""
        self._reaches(start + max_bytes)
        index = self._held.find(
            target, start - self._first, start - self._first + max_bytes
        )
        return None if index < 0 else self._first + index

    def advance(self, offset: int) -> bool:
        """Discard the bytes before ``offset`` and return whether any data remains."""
        has_more = self._reaches(offset + 1)
        del self._held[: offset - self._first]
        self._first = offset
        return has_more

    def skip_to(
        self, pattern: re.Pattern[bytes], start: int, max_match_length: int
    ) -> int:
        """Return the offset of the next match or of EOF, discarding bytes as the scan advances."""
        self.advance(start)
        while not (match := pattern.search(self._held)):
            end = self._first + len(self._held)
            if not self._reaches(end + 1):
                return end
            self.advance(max(self._first, end - max_match_length))
        return self._first + match.start()

    def _reaches(self, end: int) -> bool:
        while self._first + len(self._held) < end:
            if (chunk := next(self._chunks, None)) is None:
                return False
            self._held += chunk
        return True
