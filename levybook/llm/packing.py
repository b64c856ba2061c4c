"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
)

from levybook.llm.arrays import release_memory
from levybook.llm.text import split_batches
from levybook.llm.token_ids import ID_TYPE, TokenEncoder, get_default_vocabulary

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_PER_BATCH = 512
ENCODED_BYTES = 8 << 20


@dataclass(frozen=True)
class Piece:
    """A contiguous span of token ``ids`` at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, start: int, stop: int | None = None) -> "Piece":
        """Return a slice of this piece."""
        return replace(self, start=self.start + start, ids=self.ids[start:stop])


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that keeps open windows evenly distributed across fill levels.

    ``levels[h]`` counts the open windows that hold h tokens. Each piece is assigned to the fill
    level, or new window, that minimises the sum of squared counts. This keeps gaps of every size
    available, so most windows are closed by an exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open_windows = 0
        self._at_level: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece (0 for a new window). Ties go to the fullest."""
        source_counts = self.levels[: self.capacity - size + 1]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 2 * self.levels[size:] + 1
        # Empty and full windows are not counted.
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(source_counts)
            - 1
            - int(np.argmin((removal_cost + insertion_cost)[::-1]))
        )

    def place(self, piece: Piece) -> Window | None:
        """Place a piece of at most ``capacity`` tokens; return its window if it is now full."""
        level = self.best_level(len(piece))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece)
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.levels[level] += 1
        self.open_windows += 1
        return None

    def close_all(self) -> list[Window]:
        """Close and return all open windows, fullest first."""
        occupied_levels = np.flatnonzero(self.levels)[::-1]
        return [
            self._take(level)
            for level in np.repeat(occupied_levels, self.levels[occupied_levels])
        ]

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._at_level[level].pop()


def fill_gaps(windows: Iterable[Window], capacity: int) -> Iterator[Window]:
    """Split the last windows to fill gaps in the first, leaving at most one partially filled."""
    pending_windows, donor_pieces = deque(windows), []
    while pending_windows or donor_pieces:
        window = pending_windows.popleft() if pending_windows else []
        gap = capacity - sum(map(len, window))
        while gap and (donor_pieces or pending_windows):
            donor_pieces = donor_pieces or pending_windows.pop()
            piece = donor_pieces.pop()
            if len(piece) > gap:
                donor_pieces.append(piece.part(gap))
            window.append(piece.part(0, gap))
            gap -= len(window[-1])
        yield window


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_open: int, cut_to_fill: bool
) -> Iterator[Window]:
    """Pack a stream of documents, splitting oversized ones into full windows and a remainder."""
    packer = SumOfSquaresPacker(capacity)

    def flush_windows() -> Iterable[Window]:
        return (
            fill_gaps(packer.close_all(), capacity)
            if cut_to_fill
            else packer.close_all()
        )

    for document in documents:
        for start in range(0, len(document), capacity):
            if full_window := packer.place(document.part(start, start + capacity)):
                yield full_window
        if packer.open_windows >= max_open:
            yield from flush_windows()
    yield from flush_windows()


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_open: int = 4096,
    cut_to_fill: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and pack the token ids into sequences.

    Returns one row per sequence with its ``sequence_id``, unpadded ``token_ids`` (at most
    ``capacity`` little-endian unsigned 32-bit integers) and ``pieces``: ``doc_id``, ``start`` in
    the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.

    Each partition is packed online by a `SumOfSquaresPacker`, with no shuffle. Open windows are
    flushed at the end of the partition and whenever their count reaches ``max_open``. With
    ``cut_to_fill``, the emptiest are then split to fill gaps in the others; without it, only
    documents longer than ``capacity`` are split. The output depends on row order, so use a
    materialized table as input for reproducible results.

    Null text is treated as empty and takes one token, and invalid UTF-8 bytes become U+FFFD. Null
    ids are preserved. Duplicate rows are packed separately. ``vocabulary_path`` points to a
    ``tokenizers`` file on the machine that submits the job.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary_json = Path(vocabulary_path or get_default_vocabulary()).read_text(
        encoding="utf-8"
    )
    eos_suffix = np.array([eos_token_id], ID_TYPE)

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in split_batches(batches, ENCODED_BYTES):
            encoder = encoder or TokenEncoder(vocabulary_json)
            encoded = encoder.encode(batch["text"])
            for index, doc_id in enumerate(batch["doc_id"].to_pylist()):
                token_ids = np.concatenate([encoded.row(index), eos_suffix])
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_stream(
            tokenize_documents(batches), capacity, max_open, cut_to_fill
        )
        while window_batch := list(islice(windows, SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(window_batch)
        release_memory()

    piece_schema = ", ".join(f"`{name}` long" for name in PIECE_FIELDS)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sequences = texts.mapInArrow(
        pack_partition, f"token_ids binary, pieces array<struct<{piece_schema}>>"
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def _build_sequence_batch(windows: list[Window]) -> pa.RecordBatch:
    def iter_piece_metadata(window: Window) -> Iterator[tuple]:
        offset = 0
        for piece in window:
            yield piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset
            offset += len(piece)

    piece_type = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
    return pa.record_batch(
        {
            "token_ids": [
                b"".join(piece.ids for piece in window) for window in windows
            ],
            "pieces": pa.array(
                [list(iter_piece_metadata(window)) for window in windows],
                pa.list_(piece_type),
            ),
        }
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output to one row per piece.

    Each row has the ``sequence_id`` and the piece's own slice of ``token_ids``.
    """
    bytes_per_token = ID_TYPE.itemsize
    piece_token_ids = expr(
        f"substring(token_ids, int(`offset`) * {bytes_per_token} + 1, int(length) * {bytes_per_token})"
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", piece_token_ids)
