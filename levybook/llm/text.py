"""Tokenize batches of text into hashed words and shingles directly from their UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from levybook.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_ragged_bytes,
    slice_by_weight,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(chr(byte) not in WHITESPACE for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)

# Texts are processed in slices of SLICE_BYTES, counting ROW_BYTES of overhead per row.
SLICE_BYTES = 1 << 20
ROW_BYTES = 1 << 11

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices small enough to keep numpy's temporary allocations negligible."""
    return slice_by_weight(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + ROW_BYTES, slice_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, using `iter_text_slices`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]
        release_memory()


def hash_tokens(texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES) -> Ragged:
    """Return each text's 64-bit token hashes in order, lowercasing A-Z. Nulls have no tokens."""
    raw = to_ragged_bytes(texts)
    lowercased = raw.values.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[raw.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    hashes = _hash_spans(lowercased, starts, boundaries[token_runs + 1] - starts)
    return Ragged(hashes, np.searchsorted(starts, raw.offsets))


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the word tokens in each text, as defined by `WORD_AND_PUNCTUATION_BYTE_CLASSES`."""
    raw = to_ragged_bytes(texts)
    in_word = (
        np.frombuffer(
            raw.values.tobytes().translate(WORD_AND_PUNCTUATION_BYTE_CLASSES), np.uint8
        )
        == 1
    )
    after_word = np.r_[False, in_word]
    after_word[raw.offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~after_word[:-1]), raw.offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time, so most words need only one read."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_reads = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_reads)
    offsets = 8 * concat_ranges(1, extra_reads)
    tails = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(tails) + offsets.view(np.uint64)))
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def build_shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with fewer words becomes a single shingle. A text with no words has no shingles.
    """
    words = hash_tokens(texts)
    lengths = words.lengths()
    counts = np.maximum(lengths - size + 1, lengths > 0)
    # Zero-pad each text so that a short text's single shingle does not overlap the next text.
    starts = words.offsets[:-1] + size * np.arange(len(words))
    padded = np.zeros(len(words.values) + size * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    hashes = padded[:-size]
    for shift in range(1, size):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift - size]
    return Ragged(
        mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    ).tally()[0]
