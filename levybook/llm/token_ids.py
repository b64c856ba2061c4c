"""Encode batches of text as token ids, using a ``tokenizers`` vocabulary file."""

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from levybook.llm.arrays import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
)
from levybook.llm.text import iter_text_slices

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
SELF_MAPPED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 bytes of ASCII text and of Latin, Greek and Cyrillic letters, whose character classes are
# the same in every Unicode version.
PLAIN_BYTES = bytes(
    [*b"\t\n\r", *range(0x20, 0xC0), *range(0xC3, 0xC9), *range(0xCE, 0xD2)]
)
MAX_PLAIN_CHUNK_LENGTH = 256


def get_default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def get_merge_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = vocabulary["model"]
    pre_tokenizer = vocabulary["pre_tokenizer"] or {}
    unsupported = [
        vocabulary["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            " " in token["content"] or token["rstrip"]
            for token in vocabulary["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(SELF_MAPPED_BYTES)), 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, [*SELF_MAPPED_BYTES, *byte_decoder]), *merged_tokens]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return dict(
        zip((token.translate(byte_decoder).encode("latin-1") for token in tokens), ids)
    )


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Byte-level BPE never merges a visible character with a following space, so texts are split at
    those spaces and each distinct chunk in a batch is encoded once. Chunks of `PLAIN_BYTES` are
    encoded in a single ``tiktoken`` call with the same merge ranks; the rest fall back to the
    original tokenizer. For any other tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, vocabulary_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = json.loads(vocabulary_json)
        self._merger = None
        if ranks := get_merge_ranks(vocabulary):
            self._merger = tiktoken.Encoding(
                "chunks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_lengths[list(ranks.values())] = list(map(len, ranks))
            prefixes = {
                token["content"].encode()[0] for token in vocabulary["added_tokens"]
            }
            self._unusual = bytes(
                byte in prefixes or byte not in PLAIN_BYTES for byte in range(256)
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text produces an empty sequence."""
        raw = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        if self._merger:
            is_boundary[:-1] = _follows_visible_char(raw.values)[:-1] & (
                raw.values == 0x20
            )
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(raw.values, boundaries).dictionary_encode()
        ids = to_ragged_bytes(self._ids_of(chunks.dictionary).take(chunks.indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, raw.offsets)] // ID_TYPE.itemsize
        )
        return Ragged(ids.values.view(ID_TYPE), offsets)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids packed into one binary value."""
        if not self._merger:
            return self._tokenize(chunks)
        raw = to_ragged_bytes(chunks)
        is_plain = (raw.values[raw.offsets[:-1]] == 0x20) & (
            raw.lengths() <= MAX_PLAIN_CHUNK_LENGTH
        )
        is_plain &= _follows_visible_char(raw.values)[raw.offsets[1:]]
        fallback_offsets = np.flatnonzero(
            np.frombuffer(raw.values.tobytes().translate(self._unusual), bool)
        )
        is_plain[np.searchsorted(raw.offsets, fallback_offsets, "right") - 1] = False
        parts = [
            self._merge(chunks.filter(is_plain)),
            self._tokenize(chunks.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(parts[0]) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _merge(self, chunks: pa.Array) -> pa.Array:
        """Encode the concatenated chunks in a single ``tiktoken`` call.

        Each chunk starts with a space and ends with a visible character, so no token spans chunks.
        """
        raw = to_ragged_bytes(chunks)
        ids = self._merger.encode_to_numpy(
            raw.values.tobytes().decode(), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), raw.offsets
        )
        return to_binary_array(ids.astype(ID_TYPE), token_offsets * ID_TYPE.itemsize)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        packed_ids = []
        for row_slice in iter_text_slices(chunks):
            texts = chunks[row_slice].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            packed_ids.extend(
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            )
        return pa.array(packed_ids, pa.binary())


def _follows_visible_char(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets, including the end, that follow printable ASCII or U+00C0 to U+07FF."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:] = (data > 0x20) & (data < 0x7F)
    mask[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return mask
