"""Tests for token encoding, sum-of-squares bin packing, and the document packing round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from levybook.llm.packing import Piece, SumOfSquaresPacker, pack_documents, pack_stream
from levybook.llm.queries import with_checksums
from levybook.llm.token_ids import ID_TYPE, TokenEncoder, get_default_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aé×Ω漢😀1.'",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids = encoder.encode(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        assert (
            ids.row(index).tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_encoding_matches_reference_tokenizer_across_full_vocabulary(encoders):
    (encoder, tokenizer), rng = encoders, random.Random(1)
    shuffled_ids = rng.sample(
        range(tokenizer.get_vocab_size()), tokenizer.get_vocab_size()
    )
    texts = [
        tokenizer.decode(shuffled_ids[start::100], skip_special_tokens=False)
        for start in range(100)
    ]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    expected = [token_id for encoding in encodings for token_id in encoding.ids]
    assert encoder.encode(pa.array(texts)).values.tolist() == expected


def pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.zeros(size, ID_TYPE))
        for doc_id, size in enumerate(sizes)
    ]


def test_placement_minimizes_sum_of_squares():
    rng, packer, fill_counts = random.Random(2), SumOfSquaresPacker(20), Counter()

    def counts_after_placement(level, size):
        updated = fill_counts - Counter([level]) + Counter([level + size])
        return Counter({fill: count for fill, count in updated.items() if fill < 20})

    for piece in pieces(rng.randint(1, 20) for _ in range(2000)):
        size = len(piece)
        candidates = [level for level in [0, *fill_counts] if level + size <= 20]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in counts_after_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best
        assert bool(packer.place(piece)) == (best + size == 20)
        fill_counts = counts_after_placement(best, size)
    assert packer.open_windows == fill_counts.total()


def test_packing_without_splitting_wastes_under_one_percent():
    rng = random.Random(3)
    sizes = [rng.randint(1, 200) for _ in range(20_000)]
    windows = list(pack_stream(pieces(sizes), 256, max_open=4096, cut_to_fill=False))
    assert sum(map(len, windows)) == len(sizes)
    assert 256 * len(windows) < 1.01 * sum(sizes)


def test_open_windows_stay_bounded_when_no_pieces_fit_together():
    def generate_pieces():
        for index, piece in enumerate(pieces([70] * 1000)):
            assert 70 * index - sum(window_lengths) <= 100 * 50
            yield piece

    window_lengths = []
    for window in pack_stream(generate_pieces(), 100, max_open=50, cut_to_fill=True):
        window_lengths.append(sum(map(len, window)))
    assert window_lengths == [100] * 700


def test_documents_round_trip_through_packed_sequences(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(seed, 3 * seed) for seed in range(120))]
        )
    )
    sequences_df = pack_documents(make_documents_df(spark, texts.items()), capacity=256)
    rows = with_checksums(sequences_df).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.ids_crc32) == (
            len(ids_by_doc[row.doc_id]),
            zlib.crc32(row.token_ids),
        )
        ids_by_doc[row.doc_id] += np.frombuffer(row.token_ids, ID_TYPE).tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            sequence_lengths[row.sequence_id],
            len(ids_by_doc[row.doc_id]),
        )
        sequence_lengths[row.sequence_id] += row.length

    encode = Tokenizer.from_file(get_default_vocabulary()).encode
    assert ids_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 256 for length in sequence_lengths.values()) <= 3


def test_packs_duplicate_rows_and_null_ids(spark):
    sequences_df = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)], partitions=1)
    )
    (sequence,) = sequences_df.collect()
    assert Counter((piece.doc_id, piece.length) for piece in sequence.pieces) == {
        (1, 2): 2,
        (None, 1): 1,
    }
