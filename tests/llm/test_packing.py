import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mastwatch.llm.packing import BestFitPacker, Piece, pack_documents
from mastwatch.llm.settings import load_word_encoder
from mastwatch.llm.tokens import TokenEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

EDGE_CASE_TEXT = (
    "It's DON'T é ́a ΟΔΟΣ İstanbul 12.5% a<|endoftext|>b  wide\u0085gap\x1cend 日本語"
)


def reference_token_ids(texts, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    ]


def test_per_word_and_full_text_encoding_match_reference_tokenizer():
    texts = [EDGE_CASE_TEXT, *EDGE_CASE_TEXTS[:-1], EDGE_CASE_TEXT]
    full_text_encoder = TokenEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2
    )
    for encoder, expected in (
        (load_word_encoder(), reference_token_ids(texts)),
        (full_text_encoder, reference_token_ids(texts, "byte_bpe_50k.json")),
    ):
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == expected


def test_word_cache_reset_does_not_change_token_ids():
    encoder = TokenEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        2,
        by_word=True,
        cached_words=64,
    )
    texts = [" ".join(random_words(300, seed, 400)) for seed in range(6)]
    assert [
        np.frombuffer(*encoder.encode(pa.array([text])), "<u4").tolist()
        for text in texts
    ] == reference_token_ids(texts)


def test_packer_chooses_best_fit_and_closes_fullest_window():
    packed = BestFitPacker(capacity=10, open_windows=2, max_padding=10).pack(
        make_pieces([6, 7, 2, 5, 4])
    )
    assert [[piece.doc_id for piece in pieces] for pieces, _ in packed] == [
        [1, 2],
        [0, 4],
        [3],
    ]


@given(st.lists(st.integers(1, 200), max_size=40), st.integers(1, 4), st.integers(0, 5))
def test_every_token_is_packed_exactly_once_and_padding_is_bounded(
    lengths, open_windows, max_padding
):
    packer = BestFitPacker(64, open_windows, max_padding)
    first_pass = list(packer.pack(make_pieces(lengths)))
    assert sum(is_leftover for _, is_leftover in first_pass) <= open_windows
    sequences = [pieces for pieces, is_leftover in first_pass if not is_leftover]
    sequences += packer.merge(
        [piece for pieces, is_leftover in first_pass if is_leftover for piece in pieces]
    )
    for size in (sum(piece.length for piece in pieces) for pieces in sequences):
        assert 64 - max_padding <= size <= 64 or size in (1, 2, 4, 8, 16, 32)
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(piece for pieces in sequences for piece in pieces):
        assert piece.length and 4 * piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {piece.doc_id: piece.ids for piece in make_pieces(lengths)}


def test_documents_round_trip_through_contiguous_sequences(spark):
    texts = [
        EDGE_CASE_TEXT,
        *EDGE_CASE_TEXTS[:-1],
        " ".join(random_words(9000, 0)),
        *(" ".join(random_words(size, size)) for size in range(1, 300, 3)),
    ]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, texts)),
        load_word_encoder(),
        BestFitPacker(256, 4),
    ).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and 4 * piece.length == len(
            piece.token_ids
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(reference_token_ids(texts)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        248 <= size <= 256 or size & size - 1 == 0 for size in sequence_lengths.values()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_df(
        spark, [("a", None), ("a", None), (None, "")], "doc_id string, text string"
    )
    assert collect_sorted_rows(
        pack_documents(docs, load_word_encoder()), "doc_id", "length"
    ) == [("a", 1), ("a", 1), (None, 1)]
    assert pack_documents(documents(spark, []), load_word_encoder()).collect() == []
