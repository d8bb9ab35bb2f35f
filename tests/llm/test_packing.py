"""Tests that sequence packing preserves all tokens, leaves no gaps and groups similar documents."""

import zlib
from itertools import groupby, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from casario.llm.hilbert import hilbert_keys
from casario.llm.packing import assemble_sequences, pack_documents
from casario.llm.queries import PACKING_TOKENIZER, packed_pieces
from casario.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    decode_token_ids,
    random_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack(documents, sequence_length):
    return pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), 0, sequence_length
    )


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    odd_documents, encode
):
    pieces = collect_sorted_pieces(pack(odd_documents, 100))
    assert_contiguous(pieces, 100)
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    reassembled = []
    for piece in pieces:
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reassembled[-1][2])
        reassembled[-1][2].extend(decode_token_ids(piece.ids))
    assert to_multiset(reassembled) == to_multiset(
        (doc_id, len(encode(text)), encode(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_pieces(pack(odd_documents.repartition(3), 100)) == pieces


def test_packs_similar_documents_together(spark):
    alphabets = ["abcde", "fghij", "klmno", "pqrst"]
    rows = [
        (doc_id, random_text(doc_id, 600, alphabets[doc_id % 4]))
        for doc_id in range(200)
    ]
    pieces = collect_sorted_pieces(pack(make_documents_df(spark, rows), 1024))
    # In random order, the alphabet would change about 150 times.
    assert len(list(groupby(piece.doc_id % 4 for piece in pieces))) < 25


@pytest.mark.parametrize(("words", "padded"), [(11, 4), (12, 8)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, encode, words, padded):
    text = " ".join(["the"] * words)
    sequences_df = assemble_sequences(
        pack(make_documents_df(spark, [(5, text)]), 8), 9, 8
    )
    first, last = sorted(sequences_df.collect())
    assert (
        decode_token_ids(first.ids + last.ids) == [*encode(text), 9, 9, 9][: 8 + padded]
    )
    assert (last.n_tokens, last.doc_ids, last.offsets) == (words - 7, [5], [0])


def test_empty_input_returns_no_pieces(no_documents):
    assert pack(no_documents, 8).collect() == []


def test_packed_pieces_match_tokenizer_on_sample(spark, sample_archive, encode):
    tokens_by_doc = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in read_sample_rows(sample_archive)
    }
    pieces = collect_sorted_pieces(packed_pieces(spark, sample_archive))
    assert_contiguous(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
