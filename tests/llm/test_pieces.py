"""Tests that token ids, source spans and decoded text match the sentencepiece library."""

from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from casario.llm.normalization import Normalizer
from casario.llm.pieces import decode_pieces, encode_pieces
from casario.llm.queries import PIECE_MODEL, piece_digests
from casario.llm.vocabularies import PieceModel, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    read_sample_rows,
)

# Characters that normalization drops, expands, maps to spaces or composes with the previous one.
EDGE_CASE_CHARS = (
    "ae A▁\t\n\x01\u00a0¨\u0301\u0323\u0302\u200b\u3000ﬁ㈱ｶﾞ\u1100\u1161\u11a8ﷺ😀"
)


@pytest.fixture(scope="module", params=["identity", "nmt_nfkc", "nfkc_cf"])
def model_file(request, tmp_path_factory):
    """Return the public model file, unchanged or with one of two built-in normalization rules."""
    original_path = get_tokenizer_path(PIECE_MODEL)
    if request.param == "identity":
        return original_path
    spec = SentencePieceNormalizer(
        rule_name=request.param,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=request.param == "nmt_nfkc",
    ).serialized_normalizer_spec()
    # An appended protobuf field overrides the earlier one; its length is a three-byte varint.
    length_prefix = bytes(
        (len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14)
    )
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(original_path.read_bytes() + b"\x1a" + length_prefix + spec)
    return path


@cache
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@cache
def normalizer(model_file):
    return Normalizer(PieceModel.read(model_file))


def byte_offsets(text):
    offsets = [0]
    for character in text:
        offsets.append(offsets[-1] + len(character.encode()))
    return offsets


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=st.text(EDGE_CASE_CHARS, max_size=12) | st.text(max_size=12))
def test_normalized_text_and_offsets_match_sentencepiece(model_file, text):
    expected, expected_offsets = library(model_file).normalize(text, with_offsets=True)
    actual, actual_offsets = normalizer(model_file).normalize(text.encode())
    assert actual.decode() == expected
    if expected:
        char_to_byte = byte_offsets(text)
        assert actual_offsets[byte_offsets(expected)].tolist() == [
            char_to_byte[i] for i in expected_offsets
        ]


def test_ids_spans_and_decoding_match_sentencepiece_on_edge_cases(
    odd_documents, model_file
):
    def build_expected_row(doc_id, text):
        encoded = library(model_file).encode_as_offset_mapping(text)
        char_to_byte = byte_offsets(text)
        begins = [char_to_byte[begin] for begin, _ in encoded["offsets"]]
        ends = [char_to_byte[end] for _, end in encoded["offsets"]]
        eos_offset = (ends or char_to_byte)[-1]
        ids = [*encoded["ids"], 2]
        return (
            doc_id,
            ids,
            [*begins, eos_offset],
            [*ends, eos_offset],
            library(model_file).decode(ids),
        )

    actual = encode_pieces(odd_documents, model_file, round_trip=True).collect()
    assert to_multiset(actual) == to_multiset(
        build_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_spans_are_byte_offsets_into_original_text(spark):
    text = "é a🫨"
    documents = make_documents_df(spark, [(1, text)])
    row = encode_pieces(
        documents, get_tokenizer_path(PIECE_MODEL), add_end=False
    ).first()
    spans = [
        text.encode()[begin:end].decode() for begin, end in zip(row.begins, row.ends)
    ]
    assert spans == ["é", " a", "", "", "", "🫨"]


def test_encode_decode_round_trip(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    rows = [(library(path).encode("olá  mundo 🫨\n"),), ([],), (None,), ([1, 2],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces(col("ids"), path)
    )
    assert [row[0] for row in decoded_df.collect()] == ["olá  mundo 🫨\n", "", None, ""]


def test_empty_input_returns_no_rows(no_documents):
    assert encode_pieces(no_documents, get_tokenizer_path(PIECE_MODEL)).collect() == []


def test_digests_match_sentencepiece_on_sample(spark, sample_archive):
    processor = library(get_tokenizer_path(PIECE_MODEL))

    def build_expected_row(doc_id, text):
        ids = [*processor.encode(text), 2]
        texts = (" ".join(map(str, ids)), processor.decode(ids))
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        return doc_id, len(ids), *digests, len(text.encode())

    actual = piece_digests(spark, sample_archive).drop("spans_hash").collect()
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*row) for row in read_sample_rows(sample_archive)
    )
