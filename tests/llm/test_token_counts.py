"""Test that splitting text into chunks or words does not change its tokenization."""

import json
from dataclasses import replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casario.llm.batches import split_balanced_batches
from casario.llm.queries import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    RECORD_TOKENIZER,
    token_counts,
)
from casario.llm.token_counts import count_tokens, token_count
from casario.llm.vocabularies import (
    PieceModel,
    split_at_word_boundaries,
    get_tokenizer_path,
    infer_word_rules,
)
from casario.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    read_sample_rows,
)

FRAGMENTS = [
    *"aZé1 ,.'\n\t\r\x00\x1c\x85\u00a0\u0301\u2003\u3000Σ漢",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@cache
def library_encoder(name):
    path = str(get_tokenizer_path(name))
    if name == PIECE_MODEL:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    return WordEncoder(get_tokenizer_path(name), end_id=7, remembered=20)


@cache
def piece_model():
    model = PieceModel.read(get_tokenizer_path(PIECE_MODEL))
    normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
    return (
        model,
        normalize,
        SentencePieceProcessor(model_proto=model.without_normalizer()).encode,
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [PIECE_MODEL, PACKING_TOKENIZER, RECORD_TOKENIZER])
def test_counts_match_library_at_minimum_chunk_size(odd_documents, name):
    count_col = token_count(
        col("text"), get_tokenizer_path(name), batch_bytes=50_000, part_characters=1
    )
    expected = [
        (doc_id, len(library_encoder(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        odd_documents.select("doc_id", count_col).collect()
    ) == to_multiset(expected)


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(text=TEXTS)
def test_splitting_at_piece_boundaries_preserves_token_ids(text):
    model, normalize, encode = piece_model()
    chunks = model.cut_between_pieces(normalize(text), 1)
    assert [
        token_id for chunk in chunks for token_id in encode(chunk)
    ] == library_encoder(PIECE_MODEL)(text)


@pytest.mark.parametrize(
    "unit", ["漢字かな。", "one\nper\nline\n", "QUJDRA+/09", "🫨", "12345"]
)
def test_splits_long_texts_without_spaces(unit):
    model, normalize, encode = piece_model()
    text = unit * 3_000
    chunks = list(model.cut_between_pieces(normalize(text), 100))
    assert max(map(len, chunks)) <= 100 + len(unit)
    assert [
        token_id for chunk in chunks for token_id in encode(chunk)
    ] == library_encoder(PIECE_MODEL)(text)


def test_unknown_character_runs_are_not_split_without_byte_fallback():
    model = replace(piece_model()[0], falls_back_to_bytes=False)
    assert list(model.cut_between_pieces("1🫨🫨🫨2", 1)) == ["1", "🫨🫨🫨", "2"]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, RECORD_TOKENIZER])
@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(text=TEXTS)
def test_splitting_at_word_boundaries_preserves_token_ids(name, text):
    encode = library_encoder(name)
    assert [
        token_id
        for chunk in split_at_word_boundaries(text, 1)
        for token_id in encode(chunk)
    ] == encode(text)


def test_token_limit_is_inclusive(odd_documents, no_documents):
    path = get_tokenizer_path(PIECE_MODEL)
    counts = {
        row.doc_id: row[1:]
        for row in count_tokens(odd_documents, path, limit=1).collect()
    }
    assert (
        counts[EDGE_CASE_TEXTS.index(None)]
        == counts[EDGE_CASE_TEXTS.index("")]
        == (0, 0, False)
    )
    assert counts[EDGE_CASE_TEXTS.index("word")] == (4, 1, False)
    assert counts[50][2] is True
    assert count_tokens(no_documents, path).collect() == []


def test_counts_match_library_on_sample_archive(spark, sample_archive):
    encode = library_encoder(PIECE_MODEL)
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_sample_rows(sample_archive)
    ]
    expected = [(*row, row[2] > 4096) for row in sizes]
    assert to_multiset(token_counts(spark, sample_archive).collect()) == to_multiset(
        expected
    )


def test_batches_are_balanced_by_byte_size():
    sizes = np.array([10_000] * 10 + [0] * 400 + [500_000, 10])
    batches = list(split_balanced_batches(sizes, 50_000))
    assert np.array_equal(np.concatenate([sizes[batch] for batch in batches]), sizes)
    assert all(
        sizes[batch][:-1].sum() <= 50_000 and len(sizes[batch]) < 200
        for batch in batches
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, RECORD_TOKENIZER])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1))
def test_word_encoder_matches_library(name, texts):
    expected = [[*library_encoder(name)(text), 7] for text in texts]
    assert encode_texts(forgetful_encoder(name), texts) == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, RECORD_TOKENIZER])
def test_word_encoder_matches_library_across_alphabetic_scripts(name):
    text = "".join(
        f" {chr(code_point)}a{chr(code_point)}" for code_point in range(0x2200)
    )
    assert encode_texts(forgetful_encoder(name), [text]) == [
        [*library_encoder(name)(text), 7]
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(get_tokenizer_path(PACKING_TOKENIZER).read_text())
    assert infer_word_rules(json.dumps(tokenizer_config))
    assert infer_word_rules(get_tokenizer_path(RECORD_TOKENIZER).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    expected = Tokenizer.from_file(str(path)).encode("one,\ntwo.").ids
    assert encode_texts(WordEncoder(path, 70_000), ["one,\ntwo.", ""]) == [
        [*expected, 70_000],
        [70_000],
    ]
