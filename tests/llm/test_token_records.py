"""Tests for token record round trips, the documented file format and corruption detection."""

import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from casario.llm.crc32c import crc32c
from casario.llm.queries import RECORD_TOKENIZER, token_record_checksums
from casario.llm.token_records import read_token_records, write_token_records
from casario.llm.vocabularies import get_tokenizer_path
from casario.session import with_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    decode_token_ids,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(RECORD_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def write(documents_df, output_dir):
    write_token_records(
        documents_df, str(output_dir), get_tokenizer_path(RECORD_TOKENIZER), 2
    )


@pytest.fixture(scope="module")
def dataset(odd_documents, tmp_path_factory):
    """Write the edge-case rows to multiple shards and return the dataset directory."""
    output_dir = tmp_path_factory.mktemp("token records")
    write(
        with_settings(odd_documents, {"spark.sql.adaptive.enabled": False}), output_dir
    )
    return output_dir


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(message):
    checksum = bitwise_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_published_values_and_bitwise_reference():
    assert crc32c([b"123456789", bytes(32), b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0,
    ]
    messages = [
        random.Random(size).randbytes(size) for size in (1, 3, 4, 127, 128, 129, 5_000)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, dataset, encode):
    records = read_token_records(spark, dataset).collect()
    actual = [(record.doc_id, decode_token_ids(record.ids)) for record in records]
    assert to_multiset(actual) == to_multiset(
        (doc_id, encode(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [record.doc_id for record in records] == [*non_null_ids, None, None]
    end_offsets = np.cumsum([record.n_tokens for record in records]).tolist()
    assert [record.start for record in records] == [0, *end_offsets[:-1]]


def test_files_match_documented_format(dataset):
    shards = sorted(dataset.glob("*.records"))
    assert len(shards) > 1
    for shard in shards:
        data = shard.read_bytes()
        index_entries = []
        offset = 0
        token_offset = 0
        while offset < len(data):
            length_prefix = data[offset : offset + 8]
            payload = data[offset + 12 :][: struct.unpack("<Q", length_prefix)[0]]
            frame = (
                length_prefix
                + masked_crc(length_prefix)
                + payload
                + masked_crc(payload)
            )
            assert data.startswith(frame, offset)
            index_entries.append((offset, len(frame), token_offset))
            offset = offset + len(frame)
            token_offset = token_offset + (len(payload) - 10) // payload[9]
        assert (
            list(struct.iter_unpack("<3q", shard.with_suffix(".index").read_bytes()))
            == index_entries
        )


def test_seed_shuffles_records_deterministically(spark, dataset):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, dataset, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert to_multiset(shuffled) == to_multiset(other_seed) == to_multiset(unshuffled)
    assert shuffled == same_seed and unshuffled != shuffled != other_seed


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "some words")])
    write(documents_df, tmp_path)
    with pytest.raises(FileExistsError):
        write(documents_df, tmp_path)
    (shard,) = tmp_path.glob("*.records")
    original = shard.read_bytes()
    # Deliberately corrupt the shard: flip a length bit, flip a token ID bit, or truncate the file.
    bit_flipped = [
        original[:i] + bytes([original[i] ^ 1]) + original[i + 1 :] for i in (0, 23)
    ]
    for corrupted in [*bit_flipped, original[:-3]]:
        shard.write_bytes(corrupted)
        with pytest.raises(PythonException, match="CorruptRecordError"):
            read_token_records(spark, tmp_path).collect()


def test_empty_input_writes_empty_dataset(spark, no_documents, tmp_path):
    write(no_documents, tmp_path)
    assert read_token_records(spark, tmp_path).collect() == []


def test_checksums_match_reference_on_sample_archive(spark, sample_archive, encode):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_archive)):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        token_record_checksums(spark, sample_archive).collect()
    ) == to_multiset(expected)
