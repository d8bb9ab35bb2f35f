"""Store token ids as length-delimited binary records, with an index for random access.

A dataset is a folder of shards in ascending order of `doc_id`. All numbers are little-endian.

    part-00000.records   one record per document, using TFRecord framing:
                         uint64 length, masked CRC-32C of length, payload, masked CRC-32C of payload
                         payload: int64 doc_id, bool has_id, uint8 bytes per token id, token ids
    part-00000.index     three int64 per record: byte offset, byte size, token offset in the shard
    manifest.json        the shards in order, with their record and token counts

Each shard is streamed to hidden staging files by one task and then moved into place, so task
retries are idempotent. The manifest is written last and commits the dataset.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from struct import calcsize, pack, unpack_from

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from casario.llm.batches import (
    split_balanced_batches,
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
)
from casario.llm.crc32c import masked_crc32c
from casario.llm.documents import doc_id, sanitized_text
from casario.llm.sharing import broadcast_with_code
from casario.llm.word_encoder import BATCH_BYTES, WordEncoder
from casario.sinks.folder import Folder

RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
MANIFEST = "manifest.json"

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
_PAYLOAD = slice(calcsize(_LENGTH) + calcsize(_CHECKSUM), -calcsize(_CHECKSUM))
_INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("ids_before", "<i8")])
_INDEX_BATCH_SIZE = 2**14


class CorruptRecordError(ValueError):
    """Raised when a record or index is truncated, or fails length or checksum validation."""


def write_token_records(
    documents: DataFrame, folder: str, tokenizer_path: str | Path, eos_id: int
) -> None:
    """Tokenize every row and write a new dataset to a folder accessible to all executors.

    A null or empty text encodes to just `eos_id`, and a long text is still a single record.
    Duplicate rows are preserved. Null ids sort last, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces an empty dataset. There is roughly one shard
    per shuffle partition. An existing dataset is never overwritten.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if MANIFEST in target.names():
        raise FileExistsError(f"{folder} already holds a dataset")
    target.create()
    uri = target.arrow_uri()
    encoder = broadcast_with_code(spark, WordEncoder(tokenizer_path, eos_id))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}"
        record_count = token_count = 0
        with _open_staged_output(
            uri, f"{name}.records"
        ) as data_file, _open_staged_output(uri, f"{name}.index") as index_file:
            for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
                token_ids, offsets = encoder.value.encode(batch["text"])
                frames = _serialize_records(
                    batch["doc_id"].to_pylist(), token_ids, offsets
                )
                byte_offsets = data_file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                entries = (
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    token_count + offsets[:-1],
                )
                index_file.write(np.rec.fromarrays(entries, _INDEX_ENTRY).tobytes())
                data_file.write(b"".join(frames))
                record_count, token_count = record_count + len(
                    frames
                ), token_count + len(token_ids)
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "tokens": [token_count]}
        )

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    shards = (
        documents.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, "name string, records long, tokens long")
    )
    manifest = {"shards": [shard.asDict() for shard in shards.collect()]}
    target.write_text(MANIFEST, json.dumps(manifest, indent=1))


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, little-endian 32-bit `ids`, and global token offset (`start`).

    Records are returned in write order. With a `shuffle_seed`, they are returned in a random order
    determined only by the seed. Only the index entries are shuffled, and each task then fetches its
    records by offset. A corrupt record fails the job with `CorruptRecordError`.
    """
    source = Folder(spark, folder)
    uri = source.arrow_uri()
    shards = json.loads(source.read_text(MANIFEST))["shards"]
    shard_token_offsets = lengths_to_offsets([shard["tokens"] for shard in shards])

    def scan_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for entries in _read_index_entries(uri, shards[shard_id]):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(entries), shard_id),
                        "offset": entries["offset"],
                        "size": entries["size"],
                        "start": entries["ids_before"] + shard_token_offsets[shard_id],
                    }
                )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        paths = [f"{root}/{shard['name']}.records" for shard in shards]
        for batch in batches:
            for batch_slice in split_balanced_batches(
                batch["size"].to_numpy(), BATCH_BYTES
            ):
                yield _parse_frames(
                    _read_frames(fs, paths, batch[batch_slice]),
                    batch["start"][batch_slice],
                )

    shard_ids = spark.range(len(shards), numPartitions=max(1, len(shards)))
    if shuffle_seed is None:
        return shard_ids.mapInArrow(
            lambda batches: fetch_records(scan_index(batches)), RECORD_SCHEMA
        )
    index = shard_ids.mapInArrow(
        scan_index, "shard long, offset long, size long, start long"
    )
    shuffled = index.orderBy(xxhash64(lit(shuffle_seed), "start"), "start")
    return shuffled.mapInArrow(fetch_records, RECORD_SCHEMA)


@contextmanager
def _open_staged_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    fs, root = FileSystem.from_uri(uri)
    staging_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(staging_path) as stream:
        yield stream
    fs.move(staging_path, f"{root}/{name}")


def _serialize_records(
    doc_ids: list[int | None], token_ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    payloads = [
        pack(
            _PAYLOAD_HEAD, document_id or 0, document_id is not None, token_ids.itemsize
        )
        + token_ids[start:end].tobytes()
        for document_id, (start, end) in zip(doc_ids, pairwise(offsets), strict=True)
    ]
    return _frame_payloads(payloads)


def _frame_payloads(payloads: list[bytes]) -> list[bytes]:
    def pack_checksums(values: list[bytes]) -> list[bytes]:
        return [pack(_CHECKSUM, checksum) for checksum in masked_crc32c(values)]

    lengths = [pack(_LENGTH, len(payload)) for payload in payloads]
    frames = zip(
        lengths,
        pack_checksums(lengths),
        payloads,
        pack_checksums(payloads),
        strict=True,
    )
    return list(map(b"".join, frames))


def _read_index_entries(uri: str, shard: dict) -> Iterator[np.ndarray]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/{shard['name']}.index") as index_file:
        if index_file.size() != shard["records"] * _INDEX_ENTRY.itemsize:
            raise CorruptRecordError(
                f"the index of {shard['name']} doesn't match the manifest"
            )
        while entries := index_file.read(_INDEX_BATCH_SIZE * _INDEX_ENTRY.itemsize):
            yield np.frombuffer(entries, _INDEX_ENTRY)


def _read_frames(
    fs: FileSystem, paths: list[str], entries: pa.RecordBatch
) -> list[bytes]:
    """Read the frames for the given index entries, coalescing contiguous records into one read."""
    shard_ids, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    frames = [b""] * len(entries)
    for shard_id in np.unique(shard_ids):
        rows = np.flatnonzero(shard_ids == shard_id)
        gaps = (
            np.flatnonzero(offsets[rows[1:]] != offsets[rows[:-1]] + sizes[rows[:-1]])
            + 1
        )
        with fs.open_input_file(paths[shard_id]) as data_file:
            for contiguous_rows in np.split(rows, gaps):
                frame_offsets = lengths_to_offsets(sizes[contiguous_rows])
                content = data_file.read_at(
                    frame_offsets[-1], offsets[contiguous_rows[0]]
                )
                for row, (start, end) in zip(
                    contiguous_rows, pairwise(frame_offsets), strict=True
                ):
                    frames[row] = content[start:end]
    return frames


def _parse_frames(frames: list[bytes], starts: pa.Array) -> pa.RecordBatch:
    payloads = [frame[_PAYLOAD] for frame in frames]
    for start, frame, expected_frame in zip(
        starts, frames, _frame_payloads(payloads), strict=True
    ):
        if frame != expected_frame:
            raise CorruptRecordError(
                f"the record after {start} ids fails its length or checksum"
            )
    headers = [unpack_from(_PAYLOAD_HEAD, payload) for payload in payloads]
    token_ids = [
        np.frombuffer(payload, f"<u{id_bytes}", offset=calcsize(_PAYLOAD_HEAD))
        for payload, (_, _, id_bytes) in zip(payloads, headers, strict=True)
    ]
    offsets = lengths_to_offsets([len(row) for row in token_ids])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document_id if has_id else None for document_id, has_id, _ in headers],
                pa.int64(),
            ),
            "start": starts,
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(np.concatenate(token_ids, dtype="<u4"), offsets),
        }
    )
