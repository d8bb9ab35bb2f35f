"""Packs documents into training sequences so that similar documents share a context window.

Each document's token counts are feature-hashed and randomly projected to a few dimensions. A
Hilbert curve through that space preserves locality, so sorting by Hilbert key clusters similar
documents without pairwise comparisons. The resulting stream of token ids is split into fixed-length
sequences; only the last may be shorter.

Texts are tokenised once. The range sort shuffles only keys and lengths; token ids are shuffled once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from casario.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    expand_ranges,
    get_bytes_and_offsets,
)
from casario.llm.documents import doc_id, sanitized_text
from casario.llm.hilbert import hilbert_keys
from casario.llm.sharing import broadcast_with_code
from casario.llm.word_encoder import BATCH_BYTES, WordEncoder
from casario.operators.ordered import with_offset
from casario.sinks.scratch import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)

_ID_TYPE = np.dtype("<u4")
_FEATURE_BITS = 9
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
# Vectors are scaled to this norm and rounded to integers, so sums are independent of their order.
_VECTOR_LENGTH = 4096
# A random sign projection is roughly normally distributed; the grid covers 4 standard deviations.
_GRID_RADIUS = 4 * _VECTOR_LENGTH


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    sequence_length: int = 1024,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Pack documents and return one row per piece (the part of a document within one sequence).

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as
    little-endian 32-bit `ids`. It is placed at `offset` in sequence `sequence_id`. Sequences are
    numbered from 0 in Hilbert order. The result depends only on the input rows and `seed`, not on
    partitioning.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only the EOS token, and a long text spans as many sequences as needed. Hilbert key ties are
    broken by `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    encoder = WordEncoder(tokenizer_path, eos_id)
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)
    stored_dtype = encoder.id_type
    projection = np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (2**_FEATURE_BITS, dimensions)
    )

    def encode_with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "curve_key": _compute_hilbert_keys(ids, offsets, projection),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids", BATCH_BYTES):
            yield _split_into_pieces(batch, stored_dtype, sequence_length)

    keyed_df = documents.select(doc_id(), sanitized_text()).mapInArrow(
        encode_with_keys, "doc_id long, doc_tokens long, curve_key long, ids binary"
    )
    # Materialise to keep the row id stable; it lets the sort split identical rows across partitions.
    encoded_df = materialize(keyed_df.withColumn("row", monotonically_increasing_id()))
    positions_df = with_offset(
        encoded_df.drop("ids"), ["curve_key", "doc_id", "row"], "doc_tokens", "position"
    )
    return encoded_df.join(positions_df.select("row", "position"), "row").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    `ids` holds little-endian 32-bit token ids, and `n_tokens` counts them excluding padding.
    `doc_ids` and `offsets` mark where each piece starts, for building attention masks. A short
    sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, _ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(ids, (padded_length * _ID_TYPE.itemsize).cast("int"), padding).alias(
                "ids"
            ),
            n_tokens,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key. Square-root scaling down-weights frequent tokens."""
    n_features, dimensions = projection.shape
    lengths = np.diff(offsets)
    buckets = np.repeat(np.arange(len(lengths), dtype=np.uint32) * n_features, lengths)
    buckets += ids * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    counts = np.bincount(buckets, minlength=len(lengths) * n_features).astype(
        np.float32
    )
    frequencies = counts.reshape(-1, n_features) / lengths[:, None].astype(np.float32)
    projected = (np.rint(np.sqrt(frequencies) * _VECTOR_LENGTH) @ projection).astype(
        np.int64
    )
    bits = min(16, 63 // dimensions)
    grid_coords = (projected + _GRID_RADIUS) * 2**bits // (2 * _GRID_RADIUS)
    return hilbert_keys(grid_coords.clip(0, 2**bits - 1), bits)


def _split_into_pieces(
    documents: pa.RecordBatch, stored_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, based on their `position` in the token stream."""
    begin = documents["position"].to_numpy()
    end = begin + documents["doc_tokens"].to_numpy()
    first_sequence = begin // sequence_length
    piece_counts = (end - 1) // sequence_length - first_sequence + 1
    doc_indices = np.repeat(np.arange(len(documents)), piece_counts)
    sequence_ids = expand_ranges(first_sequence, piece_counts)
    piece_begin = np.maximum(begin[doc_indices], sequence_ids * sequence_length)
    length = (
        np.minimum(end[doc_indices], (sequence_ids + 1) * sequence_length) - piece_begin
    )
    ids = get_bytes_and_offsets(documents["ids"])[0].view(stored_dtype).astype(_ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": piece_begin - begin[doc_indices],
            "length": length,
            "doc_tokens": documents["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": piece_begin % sequence_length,
            "curve_key": documents["curve_key"].take(doc_indices),
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )
