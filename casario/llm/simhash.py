"""Near-duplicate detection with SimHash: texts that share most shingles get similar fingerprints.

Documents are connected if their fingerprints are within a small Hamming distance, and each
connected component forms a group. Fingerprints are deduplicated first, so the search (`gray_index`)
only processes distinct values.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh64_intdigest

from casario.llm.documents import (
    document_key,
    restore_input_columns,
    stash_input_columns,
)
from casario.llm.gray_index import find_hamming_edges
from casario.operators.components import with_component
from casario.operators.hot_keys import salted_lookup_join, with_group_aggregates
from casario.sinks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BITS_OF_BYTES = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BYTE_BIN_OFFSETS = np.arange(8) * 256


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams, ASCII-lowercased and joined by a space; every occurrence counts. A text with too few
    words forms a single shingle. A text that is null or has no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_size) for text in texts)
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Null and empty texts have fingerprint zero, which is matched like any other. Long texts are not
    truncated, and duplicate rows are preserved. Rows with a null id still connect other rows;
    `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows.
    """
    grouped = _with_group_representative(documents, shingle_size, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with null ids sorted last. Ties between rows with the same
    id and text are broken arbitrarily.
    """
    grouped = _with_group_representative(documents, shingle_size, max_distance)
    representative_keys = (
        grouped.filter(col("document") == col("first")).select("document").distinct()
    )
    # The join reuses the partitioning from deduplication, so texts are shuffled only once.
    distinct_rows = stash_input_columns(documents, document_key()).dropDuplicates(
        ["document"]
    )
    return restore_input_columns(
        distinct_rows.join(representative_keys, "document"), documents
    )


def _with_group_representative(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint`, and its group's smallest key as `first`."""
    fingerprints = materialize(
        documents.select(
            document_key(), fingerprint(col("text"), shingle_size).alias("fingerprint")
        )
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    edges = find_hamming_edges(vertices.select("fingerprint"), max_distance)
    components = materialize(with_component(vertices, "fingerprint", edges))
    representatives = with_group_aggregates(
        components, ["component"], {"first": F.min("document")}
    )
    return salted_lookup_join(
        fingerprints,
        representatives.select("fingerprint", "first"),
        ["fingerprint"],
        ["document"],
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = (islice(words, shift, None) for shift in range(min(size, len(words))))
    return map(b" ".join, zip(*shifted, strict=False))


def _simhash(text: bytes, shingle_size: int) -> bytes:
    """Return the SimHash as eight little-endian bytes, counting bits with per-byte histograms."""
    hashes = map(
        xxh64_intdigest, _iter_shingles(text, shingle_size), repeat(_HASH_SEED)
    )
    histograms, shingle_count = np.zeros(8 * 256), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bins = batch.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS
        histograms += np.bincount(bins.ravel(), minlength=len(histograms))
        shingle_count += len(batch)
    bit_counts = histograms.reshape(8, 256) @ _BITS_OF_BYTES
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()
