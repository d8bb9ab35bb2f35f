"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row costs beyond its bytes, so that a run of empty rows is bounded too.
_ROW_BYTES = 256


def split_balanced_batches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into runs of about equal total size, each within `limit` but for its last item."""
    if not len(sizes):
        return
    bounds = lengths_to_offsets(sizes + _ROW_BYTES)
    targets = np.linspace(0, bounds[-1], -(-bounds[-1] // limit) + 1)
    for first, last in pairwise(np.unique(np.searchsorted(bounds, targets)).tolist()):
        yield slice(first, last)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of a text or binary column at most."""
    for batch in batches:
        for run in split_balanced_batches(byte_lengths(batch[column]), limit):
            yield batch[run]


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array without nulls, and their offsets; nothing is copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of `values`, cut at element `offsets`, as an array of binary values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_int_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """One list of 32-bit integers for each of at least one array."""
    offsets = pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows).astype(np.int32, copy=False)
    )
