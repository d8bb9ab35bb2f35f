"""Hamming-distance similarity search over 64-bit codes, using a hierarchical Gray-order index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits. Each index node stores
the bits common to a range of codes, excluding those stored by its ancestors. A search accumulates
the Hamming distance as it descends and prunes a subtree as soon as the threshold is exceeded.

Two codes within distance d differ by at most d // 2 bits in one of their halves. Two indexes are
therefore built, one with each half leading, and each also prunes subtrees that exceed d // 2 in the
leading half. For d = 3, a search visits about log^2 n nodes, versus log^4 n with a single index.

The sorted codes are range-partitioned into equally sized shards, regardless of skew. A top-level
index with one leaf per shard routes each code to the few shards it could match. The lower levels
are built by the tasks that process those shards.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
)

from casario.sinks.scratch import materialize

SHARD_CODES = 250_000

_FAN_OUT = 4
_FRONTIER_PAIRS = 2**15
_HALF_CODE_BITS = 32


class GrayIndex:
    """A search tree with leaves in Gray order. Each leaf is a code or summarizes a code range."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        # Levels are stored root first, with the masks and patterns added by each node's children.
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while len(and_bits) > 1 or not self._levels:
            num_children = len(and_bits)
            child_and_bits, child_or_bits = (
                np.pad(bits, (0, -num_children % _FAN_OUT), "edge").reshape(
                    -1, _FAN_OUT
                )
                for bits in (and_bits, or_bits)
            )
            and_bits = np.bitwise_and.reduce(child_and_bits, axis=1)
            or_bits = np.bitwise_or.reduce(child_or_bits, axis=1)
            masks = ~(child_and_bits ^ child_or_bits)
            if len(and_bits) > 1:
                masks &= (and_bits ^ or_bits)[:, None]
            self._levels.insert(0, (masks, child_and_bits & masks, num_children))

    def search(
        self, codes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (indices into `codes`, leaf indices).

        A match differs in at most `max_distance` bits overall and `max_distance // 2` bits in
        the leading half.
        """
        zeros = np.zeros(len(codes), np.uint8)
        stack = [(0, np.arange(len(codes)), zeros.astype(np.int64), zeros, zeros)]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _FRONTIER_PAIRS:
                stack.append(
                    (level, *(column[_FRONTIER_PAIRS:] for column in frontier))
                )
            probe, node, total_dist, leading_dist = (
                column[:_FRONTIER_PAIRS] for column in frontier
            )
            if level == len(self._levels):
                yield probe, node
                continue
            masks, patterns, num_children = self._levels[level]
            diff_bits = (codes[probe, None] & masks.take(node, 0)) ^ patterns.take(
                node, 0
            )
            total_dist = (total_dist[:, None] + np.bitwise_count(diff_bits)).ravel()
            leading_dist = (
                leading_dist[:, None] + np.bitwise_count(diff_bits >> _HALF_CODE_BITS)
            ).ravel()
            candidates = np.flatnonzero(
                (total_dist <= max_distance) & (leading_dist <= max_distance // 2)
            )
            child = node[candidates // _FAN_OUT] * _FAN_OUT + candidates % _FAN_OUT
            candidates = candidates[child < num_children]
            child = child[child < num_children]
            if len(candidates):
                stack.append(
                    (
                        level + 1,
                        probe[candidates // _FAN_OUT],
                        child,
                        total_dist[candidates],
                        leading_dist[candidates],
                    )
                )


def find_hamming_edges(
    codes: DataFrame, max_distance: int, codes_per_shard: int = SHARD_CODES
) -> DataFrame:
    """Return edges (`one`, `other`) that transitively connect all codes within `max_distance`.

    `codes` must be a materialized column of distinct longs. Each task reduces its matching pairs
    to a spanning forest, which preserves the connected components, so a dense cluster yields a
    few edges per code instead of every pair.
    """
    spark = codes.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * codes.count() // codes_per_shard + 1
    )
    original = col(codes.columns[0])
    rotated = shiftleft(original, _HALF_CODE_BITS).bitwiseOR(
        shiftrightunsigned(original, _HALF_CODE_BITS)
    )
    entries = materialize(
        codes.select(posexplode(array(original, rotated)).alias("turn", "code"))
        .repartitionByRange(num_partitions, "turn", gray_rank(col("code")))
        .withColumn("part", spark_partition_id())
    )
    # One row per shard. A row's index in sorted order is its shard ID.
    shards = (
        entries.groupBy("turn", "part").agg(bit_and("code"), bit_or("code")).collect()
    )
    rotations, partition_ids, and_bits, or_bits = (
        np.array(sorted(shards), np.int64).reshape(-1, 4).T
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each code to its own shard, and as a probe to any later shard it may match."""
        shards_by_rotation = {
            rotation: np.flatnonzero(rotations == rotation)
            for rotation in set(rotations.tolist())
        }
        routing_indexes = {
            rotation: GrayIndex(
                and_bits[shard_ids].view(np.uint64), or_bits[shard_ids].view(np.uint64)
            )
            for rotation, shard_ids in shards_by_rotation.items()
        }
        for batch in batches:
            for rotation, index in routing_indexes.items():
                rows = batch.filter(batch["turn"].to_numpy() == rotation)
                code = rows["code"].to_numpy()
                source_partition = rows["part"].to_numpy()
                for probe, leaf in index.search(code.view(np.uint64), max_distance):
                    shard_id = shards_by_rotation[rotation][leaf]
                    routed = {
                        "shard": shard_id.astype(np.int32),
                        "visits": partition_ids[shard_id] != source_partition[probe],
                        "code": code[probe],
                    }
                    yield pa.record_batch(routed).filter(
                        partition_ids[shard_id] >= source_partition[probe]
                    )

    def find_shard_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard_id, is_probe), runs in groupby(
            _iter_code_runs(batches), key=itemgetter(0)
        ):
            code_batches = (run for _, run in runs)
            if not is_probe:
                shard = _Shard(np.concatenate(list(code_batches)), max_distance)
            for edges in (
                shard.links_to(code_batches) if is_probe else [shard.inner_links()]
            ):
                endpoints = (
                    edges << _HALF_CODE_BITS | edges >> _HALF_CODE_BITS
                    if rotations[shard_id]
                    else edges
                ).view(np.int64)
                yield pa.record_batch({"one": endpoints[0], "other": endpoints[1]})

    return (
        entries.mapInArrow(route_to_shards, "shard int, visits boolean, code long")
        .repartitionById(max(1, len(rotations)), "shard")
        .sortWithinPartitions("shard", "visits", gray_rank(col("code")))
        .mapInArrow(find_shard_edges, "one long, other long")
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the Gray sequence. As a signed long, its order starts mid-cycle."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _iter_code_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield runs of codes with the same (`shard`, `visits`) key from sorted batches."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        codes = batch["code"].to_numpy().view(np.uint64)
        for start, end in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            yield divmod(int(group_keys[start]), 2), codes[start:end]


class _Shard:
    """The index and connected components for one contiguous range of Gray-ordered codes."""

    def __init__(self, codes: np.ndarray, max_distance: int):
        self._codes = codes
        self._max_distance = max_distance
        self._index = GrayIndex(codes, codes)
        self._leader = np.arange(len(codes))
        for src, dst in self._index.search(codes, max_distance):
            self._unite(src, dst)

    def inner_links(self) -> np.ndarray:
        """Return a 2 x N array of edges from each non-root code to its component's root."""
        non_roots = np.flatnonzero(self._leader != np.arange(len(self._codes)))
        return np.stack((self._codes[non_roots], self._codes[self._leader[non_roots]]))

    def links_to(self, probe_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield edges from other shards' codes to the root of each component they match."""
        size = len(self._codes)
        for codes in probe_batches:
            for probe, leaf in self._index.search(codes, self._max_distance):
                probe, root = np.divmod(
                    np.unique(probe * size + self._leader[leaf]), size
                )
                yield np.stack((codes[probe], self._codes[root]))

    def _unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        parent = self._leader
        while (is_disjoint := parent[src] != parent[dst]).any():
            src = parent[src[is_disjoint]]
            dst = parent[dst[is_disjoint]]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent[:] = grandparent
