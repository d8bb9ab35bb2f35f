"""Exact top-k inner product search over vectors bucketed by L2 norm.

Based on Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015). To
beat a query's k-th best score, a vector needs a cosine similarity of at least that score divided by
the product of the query's norm and the bucket's maximum norm. This local threshold selects the
pruning strategy: above 1 the bucket is skipped, near 1 coordinate pruning eliminates most vectors,
and below that only norm pruning is worthwhile. Norm pruning is also used when much of the bucket is
close to the query. The remaining candidates are verified with exact inner products. Among duplicate
vectors, only the few with the lowest ids can reach the top k.

Vectors are range-partitioned by norm into shards, and queries are hash-partitioned into blocks; a
task holds one shard and one block. The shard with the largest norms is searched first, and its
scores determine which other shards each query still needs to search.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    map_filter,
    map_keys,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from casario.llm.batches import expand_ranges
from casario.operators.ranking import top_n_per_group
from casario.sinks.scratch import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Below this limit, every partial sum of an integer inner product is exact in floating point.
_EXACT_FLOAT_LIMIT = 2**52
# Widen bounds by more than the rounding error so that pruning never drops a true match.
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4096


class SearchLayout(NamedTuple):
    """Partitioning and pruning settings. These affect memory and speed, never the result."""

    shard_vectors: int = 32_768
    block_queries: int = 32_768
    bucket_vectors: int = 1_024
    # Minimum local threshold for coordinate pruning, and the number of coordinates to prune on.
    coordinates_from: float = 0.8
    focus_coordinates: int = 4
    # If more than this fraction of a bucket passes the first coordinate filter, a single matrix
    # product is cheaper.
    crowded_share: float = 0.25


DEFAULT_LAYOUT = SearchLayout()


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(components, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    layout: SearchLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. Vectors with the
    query's own id are excluded. Ranks start at 1, and ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. Duplicate vector rows each get their own rank, while
    duplicate queries are deduplicated. Empty input returns no rows.
    """
    candidates = materialize(
        _prune_duplicate_vectors(_select_valid_vectors(vectors), k)
    )
    shard_count = candidates.count() // layout.shard_vectors + 1
    partitioned = candidates.repartitionByRange(shard_count, desc("length"), "vec_id")
    shards = materialize(partitioned.withColumn("shard", spark_partition_id()))
    max_norms = dict(shards.groupBy("shard").agg(F.max("length")).collect())
    first_shard = min(max_norms, default=0)

    distinct_queries = (
        _select_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    keyed_queries = materialize(distinct_queries)
    block_count = keyed_queries.count() // layout.block_queries + 1
    keyed_queries = keyed_queries.withColumn(
        "block", pmod(xxhash64("query"), lit(block_count)).cast("int")
    )

    def search_shards(shard_queries: DataFrame, shard_filter: Column) -> DataFrame:
        replicated_shards = shards.filter(shard_filter).withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        return (
            shard_queries.groupBy("shard", "block")
            .cogroup(replicated_shards.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, layout),
                "query long, query_id long, vec_id long, score long",
            )
        )

    first_pass_queries = keyed_queries.withColumns(
        {"shard": lit(first_shard), "floor": lit(_LOWEST)}
    )
    first_pass_matches = materialize(
        search_shards(first_pass_queries, col("shard") == first_shard)
    )
    min_scores = first_pass_matches.groupBy("query").agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    second_pass_queries = (
        keyed_queries.join(min_scores, "query", "left")
        .withColumn("floor", coalesce("floor", lit(_LOWEST)))
        .withColumn("shard", explode(_candidate_shards(max_norms, first_shard)))
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return (
        first_pass_matches.unionByName(
            search_shards(second_pass_queries, col("shard") != first_shard)
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    columns = {
        "vec_id": col("vec_id").cast("long"),
        "vector": vector,
        "length": sqrt(squared_norm),
    }
    return rows.select(
        *(column.alias(name) for name, column in columns.items())
    ).dropna()


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Return the distinct rows that can reach the top k, each with its occurrence `count`.

    Identical vectors tie for every query, so only the k lowest ids can rank. One extra id is kept
    in case one of them is excluded as a self-match.
    """
    distinct_vectors = vectors.groupBy("vec_id", "vector", "length").count()
    return top_n_per_group(
        distinct_vectors, ["length", "vector"], ["vec_id"], k + 1
    ).drop("place")


def _candidate_shards(max_norms: dict[int, float], searched_shard: int) -> Column:
    """Return the unsearched shards whose max norm times the query's norm can reach its `floor`."""
    entries = ", ".join(
        f"{shard}, {norm!r}D"
        for shard, norm in max_norms.items()
        if shard != searched_shard
    )
    norm_map = expr(f"cast(map({entries}) AS map<int, double>)")
    query_norm_bound = col("length") * (1 + _TOLERANCE)
    return map_keys(
        map_filter(norm_map, lambda _, norm: norm * query_norm_bound >= col("floor"))
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "_Vectors":
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        components = np.zeros((len(table), dimensions), np.int64)
        components[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(
            table["vector"]
        )
        return cls(table["vec_id"].to_numpy(), components, table["length"].to_numpy())

    def at(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.components / np.maximum(self.lengths, 1)[:, None]


class _TopKMatches:
    """Running top-k matches for each query in a block, and the minimum score needed to qualify."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self._floor_ids = np.full(len(min_scores), _HIGHEST)
        self.scores, self.ids = np.zeros((2, len(min_scores), k), np.int64)
        self.filled = np.zeros((len(min_scores), k), bool)

    def admits(
        self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of matches that beat the minimum score, or tie it without a higher id."""
        min_scores = self.floors[query]
        return (scores > min_scores) | (
            (scores == min_scores) & (ids <= self._floor_ids[query])
        )

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_queries = np.unique(query)
        row, rank = np.nonzero(self.filled[affected_queries])
        filled_slots = (affected_queries[row], rank)
        query = np.concatenate((query, filled_slots[0]))
        ids = np.concatenate((ids, self.ids[filled_slots]))
        scores = np.concatenate((scores, self.scores[filled_slots]))
        order = np.lexsort((ids, ~scores, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        is_top_k = rank < self.filled.shape[1]
        order, slots = order[is_top_k], (query[order[is_top_k]], rank[is_top_k])
        self.ids[slots], self.scores[slots], self.filled[slots] = (
            ids[order],
            scores[order],
            True,
        )
        full_rows = affected_queries[self.filled[affected_queries, -1]]
        self.floors[full_rows], self._floor_ids[full_rows] = (
            self.scores[full_rows, -1],
            self.ids[full_rows, -1],
        )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, layout: SearchLayout
) -> pa.Table:
    """Return each query's top `k` matches in a shard, excluding scores below its `floor`."""
    top_k = _TopKMatches(block["floor"].to_numpy(), k)
    if len(block) and len(shard):
        sizes = (
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
        dimensions = max(1, *sizes)
        queries = _Vectors.of(block, dimensions)
        vectors = _Vectors.of(shard, dimensions)
        norm_order = np.lexsort((vectors.ids, -vectors.lengths))
        rows = np.repeat(
            norm_order, np.minimum(shard["count"].to_numpy()[norm_order], k)
        )
        for start in range(0, len(rows), layout.bucket_vectors):
            bucket = vectors.at(rows[start : start + layout.bucket_vectors])
            _search_bucket(queries, bucket, top_k, k, layout)
    query_idx = np.nonzero(top_k.filled)[0]
    return pa.table(
        {
            "query": block["query"].take(query_idx),
            "query_id": block["vec_id"].take(query_idx),
            "vec_id": top_k.ids[top_k.filled],
            "score": top_k.scores[top_k.filled],
        }
    )


def _search_bucket(
    queries: _Vectors,
    bucket: _Vectors,
    top_k: _TopKMatches,
    k: int,
    layout: SearchLayout,
) -> None:
    max_scores = queries.lengths * bucket.lengths[0]
    thresholds = top_k.floors / np.maximum(max_scores, _TOLERANCE) - _TOLERANCE
    is_feasible = thresholds <= 1
    use_coord_pruning = (thresholds >= layout.coordinates_from) & (thresholds > 0)

    for batch_rows in _iter_chunks(
        np.flatnonzero(is_feasible & use_coord_pruning), _QUERY_BATCH_SIZE
    ):
        query_batch = queries.at(batch_rows)
        pairs, needs_fallback = _prune_by_coordinates(
            query_batch, thresholds[batch_rows], bucket, layout
        )
        use_coord_pruning[batch_rows[needs_fallback]] = False
        for query_idx, vector_idx in (
            chunk.T for chunk in _iter_chunks(pairs, _PAIR_BATCH_SIZE)
        ):
            scores = _products(
                query_batch.at(query_idx), bucket.at(vector_idx), "qd,qd->q"
            )
            is_self_match = query_batch.ids[query_idx] == bucket.ids[vector_idx]
            qualifies = (
                top_k.admits(batch_rows[query_idx], bucket.ids[vector_idx], scores)
                & ~is_self_match
            )
            top_k.offer(
                batch_rows[query_idx[qualifies]],
                bucket.ids[vector_idx[qualifies]],
                scores[qualifies],
            )

    # The threshold is also the minimum norm a vector needs, as a fraction of the bucket's maximum.
    # Batch queries with similar thresholds and score only the vectors with a large enough norm.
    norm_pruning_rows = np.flatnonzero(is_feasible & ~use_coord_pruning)
    for batch_rows in _iter_chunks(
        norm_pruning_rows[np.argsort(thresholds[norm_pruning_rows])], _QUERY_BATCH_SIZE
    ):
        query_batch = queries.at(batch_rows)
        candidates = bucket.at(
            bucket.lengths >= thresholds[batch_rows[0]] * bucket.lengths[0]
        )
        scores = _products(query_batch, candidates, "qd,vd->qv")
        is_self_match = query_batch.ids[:, None] == candidates.ids
        qualifies = (
            top_k.admits(batch_rows[:, None], candidates.ids, scores) & ~is_self_match
        )
        if np.count_nonzero(qualifies) > 2 * k * len(batch_rows):
            qualifies &= (
                scores
                >= np.partition(np.where(is_self_match, _LOWEST, scores), -k)[:, [-k]]
            )
        query_idx, vector_idx = np.nonzero(qualifies)
        top_k.offer(
            batch_rows[query_idx], candidates.ids[vector_idx], scores[qualifies]
        )


def _prune_by_coordinates(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, layout: SearchLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) pairs that could meet the cosine threshold, and a fallback mask.

    Pruning uses each query's largest-magnitude coordinates: the angles of two vectors to an axis
    differ by no more than the angle between them. The largest coordinate selects a range of the
    bucket sorted along that axis, and the others filter that range. The mask flags queries whose
    range covers too much of the bucket; no pairs are returned for them.
    """
    unit_queries = queries.directions()
    unit_vectors = bucket.directions()
    axes = np.argsort(-np.abs(unit_queries), axis=1)[:, : layout.focus_coordinates]
    axis_angles = np.arccos(np.take_along_axis(unit_queries, axes, axis=1).clip(-1, 1))
    max_angles = np.arccos(thresholds)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    pairs = []
    needs_fallback = np.zeros(len(unit_queries), bool)
    for axis in np.unique(axes[:, 0]):
        query_rows = np.flatnonzero(axes[:, 0] == axis)
        order = np.argsort(unit_vectors[:, axis])
        starts, ends = np.searchsorted(
            unit_vectors[order, axis], (lower[query_rows, 0], upper[query_rows, 0])
        )
        needs_fallback[query_rows] = ends - starts > layout.crowded_share * len(
            unit_vectors
        )
        sizes = np.where(needs_fallback[query_rows], 0, ends - starts)
        query_idx = np.repeat(query_rows, sizes)
        vector_idx = order[expand_ranges(starts, sizes)]
        for axis_rank in range(1, axes.shape[1]):
            coords = unit_vectors[vector_idx, axes[query_idx, axis_rank]]
            is_feasible = (lower[query_idx, axis_rank] <= coords) & (
                coords <= upper[query_idx, axis_rank]
            )
            query_idx = query_idx[is_feasible]
            vector_idx = vector_idx[is_feasible]
        pairs.append(np.column_stack((query_idx, vector_idx)))
    return np.concatenate(pairs), needs_fallback


def _products(queries: _Vectors, vectors: _Vectors, pairing: str) -> np.ndarray:
    """Compute exact inner products, using float64 when lossless and Python integers otherwise."""
    fits_float64 = queries.lengths.max() * vectors.lengths.max() < _EXACT_FLOAT_LIMIT
    operands = (
        side.components.astype(np.float64 if fits_float64 else object)
        for side in (queries, vectors)
    )
    products = np.einsum(pairing, *operands, optimize=bool(fits_float64))
    return (products if fits_float64 else products.clip(_LOWEST, _HIGHEST)).astype(
        np.int64
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
