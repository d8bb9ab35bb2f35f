"""Test that top-k search matches brute force regardless of how buckets are pruned."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from casario.llm import top_k
from casario.llm.duckdb_sql import BEST_MATCHING_VECTORS_SQL
from casario.llm.queries import best_matching_vectors
from casario.llm.top_k import SearchLayout, quantize, top_inner_products
from tests.llm.corpus import to_multiset, run_reference_sql

SMALL_TILES = SearchLayout(shard_vectors=150, block_queries=20, bucket_vectors=16)


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    df = spark.createDataFrame(
        pa.table([[row[i] for row in rows] for i in (0, 1)], schema)
    )
    return df.withColumns(
        dict.fromkeys(["length", "count", "query", "score"], lit("extra"))
    )


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        products = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in products
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        ]
    return results


def make_clustered_vectors(size, norm_sigma):
    """Generate tightly clustered vectors, a third of which are duplicates of the first."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 6))
    points = centers[rng.integers(12, size=size)] + 0.1 * rng.normal(size=(size, 6))
    norms = 500 * rng.lognormal(sigma=norm_sigma, size=(size, 1))
    points *= norms / np.linalg.norm(points, axis=1, keepdims=True)
    points[::3] = points[0]
    return list(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_clustered_vectors_match_brute_force_across_shards_and_blocks(
    spark, spread_of_lengths
):
    rows = make_clustered_vectors(600, spread_of_lengths)
    actual_df = top_inner_products(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 5, SMALL_TILES
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_top_k(rows[::10], rows, 5)
    )


@pytest.mark.parametrize(("spread_of_lengths", "coordinates_from"), [(0, 0.8), (1, 2)])
def test_each_pruning_strategy_skips_most_inner_products(
    monkeypatch, spread_of_lengths, coordinates_from
):
    ids, vectors = map(
        list, zip(*make_clustered_vectors(6_000, spread_of_lengths), strict=True)
    )
    columns = {
        "vec_id": ids,
        "query": ids,
        "vector": vectors,
        "length": np.linalg.norm(vectors, axis=1),
    }
    table = pa.table(
        columns | {"count": [1] * len(ids), "floor": [-(2**63)] * len(ids)}
    )
    original_products = top_k._products
    computed_scores = []

    def spy_products(*operands):
        computed_scores.append(original_products(*operands))
        return computed_scores[-1]

    monkeypatch.setattr(top_k, "_products", spy_products)
    layout = SearchLayout(bucket_vectors=200, coordinates_from=coordinates_from)
    assert len(top_k._search_shard(table[:50], table, 5, layout)) == 250
    assert sum(scores.size for scores in computed_scores) < 0.35 * 50 * len(table)


def test_duplicate_vectors_are_pruned_to_lowest_ids(spark):
    rows = [(vec_id, [5, 5]) for vec_id in range(60)] + [
        (60, [5, 4]),
        (61, [0, 0]),
        (0, [5, 5]),
    ]
    candidates_df = top_k._prune_duplicate_vectors(
        top_k._select_valid_vectors(make_vectors_df(spark, rows)), 3
    )
    assert sorted(row.vec_id for row in candidates_df.collect()) == [0, 1, 2, 3, 60, 61]
    actual_df = top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_top_k(rows[:-1], rows, 3)
    )


def test_near_duplicates_and_ties_are_not_processed_pairwise(monkeypatch):
    vectors = (1_000 + np.random.default_rng(2).integers(3, size=(4_000, 8))).tolist()
    vectors[:10] = [[0] * 8] * 10
    ids = list(range(len(vectors)))
    table = pa.table(
        {
            "vec_id": ids,
            "query": ids,
            "vector": vectors,
            "length": np.linalg.norm(vectors, axis=1),
            "count": [1] * len(ids),
            "floor": [-(2**63)] * len(ids),
        }
    )
    original_offer = top_k._TopKMatches.offer
    batch_sizes = []

    def spy_offer(top_matches, query, *matches):
        batch_sizes.append(len(query))
        original_offer(top_matches, query, *matches)

    monkeypatch.setattr(top_k._TopKMatches, "offer", spy_offer)
    actual = top_k._search_shard(table[:60], table, 5, SearchLayout(bucket_vectors=200))
    expected = brute_force_top_k(
        list(enumerate(vectors))[:60], list(enumerate(vectors)), 5
    )
    assert actual["vec_id"].to_pylist() == [vec_id for _, _, vec_id, _ in expected]
    assert len(batch_sizes) <= 20 and sum(batch_sizes) < 0.05 * 60 * len(table)


def test_handles_edge_case_vectors(spark):
    base_rows = [
        (1, [3, 4]),
        (2, [4, 3]),
        (3, [-3, -4]),
        (4, [0, 0]),
        (5, []),
        (6, [1, 1, 9]),
    ]
    duplicate_and_large_rows = [
        (2, [4, 3]),
        (2, [9, 9]),
        (7, [2**30 + 1, 2**30]),
        (8, [2**62, -1]),
    ]
    invalid_rows = [(None, [1, 1]), (9, None), (10, [1, None])]
    valid_rows = base_rows + duplicate_and_large_rows
    query_rows = [*base_rows, *duplicate_and_large_rows[2:]]
    queries_df = make_vectors_df(spark, query_rows * 2 + invalid_rows)
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    for k in (3, 20):
        actual = top_inner_products(
            queries_df, vectors_df, k, SearchLayout(4, 3, 2)
        ).collect()
        assert to_multiset(actual) == to_multiset(
            brute_force_top_k(query_rows, valid_rows, k)
        )


def test_empty_input_on_either_side_returns_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df).collect()
        == top_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_quantize_floors_components_and_requires_finite_values(spark):
    embeddings = [[0.5, -0.0001], [1.0, None], [float("nan")], [float("-inf")], None]
    embeddings_df = spark.createDataFrame(
        pa.table({"embedding": pa.array(embeddings, pa.list_(pa.float32()))})
    )
    actual = [
        row[0] for row in embeddings_df.select(quantize(col("embedding"))).collect()
    ]
    assert actual == [[512, -1], None, None, None, None]


def test_matches_reference_sql_on_large_archive(spark, large_archive):
    actual_df = best_matching_vectors(spark, large_archive)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(actual_df.collect()) == run_reference_sql(
        BEST_MATCHING_VECTORS_SQL, large_archive, "embeddings"
    )
