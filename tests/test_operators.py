"""Test distributed operators against single-machine references, including on skewed input."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from casario.operators import neighbours
from casario.operators.clipping import compute_sigma_clipped_means
from casario.operators.components import with_component
from casario.operators.hot_keys import (
    salted_lookup_join,
    build_hot_key_predicate,
    salt_join_inputs,
    with_group_aggregates,
)
from casario.operators.latest import latest_per_key
from casario.operators.lookup import lookup_join, with_keys_in, with_keys_not_in
from casario.operators.neighbours import find_nearest_of_similar_size
from casario.operators.ordered import (
    RunningAggregate,
    with_offset,
    with_preceding_aggregates,
)
from casario.operators.ranking import top_n_per_group, with_share_and_rank
from casario.session import session_settings
from tests.builders import collect_sorted, make_df

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(3)
    return {
        "heavy tail": [rng.lognormvariate(8, 1.5) for _ in range(3_000)],
        "many ties": [float(rng.choice([1, 2, 2, 2, 3, 900])) for _ in range(1_000)],
        "constant": [0.1] * 200,
        "pair": [1.0, 4.0],
        None: [5.0],
    }


def _make_key_value_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    return make_df(spark, "key string, value double", rows).repartition(5)


def _reference_sigma_clip(values: list[float]) -> list[float]:
    retained, iterations = values, 0
    while len(set(retained)) > 1:
        mean, threshold = statistics.fmean(retained), 3 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return [len(values), len(retained), iterations, statistics.fmean(retained)]


@pytest.mark.parametrize("bins_per_unit", [64, 4096])
def test_sigma_clipping_is_exact_regardless_of_bin_width(spark, groups, bins_per_unit):
    result_df = compute_sigma_clipped_means(
        _make_key_value_df(spark, groups), ["key"], "value", bins_per_unit=bins_per_unit
    )
    assert {row.key: list(row[1:]) for row in result_df.collect()} == {
        key: pytest.approx(_reference_sigma_clip(values), rel=1e-9)
        for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_large_stars(
    spark, low_hot_key_limit
):
    rng = random.Random(5)
    nodes = list(range(-100, 800))
    rng.shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:600]
    other_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((node, max(star)) for node in star)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(130)] * 2

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = with_component(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        "node",
        make_df(spark, "one bigint, other bigint", edges),
    )
    assert collect_sorted(result_df) == [
        (node, min(components[node])) for node in sorted(nodes)
    ]


def _haversine_metres(point1: tuple, point2: tuple) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def _check_neighbours(spark, points: list[tuple], crowded_block: int) -> None:
    expected = []
    for id, lat, lon, size, _ in points:
        candidates = [
            other
            for other in points
            if other[0] != id and 5 * abs(other[3] - size) <= size
        ]
        nearest = sorted(
            (_haversine_metres((lat, lon), other[1:3]), other[0])
            for other in candidates
        )[:5]
        expected += [
            (id, rank, neighbour_id, distance_m, -neighbour_id)
            for rank, (distance_m, neighbour_id) in enumerate(nearest, start=1)
            if distance_m <= 1000
        ]
    points_df = make_df(
        spark, "id bigint, lat double, lon double, size int, payload int", points
    )
    result_df = find_nearest_of_similar_size(
        points_df, 5, 1000, Fraction(1, 5), crowded_block
    )
    assert (
        collect_sorted(
            result_df, "id", "place", "neighbour_id", "distance_m", "payload"
        )
        == expected
    )


@pytest.mark.parametrize("crowded_block", [12, 10_000])
def test_nearest_neighbours_match_brute_force(spark, crowded_block):
    rng = random.Random(8)
    locations = [(-23.5, -46.6)] * 150
    locations += [
        (rng.gauss(-23.5, 0.0005), rng.gauss(-46.6, 0.0005)) for _ in range(150)
    ]
    locations += [(rng.gauss(-23.5, 0.02), rng.gauss(-46.6, 0.02)) for _ in range(150)]
    locations += [(rng.gauss(-23.51, 4e-6), rng.gauss(-46.6, 4e-6)) for _ in range(300)]
    locations += [(10.0, 179.999), (10.0, -179.999), (89.999, 0.0), (89.999, 180.0)] * 3
    rng.shuffle(locations)
    points = [
        (id, *coords, rng.choice([40, 48, 50, 60, 61]), -id)
        for id, coords in enumerate(locations)
    ]
    _check_neighbours(spark, points, crowded_block)


@pytest.mark.parametrize("levels", [1, neighbours._LEVELS])
def test_neighbours_are_exact_in_dense_clusters_with_spatially_ordered_ids(
    spark, monkeypatch, levels
):
    monkeypatch.setattr(neighbours, "_LEVELS", levels)
    line_coords = [(-23.5 + step * 7e-8, -46.6) for step in range(300)]
    grid_coords = [
        (48.1 + step // 20 * 7e-7, 11.5 + step % 20 * 7e-7) for step in range(400)
    ]
    points = [
        (id, *coords, 50 + id % 3 * 6, -id)
        for id, coords in enumerate(line_coords + grid_coords)
    ]
    _check_neighbours(spark, points, crowded_block=32)


def test_running_aggregates_span_hot_key_partitions(spark, low_hot_key_limit):
    rng = random.Random(2)
    keys = (
        ["hot"] * 200 + [None] * 50 + [f"cold {rng.randrange(80)}" for _ in range(100)]
    )
    rows = [
        (key, -step, rng.randrange(100))
        for step, key in enumerate(rng.sample(keys, 350))
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, step, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (step, sum(preceding) if preceding else None, max(preceding, default=None))
        )
        preceding.append(value)

    df = make_df(spark, "key string, step int, value int", rows)
    aggregates = {
        "total": RunningAggregate(F.sum, col("value")),
        "top": RunningAggregate(F.max, col("value")),
    }
    with session_settings(spark, NO_COALESCING):
        result_df = with_preceding_aggregates(df, ["key"], [desc("step")], aggregates)
    assert df.filter(build_hot_key_predicate(df, ["key"])).count() == 250
    assert len(result_df.inputFiles()) == 8
    assert collect_sorted(result_df, "step", "total", "top") == sorted(expected)


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(500).selectExpr("-id AS step", "id % 7 AS size")
    with session_settings(spark, NO_COALESCING):
        actual = collect_sorted(with_offset(df, ["step"], "size", "offset"))
    assert [row[2] for row in actual] == [
        0,
        *np.cumsum([row[1] for row in actual])[:-1],
    ]


@pytest.fixture
def skewed(spark, low_hot_key_limit):
    """Return 300 rows split evenly between key 0, null keys and unique keys."""
    return spark.range(300).selectExpr("id", "decode(id % 3, 0, 0L, 1, id) AS key")


def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, skewed):
    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (None, "c"), (4, "d")]
    )
    result_df = salted_lookup_join(skewed, lookup_df, ["key"], ["id"], "left")
    assert collect_sorted(result_df) == collect_sorted(
        lookup_join(skewed, lookup_df, ["key"], "left")
    )
    salted_df, _ = salt_join_inputs(skewed, lookup_df, ["key"], ["id"])
    assert salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 20


def test_group_aggregates_handle_hot_and_regular_keys(skewed):
    result_df = with_group_aggregates(
        skewed, ["key"], {"rows": count("*"), "first": F.min("id")}
    )
    expected = [(id, 1, id) if id % 3 == 1 else (id, 100, id % 3) for id in range(300)]
    assert collect_sorted(result_df, "id", "rows", "first") == expected


def test_latest_per_key_returns_whole_row_including_nulls(spark):
    rows = [
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 1, 3, "older"),
        (None, 1, 4, "only"),
    ]
    df = make_df(spark, "key string, time int, id int, value string", rows)
    result_df = latest_per_key(df, ["key"], ["time", "id"], ["id", "value"])
    assert collect_sorted(result_df) == [("a", 2, None), (None, 4, "only")]


def test_lookup_join_is_null_safe(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("b",)])
    summary_df = make_df(spark, "key string, total int", [("a", 1), (None, 2)])
    assert collect_sorted(lookup_join(df, summary_df, ["key"], "left")) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]


@pytest.mark.parametrize(
    ("choose", "ids"), [(with_keys_in, [0, 1]), (with_keys_not_in, [2])]
)
def test_lookup_keys_are_deduplicated_before_join(spark, capsys, choose, ids):
    filtered_df = choose(
        spark.range(3), spark.range(1_000).selectExpr("id % 2 AS id"), ["id"]
    )
    filtered_df.explain()
    assert "HashAggregate" in capsys.readouterr().out
    assert collect_sorted(filtered_df) == list(zip(ids))


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rows = [(None, "a", 4), (None, "b", 2), (None, "c", 4), ("x", "d", 7)]
    df = make_df(spark, "key string, name string, count bigint", rows)
    ranked = collect_sorted(
        with_share_and_rank(df, ["key"], "count"), "name", "share", "rank"
    )
    assert ranked == [("a", 0.4, 1), ("b", 0.2, 3), ("c", 0.4, 1), ("d", 1.0, 1)]
    top_n_df = top_n_per_group(df, ["key"], ["count", "name"], 2)
    assert collect_sorted(top_n_df, "name", "place") == [("a", 2), ("b", 1), ("d", 1)]
