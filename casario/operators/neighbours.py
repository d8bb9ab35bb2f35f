"""Exact geospatial k-nearest-neighbour search among points of similar size.

A self-join at the full radius would be quadratic in dense areas such as city centres. To keep the
cost proportional to the output:

* Points with the same coordinates and size are grouped into a *site*. The search runs once per
  site, and only a site's lowest ids are candidates, because distance ties go to the lower id.
* The search starts at a radius at which no block (a spatial cube and a size band) is dense. Sites
  with enough neighbours within that radius are resolved. The rest, now known to be in sparse
  areas, are retried with a larger radius.
* Even a single metre can be dense. Distances there round to 0 and ranking depends only on id, so
  the search checks the lowest ids of progressively smaller cells, descending only into cells that
  could still contain a lower id.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from casario.functions.geo import to_ecef_m, haversine_distance_m
from casario.operators.hot_keys import salted_lookup_join
from casario.operators.parsing import repartition_to_cores
from casario.operators.ranking import top_n_per_group
from casario.sinks.scratch import materialize

# The initial search radius is the largest at which no block has more candidates than this.
DENSE_BLOCK_THRESHOLD = 256

_SITE_KEYS = ["lat", "lon", "size"]
_AXES = ["x", "y", "z"]
_BLOCK_KEYS = [*(f"block_{axis}" for axis in _AXES), "band"]
_RADIUS_STEP = 4
_BAND_RATIO = 1.5
# In the zero-radius search, each level splits cells in four per dimension, to under a micrometre.
_BITS_PER_LEVEL = 2
_LEVELS = 12


def find_nearest_of_similar_size(
    points: DataFrame,
    count: int,
    radius_m: int,
    size_tolerance: Fraction,
    crowded_block: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find each point's `count` nearest neighbours of similar size within `radius_m`.

    `points` must have a unique `id`, `lat`, `lon`, a positive integer `size` and a `payload`.
    `size_tolerance` (below 1) is the maximum size difference as a fraction of the point's own size.
    Distances are rounded to whole metres. The result has `id`, `place` (1-based), `neighbour_id`,
    `distance_m` and the neighbour's `payload`. `crowded_block` is the dense block threshold and
    only affects performance.
    """
    points = materialize(points)
    # A site's results can include the query point itself, so fetch one extra neighbour.
    neighbours_per_site = count + 1
    candidates = materialize(
        top_n_per_group(points, _SITE_KEYS, ["id"], neighbours_per_site).withColumns(
            to_ecef_m(col("lat"), col("lon"))
        )
    )
    pending_sites = candidates.filter(col("place") == 1).select(*_SITE_KEYS, *_AXES)

    resolved_dfs = []

    def resolve_sites(results: DataFrame) -> DataFrame:
        """Save the results of sites with enough neighbours and return the sites still pending."""
        resolved_dfs.append(
            materialize(results.filter(F.size("nearest") == neighbours_per_site))
        )
        return materialize(
            pending_sites.join(resolved_dfs[-1], _SITE_KEYS, "left_anti")
        )

    radii, is_dense_at_zero = _choose_search_radii(candidates, radius_m, crowded_block)
    if is_dense_at_zero:
        ids_per_cell = crowded_block // 4
        pending_sites = resolve_sites(
            _find_nearest_at_zero_radius(
                pending_sites,
                candidates,
                ids_per_cell,
                size_tolerance,
                neighbours_per_site,
            )
        )
    for radius in radii:
        pending_sites = resolve_sites(
            _find_nearest_within_radius(
                pending_sites, candidates, radius, size_tolerance, neighbours_per_site
            )
        )
    resolved_dfs.append(
        _find_nearest_within_radius(
            pending_sites, candidates, radius_m, size_tolerance, neighbours_per_site
        )
    )

    neighbours_excluding_self = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != col("id")
    )
    return (
        salted_lookup_join(
            points.drop("payload"),
            reduce(DataFrame.unionByName, resolved_dfs),
            _SITE_KEYS,
            ["id"],
        )
        .select(
            "id",
            posexplode(F.slice(neighbours_excluding_self, 1, count)).alias(
                "index", "neighbour"
            ),
        )
        .select("id", (col("index") + 1).alias("place"), "neighbour.*")
    )


def _padded_radius(radius: int | Column) -> float | Column:
    """Pad `radius` to cover every distance that rounds to it, allowing for floating-point error."""
    return radius + 0.500001


def _grid_index(coordinate_m: Column, radius: int | Column, parts: int = 1) -> Column:
    return floor(coordinate_m / (3 * _padded_radius(radius)) * parts)


def _size_band(size: Column, parts: int = 1) -> Column:
    return floor(log(size) / math.log(_BAND_RATIO) * parts)


def _with_block_keys(candidates: DataFrame, radius: int | Column) -> DataFrame:
    grid_indices = {f"block_{axis}": _grid_index(col(axis), radius) for axis in _AXES}
    return candidates.withColumns({**grid_indices, "band": _size_band(col("size"))})


def _choose_search_radii(
    candidates: DataFrame, max_radius: int, crowded_block: int
) -> tuple[list[int], bool]:
    """Return the ascending radii to try before `max_radius`, and whether radius 0 is dense."""
    radii = [max_radius]
    while radii[-1] > 0:
        radii.append(radii[-1] // _RADIUS_STEP)
    candidates_by_radius = candidates.withColumn("radius", explode(lit(radii)))
    block_counts = (
        _with_block_keys(candidates_by_radius, col("radius"))
        .groupBy("radius", *_BLOCK_KEYS)
        .count()
    )
    min_dense_radius = (
        block_counts.filter(col("count") > crowded_block)
        .agg(F.min("radius"))
        .first()[0]
    )
    return (
        []
        if min_dense_radius is None
        else sorted(radii[1 : radii.index(min_dense_radius) + 2])
    ), min_dense_radius == 0


def _explode_candidate_blocks(
    sites: DataFrame, radius: int, size_tolerance: Fraction
) -> DataFrame:
    """Explode each site into the blocks that could hold a neighbour, at most two per dimension."""
    size = col("size").cast("bigint")
    max_size_diff = col("slack")
    probes = sites.withColumn(
        "slack", floor(size * size_tolerance.numerator / size_tolerance.denominator)
    ).withColumn(
        "band",
        explode(
            sequence(_size_band(size - max_size_diff), _size_band(size + max_size_diff))
        ),
    )
    for axis in _AXES:
        bounds = [
            _grid_index(col(axis) + sign * _padded_radius(radius), radius)
            for sign in (-1, 1)
        ]
        probes = probes.withColumn(f"block_{axis}", explode(sequence(*bounds)))
    return probes


def _find_nearest_within_radius(
    sites: DataFrame,
    candidates: DataFrame,
    radius: int,
    size_tolerance: Fraction,
    neighbours_per_site: int,
) -> DataFrame:
    """Find up to `neighbours_per_site` points within `radius`, as a sorted `nearest` array."""
    # Sites in dense areas are already resolved, so only the candidate side can be skewed.
    probes = _explode_candidate_blocks(
        repartition_to_cores(sites), radius, size_tolerance
    )
    keyed_candidates = _rename_as_neighbours(
        _with_block_keys(repartition_to_cores(candidates), radius)
    )
    pairs = salted_lookup_join(keyed_candidates, probes, _BLOCK_KEYS, ["neighbour_id"])
    distances = pairs.filter(_is_candidate_pair(radius)).withColumn(
        "distance_m", _distance_metres()
    )
    return _aggregate_nearest(
        distances.filter(col("distance_m") <= radius), neighbours_per_site
    )


def _find_nearest_at_zero_radius(
    sites: DataFrame,
    candidates: DataFrame,
    ids: int,
    size_tolerance: Fraction,
    neighbours_per_site: int,
) -> DataFrame:
    """Like `_find_nearest_within_radius` at radius 0, without comparing all pairs in dense blocks.

    For each site, checks the `ids` lowest ids of every cell in range. The search descends into a
    cell only if its next id would rank among the site's current matches, which prunes all but some
    cells on the search boundary. Sites still unresolved at the deepest level are omitted and must
    be retried by the radius search.
    """
    probe_cols = [*_SITE_KEYS, *_AXES, "slack"]
    probes = _explode_candidate_blocks(sites, 0, size_tolerance).select(
        *probe_cols, array(_BLOCK_KEYS).alias("parent"), lit(None).alias("untried_id")
    )
    is_untried = coalesce(col("neighbour_id") >= col("untried_id"), lit(True))
    cutoff_id = get("nearest", neighbours_per_site - 1)["neighbour_id"]
    next_id = get("lowest", ids)["neighbour_id"]
    results = None
    for level in range(_LEVELS):
        cells = materialize(_cells(candidates, level, ids + 1))
        site_cell_pairs = salted_lookup_join(
            repartition_to_cores(probes), cells, ["parent"], _SITE_KEYS
        ).filter(_is_candidate_cell())
        matches = (
            site_cell_pairs.select("*", inline(F.slice("lowest", 1, ids)))
            .filter(is_untried & _is_candidate_pair(0) & (_distance_metres() == 0))
            .select(*_SITE_KEYS, lit(0).alias("distance_m"), "neighbour_id", "payload")
        )
        if results is not None:
            matches = matches.unionByName(
                results.select(*_SITE_KEYS, inline("nearest"))
            )
        results = materialize(_aggregate_nearest(matches, neighbours_per_site))
        probes = materialize(
            site_cell_pairs.filter(next_id.isNotNull())
            .select(
                *probe_cols, col("cell").alias("parent"), next_id.alias("untried_id")
            )
            .join(results, _SITE_KEYS, "left")
            .filter(cutoff_id.isNull() | (col("untried_id") < cutoff_id))
            .drop("nearest")
        )
        if probes.isEmpty():
            return results
    return results.join(probes, _SITE_KEYS, "left_anti")


def _cells(candidates: DataFrame, level: int, ids: int) -> DataFrame:
    """Return each `cell` at `level` with its `parent`, bounding box and lowest-id points.

    The `lowest` array holds up to `ids` points. Level 0 cells are blocks and are their own parents.
    """

    def build_cell_key(depth: int) -> Column:
        parts = 2 ** (_BITS_PER_LEVEL * depth)
        grid_indices = (_grid_index(col(axis), 0, parts) for axis in _AXES)
        return array(*grid_indices, _size_band(col("size"), parts))

    keyed_candidates = candidates.withColumns(
        {"cell": build_cell_key(level), "parent": build_cell_key(max(level - 1, 0))}
    )
    bounds = keyed_candidates.groupBy("cell", "parent").agg(
        *(F.min(name).alias(f"min_{name}") for name in [*_AXES, "size"]),
        *(F.max(name).alias(f"max_{name}") for name in [*_AXES, "size"]),
    )
    point = struct(
        *(f"neighbour_{name}" for name in ["id", *_SITE_KEYS, *_AXES]), "payload"
    )
    return (
        _rename_as_neighbours(top_n_per_group(keyed_candidates, ["cell"], ["id"], ids))
        .groupBy("cell")
        .agg(sort_array(collect_list(point)).alias("lowest"))
        .join(bounds, "cell")
    )


def _is_candidate_cell() -> Column:
    """Check whether a cell's bounding box could contain a point of similar size at distance 0."""

    def distance_to_bounds(name: str) -> Column:
        site_value = col(name)
        return greatest(
            col(f"min_{name}") - site_value, site_value - col(f"max_{name}"), lit(0)
        )

    squared_distance = reduce(
        add, (distance_to_bounds(axis) * distance_to_bounds(axis) for axis in _AXES)
    )
    return (distance_to_bounds("size") <= col("slack")) & (
        squared_distance <= _padded_radius(0) ** 2
    )


def _rename_as_neighbours(candidates: DataFrame) -> DataFrame:
    aliases = {name: f"neighbour_{name}" for name in ["id", *_SITE_KEYS, *_AXES]}
    return candidates.drop("place").withColumnsRenamed(aliases)


def _is_candidate_pair(radius: int) -> Column:
    offsets = [col(axis) - col(f"neighbour_{axis}") for axis in _AXES]
    # Euclidean distance is a lower bound on great-circle distance and needs no trigonometry.
    may_be_in_range = (
        reduce(add, (offset * offset for offset in offsets))
        <= _padded_radius(radius) ** 2
    )
    return (
        F.abs(col("neighbour_size") - col("size")) <= col("slack")
    ) & may_be_in_range


def _distance_metres() -> Column:
    distance_m = haversine_distance_m(
        *map(col, ["lat", "lon", "neighbour_lat", "neighbour_lon"])
    )
    return floor(distance_m + 0.5).cast("int")


def _aggregate_nearest(pairs: DataFrame, neighbours_per_site: int) -> DataFrame:
    nearest = sort_array(collect_list(struct("distance_m", "neighbour_id", "payload")))
    top_pairs = top_n_per_group(
        pairs, _SITE_KEYS, ["distance_m", "neighbour_id"], neighbours_per_site
    )
    return top_pairs.groupBy(*_SITE_KEYS).agg(nearest.alias("nearest"))
