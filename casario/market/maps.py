"""Geospatial market analytics: aggregates on a 0.01-degree grid and nearby comparable listings."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    when,
)

from casario.operators.components import with_component
from casario.operators.lookup import lookup_join
from casario.operators.neighbours import find_nearest_of_similar_size
from casario.operators.quantiles import exact_quantiles
from casario.plans.sightings import (
    latest_sightings,
    listings_with_price_and_size,
    sightings_with_id,
    filter_geolocated,
    listings_with_integer_size,
)
from casario.sinks.scratch import materialize
from casario.sources.archive import read_page_records

# Maximum distance and relative size difference for a comparable listing.
COMPARABLE_RADIUS_M = 1000
COMPARABLE_SIZE_TOLERANCE = Fraction(1, 5)

_CELL_KEY = ["cell_y", "cell_x"]
_NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
# Exceeds the global grid's 36,001 columns, so neighbour ids never wrap into the next row.
_IDS_PER_ROW = 100_000


def _get_geolocated_listings(records: DataFrame, *columns: str) -> DataFrame:
    return filter_geolocated(
        listings_with_price_and_size(records, "latitude", "longitude", *columns)
    )


def median_price_map(records: DataFrame) -> DataFrame:
    """Compute the listing count and exact median price per m² for each non-empty cell."""
    listings = _get_geolocated_listings(records, "price_per_sqm")
    cells = exact_quantiles(
        listings, _CELL_KEY, "price_per_sqm", {"median_price_per_sqm": 0.5}
    )
    return cells.withColumnRenamed("count", "listings")


def filled_price_map(records: DataFrame, rings: int = 3) -> DataFrame:
    """Compute each cell's mean price per m² and impute empty cells up to `rings` cells away.

    `filled_in` is the ring in which a cell was imputed, or 0 if the cell contains listings.
    """
    cells = (
        _get_geolocated_listings(records, "price_per_sqm")
        .groupBy(*_CELL_KEY)
        .agg(lit(0).alias("filled_in"), avg("price_per_sqm").alias("price_per_sqm"))
    )
    for ring in range(1, rings + 1):
        cells = _fill_next_ring(cells, ring)
    return cells


def _offsets_array(offsets: list[tuple[int, int]]) -> Column:
    return array(*(array(lit(dy), lit(dx)) for dy, dx in offsets))


def _fill_next_ring(cells: DataFrame, ring: int) -> DataFrame:
    """Impute empty cells as the mean of their filled neighbours, which are all in the last ring."""
    offsets = when(
        col("filled_in") == ring - 1, _offsets_array(_NEIGHBOUR_OFFSETS)
    ).otherwise(_offsets_array([(0, 0)]))
    dy = col("step")[0]
    dx = col("step")[1]
    value = col("price_per_sqm")
    is_source_cell = (dy == 0) & (dx == 0)
    return (
        cells.withColumn("step", explode(offsets))
        .withColumns({"cell_y": col("cell_y") + dy, "cell_x": col("cell_x") + dx})
        .groupBy(*_CELL_KEY)
        .agg(
            F.min(when(is_source_cell, col("filled_in")).otherwise(ring)).alias(
                "filled_in"
            ),
            coalesce(F.max(when(is_source_cell, value)), avg(value)).alias(
                "price_per_sqm"
            ),
        )
    )


def supply_areas(records: DataFrame) -> DataFrame:
    """Return the cells with at least the mean listing count, each labelled with its area.

    An area is an 8-connected component of these cells, identified by the cell with the lowest id.
    """
    listings = latest_sightings(sightings_with_id(records), "latitude", "longitude")
    cell_counts = materialize(
        filter_geolocated(listings)
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("listings"))
    )
    mean_listings = cell_counts.agg(avg("listings")).first()[0]
    dense_cells = cell_counts.filter(col("listings") >= mean_listings).withColumn(
        "cell", col("cell_y").cast("bigint") * _IDS_PER_ROW + col("cell_x")
    )

    forward_neighbours = [
        col("cell") + dy * _IDS_PER_ROW + dx
        for dy, dx in _NEIGHBOUR_OFFSETS
        if (dy, dx) > (0, 0)
    ]
    edges = dense_cells.select(
        "cell", explode(array(*forward_neighbours)).alias("neighbour")
    ).join(dense_cells.select(col("cell").alias("neighbour")), "neighbour", "left_semi")
    cells = with_component(dense_cells, "cell", edges)
    areas = cells.groupBy("component").agg(
        min_by("cell_y", "cell").alias("area_y"),
        min_by("cell_x", "cell").alias("area_x"),
        count("*").alias("area_cells"),
        F.sum("listings").alias("area_listings"),
    )
    return lookup_join(cells, areas, ["component"]).drop("cell", "component")


def _find_nearest_comparables(
    listings: DataFrame, payload_expr: str, k: int
) -> DataFrame:
    points = listings.selectExpr(
        "listing_id AS id", "lat", "lon", "size", f"{payload_expr} AS payload"
    )
    nearest = find_nearest_of_similar_size(
        points, k, COMPARABLE_RADIUS_M, COMPARABLE_SIZE_TOLERANCE
    )
    return nearest.withColumnsRenamed(
        {"id": "listing_id", "neighbour_id": "comparable_id"}
    )


def find_comparables(records: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's `k` nearest neighbours of similar size, with their distance and price."""
    return _find_nearest_comparables(
        _get_geolocated_listings(records, "size", "price"), "price", k
    ).selectExpr(
        "listing_id",
        "place",
        "comparable_id",
        "distance_m",
        "payload AS comparable_price",
    )


def find_underpriced_listings(
    records: DataFrame, min_discount: Fraction = Fraction(1, 5), k: int = 5
) -> DataFrame:
    """Find listings whose price per m² is at least `min_discount` below their comparables' median.

    `k` must be odd, and listings with fewer than `k` comparables are excluded. Unit prices are
    compared exactly, by cross-multiplication.
    """
    listing_cols = ["region", "price", "size", "price_per_sqm"]
    geolocated = filter_geolocated(
        listings_with_integer_size(records, "latitude", "longitude", *listing_cols)
    )
    listings = materialize(geolocated)
    medians = (
        _find_nearest_comparables(listings, "struct(price_per_sqm, price, size)", k)
        .groupBy("listing_id")
        .agg(sort_array(collect_list("payload")).alias("comparables"))
        .filter(size("comparables") == k)
        .select("listing_id", get("comparables", k // 2).alias("median"))
    )
    max_ratio = 1 - min_discount
    median_rate = col("median.price_per_sqm")
    scaled_price = (
        col("price").cast("decimal(10)") * col("median.size") * max_ratio.denominator
    )
    scaled_limit = (
        col("median.price").cast("decimal(10)") * col("size") * max_ratio.numerator
    )
    return (
        listings.select("listing_id", *listing_cols)
        .join(medians, "listing_id")
        .filter(scaled_price <= scaled_limit)
        .withColumn("going_rate", median_rate)
        .withColumn(
            "discount",
            greatest(1 - col("price_per_sqm") / median_rate, lit(float(min_discount))),
        )
        .drop("median")
    )


def price_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing counts and median price per m² on a 0.01-degree grid."""
    return median_price_map(read_page_records(spark, data_dir))


def fill_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price per m² by grid cell, imputing empty cells from their neighbours."""
    return filled_price_map(read_page_records(spark, data_dir))


def dense_supply_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contiguous areas of high listing density, regardless of the site's regions."""
    return supply_areas(read_page_records(spark, data_dir))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's five nearest similar-sized listings within 1 km as price benchmarks."""
    return find_comparables(read_page_records(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings at least 20% below the median price per m² of their five comparables."""
    return find_underpriced_listings(read_page_records(spark, data_dir))
