"""Extract sightings (appearances of a listing id on result pages) and each listing's latest one.

The standard reports count every sighting. Market analysis tracks listings by id and needs valid
numeric values, so it drops sightings whose required numeric fields are not positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, when

from casario.functions.geo import parse_exact_degrees, grid_cell_index
from casario.functions.listing_fields import (
    is_plain_size,
    is_size_placeholder,
    listing_id_of,
    price_of,
    size_of,
)
from casario.operators.latest import latest_per_key
from casario.operators.parsing import with_columns_no_pushdown
from casario.plans.listings import ADVERTISER_URL, extract_raw_listings

# Fetch timestamps have one-second precision, so the record id is the tiebreaker.
SIGHTING_ORDER = ("fetched_at", "record_id")


def _extract_sightings(records: DataFrame, *required_cols: str) -> DataFrame:
    """Extract raw listings, parse `required_cols` and keep the rows where all are positive."""
    url, size_text = col("url"), col("floorSize")
    parse_exprs = {
        "listing_id": listing_id_of(url),
        "price": price_of(url),
        "size": size_of(when(~is_size_placeholder(size_text), size_text)),
    }
    metadata_cols = [
        name for name in records.columns if name not in ("jsonld", "region")
    ]
    raw_listings = extract_raw_listings(records, *metadata_cols, ADVERTISER_URL)
    parsed = with_columns_no_pushdown(
        raw_listings, {name: parse_exprs[name] for name in required_cols}
    )
    return parsed.filter(" AND ".join(f"{name} > 0" for name in required_cols))


def sightings_with_id(records: DataFrame) -> DataFrame:
    """Return the sightings with a valid `listing_id`."""
    return _extract_sightings(records, "listing_id")


def sightings_with_price(records: DataFrame) -> DataFrame:
    """Return the sightings with a valid `listing_id` and `price`."""
    return _extract_sightings(records, "listing_id", "price")


def sightings_with_price_and_size(records: DataFrame) -> DataFrame:
    """Return sightings with a valid `listing_id`, `price` and `size`, adding `price_per_sqm`."""
    sightings = _extract_sightings(records, "listing_id", "price", "size")
    return sightings.withColumn("price_per_sqm", col("price") / col("size"))


def latest_sightings(
    sightings: DataFrame, *columns: str | Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return `columns` from the latest sighting of each listing in each `within` group."""
    return latest_per_key(sightings, [*within, "listing_id"], SIGHTING_ORDER, columns)


def listings_with_price_and_size(
    records: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return `columns` from each listing's latest sighting that has a price and a size."""
    return latest_sightings(sightings_with_price_and_size(records), *columns)


def listings_with_integer_size(records: DataFrame, *columns: str) -> DataFrame:
    """Return listings whose size is a plain integer, not digits joined from a range or decimal."""
    is_plain = is_plain_size(col("floorSize")).alias("is_plain")
    return (
        listings_with_price_and_size(records, *columns, is_plain)
        .filter("is_plain")
        .drop("is_plain")
    )


def count_and_mean_aggregates() -> list[Column]:
    """Return the aggregates used by most market tables: `listings` and `mean_price_per_sqm`."""
    return [
        count("*").alias("listings"),
        avg("price_per_sqm").alias("mean_price_per_sqm"),
    ]


def filter_geolocated(listings: DataFrame) -> DataFrame:
    """Keep the listings with valid coordinates, adding `lat`, `lon`, `cell_y` and `cell_x`.

    The portal publishes latitude and longitude swapped, and uses 0/0 for unknown locations.
    """
    lat, lon = col("lat"), col("lon")
    return (
        listings.withColumns(
            {
                "lat": parse_exact_degrees(col("longitude")),
                "lon": parse_exact_degrees(col("latitude")),
            }
        )
        .filter((F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0)))
        .withColumns(
            {
                "cell_y": grid_cell_index(lat),
                "cell_x": grid_cell_index(lon),
                "lat": col("longitude").try_cast("double"),
                "lon": col("latitude").try_cast("double"),
            }
        )
        .drop("latitude", "longitude")
    )


def build_crawl_calendar(records: DataFrame) -> DataFrame:
    """Return one row per search and crawl, with that search's `previous_crawl` and `next_crawl`.

    Small searches are missing from some crawls, so the previous crawl varies by search.
    """
    search_window = Window.partitionBy("search_id").orderBy("crawl_date")
    return (
        records.select("search_id", "crawl_date")
        .distinct()
        .withColumns(
            {
                "previous_crawl": lag("crawl_date").over(search_window),
                "next_crawl": lead("crawl_date").over(search_window),
            }
        )
    )


def get_latest_crawls(records: DataFrame) -> DataFrame:
    """Return the latest crawl date for each search as `final_crawl`."""
    return records.groupBy("search_id").agg(F.max("crawl_date").alias("final_crawl"))
