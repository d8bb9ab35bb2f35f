"""Parse and repair dirty fields into side tables with one row per `record_id`.

Rows with the same `record_id` are duplicates. Each repair parses before deduplicating,
so only its few output columns are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from casario.functions import addresses, descriptions
from casario.functions.geo import is_in_country, parse_lenient_degrees
from casario.functions.listing_fields import (
    is_size_placeholder,
    mentioned_size,
    rooms_range,
    size_range,
)
from casario.operators.parsing import repartition_to_cores, with_columns_no_pushdown
from casario.plans.listings import extract_raw_listings
from casario.sources.archive import read_page_records

# Fallback fields for a missing floor size, most reliable first.
_SIZE_SOURCES = ("url", "name", "description")


def _select_distinct_per_record(df: DataFrame, **columns: Column) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("record_id", *aliased_columns).distinct()


def size_and_room_ranges(raw_listings: DataFrame) -> DataFrame:
    """Parse each record's minimum and maximum floor size and room count."""
    size_min, size_max = size_range(col("floorSize"))
    rooms_min, rooms_max = rooms_range(col("numberOfRooms"))
    return _select_distinct_per_record(
        raw_listings,
        size_min=size_min,
        size_max=size_max,
        rooms_min=rooms_min,
        rooms_max=rooms_max,
    )


def recovered_sizes(raw_listings: DataFrame) -> DataFrame:
    """Return the first fallback size and its source field for each record missing a floor size."""
    raw_size = col("floorSize")
    missing_size_df = raw_listings.filter(
        raw_size.isNull() | is_size_placeholder(raw_size) | ~raw_size.rlike("[1-9]")
    )
    sizes = {f"size_in_{field}": mentioned_size(col(field)) for field in _SIZE_SOURCES}
    sources = [
        when(col(f"size_in_{field}").isNotNull(), field) for field in _SIZE_SOURCES
    ]
    return _select_distinct_per_record(
        with_columns_no_pushdown(missing_size_df, sizes),
        size=coalesce(*sizes),
        source=coalesce(*sources),
    )


def repaired_coordinates(raw_listings: DataFrame) -> DataFrame:
    """Return each record's repaired `lat`, `lon` and `status` (ok, swapped, missing or invalid)."""
    input_lat = col("first")
    input_lon = col("second")
    status = col("status")
    is_blank = [
        coalesce(trim(field), lit("")) == "" for field in ("latitude", "longitude")
    ]
    classified_df = raw_listings.withColumns(
        {
            "first": parse_lenient_degrees(col("latitude")),
            "second": parse_lenient_degrees(col("longitude")),
        }
    ).withColumn(
        "status",
        when(
            is_blank[0] | is_blank[1] | ((input_lat == 0) & (input_lon == 0)), "missing"
        )
        .when(is_in_country(input_lat, input_lon), "ok")
        .when(is_in_country(input_lon, input_lat), "swapped")
        .otherwise("invalid"),
    )
    return _select_distinct_per_record(
        classified_df,
        status=status,
        lat=when(status == "ok", input_lat).when(status == "swapped", input_lon),
        lon=when(status == "ok", input_lon).when(status == "swapped", input_lat),
    )


def parse_addresses(raw_listings: DataFrame) -> DataFrame:
    """Extract each record's normalised `street`, `house_number` and `postal_code`."""
    return _select_distinct_per_record(
        raw_listings,
        street=addresses.extract_street(col("streetAddress")),
        house_number=addresses.extract_house_number(col("streetAddress")),
        postal_code=addresses.postal_code_of(col("postalCode")),
    )


def extract_description_attributes(raw_listings: DataFrame) -> DataFrame:
    """Extract `monthly_fee`, `storey` and `yearly_tax` from each description; null if absent.

    Tax quoted in instalments is annualised: '10 parcelas de R$ 120' is 1,200 a year.
    """
    description = col("description")
    phrases = {
        "fee": descriptions.fee_phrase(description),
        "storey": descriptions.storey_phrase(description),
        "tax": descriptions.tax_phrase(description),
    }
    instalments = descriptions.instalments_in(col("tax"))
    return _select_distinct_per_record(
        with_columns_no_pushdown(
            raw_listings.withColumn("description", lower(description)), phrases
        ),
        monthly_fee=descriptions.amount_in(col("fee")),
        storey=descriptions.storey_in(col("storey")),
        yearly_tax=instalments * descriptions.amount_in(col("tax")),
        tax_instalments=instalments,
    )


def _read_archived_sightings(spark: SparkSession, archive_dir: str) -> DataFrame:
    return extract_raw_listings(read_page_records(spark, archive_dir), "record_id")


def parse_size_and_room_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sizes and room counts as ranges, so that '31 a 64m²' is not misread as 3164."""
    return size_and_room_ranges(_read_archived_sightings(spark, data_dir))


def recover_missing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing floor sizes from the listing's URL, title or description."""
    return recovered_sizes(_read_archived_sightings(spark, data_dir))


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive valid latitude and longitude from raw values, which are mostly swapped or missing."""
    return repaired_coordinates(_read_archived_sightings(spark, data_dir))


def parse_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split free-text addresses into components for grouping and matching."""
    return parse_addresses(_read_archived_sightings(spark, data_dir))


def extract_description_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly fee, storey and yearly tax from descriptions as typed columns."""
    return extract_description_attributes(
        repartition_to_cores(_read_archived_sightings(spark, data_dir))
    )
