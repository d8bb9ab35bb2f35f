"""Build the clean, typed listing table from nested records: flatten, validate and cast.

Every step is a narrow transformation, so the pipeline runs in the scan stage and Catalyst prunes
the nested fields that a job does not use.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from casario.functions.listing_fields import (
    is_size_placeholder,
    price_digits,
    extract_region,
    size_of,
)
from casario.functions.numbers import parse_int, lenient_int
from casario.functions.price_bins import CRAWL_PRICE_BAND
from casario.operators.parsing import with_columns_no_pushdown
from casario.schema import SELL_ACTION

# Maps each raw listing field to its path within the record's `object`.
RAW_FIELDS = {
    "name": "name",
    "description": "description",
    "numberOfRooms": "numberOfRooms",
    "numberOfBathroomsTotal": "numberOfBathroomsTotal",
    "numberOfBedrooms": "numberOfBedrooms",
    "tourBookingPage": "tourBookingPage",
    "url": "url",
    "floorSize": "floorSize.unitText",
    "addressLocality": "address.addressLocality",
    "addressRegion": "address.addressRegion",
    "postalCode": "address.postalCode",
    "streetAddress": "address.streetAddress",
    "latitude": "geo.latitude",
    "longitude": "geo.longitude",
}
ADVERTISER_URL = "jsonld.participant.url AS advertiser_url"
_COUNT_FIELDS = [name for name in RAW_FIELDS if name.startswith("numberOf")]

NO_PRICE = "no_price"
NO_SIZE = "no_size"
SIZE_PLACEHOLDER = "size_placeholder"


def has_record_type(record_type: str) -> Column:
    """Check whether a record's @type exactly matches `record_type`."""
    return col("jsonld.@type") == record_type


# Cache the expressions that every job uses: they are immutable, and building one costs a JVM call
# per expression node.
@cache
def _region_from_file_name() -> Column:
    return extract_region(col("file_name"))


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        **{name: lenient_int(col(name)) for name in _COUNT_FIELDS},
        "floorSize": size_of(col("floorSize")),
        "price": parse_int(col("price")),
    }


def extract_raw_listings(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per flat for sale, with `passthrough_cols`, the 14 raw fields and `region`.

    The region is derived from the file name unless the records already have a `region` column.
    """
    if "region" not in records.columns:
        records = records.withColumn("region", _region_from_file_name())
    field_exprs = [
        f"jsonld.object.{path} AS {name}" for name, path in RAW_FIELDS.items()
    ]
    return records.filter(has_record_type(SELL_ACTION)).selectExpr(
        *passthrough_cols, *field_exprs, "region"
    )


def flatten(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the 16 listing columns (as strings) for each flat for sale."""
    return with_columns_no_pushdown(
        extract_raw_listings(records, *passthrough_cols),
        {"price": price_digits(col("url"))},
    )


@cache
def rejection_reason() -> Column:
    """Return the reason a flattened listing fails validation, or null if it is valid."""
    return (
        when(coalesce("price", lit("")) == "", NO_PRICE)
        .when(col("floorSize").isNull(), NO_SIZE)
        .when(is_size_placeholder(col("floorSize")), SIZE_PLACEHOLDER)
    )


def validate(flattened: DataFrame) -> DataFrame:
    """Keep the listings that have a price and a floor size."""
    return flattened.filter(rejection_reason().isNull())


def with_types(validated: DataFrame) -> DataFrame:
    """Cast counts, size and price to int. Unparseable or out-of-range values become null."""
    return validated.withColumns(_typed_columns())


def clean_listings(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the clean listing table, `passthrough_cols` first. Sightings are not deduplicated."""
    return flatten(records, *passthrough_cols).transform(validate).transform(with_types)


def filter_by_price_band(
    listings: DataFrame, band: tuple[int, int] = CRAWL_PRICE_BAND
) -> DataFrame:
    """Keep the listings priced within `band`, inclusive. The site also returns ones outside it."""
    return listings.filter(col("price").between(*band))
