"""Location keys at several granularities, derived from a listing's address and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    lower,
    replace,
    substring_index,
    trim,
    upper,
    when,
)

from casario.functions.addresses import building_key, postal_sector_of
from casario.functions.geo import is_in_country, parse_lenient_degrees

ADDRESS_FIELDS = [
    "addressRegion",
    "addressLocality",
    "postalCode",
    "streetAddress",
    "latitude",
    "longitude",
]
NEIGHBOURHOOD_KEYS = ["district", "cell", "sector", "street", "building"]
PLACE_KEYS = ["state", "city", *NEIGHBOURHOOD_KEYS]


def with_place_keys(listings: DataFrame) -> DataFrame:
    """Replace `ADDRESS_FIELDS` with the `PLACE_KEYS` string columns, which are null if unknown."""
    raw_lat = col("first")
    raw_lon = col("second")
    city = lower(trim("addressLocality"))
    address = replace(lower("streetAddress"), lit(" "))
    # An address without a comma is placeholder text, not a street.
    street = when(address.contains(","), substring_index(address, ",", 1))

    def grid_cell(cells_per_degree: int) -> Column:
        def cell_key(lat: Column, lon: Column) -> Column:
            return concat_ws(
                "/", floor(lat * cells_per_degree), floor(lon * cells_per_degree)
            )

        swapped = when(is_in_country(raw_lon, raw_lat), cell_key(raw_lon, raw_lat))
        return swapped.when(is_in_country(raw_lat, raw_lon), cell_key(raw_lat, raw_lon))

    def prefix_with_city(key: Column) -> Column:
        return concat(coalesce(city, lit("")), lit("/"), key)

    return (
        listings.withColumn("first", parse_lenient_degrees(col("latitude")))
        .withColumn("second", parse_lenient_degrees(col("longitude")))
        .withColumns(
            {
                "state": upper(trim("addressRegion")),
                "city": city,
                "district": grid_cell(25),
                "cell": grid_cell(100),
                "sector": postal_sector_of(trim("postalCode")),
                "street": prefix_with_city(street),
                "building": prefix_with_city(building_key(col("streetAddress"))),
            }
        )
        .drop("first", "second", *ADDRESS_FIELDS)
    )
