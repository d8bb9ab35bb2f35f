"""Coordinate parsing, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt, when

from casario.functions.numbers import PLAIN_DECIMAL, parse_comma_decimal, is_full_match

EARTH_RADIUS_M = 6_371_000
CELLS_PER_DEGREE = 100

# Bounding box of the country (inclusive).
COUNTRY_LATITUDES = (-34, 6)
COUNTRY_LONGITUDES = (-74, -34)


def parse_exact_degrees(text: Column) -> Column:
    """Parse a plain decimal string as DecimalType to avoid floating-point error at cell boundaries."""
    return when(is_full_match(text, PLAIN_DECIMAL), text.try_cast("decimal(33, 30)"))


def parse_lenient_degrees(text: Column) -> Column:
    """Parse degrees from a string that may be space-padded or use a decimal comma."""
    return when(
        is_full_match(text, " *-?[0-9]+(?:[.,][0-9]+)? *"), parse_comma_decimal(text)
    )


def is_in_country(lat: Column, lon: Column) -> Column:
    """Return whether a point is within the country's bounding box."""
    return lat.between(*COUNTRY_LATITUDES) & lon.between(*COUNTRY_LONGITUDES)


def grid_cell_index(degrees: Column) -> Column:
    """Return the grid cell index along one axis: -21.35 gives -2135 and -21.351 gives -2136."""
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def haversine_distance_m(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Compute the haversine distance in metres."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_ecef_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to ECEF x, y, z in metres, avoiding grid discontinuities at the poles and date line."""
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }
