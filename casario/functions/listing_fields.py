"""Extracts listing fields from file names, URLs, titles and size strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from casario.functions.numbers import (
    parse_comma_decimal,
    parse_int,
    is_full_match,
    null_if_empty,
)

# Portal formats: '.../apto-48m2-RS185000/id-3050424/' for URLs, and '--m²' for a missing size.
PRICE_IN_URL = r"RS([0-9]+)"
LISTING_ID_IN_URL = r"/id-([0-9]+)"
PRICE_IN_TITLE = r"[Rr]\$ *([0-9][0-9.]*)"
SIZE_PLACEHOLDER = "--"
SIZE_MENTION = r"(?<![0-9.,])([1-9][0-9]{1,2}) ?[mM][²2]"


def page_file_name(region: Column, page_number: Column) -> Column:
    """Build the landing file name for a result page: 'results_<region>_<page>.json'."""
    return concat(lit("results_"), region, lit("_"), page_number, lit(".json"))


def extract_region(file_name: Column) -> Column:
    """Extract the second-to-last '_'-delimited token of a file name; null if missing or empty."""
    last_two_tokens = substring_index(file_name, "_", -2)
    return when(
        file_name.contains("_"), null_if_empty(substring_index(last_two_tokens, "_", 1))
    )


def extract_page_number(file_name: Column) -> Column:
    """Extract the trailing page number from a file name."""
    return parse_int(regexp_extract(file_name, r"_([0-9]+)\.json\z", 1))


def price_digits(url: Column) -> Column:
    """Extract the first price in a URL as a digit string; '' if there is none."""
    return regexp_extract(url, PRICE_IN_URL, 1)


def price_of(url: Column) -> Column:
    """Parse the first price in a URL; null if it is missing or overflows an int."""
    return parse_int(price_digits(url))


def listing_id_of(url: Column) -> Column:
    """Extract the portal's listing ID from a URL."""
    return null_if_empty(regexp_extract(url, LISTING_ID_IN_URL, 1)).try_cast("bigint")


def title_price_of(title: Column) -> Column:
    """The first amount quoted in a title, without cents: 'r$ 185.000,00' gives 185000."""
    amount = regexp_extract(title, PRICE_IN_TITLE, 1)
    return null_if_empty(replace(amount, lit("."))).try_cast("bigint")


def is_size_placeholder(size_text: Column) -> Column:
    """Return whether the floor size contains the portal's missing-value placeholder."""
    return size_text.contains(SIZE_PLACEHOLDER)


def is_plain_size(size_text: Column) -> Column:
    """Return whether a size is a single integer, such as '48m²'."""
    return is_full_match(size_text, "[0-9]+m²")


def size_of(size_text: Column) -> Column:
    """Parse a size by concatenating all its ASCII digits, as the standard reports do.

    '31 a 64m²' therefore gives 3164; use `size_range` to parse ranges correctly.
    """
    return parse_int(regexp_replace(size_text, "[^0-9]+", ""))


def mentioned_size(text: Column) -> Column:
    """Extract the first size of 10 to 999 square metres from free text."""
    return parse_int(regexp_extract(text, SIZE_MENTION, 1))


def _parse_range(
    text: Column, number_pattern: str, unit_pattern: str
) -> tuple[Column, Column]:
    pattern = (
        rf"\A *+({number_pattern}) *+(?:a *+({number_pattern}) *+)?{unit_pattern} *+\z"
    )
    bounds = [
        parse_comma_decimal(regexp_extract(text, pattern, group)) for group in (1, 2)
    ]
    return least(*bounds), greatest(*bounds)


def size_range(size_text: Column) -> tuple[Column, Column]:
    """Parse a range like '31 a 64m²' as (min, max); a single size like '48,5m²' sets both."""
    return _parse_range(size_text, "[0-9]{1,6}(?:,[0-9]+)?", "m[²2]")


def rooms_range(rooms_text: Column) -> tuple[Column, Column]:
    """Parse a room range like '1 a 3' as (min, max); a single count sets both."""
    min_rooms, max_rooms = _parse_range(rooms_text, "[0-9]{1,6}", "")
    return min_rooms.cast("int"), max_rooms.cast("int")
