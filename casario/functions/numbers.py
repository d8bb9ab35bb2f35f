"""Lenient number parsing that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    translate,
    when,
)

# An optional sign and ASCII digits with at most one decimal point: no exponent, no decimal comma.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches; unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def parse_int(digits: Column) -> Column:
    """Parse a digit string as an int; null if it is empty or overflows.

    A failing `try_cast` builds an exception inside the JVM, which costs as much as a hundred valid
    rows. Empty strings and 32-bit overflow are common, so both are nulled before a cast can fail.
    """
    overflow_threshold = lit(2**31)
    number = null_if_empty(digits).try_cast("bigint")
    return nullif(least(number, overflow_threshold), overflow_threshold).cast("int")


def parse_digits(text: Column, data_type: str) -> Column:
    """Cast a string of only ASCII digits to `data_type`; null for other input or on overflow."""
    return when(is_full_match(text, "[0-9]+"), text.try_cast(data_type))


def lenient_int(text: Column) -> Column:
    """Truncate a plain decimal string to an int (' 2 ' and '2.7' give 2); null for '1 a 3' or '3+'."""
    integer_part = regexp_extract(text, r"[+-]?[0-9]*(?=\.|\s*\z)", 0)
    number = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    is_one_digit = (octet_length(text) == 1) & text.between("0", "9")
    is_decimal = is_full_match(text, rf"\s*{PLAIN_DECIMAL}\s*")
    return when(is_one_digit, text.try_cast("int")).when(is_decimal, number)


def parse_comma_decimal(text: Column) -> Column:
    """Parse a number with a decimal comma or point as a double; null for an empty string."""
    return translate(null_if_empty(text), ",", ".").try_cast("double")
