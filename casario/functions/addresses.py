"""Normalization of street addresses and postal codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import StringType

from casario.functions.numbers import is_full_match, null_if_empty

_POSTAL_CODE = "[0-9]{5}-?[0-9]{3}"
# Strings with only code points below the combining diacritical marks are already in NFC.
_NFC_CANDIDATE_PATTERN = r"[^\x00-˿]"


@pandas_udf(StringType())
def _to_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in; only values that may need it go to the UDF."""
    return coalesce(_to_nfc(when(text.rlike(_NFC_CANDIDATE_PATTERN), text)), text)


def extract_street(address: Column) -> Column:
    """Extract the normalized, lowercase text before the first comma; null if blank or no comma."""
    street = lower(
        normalize_nfc(when(address.contains(","), substring_index(address, ",", 1)))
    )
    return null_if_empty(regexp_replace(trim(street), " {2,}", " "))


def extract_house_number(address: Column) -> Column:
    """Extract the digits after the first comma as a string; null if no street precedes the comma."""
    return null_if_empty(regexp_extract(address, r"\A *+[^,]++, *+([0-9]+)", 1))


def postal_code_of(text: Column) -> Column:
    """Format a postal code as 'NNNNN-NNN'; null if it is malformed or all zeros."""
    code = trim(text)
    formatted = concat(left(code, lit(5)), lit("-"), right(code, lit(3)))
    return when(
        is_full_match(code, _POSTAL_CODE) & (formatted != "00000-000"), formatted
    )


def postal_sector_of(text: Column) -> Column:
    """Return the first five digits of a valid postal code; null for the placeholder '00000'."""
    sector = left(text, lit(5))
    return when(is_full_match(text, _POSTAL_CODE) & (sector != "00000"), sector)


def building_key(address: Column) -> Column:
    """Build a lowercase, space-free match key from an address; null if it has no house number."""
    key = replace(lower(address), lit(" "))
    return when(key.rlike(",[0-9]"), key)
