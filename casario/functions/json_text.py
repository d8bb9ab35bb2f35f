"""Strict JSON parsing shared by landing folders, archived files and page blocks.

Spark's JSON functions are permissive: they accept single quotes, stop reading after the first value
and return partial rows. Here the input is parsed as the first element of an array whose second
holds a random sentinel. The sentinel only appears at that index if the value is complete and has no
trailing content. Nesting beyond the parser's limit of 1,000 levels counts as malformed.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex
_SENTINEL_RECORD = f'{{"@type":"{_SENTINEL}"}}'
_TYPED_RECORD = "struct<`@type`: variant>"

JSON_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
# A numeric literal that forms a complete JSON value.
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+[,\]}])"
# Text between string and numeric literals. Java matches enumerated digits faster than a range.
_BETWEEN_LITERALS = r'[^"0123456789-]*'
# Skips over strings up to the next number or the end of the input. It must not fail there, or the
# regex engine would retry from every character it has just scanned.
_UP_TO_NUMBER = rf"(?!\z){_BETWEEN_LITERALS}(?:{JSON_STRING}{_BETWEEN_LITERALS})*+(?:(?={_NUMBER})|(?s:.*))"
# The Unicode escape of a non-ASCII character, excluding unpaired surrogates.
_NON_ASCII_ESCAPE = (
    r"\\u(?:[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
    r"|(?!00[0-7]|[dD][89a-fA-F])\p{XDigit}{4})"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however often `func` references it."""
    return transform(array(value), func)[0]


def is_json(text: Column) -> Column:
    """Return whether the string is exactly one strictly valid JSON value."""
    values = from_json(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(values, 1).eqNullSafe(_SENTINEL)


def _parse_strictly(text: Column, record_schema: str, in_array: bool) -> Column:
    """Parse a record with an @type, or an array of them; null if the input fails `is_json`.

    Nearly all inputs are valid and match the schema, and one parse with the sentinel verifies both.
    Only the rest are parsed again, to distinguish malformed JSON from a field type mismatch.
    """
    data_type = f"array<{record_schema}>" if in_array else record_schema
    sentinel_json = f"[{_SENTINEL_RECORD}]" if in_array else _SENTINEL_RECORD
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}")),
        f"struct<`{_SENTINEL}`: array<{data_type}>, flaw: string>",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )

    def unwrap(parsed: Column) -> Column:
        second = get(parsed[_SENTINEL], 1)
        parsed_sentinel = (get(second, 0) if in_array else second)["@type"].cast(
            "string"
        )
        fallback = when(is_json(text), from_json(text, data_type, _STRICT_JSON_OPTIONS))
        is_valid = parsed["flaw"].isNull() & (parsed_sentinel == _SENTINEL)
        return when(is_valid, parsed[_SENTINEL][0]).otherwise(fallback)

    return _evaluate_once(envelope, unwrap)


def _quote_numbers(text: Column) -> Column:
    """Quote numbers so Spark doesn't reformat them ('2.50' to '2.5'). Invalid JSON stays invalid."""
    # Numeric and non-numeric segments alternate, so joining on a quote wraps every number.
    segments = regexp_extract_all(text, lit(f"{_NUMBER}|{_UP_TO_NUMBER}"), 0)
    return array_join(segments, '"')


def parse_json_object(text: Column, record_schema: str) -> Column:
    """Parse a JSON object, keeping numbers as strings; any other input populates no fields."""
    return _parse_strictly(_quote_numbers(text), record_schema, in_array=False)


def parse_json_objects(text: Column, record_schema: str) -> Column:
    """Parse a JSON array of objects (or a single object) into records; null for any other input."""
    parsed = _parse_strictly(_quote_numbers(text), record_schema, in_array=True)
    return _evaluate_once(
        parsed, lambda records: when(~exists(records, isnull), records)
    )


def _extract_record_type(record: Column) -> Column:
    record_type = record["@type"]
    return when(schema_of_variant(record_type) == "STRING", record_type.cast("string"))


def inspect_record(text: Column) -> Column:
    """Return a struct of `is_valid` and `record_type` (null unless a string) for trimmed JSON."""

    def build_result(record: Column) -> Column:
        is_valid = record.isNotNull() | (text == "null")
        return struct(
            is_valid.alias("is_valid"),
            _extract_record_type(record).alias("record_type"),
        )

    return _evaluate_once(
        _parse_strictly(text, _TYPED_RECORD, in_array=False), build_result
    )


def extract_record_types(json_array: Column) -> Column:
    """Extract each element's @type from a valid JSON array; null where missing or not a string."""
    parsed_array = from_json(json_array, f"array<{_TYPED_RECORD}>")
    parsed_per_element = transform(
        from_json(json_array, "array<string>"),
        lambda text: from_json(text, _TYPED_RECORD),
    )
    return transform(coalesce(parsed_array, parsed_per_element), _extract_record_type)


def without_unicode_escapes(text: Column) -> Column:
    """Decode non-ASCII Unicode escapes in valid JSON, leaving everything else unchanged."""
    segment_pattern = (
        rf"(?s)(?:{_NON_ASCII_ESCAPE})++|(?:(?>[^\\]+)|(?!{_NON_ASCII_ESCAPE})\\.)++"
    )

    def unescape(segment: Column) -> Column:
        decoded = from_json(concat(lit('["'), segment, lit('"]')), "array<string>")[0]
        return when(segment.rlike(rf"\A{_NON_ASCII_ESCAPE}"), decoded).otherwise(
            segment
        )

    segments = transform(regexp_extract_all(text, lit(segment_pattern), 0), unescape)
    return when(text.contains("\\u"), array_join(segments, "")).otherwise(text)
