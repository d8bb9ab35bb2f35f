"""Tests that JSON is parsed consistently from landing folders, streams, the archive and pages.

The malformed inputs are deliberately corrupted test data.
"""

import json

import pytest
from pyspark.sql.functions import regexp_extract

from casario.functions.json_text import (
    _UP_TO_NUMBER,
    inspect_record,
    is_json,
    parse_json_objects,
    without_unicode_escapes,
)
from casario.ingest.landed_files import with_file_status
from casario.ingest.pages import page_records
from casario.ingest.schema_drift import profile_fields
from casario.plans.listings import clean_listings
from casario.sources.landing import decode_files, read_landed_records
from casario.streaming.runner import await_termination
from casario.streaming.store import read_streamed_store, start_listing_stream
from tests.builders import (
    evaluate_column_function,
    fetch_row,
    file_row,
    flat,
    make_archive_df,
    write_landing_file,
    page_html,
    collect_sorted,
)

FLAT_JSON = json.dumps(flat(name='says "2.50", \\ 1e2]'))
MALFORMED_TEXTS = [
    f"[{FLAT_JSON}] x",
    f"{FLAT_JSON} x",
    f"[{FLAT_JSON}][{FLAT_JSON}]",
    f"{FLAT_JSON}{FLAT_JSON}",
    f"{FLAT_JSON},{FLAT_JSON}",
    f"[{FLAT_JSON}]]",
    f"{FLAT_JSON}]",
    f"\ufeff{FLAT_JSON}",
    f'{FLAT_JSON},null],"x":[1',
    '{"@type":"D"},null],"x":[1',
    FLAT_JSON.replace('"50m\\u00b2"', "050"),
    FLAT_JSON.replace('"name"', "7"),
]
# An unquoted size is parsed by concatenating all digits of the original numeric literal.
BARE_SIZES = {"2.50": 250, "48.50": 4850, "1e2": 12, "12345678.5": 123456785, "-0": 0}
TEXTS = [
    *MALFORMED_TEXTS,
    *(FLAT_JSON.replace('"50m\\u00b2"', literal) for literal in BARE_SIZES),
]
EXPECTED = [
    (f"r{i:02d}", size)
    for i, size in enumerate(BARE_SIZES.values(), len(MALFORMED_TEXTS))
]


def _make_files_df(spark):
    rows = [file_row(i, text, region=f"r{i:02d}") for i, text in enumerate(TEXTS)]
    return make_archive_df(spark, "landing_files", rows)


def _listings_from_table(spark, _):
    return clean_listings(decode_files(_make_files_df(spark)))


def _listings_from_folder(spark, folder):
    return clean_listings(read_landed_records(spark, folder / "landing"))


def _listings_from_stream(spark, folder):
    await_termination(
        start_listing_stream(
            spark, folder / "landing", folder / "store", folder / "state"
        )
    )
    return read_streamed_store(spark, folder / "store")


def _listings_from_pages(spark, _):
    rows = [
        fetch_row(i, page_html(text), region=f"r{i:02d}")
        for i, text in enumerate(TEXTS)
    ]
    return clean_listings(page_records(make_archive_df(spark, "fetched_pages", rows)))


@pytest.mark.parametrize(
    "route",
    [
        _listings_from_table,
        _listings_from_folder,
        _listings_from_stream,
        _listings_from_pages,
    ],
)
def test_malformed_json_is_dropped_and_numeric_literal_digits_are_preserved(
    spark, tmp_path, route
):
    for i, text in enumerate(TEXTS):
        write_landing_file(tmp_path / "landing", f"results_r{i:02d}_1.json", text)
    assert collect_sorted(route(spark, tmp_path), "region", "floorSize") == EXPECTED


def test_all_validators_agree_on_malformed_json(spark):
    expected_validity = [text not in MALFORMED_TEXTS for text in TEXTS]
    assert evaluate_column_function(spark, is_json, TEXTS) == expected_validity
    assert [
        result.is_valid
        for result in evaluate_column_function(spark, inspect_record, TEXTS)
    ] == expected_validity
    statuses = collect_sorted(
        with_file_status(_make_files_df(spark)), "file_id", "status"
    )
    assert [status == "ok" for _, status in statuses] == expected_validity
    assert profile_fields(_make_files_df(spark)).filter(
        "path = '@type'"
    ).first().files == len(BARE_SIZES)


def test_number_regex_consumes_text_without_valid_numbers_in_one_match(spark):
    texts = [
        FLAT_JSON,
        f"[\n{FLAT_JSON}\n]\n",
        FLAT_JSON[:-5],
        '{"a": 050,\n"b": null}',
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: regexp_extract(text, _UP_TO_NUMBER, 0), texts
        )
        == texts
    )


def test_numbers_are_quoted_at_any_depth_but_never_inside_strings(spark):
    expected_by_value = {
        '[1,-2.50 ,{"b":3e0}]': '["1","-2.50",{"b":"3e0"}]',
        r'"\": 1, [2] \\", "b": 3': '": 1, [2] \\',
        "9" * 2_000: "9" * 2_000,
        f'1.0, "b": [{"0," * 100_000}0]': "1.0",
        '"' + r"\n1," * 100_000 + '"': "\n1," * 100_000,
    }
    cases = {
        f'{{"a": {value}}}': [expected] for value, expected in expected_by_value.items()
    }
    cases |= dict.fromkeys(
        [None, "", "7", "7,", '7,"', "7]", '{"a": 1, "b": "', '{"a": 1 2}']
    )
    schema = "struct<`@type`: string, a: string>"
    actual = evaluate_column_function(
        spark, lambda text: parse_json_objects(text, schema)["a"], list(cases)
    )
    assert actual == list(cases.values())


def test_unicode_unescaping_changes_only_valid_non_ascii_escapes(spark):
    unchanged_suffix = (
        f', "a": 1e400, "b": {"9" * 42}, "c": "\\\\u00e9 \\u0022 \\u000a \\ud83d"}}'
    )
    escaped = '{"a": "S\\u00E3o \\ud83c\\udfe0\\u00e9"' + unchanged_suffix
    assert evaluate_column_function(spark, without_unicode_escapes, [escaped]) == [
        '{"a": "São 🏠é"' + unchanged_suffix
    ]
