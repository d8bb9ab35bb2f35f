"""Tests for column functions on well-formed and malformed text from the portal."""

import json

import pytest

from casario.functions import addresses, geo, listing_fields, numbers
from casario.functions.fingerprints import fingerprint
from casario.functions.html_blocks import jsonld_blocks
from casario.functions.json_text import (
    inspect_record,
    is_json,
    parse_json_objects,
    without_unicode_escapes,
)
from casario.functions.price_bins import price_bin
from casario.plans.listings import extract_raw_listings
from casario.quality.repairs import extract_description_attributes
from casario.session import session_settings
from tests.builders import (
    evaluate_column_function,
    flat,
    make_archive_df,
    record_row,
    collect_sorted,
)


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict) -> None:
        assert (
            dict(
                zip(
                    cases,
                    evaluate_column_function(spark, column_fn, list(cases)),
                    strict=True,
                )
            )
            == cases
        )

    return check_cases


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(
    spark, check, ansi
):
    cases = {
        "2": 2,
        " 2 ": 2,
        "2.7": 2,
        "-2.7": -2,
        ".5": 0,
        "12.": 12,
        "2147483647": 2147483647,
    }
    invalid_texts = [None, "", ".", "x", "²", "1 a 3", "3+", "1e3", "2,5", "2147483648"]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(numbers.lenient_int, cases | dict.fromkeys(invalid_texts))


def test_price_is_first_digit_sequence_after_uppercase_marker(check):
    check(
        listing_fields.price_digits,
        {"/a-RS0185/": "0185", "RS-RS2-RS3": "2", "/a-rs185/": "", "": "", None: None},
    )
    check(
        listing_fields.price_of,
        {
            "RS0": 0,
            "RS" + "0" * 30 + "7": 7,
            "RS2147483647": 2147483647,
            "RS2147483648": None,
            "RS" + "9" * 30: None,
            "/lancamento/": None,
            None: None,
        },
    )


def test_listing_ids_are_parsed_as_64_bit_integers(check):
    cases = {
        f"/id-{2**63 - 1}/": 2**63 - 1,
        f"/id-{2**63}/": None,
        "/id-/id-05?/id-6": 5,
    }
    check(listing_fields.listing_id_of, cases | {"id-5": None, None: None})


def test_size_concatenates_all_ascii_digits(check):
    cases = {"48m²": 48, "31 a 64m²": 3164, "48 m2": 482, "48,5m²": 485, "0m²": 0}
    check(
        listing_fields.size_of,
        cases | dict.fromkeys(["m²", "４８m²", "99999999999m²", None]),
    )


def test_size_and_room_ranges_are_parsed_into_bounds(check):
    cases = {
        "31 a 64m²": (31, 64),
        " 64a31 m2 ": (31, 64),
        "48,5m²": (48.5, 48.5),
        "0m²": (0, 0),
    }
    invalid_cases = dict.fromkeys(
        ["48", "48M²", "1234567m²", "--m²", "48m²\n", None], (None, None)
    )
    check(listing_fields.size_range, cases | invalid_cases)
    check(
        listing_fields.rooms_range,
        {"1 a 3": (1, 3), " 2 ": (2, 2), "1,5": (None, None)},
    )


def test_region_and_page_are_extracted_from_file_name_suffix(check):
    check(
        lambda name: (
            listing_fields.extract_region(name),
            listing_fields.extract_page_number(name),
        ),
        {
            "results_sul_2.json": ("sul", 2),
            "results_zona_sul_02.json": ("sul", 2),
            "results_orla alta_2 (1).json": ("orla alta", None),
            "results_3.json": ("results", 3),
            "results__99999999999.json": (None, None),
            "results.json": (None, None),
        },
    )


def test_extracts_price_from_title_and_size_from_free_text(check):
    check(
        listing_fields.title_price_of,
        {"r$ 185.000,00": 185000, "R$ ? R$9": 9, "185": None},
    )
    check(
        listing_fields.mentioned_size,
        {"1.250 m² e 62 M2": 62, "5m² 048m² 48  m²": None},
    )


def test_price_bins_include_lower_bound(check):
    check(
        lambda text: price_bin(text.cast("int")),
        {
            "0": "<100K",
            "99999": "<100K",
            "100000": "100K-200K",
            "200000": "200K-300K",
            "300000": "300K-400K",
            "499999": "400K-500K",
            "500000": ">=500K",
            None: ">=500K",
        },
    )


def test_addresses_are_normalized(check):
    check(
        lambda text: (
            addresses.extract_street(text),
            addresses.extract_house_number(text),
        ),
        {
            " RUA  AC\u0327AI\u0301 ,  12 A": ("rua açaí", "12"),
            "Rua Açaí, s/n, 5": ("rua açaí", None),
            " , 5": (None, None),
            "Endereço indisponível": (None, None),
            None: (None, None),
        },
    )
    check(
        addresses.postal_code_of,
        {" 01037786 ": "01037-786", "00000-000": None, "1037": None},
    )
    check(
        addresses.postal_sector_of,
        {"01037-786": "01037", "00000-001": None, " 01037786": None},
    )
    check(addresses.building_key, {"Rua A , 12": "ruaa,12", "Rua A, s/n": None})


def test_grid_cell_boundaries_are_exact(check):
    cases = {"-21.35": -2135, "-21.351": -2136, "0.29": 29, "-21,35": None, "1e1": None}
    check(lambda text: geo.grid_cell_index(geo.parse_exact_degrees(text)), cases)


def test_extracts_fee_storey_and_yearly_tax_from_descriptions(spark):
    cases = {
        "Taxa mensal perto de R$ 450. Pavimento 7. Imposto anual de R$ 1.250,50.": (
            450,
            7,
            1250.5,
        ),
        "CONDOMÍNIO: R$ 1.100; 12º ANDAR; IPTU R$ 80/mês": (1100, 12, 960),
        "Unidade térrea, imposto em 10 parcelas de R$ 120": (None, 0, 1200),
        "Condomínio fechado. Preço R$ 300.000, 4 por andar 2 vagas": (None, None, None),
        "Taxa mensal de R$ 4...": (None, None, None),
        "palavras " * 5_000 + "taxa mensal de R$ 300": (300, None, None),
        None: (None, None, None),
    }
    rows = [
        record_row(record_id, flat(description=text))
        for record_id, text in enumerate(cases)
    ]
    attributes_df = extract_description_attributes(
        extract_raw_listings(
            make_archive_df(spark, "page_records", rows * 2), "record_id"
        )
    )
    actual = collect_sorted(
        attributes_df, "record_id", "monthly_fee", "storey", "yearly_tax"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_fingerprint_hashes_entire_text(spark):
    texts = ["", "a", "x" * 50_000 + "a", "x" * 50_000 + "b"]
    digests = [
        bytes(digest)
        for digest in evaluate_column_function(spark, fingerprint, texts * 2)
    ]
    assert (
        digests[:4] == digests[4:]
        and len(set(digests)) == 4
        and max(map(len, digests)) == 32
    )


# The malformed JSON and HTML below is synthetic test data.
def test_json_validation_requires_single_strict_value(check):
    valid_texts = [
        "{}",
        "[]",
        "null",
        "7",
        '"text"',
        ' {"a": [1, {"b": null}], "a": 2} ',
    ]
    malformed_texts = [
        "",
        " ",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        '"a\nb"',
        "NaN",
        "01",
        "{} {}",
        "1, 2",
        "[]]",
    ]
    check(
        is_json,
        dict.fromkeys(valid_texts, True)
        | dict.fromkeys([*malformed_texts, None], False),
    )
    check(
        lambda text: inspect_record(text)["is_valid"],
        dict.fromkeys(malformed_texts, False),
    )


def test_record_type_must_be_top_level_string(check):
    cases = {
        '{"@type": "A"}': "A",
        '{"@type": 7}': None,
        '[{"@type": "A"}]': None,
        "null": None,
    }
    check(
        inspect_record,
        {text: (True, record_type) for text, record_type in cases.items()},
    )


def test_parse_json_objects_accepts_only_object_or_array_of_objects(check):
    cases = {
        '[{"a": "x"}, {"a": 7}, {}]': ["x", "7", None],
        '{"a": "x"}': ["x"],
        "[]": [],
    }
    invalid_texts = [
        '[{"a": "x"}, [{}]]',
        "[{}, null]",
        "[{}, 7]",
        "[{}] x",
        '[{"a": "x"}',
        "null",
        "",
    ]
    schema = "struct<`@type`: string, a: string>"
    check(
        lambda text: parse_json_objects(text, schema)["a"],
        cases | dict.fromkeys(invalid_texts),
    )


def test_decoding_unicode_escapes_preserves_json_value(spark):
    value = {"name": 'São "Paulo" 🏠\n', "path": "C:\\users", "area": 48.5}
    (unescaped,) = evaluate_column_function(
        spark, without_unicode_escapes, [json.dumps(value)]
    )
    assert json.loads(unescaped) == value and "São" in unescaped and "🏠" in unescaped


def test_jsonld_blocks_match_closed_scripts_of_exact_type_outside_comments(check):
    block = '<script type="application/ld+json">1</script>'
    check(
        jsonld_blocks,
        {
            f"{block}<p>{block}": ["1", "1"],
            "<SCRIPT a='>' TYPE = 'application/ld+json'>\n\t1 </SCRIPT >": ["1"],
            "<script type=application/ld+json></script>": [""],
            '<script type="application/ld+json">"<b>&amp;<!--"</script>-->': [
                '"<b>&amp;<!--"'
            ],
            f"<!-- {block} -->{block}": ["1"],
            f"<!-- {block}": [],
            f"<script>var tag = '{block}": [],
            f"<p title='{block}'>": [],
            '<script type="Application/LD+JSON">1</script>': [],
            '<script type="application/ld+json; charset=utf-8">1</script>': [],
            '<script data-type="application/ld+json">1</script>': [],
            '<script type="application/ld+json">1</scr': [],
            None: [],
        },
    )


def test_large_pages_are_scanned_in_full(spark):
    body = "<b>" * 200_000
    html = f'{"<p>text" * 200_000}<script type="application/ld+json">{body}</script>'
    assert evaluate_column_function(
        spark, jsonld_blocks, [html, "<script " * 200_000]
    ) == [[body], []]
