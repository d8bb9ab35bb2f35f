"""Tests for listing cleaning and the two standard reports, using records and landing files."""

from pathlib import Path

from pyspark.sql.functions import struct, url_decode

from casario.plans.listings import clean_listings, filter_by_price_band
from casario.plans.reports import count_by_price_bin, rank_regions
from casario.reports.standard import run_batch_reports
from casario.schema import LISTING_TYPES
from casario.sources.archive import read_landing_files
from casario.sources.landing import decode_files, read_landed_records
from casario.sources.replay import restored_landing
from tests.builders import (
    flat,
    make_archive_df,
    write_landing_file,
    to_landing_json,
    record_row,
    collect_sorted,
)


def _make_listings_df(spark, **records_by_region):
    rows = [
        record_row(1, record, region=region)
        for region, records in records_by_region.items()
        for record in records
    ]
    return clean_listings(make_archive_df(spark, "page_records", rows))


def test_flattens_record_into_sixteen_typed_columns(spark):
    address = {"addressLocality": "Porto", "addressRegion": "AA", "postalCode": ""}
    record = flat(
        name="Apto",
        numberOfRooms="1 a 3",
        numberOfBathroomsTotal="0",
        numberOfBedrooms="2.7",
        tourBookingPage="tour",
        address={**address, "streetAddress": "Rua A, 1"},
        geo={"latitude": "-46.7", "longitude": "-23.4"},
    )
    listings_df = _make_listings_df(spark, sul=[record])
    assert listings_df.dtypes == list(LISTING_TYPES.items())
    assert collect_sorted(listings_df) == [
        ("Apto", None, None, 0, 2, "tour", record["object"]["url"], 50)
        + ("Porto", "AA", "", "Rua A, 1", "-46.7", "-23.4", "sul", 200_000)
    ]


def test_drops_sale_listings_only_when_price_or_size_is_missing(spark):
    invalid_records = [
        flat(price=""),
        flat(url=None),
        flat(size=None),
        flat(size="--m²"),
        None,
    ]
    invalid_records += [{**flat(), "@type": "sellaction"}, {"@type": "SellAction"}]
    valid_records = [
        flat(),
        flat(),
        flat(price=10**11),
        flat(size="m²"),
        flat(size="25 a 82m²"),
    ]
    assert collect_sorted(
        _make_listings_df(spark, sul=invalid_records + valid_records),
        "price",
        "floorSize",
    ) == [
        (200_000, 50),
        (200_000, 50),
        (200_000, 2582),
        (200_000, None),
        (None, 50),
    ]


def test_price_band_is_inclusive_and_overflow_falls_in_highest_bin(spark):
    prices = [99_999, 100_000, 500_000, 500_001, 10**11]
    listings_df = _make_listings_df(spark, sul=[flat(price=price) for price in prices])
    assert collect_sorted(filter_by_price_band(listings_df), "price") == [
        (100_000,),
        (500_000,),
    ]
    counts = collect_sorted(count_by_price_bin(listings_df), "price_bin", "count")
    assert counts == [("100K-200K", 1), ("<100K", 1), (">=500K", 3)]


def test_default_ranking_is_lexicographic_and_value_ranking_is_numeric(spark):
    listings_df = _make_listings_df(
        spark,
        cheap=[
            flat(price=9_000, size="10m²"),
            flat(price=100_000, size="100m²"),
            flat(size="0m²"),
        ],
        dear=[flat(price=600_000)],
        middle=[flat(price=455_000)],
        tied=[flat(price=9_100_001, size="1000m²")],
        unmeasured=[flat(size="0m²")],
    )
    assert collect_sorted(
        rank_regions(listings_df), "region", "mean_price_per_sqm", "rank"
    ) == [
        ("cheap", "950.00", 1),
        ("dear", "12,000.00", 4),
        ("middle", "9,100.00", 2),
        ("tied", "9,100.00", 2),
        ("unmeasured", None, 5),
    ]
    numeric_ranks = dict(
        collect_sorted(rank_regions(listings_df, "value"), "region", "rank")
    )
    assert numeric_ranks == {
        "dear": 1,
        "middle": 2,
        "tied": 2,
        "cheap": 4,
        "unmeasured": 5,
    }


def test_batch_job_skips_malformed_files_and_shows_both_reports(
    spark, tmp_path, capsys
):
    valid_json = to_landing_json([flat(), flat()])
    # Deliberately corrupted test inputs.
    malformed = [
        "",
        valid_json[:-1],
        to_landing_json([flat(), [flat()]]),
        valid_json.replace('"', "'"),
    ]
    malformed += [
        valid_json.replace("50m²", "50\nm²", 1),
        valid_json.replace('"50m²"', '"50m²",', 1),
    ]
    malformed += [valid_json.replace('"object": {', '"object": {]', 1)]
    for page, text in enumerate([*malformed, "[]"]):
        write_landing_file(tmp_path, f"results_oeste_{page}.json", text)
    write_landing_file(
        tmp_path,
        "results_sul_1.json",
        [{"@type": "Product"}, flat(), flat(price=100_000)],
    )
    write_landing_file(
        tmp_path,
        "week_2/results_orla alta_1.json",
        flat(price=600_000, geo="unexpected"),
    )
    write_landing_file(
        tmp_path, "week_2/results.json", [flat(price=50_000, numberOfRooms=2)]
    )

    assert collect_sorted(run_batch_reports(spark, tmp_path).combined()) == [
        ("100K-200K", "sul", 1, "3,000.00", 1),
        ("200K-300K", "sul", 1, "3,000.00", 1),
        ("<100K", None, 1, "1,000.00", 3),
        (">=500K", "orla alta", 1, "12,000.00", 2),
    ]
    stdout = capsys.readouterr().out
    assert "200K-300K" in stdout and "12,000.00" in stdout


def test_batch_job_shows_twenty_rows_but_returns_all(spark, tmp_path, capsys):
    for region in range(25):
        write_landing_file(tmp_path, f"results_{region:03d}_1.json", [flat()])
    assert [report_df.count() for report_df in run_batch_reports(spark, tmp_path)] == [
        25,
        25,
    ]
    assert capsys.readouterr().out.count("only showing top 20 rows") == 2


def test_empty_landing_directory_returns_empty_reports(spark, tmp_path):
    assert [report_df.count() for report_df in run_batch_reports(spark, tmp_path)] == [
        0,
        0,
    ]


def test_restored_files_and_archived_text_produce_same_listings(spark, dirty_archive):
    archived_df = decode_files(read_landing_files(spark, dirty_archive))
    with restored_landing(spark, dirty_archive) as landing_dir:
        restored_df = read_landed_records(spark, landing_dir)
        assert (
            collect_sorted(clean_listings(restored_df))
            == collect_sorted(clean_listings(archived_df))
            != []
        )
    assert not Path(landing_dir).exists()


def test_explicit_and_inferred_schemas_produce_same_listings(spark, sample_archive):
    with restored_landing(spark, sample_archive) as landing_dir:
        inferred_df = spark.read.json(
            landing_dir, multiLine=True, recursiveFileLookup=True
        ).select(
            url_decode("_metadata.file_name").alias("file_name"),
            struct("*").alias("jsonld"),
        )
        explicit_df = read_landed_records(spark, landing_dir)
        assert (
            collect_sorted(clean_listings(inferred_df))
            == collect_sorted(clean_listings(explicit_df))
            != []
        )
