"""Test that stored tables tolerate reruns and failures, and that maintenance preserves rows."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from casario.plans.listings import clean_listings
from casario.sinks.folder import Folder
from casario.store import maintenance
from casario.store.incremental import CurrentListings, RegionTotals
from casario.store.listings import (
    export_json,
    open_listing_store,
    rebuild_store,
    split_by_validation,
)
from tests.builders import file_row, flat, make_archive_df, record_row, collect_sorted
from tests.compare import query_shared_tables


@pytest.fixture
def records(spark):
    return lambda *rows: make_archive_df(spark, "page_records", rows)


def _count_files_per_region(store) -> Counter:
    return Counter(Path(file).parent.name for file in store.read().inputFiles())


@pytest.mark.parametrize(
    "regions", [["015", "15"], ["2025-01-06"], ["a/b=c", "orla alta"]]
)
def test_rebuild_overwrites_store_and_keeps_regions_as_strings(
    records, tmp_path, regions
):
    rebuild_store(records(record_row(1, flat(), region="gone")), tmp_path)
    rows = [record_row(2, flat(), region=region) for region in regions]
    assert collect_sorted(
        rebuild_store(records(*rows), tmp_path).read(), "region"
    ) == list(zip(regions))


def test_validation_accepts_or_rejects_every_flat_for_sale(records, tmp_path):
    payloads = [
        flat(),
        flat(price="", size=None),
        flat(size=None),
        flat(size="--m²"),
        {"name": "x"},
    ]
    source_df = records(
        *(record_row(*id_and_payload) for id_and_payload in enumerate(payloads))
    )
    accepted, rejected = split_by_validation(
        source_df, tmp_path / "store", tmp_path / "quarantine"
    )
    assert accepted.read().count() == 1
    reasons = collect_sorted(rejected.read(), "record_id", "reason")
    assert reasons == [(1, "no_price"), (2, "no_size"), (3, "size_placeholder")]
    assert (
        collect_sorted(rejected.read(), *source_df.columns)
        == collect_sorted(source_df)[1:4]
    )


def test_export_writes_one_json_line_per_listing_without_escaping_unicode(
    spark, records, tmp_path
):
    text = 'Ótimo "apê" \\ 🏠\r\n'
    listings_df = clean_listings(
        records(record_row(1, flat(name="", description=text)))
    )
    export_json(listings_df, tmp_path)
    export_json(listings_df, tmp_path)
    assert spark.read.json(str(tmp_path)).count() == 1
    (file,) = tmp_path.glob("region=sul/*.json")
    (line,) = file.read_text(encoding="utf-8").splitlines()
    assert "Ótimo" in line and "🏠" in line
    assert (json.loads(line)["name"], json.loads(line)["description"]) == ("", text)


def test_backfill_is_idempotent_and_appends_only_to_affected_partitions(
    spark, records, tmp_path
):
    store = maintenance.open_crawl_store(spark, tmp_path)
    on_time_rows = [record_row(1, flat()), record_row(2, flat(), week=1)]
    maintenance.load_crawl_store(
        store, records(*on_time_rows, record_row(3, flat(), 1, region="norte"))
    )
    initial_files = set(store.read().inputFiles())

    late_row = record_row(4, flat(), week=1, delay=7_200)
    for _ in range(2):
        maintenance.backfill(store, records(late_row, late_row))
    (added_file,) = set(store.read().inputFiles()) ^ initial_files
    assert "region=sul/crawl_date=2025-01-13" in added_file
    assert collect_sorted(store.read(), "record_id") == [(1,), (2,), (3,), (4,), (4,)]


@pytest.fixture
def fragmented_store(spark, records, tmp_path):
    rows = [
        record_row(i, flat(i % 7), week=i % 6, region="big" if i > 5 else "015")
        for i in range(300)
    ]
    store = open_listing_store(spark, tmp_path)
    maintenance.append_crawls(store, records(*rows).filter("crawl_date < '2025-01-20'"))
    maintenance.append_crawls(store, records(*rows))
    return store


def test_compaction_merges_files_and_keeps_every_row(fragmented_store):
    rows = collect_sorted(fragmented_store.read())
    assert len(rows) == 300
    assert _count_files_per_region(fragmented_store) == {
        "region=big": 6,
        "region=015": 6,
    }
    maintenance.compact(fragmented_store, rows_per_file=100)
    assert collect_sorted(fragmented_store.read()) == rows
    assert _count_files_per_region(fragmented_store) == {
        "region=big": 3,
        "region=015": 1,
    }


def test_failed_compaction_leaves_store_readable(fragmented_store, monkeypatch):
    def fail_write(*_):
        raise OSError("the storage is full")

    rows = collect_sorted(fragmented_store.read())
    file_counts = _count_files_per_region(fragmented_store)
    monkeypatch.setattr(Folder, "write_text", fail_write)
    with pytest.raises(OSError):
        maintenance.compact(fragmented_store)
    assert (
        collect_sorted(fragmented_store.read()),
        _count_files_per_region(fragmented_store),
    ) == (rows, file_counts)


def test_compacted_archive_has_one_file_per_small_region(spark, dirty_archive):
    actual = maintenance.compact_listing_store(spark, dirty_archive).collect()
    expected_sql = (
        "SELECT region, count(*), sum(price), count(DISTINCT crawl_date), 1 FROM clean"
    )
    assert set(map(tuple, actual)) == set(
        query_shared_tables(dirty_archive, f"{expected_sql} GROUP BY 1")
    )


def test_repeated_or_failed_merge_leaves_listings_unchanged(spark, records, tmp_path):
    listings = CurrentListings(spark, tmp_path)
    listings.load_archive(
        records(*(record_row(id, flat(id, 100), week=1) for id in (1, 2, 3)))
    )
    newer_file = file_row(1, [flat(2, 200), flat(4, 200)], week=2)
    older_file = file_row(2, [flat(3, 50)])
    files_df = make_archive_df(spark, "landing_files", [newer_file, older_file])
    expected = [
        (1, 100, "kept"),
        (2, 200, "matched"),
        (3, 100, "matched"),
        (4, 200, "inserted"),
    ]
    initial_files = set(listings.read().inputFiles())
    for _ in range(2):
        listings.merge_files(files_df)
        assert initial_files < set(listings.read().inputFiles())
        assert (
            collect_sorted(listings.read(), "listing_id", "price", "action") == expected
        )

    with pytest.raises(PySparkException):
        listings.merge_files(files_df.filter(assert_true(col("file_id") == 1).isNull()))
    assert collect_sorted(listings.read(), "listing_id", "price", "action") == expected


def test_region_totals_count_each_file_once(spark, records, tmp_path):
    RegionTotals(spark, tmp_path).load_archive(records(record_row(1, flat(price=100))))
    files = [file_row(1, [flat(price=200)]), file_row(2, [flat(size="0m²")], region="")]
    for batch in (files[:1], files, files):
        RegionTotals(spark, tmp_path).apply_files(
            make_archive_df(spark, "landing_files", batch)
        )
    report_df = RegionTotals(spark, tmp_path).report()
    assert collect_sorted(report_df) == [("sul", 2, 1, 3.0), (None, 1, 1, None)]
