"""Test that streaming output is independent of batching and exactly-once across restarts."""

import signal
import time
from pathlib import Path
from statistics import median
from threading import Timer, main_thread

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from casario.cli import main
from casario.duckdb_sql import duckdb_statements
from casario.plans.reports import Reports
from casario.schema import LISTING_TYPES
from casario.sinks.table import Table
from casario.sources.archive import stream_archive
from casario.streaming import crawler, listings
from casario.streaming.mirror import read_mirrored_listings
from casario.streaming.ordering import BY_LANDING, BatchOrdering, run_in_order
from casario.streaming.prices import start_sliding_prices
from casario.streaming.reports import run_live_reports, start_ranking_snapshots
from casario.streaming.runner import (
    cached,
    await_caught_up,
    await_termination,
    running,
    start_foreach_batch,
)
from casario.streaming.scoring import (
    open_scored_listings_table,
    stream_score_new_listings,
)
from casario.streaming.store import (
    compute_growth_by_run,
    poll_live_table,
    read_streamed_store,
    start_listing_stream,
    start_live_table,
    stream_restart_from_checkpoint,
)
from casario.streaming.validation import (
    ValidationOutputs,
    start_landing_validation,
    start_validation_split,
    stream_validation_split,
)
from tests.builders import (
    append_to_archive,
    file_row,
    flat,
    write_landing_file,
    monday_of_week,
    record_row,
    collect_sorted,
)
from tests.compare import assert_matches_sql, query_shared_tables


def _make_table_reader(table_factory=Table):
    return lambda spark, output: table_factory(spark, output).read()


def _read_validation_counts(spark, output):
    return ValidationOutputs.at(spark, output).tally()


def _read_mirror(spark, output):
    columns = ("file_name", "file_id", "region", "url", "price", "floorSize AS size")
    return read_mirrored_listings(spark, output).selectExpr(*columns)


# Stream name -> (reference query for the expected final result, output reader).
RECORD_STREAMS = {
    "price-bins": ("stream_price_bin_counts", _make_table_reader()),
    "region-ranking": ("stream_region_rank", _make_table_reader()),
    "current-listings": (
        "stream_upsert_listings",
        _make_table_reader(listings.current_listings),
    ),
    "sliding-prices": ("stream_sliding_prices", _make_table_reader()),
    "price-bands": ("stream_band_check", _make_table_reader()),
}
ORDERED_STREAMS = {
    "first-sightings": (
        "stream_first_sightings",
        _make_table_reader(listings.announcements),
    ),
    "price-cuts": (
        "stream_price_cut_alerts",
        _make_table_reader(listings.price_cut_alerts),
    ),
}
FILE_STREAMS = {
    "validation": ("stream_validation_split", _read_validation_counts),
    "mirror": ("stream_replace_overwritten_files", _read_mirror),
    "hourly-intake": ("stream_hourly_intake", _make_table_reader()),
}
FETCH_STREAMS = {
    "crawl-sessions": ("stream_crawl_sessions", _make_table_reader()),
    "retries": ("stream_retry_recovery", crawler.read_recoveries),
}


def _simulate_crash_before_last_commit(checkpoint: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the batch output was written."""
    last_batch_id = max(int(file.name) for file in checkpoint.glob("commits/[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def check_in_parts(spark, dirty_archive, tmp_path, low_hot_key_limit):
    """Stream a table in three runs, simulate a crash after the second, and check the result."""

    def read_rows(table: str) -> list[dict]:
        return pq.read_table(f"{dirty_archive}/{table}.parquet").to_pylist()

    def check_stream(
        table: str, stream_name: str, query_name: str, read_output, split_rows
    ) -> None:
        folders = archive, output, checkpoint = [
            tmp_path / name for name in ("in", "out", "state")
        ]
        append_to_archive(archive, "crawl_searches", read_rows("crawl_searches"))
        for run, batch in enumerate(split_rows(read_rows(table))):
            append_to_archive(archive, table, batch)
            main(["watch", stream_name, *map(str, folders)])
            if run == 1:
                _simulate_crash_before_last_commit(checkpoint)
        assert_matches_sql(
            read_output(spark, output), duckdb_statements()[query_name], dirty_archive
        )

    return check_stream


def _split_out_of_order(rows: list[dict]) -> list[list[dict]]:
    return [rows[offset::3] for offset in range(3)]


def _split_in_landing_order(rows: list[dict]) -> list[list[dict]]:
    rows = sorted(rows, key=lambda row: (row["landed_at"], row["record_id"]))
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :] + rows[:batch_size],
    ]


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_redelivered_records_emit_no_duplicate_alerts(check_in_parts, name):
    check_in_parts(
        "page_records", name, *ORDERED_STREAMS[name], _split_in_landing_order
    )


def test_snapshots_handle_crawls_split_across_batches(check_in_parts):
    def split_in_crawl_order(rows: list[dict]) -> list[list[dict]]:
        rows, batch_size = (
            sorted(rows, key=lambda row: row["crawl_date"]),
            len(rows) // 3,
        )
        return [
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        ]

    query_name = "stream_report_snapshots"
    check_in_parts(
        "page_records",
        "ranking-snapshots",
        query_name,
        _make_table_reader(),
        split_in_crawl_order,
    )


def test_backlog_runs_in_ordered_batches_without_state_store(
    spark, dirty_archive, folders
):
    _, output, checkpoint = folders
    ordering = BatchOrdering("landed_at", max_dates=3)
    run_in_order(
        spark,
        dirty_archive,
        ordering,
        listings.start_first_sightings,
        output,
        checkpoint,
    )
    assert (
        len(list(checkpoint.glob("commits/[0-9]*"))) >= 4
        and not (checkpoint / "state").exists()
    )
    announcements_df = listings.announcements(spark, output).read()
    assert_matches_sql(
        announcements_df, duckdb_statements()["stream_first_sightings"], dirty_archive
    )


def test_ordered_stream_processes_new_records_until_interrupted(spark, folders):
    archive, output, checkpoint = folders
    seen_ids = []

    def record_batch(batch_df, _) -> None:
        seen_ids.extend(row.record_id for row in batch_df.collect())
        if len(seen_ids) < 2:
            append_to_archive(archive, "page_records", [record_row(2, flat(2), week=1)])
        else:
            Timer(
                0.3, signal.pthread_kill, [main_thread().ident, signal.SIGINT]
            ).start()

    def start_recording(records_df, _, checkpoint, interval):
        return start_foreach_batch(records_df, record_batch, checkpoint, interval)

    append_to_archive(archive, "page_records", [record_row(1, flat(1))])
    with pytest.raises(KeyboardInterrupt):
        run_in_order(
            spark, archive, BY_LANDING, start_recording, output, checkpoint, "1 second"
        )
    assert seen_ids == [1, 2] and spark.streams.active == []


@pytest.mark.parametrize("name", FILE_STREAMS)
def test_handles_out_of_order_files(check_in_parts, name):
    check_in_parts("landing_files", name, *FILE_STREAMS[name], _split_out_of_order)


@pytest.mark.parametrize("name", FETCH_STREAMS)
def test_handles_out_of_order_fetches(check_in_parts, name):
    check_in_parts("fetched_pages", name, *FETCH_STREAMS[name], _split_out_of_order)


@pytest.fixture
def folders(tmp_path) -> list[Path]:
    """Create an empty landing folder and return the landing, output and checkpoint paths."""
    (tmp_path / "landing").mkdir()
    return [tmp_path / name for name in ("landing", "store", "checkpoint")]


def test_restart_reads_only_new_paths(spark, folders):
    landing, store, checkpoint = folders

    def run_stream() -> list[tuple]:
        await_termination(start_listing_stream(spark, *folders))
        return collect_sorted(read_streamed_store(spark, store), "region", "price")

    write_landing_file(landing, "results_015_1.json", [flat(price=1)])
    write_landing_file(landing, "results_sul_1.json", '[{"@type": "SellAction"')
    assert run_stream() == [("015", 1)]

    _simulate_crash_before_last_commit(checkpoint)
    write_landing_file(landing, "results_015_1.json", [flat(price=2)])
    write_landing_file(landing, "week_2/results_orla alta_1.json", [flat(price=3)])
    assert run_stream() == run_stream() == [("015", 1), ("orla alta", 3)]


def test_replay_with_new_checkpoint_does_not_lose_new_records(spark, folders):
    archive, output, checkpoint = folders
    for run in (1, 2):
        append_to_archive(archive, "page_records", [record_row(run, flat(run))])
        records_df = stream_archive(spark, archive, "page_records")
        await_termination(
            listings.start_listing_upserts(records_df, output, checkpoint / str(run))
        )
    assert collect_sorted(
        listings.current_listings(spark, output).read(), "listing_id"
    ) == [(1,), (2,)]


def test_live_table_exposes_committed_listings_to_sql(spark, folders):
    initial_conf = spark.conf.getAll
    query = start_live_table(spark, *folders, interval="100 milliseconds", name="flats")
    with running(query):
        assert spark.table("flats").dtypes == list(LISTING_TYPES.items())
        for count in range(3):
            assert spark.sql("SELECT count(*) FROM flats").first()[0] == count
            write_landing_file(folders[0], f"results_sul_{count}.json", [flat()])
            await_caught_up(query)
        assert spark.conf.getAll == initial_conf
    assert not query.isActive


def test_live_table_refresh_job_count_is_constant_as_commits_accumulate(spark, folders):
    tracker = spark.sparkContext.statusTracker()
    job_counts = []
    for page in range(4):
        for region in "abcdef":
            write_landing_file(folders[0], f"results_{region}_{page}.json", [flat()])
        query = start_live_table(spark, *folders, name="flats")
        await_termination(query)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(tracker.getJobIdsForGroup(query.runId)))
    assert spark.table("flats").count() == 24
    # Skip the first run, which has no previous batch to revisit.
    assert job_counts[1] == job_counts[2] == job_counts[3] > 0


@pytest.fixture
def odd_deliveries(tmp_path) -> str:
    """Build an archive of four crawls that includes synthetic malformed and duplicate files."""
    duplicate_file = file_row(2, [flat(price=5)] * 2, week=1, region="015")
    files = [
        file_row(1, [flat(price=1)], region="orla alta"),
        duplicate_file,
        duplicate_file,
        file_row(3, [flat(price=2**31)], week=1, region=""),
        file_row(4, "[{", week=2),
        file_row(5, "", week=2),
        file_row(6, [], week=2),
        file_row(
            7,
            [flat(price=7), flat(size=None), flat(url=None)],
            week=3,
            region="orla alta",
        ),
    ]
    append_to_archive(tmp_path / "archive", "landing_files", files)
    return str(tmp_path / "archive")


def test_polling_counts_null_regions_and_duplicates_and_handles_empty_crawl(
    spark, odd_deliveries
):
    assert collect_sorted(poll_live_table(spark, odd_deliveries)) == [
        (0, None, 0, 0, None),
        (1, monday_of_week(0), 1, 1, 1),
        (2, monday_of_week(1), 4, 2, 11),
        (3, monday_of_week(2), 4, 2, 11),
        (4, monday_of_week(3), 5, 2, 18),
    ]


def test_run_counts_include_null_regions_and_duplicates(spark, odd_deliveries):
    assert collect_sorted(stream_restart_from_checkpoint(spark, odd_deliveries)) == [
        (1, "orla alta", 1, 1),
        (2, "015", 2, 10),
        (2, "orla alta", 1, 7),
        (2, None, 1, None),
    ]


def test_stored_file_is_attributed_to_first_run_that_lists_it(spark, folders):
    landing, store, _ = folders
    snapshots = [read_streamed_store(spark, store)]
    for price in (1, 2, 3):
        write_landing_file(landing, f"results_sul_{price}.json", [flat(price=price)])
        await_termination(start_listing_stream(spark, *folders))
        snapshots.append(read_streamed_store(spark, store))
    empty_df, first_df, second_df, third_df = snapshots
    growth_df = compute_growth_by_run(
        [empty_df, first_df, first_df, empty_df, second_df, third_df]
    )
    assert collect_sorted(growth_df) == [
        (2, "sul", 1, 1),
        (5, "sul", 1, 2),
        (6, "sul", 1, 3),
    ]
    assert collect_sorted(compute_growth_by_run([empty_df, empty_df])) == []


def test_live_reports_start_empty_update_on_new_files_and_stop_on_interrupt(
    spark, folders, monkeypatch
):
    landing, store, _ = folders
    shown_counts = []

    def fake_show(reports: Reports) -> None:
        listing_count = sum(row["count"] for row in reports.counts.collect())
        if listing_count not in shown_counts:
            shown_counts.append(listing_count)
            if listing_count < 2:
                write_landing_file(
                    landing, f"results_sul_{listing_count}.json", [flat()]
                )
            else:
                Timer(
                    0.3, signal.pthread_kill, [main_thread().ident, signal.SIGINT]
                ).start()

    started_writers = []
    start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: started_writers.append(writer) or start(writer),
    )
    monkeypatch.setattr(Reports, "show", fake_show)
    deadline = time.monotonic() + 120
    reports = run_live_reports(
        spark, *folders, interval="100 milliseconds", seconds=120
    )
    assert time.monotonic() < deadline
    assert (
        shown_counts == [0, 1, 2]
        and len(started_writers) == 2
        and spark.streams.active == []
    )
    assert collect_sorted(reports.combined()) == [
        ("200K-300K", "sul", 2, "4,000.00", 1)
    ]
    assert read_streamed_store(spark, store).count() == 2


def test_live_reports_resume_after_empty_run(spark, folders):
    assert run_live_reports(spark, *folders).combined().collect() == []
    write_landing_file(folders[0], "results_015_1.json", [flat()])
    assert collect_sorted(run_live_reports(spark, *folders).counts) == [
        ("200K-300K", "015", 1)
    ]


def test_snapshot_is_written_and_retained_for_each_crawl(spark, folders):
    archive, output, checkpoint = folders
    expected = []
    for week, (record, cumulative_count) in enumerate(
        [(flat(), 1), ({"@type": "Product"}, 1), (flat(), 2)]
    ):
        append_to_archive(
            archive, "page_records", [record_row(week, record, week=week)]
        )
        records_df = stream_archive(spark, archive, "page_records")
        await_termination(start_ranking_snapshots(records_df, output, checkpoint))
        expected.append((monday_of_week(week), cumulative_count))
        assert (
            collect_sorted(Table(spark, output).read(), "crawl_date", "listings")
            == expected
        )

    append_to_archive(archive, "page_records", [record_row(9, flat(), week=0)])
    await_termination(start_ranking_snapshots(records_df, output, checkpoint))
    with_late_row = collect_sorted(
        Table(spark, output).read(), "crawl_date", "listings"
    )
    assert with_late_row == [*expected[:2], (monday_of_week(2), 3)]


def test_sliding_windows_include_late_records_and_ignore_late_duplicates(
    spark, folders
):
    archive, output, checkpoint = folders
    for batch in ([(1, 0)], [(2, 5), (3, 6)], [(1, 0), (4, 0)]):
        append_to_archive(
            archive,
            "page_records",
            [record_row(id, flat(), week) for id, week in batch],
        )
        records_df = stream_archive(spark, archive, "page_records")
        await_termination(start_sliding_prices(records_df, output, checkpoint))
    windows = collect_sorted(Table(spark, output).read(), "window_start", "sightings")
    assert [count for _, count in windows] == [2, 2, 1, 2, 1]
    assert not (checkpoint / "state").exists()


def test_validation_quarantines_landed_files_with_reason_and_name(spark, folders):
    landing, output, _ = folders
    write_landing_file(landing, "2025-01-06/results_orla alta_3.json", "")
    await_termination(start_landing_validation(spark, *folders))
    assert ValidationOutputs.at(spark, output).malformed.read().count() == 1
    write_landing_file(
        landing,
        "2025-01-06/results_sul_1.json",
        [flat(), flat(price=""), flat(size="--m²")],
    )
    write_landing_file(landing, "2025-01-06/results_sul_2.json", "[{")
    await_termination(start_landing_validation(spark, *folders))

    clean_df, rejected_df, malformed_df = (
        table.read() for table in ValidationOutputs.at(spark, output)
    )
    assert collect_sorted(clean_df, "crawl_date", "region") == [
        (monday_of_week(0), "sul")
    ]
    assert collect_sorted(rejected_df, "reason") == [
        ("no_price",),
        ("size_placeholder",),
    ]
    quarantined = [("results_orla alta_3.json", ""), ("results_sul_2.json", "[{")]
    assert collect_sorted(malformed_df, "file_name", "content") == quarantined


def test_validation_explodes_once_and_caches_only_output_rows(
    spark, tmp_path, monkeypatch
):
    cached_file_ids = []

    def spy_cached(batch_df):
        cached_file_ids.extend(collect_sorted(batch_df, "file_id"))
        return cached(batch_df)

    # The malformed file is synthetic test data.
    contents = [
        [flat(), {"@type": "Product"}, flat(price="")],
        [{"@type": "Product"}],
        [],
        "[{",
    ]
    append_to_archive(
        tmp_path, "landing_files", [file_row(*file) for file in enumerate(contents)]
    )
    monkeypatch.setattr("casario.streaming.validation.cached", spy_cached)
    totals = collect_sorted(
        stream_validation_split(spark, tmp_path), "outcome", "total"
    )
    assert totals == [("clean", 1), ("malformed_file", 1), ("no_price", 1)]
    assert cached_file_ids == [(0,), (0,), (3,)]


def test_validation_preserves_null_content_null_keys_and_duplicates(spark, folders):
    archive, output, checkpoint = folders
    # The malformed and duplicate files are synthetic test data.
    duplicate_file = file_row(1, [flat(), flat(size=None), {"@type": "SellAction"}, {}])
    null_key_file = file_row(2, flat(), crawl_date=None, file_name=None)
    malformed_files = [
        file_row(3, "") | {"content": None},
        file_row(4, ""),
        file_row(5, "[null]"),
    ]
    append_to_archive(
        archive,
        "landing_files",
        [
            duplicate_file,
            duplicate_file,
            null_key_file,
            *malformed_files,
            file_row(6, []),
        ],
    )
    files_df = stream_archive(spark, archive, "landing_files")
    await_termination(start_validation_split(files_df, output, checkpoint))

    clean_df, rejected_df, malformed_df = (
        table.read() for table in ValidationOutputs.at(spark, output)
    )
    assert collect_sorted(clean_df, "crawl_date", "region") == [
        (monday_of_week(0), "sul")
    ] * 2 + [(None, None)]
    assert (
        collect_sorted(rejected_df, "file_id", "reason")
        == [(1, "no_price")] * 2 + [(1, "no_size")] * 2
    )
    assert collect_sorted(malformed_df, "file_id", "content") == [
        (3, None),
        (4, ""),
        (5, "[null]"),
    ]
    assert clean_df.columns == ["crawl_date", *LISTING_TYPES]
    assert rejected_df.columns == [
        *files_df.drop("content").columns,
        "jsonld",
        "region",
        "reason",
    ]
    assert malformed_df.dtypes == files_df.dtypes


def test_mirror_replaces_listings_only_for_newer_file_versions(spark, folders):
    archive, output, checkpoint = folders
    steps = [
        (
            [
                file_row(2, [flat(price=2)] * 2),
                file_row(3, [flat(price=3)], region="norte"),
            ],
            [2, 2, 3],
        ),
        ([file_row(1, [flat(price=1)])], [2, 2, 3]),
        ([file_row(0, "[{", week=1)], [3]),
    ]
    # Each run uses a new checkpoint, so it also replays all earlier writes.
    for run, (writes, expected_prices) in enumerate(steps):
        append_to_archive(archive, "landing_files", writes)
        main(["watch", "mirror", str(archive), str(output), f"{checkpoint}/{run}"])
        assert collect_sorted(read_mirrored_listings(spark, output), "price") == list(
            zip(expected_prices)
        )


_UNSEEN_LISTINGS_SQL = """
    FROM flats WHERE origin = 'landing' AND listing_id > 0 AND price > 0 AND size > 0
    AND listing_id NOT IN (SELECT listing_id FROM measured)
"""


def test_new_listing_predictions_beat_per_search_median_baseline(spark, large_archive):
    predictions = stream_score_new_listings(spark, large_archive).collect()
    baseline_sql = "SELECT search_id, median(price_per_sqm) FROM measured GROUP BY 1"
    median_price_per_sqm = dict(query_shared_tables(large_archive, baseline_sql))
    model_error = median(
        abs(row.predicted_price / row.price - 1) for row in predictions
    )
    baseline_error = median(
        abs(row.size * median_price_per_sqm[row.search_id] / row.price - 1)
        for row in predictions
    )
    assert len(predictions) > 1_000 and model_error < 0.85 * baseline_error


def test_new_sightings_are_scored_exactly_once_after_crash_recovery(
    spark, dirty_archive, folders
):
    model_path, output, checkpoint = map(str, folders)
    main(["train", "price", dirty_archive, model_path])
    for _ in range(2):
        main(["serve", dirty_archive, model_path, output, checkpoint])
        _simulate_crash_before_last_commit(folders[2])
    valid_df = (
        open_scored_listings_table(spark, output)
        .read()
        .filter("predicted_price BETWEEN 1e-9 AND 1e18")
    )
    expected = query_shared_tables(
        dirty_archive, f"SELECT file_id, listing_id, price {_UNSEEN_LISTINGS_SQL}"
    )
    assert (
        collect_sorted(valid_df, "file_id", "listing_id", "price")
        == sorted(expected)
        != []
    )
