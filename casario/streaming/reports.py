"""Streaming versions of the standard reports, updated incrementally as listings arrive."""

import time
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit
from pyspark.sql.streaming import StreamingQuery

from casario.plans.listings import clean_listings
from casario.plans.reports import (
    BIN_TOTALS_SCHEMA,
    RankOn,
    Reports,
    roll_up_totals,
    aggregate_bin_totals,
    count_by_price_bin,
    rank_totals,
    aggregate_totals,
)
from casario.sinks.table import Table
from casario.sources.archive import stream_archive, build_stream_reader
from casario.sources.replay import restored_landing
from casario.streaming.ordering import BY_CRAWL, run_in_order_in_scratch
from casario.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    await_caught_up,
    poll_termination,
    run_in_scratch,
    running,
    create_scratch_stream_folders,
    start_aggregate_sink,
    uninterrupted,
)
from casario.streaming.store import start_listing_stream

_REPORT_INTERVAL = "1 second"


def start_store_reports(
    spark: SparkSession,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Read the listing store as a stream and maintain the totals table used by both reports.

    Reading three Parquet columns from the store avoids parsing the landed JSON twice and ensures
    that the reports only count listings that are in the store.
    """
    listings = (
        build_stream_reader(spark)
        .schema("floorSize int, price int, region string")
        .parquet(str(store))
    )
    return start_aggregate_sink(
        aggregate_bin_totals(listings), output, checkpoint, interval
    )


def run_live_reports(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
    seconds: float | None = None,
    rank_on: RankOn = "formatted",
) -> Reports:
    """Ingest listings from incoming files into the store and print the reports as they change.

    Without an `interval`, stop once the available files are processed. Otherwise, run for `seconds`
    or until interrupted. In both cases the returned reports cover exactly the stored listings.
    """
    totals_path = f"{checkpoint}/report_totals"

    def show_reports() -> Reports:
        totals = Table(spark, totals_path, schema=BIN_TOTALS_SCHEMA).read()
        reports = Reports.from_totals(totals, rank_on)
        reports.show()
        return reports

    def monitor_progress() -> None:
        last_shown_offset = None
        while not poll_termination(ingest_query) and time.monotonic() < deadline:
            with uninterrupted():
                if error := report_query.exception():
                    raise error
                progress = report_query.lastProgress
                if progress and progress.sources[0].endOffset != last_shown_offset:
                    last_shown_offset = progress.sources[0].endOffset
                    show_reports()

    deadline = time.monotonic() + (float("inf") if seconds is None else seconds)
    ingest_query = start_listing_stream(
        spark, landing_dir, store, f"{checkpoint}/listings", interval
    )
    with running(ingest_query):
        report_interval = _REPORT_INTERVAL if interval else MIN_TRIGGER_INTERVAL
        report_query = start_store_reports(
            spark, store, totals_path, f"{checkpoint}/reports", report_interval
        )
        with running(report_query):
            with suppress(KeyboardInterrupt):
                with uninterrupted():
                    show_reports()
                monitor_progress()
            ingest_query.stop()
            await_caught_up(report_query)
    return show_reports()


def start_price_bin_counts(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish running counts of cleaned listings by price bin and region."""
    counts = count_by_price_bin(clean_listings(records))
    return start_aggregate_sink(counts, output, checkpoint, interval)


def start_region_ranking(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the full numeric ranking of regions after each micro-batch."""

    def rank_regions(totals: DataFrame) -> DataFrame:
        ranked = rank_totals(totals, "value")
        return ranked.select("region", "listings", "mean_price_per_sqm", "rank")

    totals = aggregate_totals(clean_listings(records), "region")
    return start_aggregate_sink(totals, output, checkpoint, interval, rank_regions)


def start_ranking_snapshots(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of the cumulative region ranking as of each crawl.

    The latest crawl's snapshot is updated as its rows arrive and is finalized once a later crawl
    starts. Late rows count towards the latest and future snapshots but never change finalized ones.
    """
    schema = "crawl_date date, region string, listings bigint, mean_price_per_sqm string, rank int"
    table = Table(records.sparkSession, output, schema=schema)
    crawl_date = col("crawl_date")

    def merge_snapshots(totals: DataFrame) -> DataFrame:
        stored = table.read()
        recomputed = _build_ranking_snapshots(totals)
        is_final = (crawl_date < stored.agg(F.max(crawl_date)).first()[0]).eqNullSafe(
            True
        )
        return recomputed.filter(~is_final).union(stored.filter(is_final)).coalesce(1)

    listings = clean_listings(records, "crawl_date").withColumn("is_listing", lit(True))
    # Emit a marker row per record so that a crawl with no listings still gets a snapshot.
    crawl_markers = records.select("crawl_date", lit(False).alias("is_listing"))
    listings_with_markers = listings.unionByName(
        crawl_markers, allowMissingColumns=True
    )
    totals = aggregate_totals(
        listings_with_markers, "crawl_date", "region", "is_listing"
    )
    return start_aggregate_sink(totals, output, checkpoint, interval, merge_snapshots)


def _build_ranking_snapshots(totals: DataFrame) -> DataFrame:
    """Build cumulative rankings as of each crawl from the small per-crawl, per-region totals."""
    snapshot_dates = F.filter("crawls", lambda date: date >= col("crawl_date"))
    exploded = (
        totals.coalesce(1)
        .withColumn("crawls", collect_set("crawl_date").over(Window.partitionBy()))
        .filter("is_listing")
        .withColumn("crawl_date", explode(snapshot_dates))
    )
    ranked = rank_totals(
        roll_up_totals(exploded, "crawl_date", "region"), "formatted", "crawl_date"
    )
    return ranked.select(
        "crawl_date", "region", "listings", "mean_price_per_sqm", "rank"
    )


def stream_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live reports on the archived files and return price bin counts with region ranks."""
    store, checkpoint = create_scratch_stream_folders(spark)
    with restored_landing(spark, data_dir) as landing_dir:
        return run_live_reports(spark, landing_dir, store, checkpoint).combined()


def stream_price_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return the final counts by price bin and region."""
    records = stream_archive(spark, data_dir, "page_records")
    return Table(spark, run_in_scratch(start_price_bin_counts, records)).read()


def stream_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return the final numeric ranking of regions."""
    records = stream_archive(spark, data_dir, "page_records")
    return Table(spark, run_in_scratch(start_region_ranking, records)).read()


def stream_report_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive in crawl order and return the ranking snapshot for each crawl."""
    output = run_in_order_in_scratch(spark, data_dir, BY_CRAWL, start_ranking_snapshots)
    return Table(spark, output).read()
