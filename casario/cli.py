"""The command line: one subcommand for each job that is worth scheduling or running by hand."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from casario.catalog import QUERIES, TOPICS
from casario.ingest.landed_files import audit_files
from casario.ingest.pages import land_pages, rank_regions_from_pages
from casario.models import delisting, price, region, segments, size
from casario.plans.listings import clean_listings
from casario.plans.reports import RankOn
from casario.reports.standard import run_batch_reports
from casario.session import build_session
from casario.sinks.published import PublishedFolder
from casario.sinks.table import Table
from casario.sources.archive import (
    read_crawl_searches,
    read_fetched_pages,
    read_landing_files,
    read_page_records,
    stream_archive,
)
from casario.sources.landing import read_empty_files, read_landed_texts
from casario.sources.replay import restore_files
from casario.store import maintenance
from casario.store.incremental import CurrentListings, RegionTotals
from casario.store.listings import (
    export_json,
    open_listing_store,
    rebuild_store,
    split_by_validation,
)
from casario.streaming import (
    crawler,
    listings,
    mirror,
    prices,
    reports,
    scoring,
    validation,
)
from casario.streaming.ordering import BY_CRAWL, BY_LANDING, run_in_order
from casario.streaming.runner import await_termination
from casario.streaming.store import LIVE_TABLE, read_streamed_store

_TRUNCATE_CHARS = 200

# Each stream with the archive table that it follows.
STREAMS = {
    "price-bins": ("page_records", reports.start_price_bin_counts),
    "region-ranking": ("page_records", reports.start_region_ranking),
    "ranking-snapshots": ("page_records", reports.start_ranking_snapshots),
    "first-sightings": ("page_records", listings.start_first_sightings),
    "price-cuts": ("page_records", listings.start_price_cut_alerts),
    "current-listings": ("page_records", listings.start_listing_upserts),
    "sliding-prices": ("page_records", prices.start_sliding_prices),
    "price-bands": ("page_records", prices.start_band_check),
    "validation": ("landing_files", validation.start_validation_split),
    "mirror": ("landing_files", mirror.start_landing_mirror),
    "hourly-intake": ("landing_files", crawler.start_hourly_intake),
    "crawl-sessions": ("fetched_pages", crawler.start_crawl_sessions),
    "retries": ("fetched_pages", crawler.start_retry_recovery),
}
_STREAM_ORDERINGS = {
    "first-sightings": BY_LANDING,
    "price-cuts": BY_LANDING,
    "ranking-snapshots": BY_CRAWL,
}

MODELS = {
    "price": price.train_price_models,
    "size": size.estimate_sizes,
    "region": region.place_listings,
    "delisting": delisting.score_delisting,
    "segments": segments.segment_listings,
}


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        Table(result.sparkSession, output).replace(result)
    else:
        result.show(truncate=_TRUNCATE_CHARS)


def _open_listing_store(spark: SparkSession, store: str) -> Table:
    if PublishedFolder(spark, store).exists():
        raise SystemExit(
            f"{store} is replaced as a whole by each rebuild; choose another folder"
        )
    return open_listing_store(spark, store)


def land(spark: SparkSession, archive: str, landing: str, output: str | None) -> None:
    """Land each fetched page's records as one JSON array, and report the pages without any."""
    _write_or_show(land_pages(read_fetched_pages(spark, archive), landing), output)


def restore(spark: SparkSession, archive: str, landing: str) -> None:
    """Write the archived files back into a landing folder, to process them again."""
    restore_files(read_landing_files(spark, archive), landing)


def audit(spark: SparkSession, landing: str, quarantine: str) -> None:
    """Count the landed files by status, and copy the malformed ones to a quarantine."""
    files = read_landed_texts(spark, landing).union(read_empty_files(spark, landing))
    audit_files(files, quarantine).groupBy("status").count().show()


def validate(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    interval: str | None,
) -> None:
    """Split arriving files into clean listings, rejected listings and malformed files."""
    with suppress(KeyboardInterrupt):
        await_termination(
            validation.start_landing_validation(
                spark, landing, output, checkpoint, interval
            )
        )


def report(spark: SparkSession, landing: str, rank_on: RankOn) -> None:
    """Show the price-range counts and the region ranking of the landed files."""
    run_batch_reports(spark, landing, rank_on)


def stream(
    spark: SparkSession, landing: str, store: str, checkpoint: str, **options
) -> None:
    """Store the listings of arriving files, and show both reports as they change."""
    reports.run_live_reports(spark, landing, store, checkpoint, **options)


def sql(spark: SparkSession, store: str, statement: str, output: str | None) -> None:
    """Answer SQL on `streamed_listings`, the listings that the stream has stored so far."""
    read_streamed_store(spark, store).createOrReplaceTempView(LIVE_TABLE)
    _write_or_show(spark.sql(statement), output)


def rank_pages(spark: SparkSession, archive: str, store: str) -> None:
    """Go from fetched pages to a listing store and the region ranking, without a landing."""
    rank_regions_from_pages(read_fetched_pages(spark, archive), store).orderBy(
        "rank"
    ).show()


def rebuild(
    spark: SparkSession, archive: str, store: str, quarantine: str | None
) -> None:
    """Replace a listing store with the clean listings of all archived records."""
    records = read_page_records(spark, archive)
    if quarantine:
        split_by_validation(records, store, quarantine)
    else:
        rebuild_store(records, store)


def append(spark: SparkSession, archive: str, store: str) -> None:
    """Build a listing store crawl by crawl, adding the crawls that weren't appended before."""
    maintenance.append_crawls(
        _open_listing_store(spark, store), read_page_records(spark, archive)
    )


def compact(spark: SparkSession, store: str, from_stream: str | None) -> None:
    """Merge the small files that repeated appends leave in a listing store."""
    target = _open_listing_store(spark, store)
    rows = read_streamed_store(spark, from_stream) if from_stream else target.read()
    maintenance.compact_into(rows, target)


def backfill(spark: SparkSession, archive: str, store: str) -> None:
    """Add to a store partitioned by region and crawl the records that it lacks."""
    maintenance.backfill(
        maintenance.open_crawl_store(spark, store), read_page_records(spark, archive)
    )


def merge(spark: SparkSession, archive: str, folder: str, load_archive: bool) -> None:
    """Merge the landed files into the table of current listings and into the region totals."""
    current = CurrentListings(spark, f"{folder}/listings")
    totals = RegionTotals(spark, f"{folder}/regions")
    if load_archive:
        current.load_archive(read_page_records(spark, archive))
        totals.load_archive(read_page_records(spark, archive))
    current.merge_files(read_landing_files(spark, archive))
    totals.apply_files(read_landing_files(spark, archive))
    totals.report().show()


def export(spark: SparkSession, archive: str, folder: str) -> None:
    """Export the clean listings as JSON lines by region, in place of the last export."""
    export_json(clean_listings(read_page_records(spark, archive), "record_id"), folder)
    print(folder)


def watch(
    spark: SparkSession,
    name: str,
    archive: str,
    output: str,
    checkpoint: str,
    interval: str | None,
) -> None:
    """Run one of the streams that follow a table of the archive."""
    table, start = STREAMS[name]
    static = [read_crawl_searches(spark, archive)] if name == "price-bands" else []
    with suppress(KeyboardInterrupt):
        if name in _STREAM_ORDERINGS:
            run_in_order(
                spark,
                archive,
                _STREAM_ORDERINGS[name],
                start,
                output,
                checkpoint,
                interval,
            )
        else:
            rows = stream_archive(spark, archive, table)
            await_termination(start(rows, *static, output, checkpoint, interval))


def train(spark: SparkSession, name: str, archive: str, folder: str) -> None:
    """Train a model, and store its results in a new folder."""
    MODELS[name](read_page_records(spark, archive), folder)


def score(spark: SparkSession, archive: str, folder: str, output: str | None) -> None:
    """Price the listings of an archive with the models that `train price` saved."""
    _write_or_show(
        price.score_prices(read_page_records(spark, archive), folder), output
    )


def serve(
    spark: SparkSession,
    archive: str,
    folder: str,
    output: str,
    checkpoint: str,
    interval: str | None,
) -> None:
    """Value the new listings of arriving files with the models that `train price` saved."""
    files = stream_archive(spark, archive, "landing_files")
    with suppress(KeyboardInterrupt):
        await_termination(
            scoring.start_price_scoring(files, folder, output, checkpoint, interval)
        )
    scoring.report_scoring_errors(spark, output)


def query(spark: SparkSession, name: str, archive: str, output: str | None) -> None:
    """Run a query on the archive; `query --help` lists them."""
    _write_or_show(QUERIES[name](spark, archive), output)


def show(spark: SparkSession, table: str) -> None:
    """Show the first rows of an output table, and the old versions that may be deleted."""
    published = PublishedFolder(spark, table)
    stored = published if published.exists() else Table(spark, table)
    stored.read().show()
    for folder in stored.stale_folders():
        print(f"stale: {folder}")


def _format_query_list() -> str:
    lines = []
    for topic, queries in TOPICS.items():
        lines += [
            "",
            f"{topic}:",
            *(f"  {each.__name__:32}{each.__doc__}" for each in queries),
        ]
    return "\n".join(lines)


_OPTIONS = {
    "--output": {"help": "table to replace with the result, which is otherwise shown"},
    "--interval": {
        "help": "keep watching, such as every '30 seconds'; default: catch up and end"
    },
    "--seconds": {"type": float, "help": "stop watching after this long"},
    "--rank-on": {"choices": get_args(RankOn), "default": "formatted"},
    "--quarantine": {"help": "table for the rejected listings"},
    "--from-stream": {
        "help": "take the listings from this store of the `stream` command"
    },
    "--load-archive": {
        "action": "store_true",
        "help": "take in the archived records first",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casario", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable, arguments: str, names: dict | None = None, epilog: str = ""
    ) -> None:
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            epilog=epilog or (names and f"names: {', '.join(names)}"),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        if names:
            command.add_argument("name", choices=names, metavar="name")
        for argument in arguments.split():
            command.add_argument(argument, **_OPTIONS.get(argument, {}))

    add(land, "archive landing --output")
    add(restore, "archive landing")
    add(audit, "landing quarantine")
    add(validate, "landing output checkpoint --interval")
    add(report, "landing --rank-on")
    add(stream, "landing store checkpoint --interval --seconds --rank-on")
    add(sql, "store statement --output")
    add(rank_pages, "archive store")
    add(rebuild, "archive store --quarantine")
    add(append, "archive store")
    add(compact, "store --from-stream")
    add(backfill, "archive store")
    add(merge, "archive folder --load-archive")
    add(export, "archive folder")
    add(watch, "archive output checkpoint --interval", STREAMS)
    add(train, "archive folder", MODELS)
    add(score, "archive folder --output")
    add(serve, "archive folder output checkpoint --interval")
    add(query, "archive --output", QUERIES, _format_query_list())
    add(show, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    job(build_session(), **arguments)
