"""Stream landed files into the cleaned listing store and query it with SQL during ingestion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from casario.plans.listings import clean_listings
from casario.schema import LISTING_COLUMNS, LISTING_SCHEMA
from casario.session import (
    clone_session_for_small_files,
    bind_to_session,
    list_input_files,
)
from casario.sinks.folder import Folder
from casario.sinks.scratch import materialize, temporary_folder
from casario.sinks.table import PARALLEL_WRITE_SETTINGS, BatchTag, empty_dataframe
from casario.sources.archive import collect_crawl_dates, read_landing_files
from casario.sources.landing import stream_landed_records
from casario.sources.replay import restore_files, restored_landing
from casario.store.listings import open_listing_store
from casario.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    await_caught_up,
    await_termination,
    running,
    create_scratch_stream_folders,
    start,
    start_foreach_batch,
)

LIVE_TABLE = "streamed_listings"
LIVE_TOTALS_SQL = """
    SELECT count(*) AS listings, count(DISTINCT region) AS regions, sum(price) AS price_sum
    FROM streamed_listings
"""
PRICE_RANGE_BY_ROOMS_SQL = """
    SELECT region, numberOfRooms AS rooms, count(*) AS listings,
           min(price) AS min_price, max(price) AS max_price
    FROM streamed_listings
    GROUP BY region, numberOfRooms
"""


def start_listing_stream(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned listings from newly landed files to a Parquet folder partitioned by region.

    Spark's file sink logs the files written by each micro-batch, so readers see every listing
    exactly once, even after a crash.
    """
    listings = clean_listings(stream_landed_records(spark, landing_dir)).hint(
        "rebalance", "region"
    )
    writer = (
        listings.writeStream.format("parquet")
        .partitionBy("region")
        .option("path", str(store))
    )
    return start(spark, writer, checkpoint, interval, PARALLEL_WRITE_SETTINGS)


def read_streamed_store(spark: SparkSession, store: str) -> DataFrame:
    """Return the listings committed so far, or an empty DataFrame if the stream has not started."""
    if not Folder(spark, store).exists():
        return empty_dataframe(spark, LISTING_SCHEMA)
    listings = (
        clone_session_for_small_files(spark)
        .read.schema(LISTING_SCHEMA)
        .parquet(str(store))
    )
    return bind_to_session(listings, spark).select(LISTING_COLUMNS)


def start_live_table(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
    name: str = LIVE_TABLE,
) -> StreamingQuery:
    """Append cleaned listings from new files to a listing store and expose it as temp view `name`.

    SQL queries in this session see the rows committed so far, initially none. The view is refreshed
    before each micro-batch completes. Rows stay in storage; only the file list is held in
    memory.
    """
    table = open_listing_store(spark, store)

    def append_and_refresh_view(batch_df: DataFrame, tag: BatchTag) -> None:
        table.append(batch_df, tag)
        table.read().createOrReplaceTempView(name)

    table.read().createOrReplaceTempView(name)
    listings = clean_listings(stream_landed_records(spark, landing_dir))
    return start_foreach_batch(listings, append_and_refresh_view, checkpoint, interval)


def compute_growth_by_run(snapshots: list[DataFrame]) -> DataFrame:
    """Return the listing count and price sum each run added per region, given post-run snapshots.

    Only the last snapshot is scanned. A file is attributed to the first run whose snapshot has it.
    """
    added_files = [
        list_input_files(snapshot, not_in=snapshots[: run - 1]).withColumn(
            "run", lit(run)
        )
        for run, snapshot in enumerate(snapshots, 1)
    ]
    run_by_file = reduce(DataFrame.union, added_files)
    return (
        snapshots[-1]
        .groupBy("region", "_metadata.file_path")
        .agg(count("*").alias("listings"), F.sum("price").alias("price_sum"))
        .join(run_by_file, "file_path")
        .groupBy("run", "region")
        .agg(F.sum("listings").alias("listings"), F.sum("price_sum").alias("price_sum"))
    )


def stream_listings_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived files into the cleaned, typed listing store and read it back."""
    store, checkpoint = create_scratch_stream_folders(spark)
    with restored_landing(spark, data_dir) as landing_dir:
        await_termination(start_listing_stream(spark, landing_dir, store, checkpoint))
    return read_streamed_store(spark, store)


def stream_restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store growth for three runs on one checkpoint: first crawl, the rest, no new files."""
    files = read_landing_files(spark, data_dir)
    in_first_crawl = col("crawl_date").isin(collect_crawl_dates(files)[:1])
    store, checkpoint = create_scratch_stream_folders(spark)
    snapshots = []
    with temporary_folder(spark, "landing") as landing_dir:
        for file_filter in (in_first_crawl, ~in_first_crawl, None):
            if file_filter is not None:
                restore_files(files.filter(file_filter), landing_dir)
            await_termination(
                start_listing_stream(spark, landing_dir, store, checkpoint)
            )
            snapshots.append(read_streamed_store(spark, store))
    return compute_growth_by_run(snapshots)


def query_stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a running stream's temp view for the price range by region and number of rooms."""
    store, checkpoint = create_scratch_stream_folders(spark)
    with restored_landing(spark, data_dir) as landing_dir:
        query = start_live_table(
            spark, landing_dir, store, checkpoint, MIN_TRIGGER_INTERVAL
        )
        with running(query):
            query.processAllAvailable()
            return spark.sql(PRICE_RANGE_BY_ROOMS_SQL)


def poll_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a running stream's temp view for totals before any file lands and after each crawl."""
    files = read_landing_files(spark, data_dir)
    store, checkpoint = create_scratch_stream_folders(spark)
    poll_results = []
    with temporary_folder(spark, "landing") as landing_dir:
        query = start_live_table(
            spark, landing_dir, store, checkpoint, MIN_TRIGGER_INTERVAL
        )
        with running(query):
            for poll_index, crawl_date in enumerate(
                [None, *collect_crawl_dates(files)]
            ):
                if crawl_date:
                    restore_files(
                        files.filter(col("crawl_date") == crawl_date), landing_dir
                    )
                    await_caught_up(query)
                labels = (
                    lit(poll_index).alias("poll"),
                    lit(crawl_date).cast("date").alias("crawl_date"),
                )
                poll_results.append(
                    materialize(spark.sql(LIVE_TOTALS_SQL).select(*labels, "*"))
                )
    return reduce(DataFrame.union, poll_results)
