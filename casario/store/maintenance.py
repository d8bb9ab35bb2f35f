"""Listing store maintenance: backfilling late-arriving data and compacting small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
)

from casario.functions.delays import is_late
from casario.operators.lookup import lookup_join, with_keys_not_in
from casario.plans.listings import clean_listings
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import collect_crawl_dates, read_page_records
from casario.store.listings import open_listing_store

# This many listings take about 40 MB as Parquet, and five times that in task memory.
ROWS_PER_FILE = 250_000

_PROVENANCE = ["record_id", "crawl_date", "fetched_at", "landed_at"]


def open_crawl_store(spark: SparkSession, folder: str) -> Table:
    """Open a Parquet table of clean listings with provenance, partitioned by region and crawl date."""
    return Table(spark, folder, partition_by=["region", "crawl_date"])


def load_crawl_store(store: Table, records: DataFrame) -> None:
    """Overwrite a crawl store with the clean listings from `records`."""
    store.replace(clean_listings(records, *_PROVENANCE))


def backfill(store: Table, records: DataFrame) -> None:
    """Append the listings whose `record_id` is not yet in the crawl store.

    New files are written only to partitions with new rows, and existing files are unchanged. Only
    the record ids of the affected crawl dates are read from the store.
    """
    listings = clean_listings(records, *_PROVENANCE)
    store.create(listings.schema)
    existing_listings = store.read().filter(
        col("crawl_date").isin(collect_crawl_dates(records))
    )
    store.append(with_keys_not_in(listings, existing_listings, ["record_id"]))


def append_crawls(store: Table, records: DataFrame) -> None:
    """Append each crawl's clean listings to a listing store, skipping crawls already committed."""
    store.append_each(clean_listings(records, "crawl_date"), tagged_by="crawl_date")


def compact(store: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact a listing store and return its pre-compaction stats from `compute_region_stats`.

    Readers see the previous snapshot until the rewrite is committed.
    """
    return compact_into(store.read(), store, rows_per_file)


def compact_into(
    df: DataFrame, store: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite `store` with the stored listings in `df`, in files of about `rows_per_file` rows.

    A large region's files are coalesced in parallel, without a shuffle. Only small regions are
    shuffled, into one file each. Returns the pre-compaction stats from `compute_region_stats`.
    """
    stats_before = materialize(compute_region_stats(df))
    # A stored region is never an empty string, so that is a safe sentinel for null.
    region = coalesce("region", lit(""))
    target_file_count = least("files", ceil(col("listings") / rows_per_file))
    # Safe to collect: one row per large partition is far smaller than Spark's own file index.
    large_regions = dict(
        stats_before.filter(col("listings") > rows_per_file)
        .select(region, target_file_count)
        .collect()
    )

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    compacted_df = df.filter(~region.isin(*large_regions)).repartition(
        num_cores, "region"
    )
    for region_name, num_files in large_regions.items():
        compacted_df = compacted_df.union(
            df.filter(region == region_name).coalesce(num_files)
        )
    store.replace(compacted_df, rebalance=False)
    return stats_before


def compute_region_stats(stored_listings: DataFrame) -> DataFrame:
    """Return each region's row count (`listings`), `price_sum` and data file count (`files`)."""
    file_stats = stored_listings.groupBy("region", "_metadata.file_path").agg(
        count("*").alias("listings"), F.sum("price").alias("price_sum")
    )
    return file_stats.groupBy("region").agg(
        F.sum("listings").alias("listings"),
        F.sum("price_sum").alias("price_sum"),
        count("*").cast("int").alias("files"),
    )


def backfill_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time listings into a store, backfill late arrivals, and summarize each partition."""
    records = read_page_records(spark, data_dir)
    store = open_crawl_store(spark, create_scratch_folder(spark, "listings"))
    load_crawl_store(store, records.filter(~is_late()))
    backfill(store, records.filter(is_late()))
    return (
        store.read()
        .groupBy("region", "crawl_date")
        .agg(
            count("*").alias("listings"),
            count_if(is_late()).alias("late_listings"),
            F.sum("price").alias("price_sum"),
            bool_or(is_late()).alias("touched"),
        )
    )


def compact_listing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store crawl by crawl, compact it, and count each region's files before and after."""
    store = open_listing_store(spark, create_scratch_folder(spark, "listings"))
    append_crawls(store, read_page_records(spark, data_dir))
    stats_before = compact(store).select("region", col("files").alias("files_before"))
    return lookup_join(
        compute_region_stats(store.read()), stats_before, ["region"]
    ).select(
        "region",
        "listings",
        "price_sum",
        "files_before",
        col("files").alias("files_after"),
    )
