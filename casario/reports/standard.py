"""The batch job and variants of the price bin count and region ranking reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from casario.functions.price_bins import PRICE_BINS
from casario.operators.lookup import lookup_join
from casario.plans.listings import clean_listings
from casario.plans.reports import (
    RankOn,
    Reports,
    aggregate_bin_totals,
    count_by_price_bin,
    rank_regions,
    with_price_bin,
)
from casario.plans.sightings import (
    listings_with_price_and_size,
    listings_with_integer_size,
)
from casario.sinks.scratch import materialize
from casario.sources.archive import read_page_records
from casario.sources.landing import read_landed_records
from casario.sources.replay import restored_landing

_CROSSTAB_COLUMNS = [
    "under_100k",
    "from_100k",
    "from_200k",
    "from_300k",
    "from_400k",
    "from_500k",
]


def run_batch_reports(
    spark: SparkSession, landing_dir: str, rank_on: RankOn = "formatted"
) -> Reports:
    """Clean the listings in a landing directory, then show and return both reports.

    The files are parsed once: both reports derive from the same small materialized aggregate.
    """
    totals = materialize(
        aggregate_bin_totals(clean_listings(read_landed_records(spark, landing_dir)))
    )
    reports = Reports.from_totals(totals, rank_on)
    reports.show()
    return reports


def build_price_bin_crosstab(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group, with a count column for each price bin and a `total`."""
    counts = [
        count_if(col("price_bin") == label).alias(column)
        for label, column in zip(PRICE_BINS, _CROSSTAB_COLUMNS, strict=True)
    ]
    return (
        with_price_bin(listings)
        .groupBy(*group_cols)
        .agg(*counts, count("*").alias("total"))
    )


def build_deduplicated_reports(records: DataFrame) -> Reports:
    """Build both reports, counting each listing once at its latest price and ranking by value."""
    listings = listings_with_price_and_size(
        records, "region", "price", col("size").alias("floorSize")
    )
    return Reports.from_totals(aggregate_bin_totals(listings), rank_on="value")


def compare_published_and_corrected_ranks(records: DataFrame) -> DataFrame:
    """Compare each region's published rank with its rank after three corrections.

    The corrected ranking deduplicates listings, excludes sizes whose digits were concatenated from
    a range or a decimal, and sorts the means numerically. `places_gained` is positive when a region
    ranks higher after correction.
    """
    published_df = rank_regions(clean_listings(records)).selectExpr(
        "region", "mean_price_per_sqm AS published_mean", "rank AS published_rank"
    )
    listings = listings_with_integer_size(records, "region", "price", "size")
    corrected_df = rank_regions(
        listings.withColumnRenamed("size", "floorSize"), "value"
    ).selectExpr(
        "region", "mean_price_per_sqm AS corrected_mean", "rank AS corrected_rank"
    )
    rank_change = col("published_rank") - col("corrected_rank")
    return lookup_join(published_df, corrected_df, ["region"], "left").withColumn(
        "places_gained", rank_change
    )


def batch_listing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the archived files and return price bin counts with region ranks."""
    with restored_landing(spark, data_dir) as landing_dir:
        return run_batch_reports(spark, landing_dir).combined()


def price_bins_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's clean listings by price bin and region."""
    return count_by_price_bin(clean_listings(read_page_records(spark, data_dir)))


def rank_regions_as_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions lexicographically by formatted mean price per m², as in the published report."""
    ranking = rank_regions(
        clean_listings(read_page_records(spark, data_dir)), "formatted"
    )
    return ranking.select("region", "mean_price_per_sqm", "rank")


def rank_regions_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions numerically by mean price per m², in descending order."""
    ranking = rank_regions(clean_listings(read_page_records(spark, data_dir)), "value")
    return ranking.select(
        "region", "listings", "measured", "mean_price_per_sqm", "rank"
    )


def price_bin_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the price bin counts to one row per region and crawl."""
    listings = clean_listings(read_page_records(spark, data_dir), "crawl_date")
    return build_price_bin_crosstab(listings, "region", "crawl_date")


def distinct_listing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both reports from deduplicated listings to avoid overweighting long-running ads."""
    reports = build_deduplicated_reports(read_page_records(spark, data_dir))
    return reports.combined().withColumnRenamed("count", "listings")


def ranking_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates, misparsed sizes and string sorting shift published region ranks."""
    return compare_published_and_corrected_ranks(read_page_records(spark, data_dir))
