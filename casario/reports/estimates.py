"""Single-pass approximate aggregations. Only fixed-size sketches or counters are shuffled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from casario.functions.price_bins import PRICE_BINS
from casario.plans.listings import ADVERTISER_URL, clean_listings, extract_raw_listings
from casario.plans.reports import price_per_sqm, with_price_bin
from casario.plans.sightings import sightings_with_id
from casario.sources.archive import read_page_records

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Limits each decile's rank error to 0.1% of the rows in its group.
_DECILE_ACCURACY = 1_000

_MONITORED_FIELDS = {
    "url": "url",
    "streetAddress": "streetAddress",
    "postalCode": "postalCode",
    "latitude": "latitude",
    "floorSize": "floorSize",
    "advertiser": "advertiser_url",
}


def estimate_distinct_listings(sightings: DataFrame) -> DataFrame:
    """Count sightings and estimate distinct listings per region and crawl.

    A null `crawl_date` marks the region's rollup across all crawls.
    """
    sketches = sightings.groupBy("region", "crawl_date").agg(
        count("*").alias("sightings"),
        hll_sketch_agg("listing_id", _HLL_PRECISION).alias("seen"),
    )
    rollup = sketches.groupingSets(
        [["region", "crawl_date"], ["region"]], "region", "crawl_date"
    )
    return rollup.agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("listings"),
    )


def estimate_price_deciles(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate `price_per_sqm` at each `decile`, returning nine rows per group.

    The `listings` column counts the group's rows with a non-null price per m².
    """
    quantiles = [decile / 10 for decile in range(1, 10)]
    return (
        listings.withColumn("value", price_per_sqm())
        .groupBy(*group_cols)
        .agg(
            count("value").alias("listings"),
            percentile_approx("value", quantiles, _DECILE_ACCURACY).alias("deciles"),
        )
        .select("*", posexplode("deciles").alias("index", "price_per_sqm"))
        .select(
            *group_cols, (col("index") + 1).alias("decile"), "listings", "price_per_sqm"
        )
    )


def estimate_frequent_values(
    df: DataFrame, fields: Mapping[str, str], min_support: float = 0.01
) -> DataFrame:
    """Find the values of each field that occur in at least a `min_support` fraction of rows.

    `fields` maps labels to string columns. The sketch's error is below 5% of `min_support`. The
    reporting threshold is 75% of `min_support`, so no value that reaches `min_support` is missed
    and none below half of it is returned.
    """
    top_k = lit(round(2 / min_support))
    max_tracked = lit(round(100 / min_support))
    sketches = [
        call_function("approx_top_k", col(column), top_k, max_tracked).alias(label)
        for label, column in fields.items()
    ]
    return (
        df.agg(count("*").alias("total"), *sketches)
        .unpivot("total", list(fields), "field", "top")
        .select("total", "field", inline("top").alias("value", "occurrences"))
        .filter(
            col("value").isNotNull()
            & (col("occurrences") >= 0.75 * min_support * col("total"))
        )
        .drop("total")
    )


def estimate_price_bin_counts(
    listings: DataFrame, downsample_factor: int = 10, seed: int = 7
) -> DataFrame:
    """Count a random sample of listings per price bin and extrapolate each bin's total."""
    sample_df = with_price_bin(
        listings.select("price").sample(1 / downsample_factor, seed)
    )
    return (
        sample_df.agg(
            *(count_if(col("price_bin") == label).alias(label) for label in PRICE_BINS)
        )
        .unpivot([], None, "price_bin", "sampled")
        .withColumn("estimate", col("sampled") * downsample_factor)
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct listing count, per crawl and across all crawls."""
    return estimate_distinct_listings(
        sightings_with_id(read_page_records(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles of the price per m² for each region and crawl."""
    listings = clean_listings(read_page_records(spark, data_dir), "crawl_date")
    return estimate_price_deciles(listings, "region", "crawl_date")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in about 1% of rows or more: placeholders, paid listings, large advertisers."""
    raw_listings = extract_raw_listings(
        read_page_records(spark, data_dir), ADVERTISER_URL
    )
    return estimate_frequent_values(raw_listings, _MONITORED_FIELDS)


def sampled_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price bin counts from a 10% random sample of the clean listings."""
    return estimate_price_bin_counts(clean_listings(read_page_records(spark, data_dir)))
