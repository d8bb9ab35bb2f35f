"""Supply analytics: advertiser market share and duplicate listing detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lower,
    max_by,
    struct,
    trim,
    unix_date,
    when,
)

from casario.functions.addresses import building_key
from casario.functions.fingerprints import fingerprint
from casario.functions.numbers import null_if_empty
from casario.operators.components import with_component
from casario.operators.lookup import lookup_join
from casario.operators.ranking import with_share_and_rank
from casario.plans.sightings import (
    SIGHTING_ORDER,
    latest_sightings,
    listings_with_price_and_size,
    sightings_with_price_and_size,
    sightings_with_id,
)
from casario.sinks.scratch import materialize
from casario.sources.archive import read_page_records


def advertiser_ranking(records: DataFrame) -> DataFrame:
    """Compute listing count, share and rank per region and advertiser URL (names can vary)."""
    advertiser = null_if_empty(lower(trim("advertiser_url"))).alias("advertiser")
    listing_counts = (
        latest_sightings(sightings_with_id(records), "region", advertiser)
        .groupBy("region", "advertiser")
        .agg(count("*").alias("listings"))
    )
    return with_share_and_rank(listing_counts, ["region"], "listings")


def find_relistings(records: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Find listings that began soon after one with the same size, advertiser and building ended.

    To avoid a pairwise self-join, listings are aggregated to one row per flat and crawl, holding
    the listing that ended then. A range window over those few rows finds each predecessor.
    """
    flat_key = ["size", "advertiser_url", "building"]
    listings = materialize(
        sightings_with_price_and_size(records)
        .withColumn("building", building_key(col("streetAddress")))
        .groupBy("listing_id")
        .agg(
            max_by(struct(*flat_key, "price"), struct(*SIGHTING_ORDER)).alias("latest"),
            unix_date(F.min("crawl_date")).alias("began"),
            unix_date(F.max("crawl_date")).alias("ended"),
        )
        .select("listing_id", "latest.*", "began", "ended")
        .dropna(subset=flat_key)
    )
    end_event = when(col("day") == col("ended"), struct("ended", "listing_id", "price"))
    lookback_window = (
        Window.partitionBy(*flat_key).orderBy("day").rangeBetween(-max_gap_days, -1)
    )
    predecessors = (
        listings.withColumn("day", explode(array("began", "ended")))
        .groupBy(*flat_key, "day")
        .agg(F.max(end_event).alias("ending"))
        .withColumn("previous", F.max("ending").over(lookback_window))
        .filter(col("previous").isNotNull())
        .select(*flat_key, col("day").alias("began"), "previous")
    )
    return lookup_join(listings, predecessors, [*flat_key, "began"]).select(
        "listing_id",
        col("previous.listing_id").alias("previous_id"),
        (col("began") - col("previous.ended")).alias("gap_days"),
        "price",
        col("previous.price").alias("previous_price"),
    )


def cluster_listings(records: DataFrame) -> DataFrame:
    """Cluster listings into connected components, matching on size plus description or building.

    Listings that share a match key are linked to the group's lowest id rather than pairwise,
    so a widely copied description adds only one edge per listing.
    """
    listings = materialize(
        listings_with_price_and_size(
            records,
            "size",
            fingerprint(null_if_empty(col("description"))).alias("description"),
            fingerprint(building_key(col("streetAddress"))).alias("building"),
        )
    )
    match_key = ["size", "kind", "value"]
    listing_keys = listings.unpivot(
        ["listing_id", "size"], None, "kind", "value"
    ).dropna()
    shared_keys = (
        listing_keys.groupBy(*match_key)
        .agg(F.min("listing_id").alias("lowest_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(listing_keys, shared_keys, match_key).select(
        "listing_id", "lowest_id"
    )
    members = with_component(listings.select("listing_id"), "listing_id", edges)
    cluster_sizes = members.groupBy("component").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["component"]).withColumnRenamed(
        "component", "cluster_id"
    )


def advertiser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank advertisers by their share of listings in each region."""
    return advertiser_ranking(read_page_records(spark, data_dir))


def relisted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flats that an advertiser delisted and relisted under a new id within four weeks."""
    return find_relistings(read_page_records(spark, data_dir))


def same_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate listings of the same flat to avoid double-counting supply."""
    return cluster_listings(read_page_records(spark, data_dir))
