"""Consistency checks for the prices and regions extracted by the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from casario.functions.listing_fields import price_of, title_price_of
from casario.functions.numbers import parse_digits
from casario.operators.lookup import lookup_join
from casario.operators.parsing import with_columns_no_pushdown
from casario.operators.quantiles import exact_quantiles
from casario.plans.listings import has_record_type, extract_raw_listings
from casario.plans.sightings import listings_with_price_and_size, sightings_with_id
from casario.schema import PRODUCT, SELL_ACTION
from casario.sinks.scratch import materialize
from casario.sources.archive import read_page_records


def find_title_price_mismatches(records: DataFrame) -> DataFrame:
    """Return the records whose title price differs from their URL price."""
    price_exprs = {
        "price": price_of(col("url")),
        "title_price": title_price_of(col("name")),
    }
    return (
        with_columns_no_pushdown(
            extract_raw_listings(records, "record_id"), price_exprs
        )
        .select("record_id", *price_exprs)
        .withColumn("difference", col("price") - col("title_price"))
        .filter(col("difference") != 0)
        .distinct()
    )


def find_regional_outliers(
    listings: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the listings more than `iqr_multiplier` IQRs outside their region's quartiles."""
    listings = materialize(listings.select("listing_id", "region", "price_per_sqm"))
    quartiles = exact_quantiles(
        listings, ["region"], "price_per_sqm", {"q1": 0.25, "q3": 0.75}
    )
    price_per_sqm = col("price_per_sqm")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return (
        lookup_join(listings, quartiles.drop("count"), ["region"])
        .withColumn(
            "side",
            when(price_per_sqm < q1 - margin, "low").when(
                price_per_sqm > q3 + margin, "high"
            ),
        )
        .filter(col("side").isNotNull())
    )


def find_multi_region_listings(sightings: DataFrame) -> DataFrame:
    """Return the listings seen in multiple regions, each with its most frequent region."""
    most_frequent = F.min(struct(-col("count"), "region"))
    return (
        sightings.select("record_id", "listing_id", "region")
        .filter(col("region").isNotNull())
        .distinct()
        .groupBy("listing_id", "region")
        .count()
        .groupBy("listing_id")
        .agg(
            count("*").cast("int").alias("regions"),
            F.sum("count").alias("sightings"),
            most_frequent["region"].alias("home_region"),
            F.max("count").alias("home_sightings"),
        )
        .filter(col("regions") > 1)
    )


def compare_page_price_ranges(records: DataFrame) -> DataFrame:
    """For each file, compare the page's declared price range with that of its listings."""
    offers = col("offers")
    declared_range = struct(
        "record_id",
        parse_digits(offers["lowPrice"], "bigint").alias("low"),
        parse_digits(offers["highPrice"], "bigint").alias("high"),
    )
    price_exprs = {
        "declared": when(
            (col("@type") == PRODUCT) & offers.isNotNull(), declared_range
        ),
        "price": price_of(when(col("@type") == SELL_ACTION, col("url"))),
    }
    flattened = records.filter(
        has_record_type(SELL_ACTION) | has_record_type(PRODUCT)
    ).select(
        "file_id", "record_id", "jsonld.@type", "jsonld.offers", "jsonld.object.url"
    )
    low_matches = col("declared_low") == col("found_low")
    high_matches = col("declared_high") == col("found_high")
    return (
        with_columns_no_pushdown(flattened, price_exprs)
        .select("file_id", "record_id", *price_exprs)
        .distinct()
        .groupBy("file_id")
        .agg(
            F.min("declared").alias("declared"),
            count("price").cast("int").alias("priced"),
            F.min("price").alias("found_low"),
            F.max("price").alias("found_high"),
        )
        .filter(col("declared").isNotNull())
        .select(
            "file_id",
            col("declared.low").alias("declared_low"),
            col("declared.high").alias("declared_high"),
            "priced",
            "found_low",
            "found_high",
        )
        .withColumn("agrees", coalesce(low_matches & high_matches, lit(False)))
    )


def title_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records where the price parsed from the URL differs from the price in the title."""
    return find_title_price_mismatches(read_page_records(spark, data_dir))


def price_per_sqm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings whose price per square metre is a regional outlier and likely an error."""
    records = read_page_records(spark, data_dir)
    return find_regional_outliers(
        listings_with_price_and_size(records, "region", "price_per_sqm")
    )


def listings_in_several_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings that are counted in more than one region, along with their home region."""
    return find_multi_region_listings(
        sightings_with_id(read_page_records(spark, data_dir))
    )


def reconcile_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each page's declared lowest and highest price with the prices parsed from URLs."""
    return compare_page_price_ranges(read_page_records(spark, data_dir))
