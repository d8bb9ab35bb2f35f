"""Listing lifecycle analytics: new listings, price changes and delistings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    product,
    size,
    struct,
    when,
)

from casario.functions.price_bins import price_bin
from casario.operators.lookup import lookup_join
from casario.operators.ordered import RunningAggregate, with_preceding_aggregates
from casario.plans.sightings import (
    SIGHTING_ORDER,
    build_crawl_calendar,
    get_latest_crawls,
    latest_sightings,
    sightings_with_id,
    sightings_with_price,
)
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records


def _with_previous_sighting(
    sightings: DataFrame, **extra_aggs: RunningAggregate
) -> DataFrame:
    """Add the listing's `previous` sighting (sort key and price) and `extra_aggs` to each row."""
    aggs = {
        "previous": RunningAggregate(F.max, struct(*SIGHTING_ORDER, "price")),
        **extra_aggs,
    }
    deduplicated = materialize(sightings.distinct())
    return with_preceding_aggregates(deduplicated, ["listing_id"], SIGHTING_ORDER, aggs)


def price_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing and price version, valid until the next."""
    starts_run = ~col("price").eqNullSafe(col("previous.price"))
    sightings = _with_previous_sighting(
        sightings_with_price(records).select("listing_id", *SIGHTING_ORDER, "price"),
        earlier_runs=RunningAggregate(F.sum, starts_run.cast("int")),
    ).withColumn(
        "run", (coalesce("earlier_runs", lit(0)) + starts_run.cast("int")).cast("int")
    )

    # Also assign each run's first sighting to the previous version, to supply its `valid_to`.
    run = col("run")
    versions = when(starts_run & (run > 1), array(run - 1, run)).otherwise(array(run))
    is_own_run = col("version") == run
    return (
        sightings.withColumn("version", explode(versions))
        .groupBy("listing_id", "version")
        .agg(
            F.max(when(is_own_run, col("price"))).alias("price"),
            F.max(when(is_own_run & starts_run, col("previous.price"))).alias(
                "previous_price"
            ),
            F.min("fetched_at").alias("valid_from"),
            F.max(when(~is_own_run, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_run).alias("sightings"),
        )
    )


def store_price_history(records: DataFrame, table_path: str) -> Table:
    """Overwrite the table at `table_path` with the price history built from `records`."""
    table = Table(records.sparkSession, table_path)
    table.replace(price_history(records))
    return table


def crawl_prices(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each listing's `price` per search and crawl, with its prices in the adjacent crawls.

    `old_price` and `next_price` come from the previous and next crawl, and are null if the listing
    was absent. Sightings are deduplicated first, so the window holds one row per crawl.
    """
    crawl_key = ["search_id", "crawl_date"]
    prices = latest_sightings(sightings_with_price(records), "price", within=crawl_key)
    listing_window = Window.partitionBy("search_id", "listing_id").orderBy("crawl_date")
    observation = struct("crawl_date", "price")

    def get_price_in_crawl(observation_col: str, crawl_col: str) -> Column:
        adjacent = col(observation_col)
        return when(adjacent["crawl_date"] == col(crawl_col), adjacent["price"])

    adjacent_cols = {
        "before": lag(observation).over(listing_window),
        "after": lead(observation).over(listing_window),
    }
    return (
        lookup_join(prices.withColumns(adjacent_cols), calendar, crawl_key)
        .withColumn("old_price", get_price_in_crawl("before", "previous_crawl"))
        .withColumn("next_price", get_price_in_crawl("after", "next_crawl"))
        .drop(*adjacent_cols)
    )


def change_feed(records: DataFrame) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive crawls of a search."""
    price = col("price")
    old_price = col("old_price")
    null_price = lit(None).cast("int")

    def build_event(crawl_col: str, change: Column, old: Column, new: Column) -> Column:
        fields = {
            "crawl_date": col(crawl_col),
            "change": change,
            "old_price": old,
            "new_price": new,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    is_added = col("previous_crawl").isNotNull() & old_price.isNull()
    is_removed = col("next_crawl").isNotNull() & col("next_price").isNull()
    change_type = when(is_added, "added").when(old_price != price, "repriced")
    events = array(
        build_event("crawl_date", change_type, old_price, price),
        build_event("next_crawl", when(is_removed, "removed"), price, null_price),
    )
    return (
        crawl_prices(records, build_crawl_calendar(records))
        .select("search_id", "listing_id", inline(events))
        .filter(col("change").isNotNull())
        .select(
            "search_id", "crawl_date", "listing_id", "change", "old_price", "new_price"
        )
    )


def listing_lifetimes(records: DataFrame) -> DataFrame:
    """Summarize each listing's crawl span, first and last price, price cuts and delisted status."""
    sightings = sightings_with_price(records).select(
        "listing_id", *SIGHTING_ORDER, "price", "search_id", "crawl_date"
    )
    sighting = struct(*SIGHTING_ORDER, "price", "search_id")
    listings = (
        _with_previous_sighting(sightings)
        .groupBy("listing_id")
        .agg(
            F.min("crawl_date").alias("first_crawl"),
            F.max("crawl_date").alias("last_crawl"),
            datediff(F.max("crawl_date"), F.min("crawl_date")).alias("days_listed"),
            # Crawls are weekly, so the set is tiny; a distinct count would need an extra shuffle.
            size(collect_set("crawl_date")).alias("crawls_seen"),
            F.min(sighting)["price"].alias("first_price"),
            F.max(sighting)["price"].alias("last_price"),
            count_if(col("price") < col("previous.price"))
            .cast("int")
            .alias("price_cuts"),
            F.max(sighting)["search_id"].alias("search_id"),
        )
    )
    return (
        lookup_join(listings, get_latest_crawls(records), ["search_id"])
        .withColumn("is_gone", col("final_crawl") > col("last_crawl"))
        .drop("search_id", "final_crawl")
    )


def price_bin_transitions(records: DataFrame) -> DataFrame:
    """Count listings by latest region, first price bin and latest price bin."""
    sighting = struct(*SIGHTING_ORDER, "price", "region")
    first_price = col("first.price")
    last_price = col("last.price")
    return (
        sightings_with_price(records)
        .groupBy("listing_id")
        .agg(F.min(sighting).alias("first"), F.max(sighting).alias("last"))
        .groupBy(
            "last.region",
            price_bin(first_price).alias("first_bin"),
            price_bin(last_price).alias("last_bin"),
        )
        .agg(
            count("*").alias("listings"),
            count_if(last_price < first_price).alias("cheaper"),
            count_if(last_price > first_price).alias("dearer"),
        )
    )


def survival_curves(records: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each search's listings over `days` listed.

    Listings seen in the search's final crawl are right-censored: at risk until then, but not ended.
    """
    spans = (
        sightings_with_id(records)
        .groupBy("search_id", "listing_id")
        .agg(
            F.min("crawl_date").alias("first_crawl"),
            F.max("crawl_date").alias("last_crawl"),
        )
        .groupBy("search_id", "first_crawl", "last_crawl")
        .count()
    )
    ended_count = when(col("last_crawl") < col("final_crawl"), col("count")).otherwise(
        0
    )
    search_window = Window.partitionBy("search_id")
    conditional_survival = 1 - col("ended") / col("at_risk")
    return (
        lookup_join(spans, get_latest_crawls(records), ["search_id"])
        .groupBy("search_id", datediff("last_crawl", "first_crawl").alias("days"))
        .agg(F.sum("count").alias("listings"), F.sum(ended_count).alias("ended"))
        .withColumn(
            "at_risk", F.sum("listings").over(search_window.orderBy(desc("days")))
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(search_window.orderBy("days")),
        )
        .select("search_id", "days", "at_risk", "ended", "survival")
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's SCD Type 2 price history to a table and read it back."""
    records = read_page_records(spark, data_dir)
    return store_price_history(records, create_scratch_folder(spark, "history")).read()


def crawl_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings added, removed or repriced between consecutive crawls of each search."""
    return change_feed(read_page_records(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's time on market, price changes and delisted status."""
    return listing_lifetimes(read_page_records(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of listings still active after a given number of days, per search."""
    return survival_curves(read_page_records(spark, data_dir))


def price_bin_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings moved between the count report's price bins due to repricing."""
    return price_bin_transitions(read_page_records(spark, data_dir))
