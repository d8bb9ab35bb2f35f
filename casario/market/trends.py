"""Asking price trends and price indices across crawls."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    lag,
    log,
    product,
    size,
    sort_array,
)

from casario.market.lifecycle import crawl_prices
from casario.plans.reports import rank_by_mean
from casario.plans.sightings import (
    build_crawl_calendar,
    latest_sightings,
    count_and_mean_aggregates,
    sightings_with_price_and_size,
    sightings_with_price,
)
from casario.sources.archive import read_page_records


def region_trend(records: DataFrame) -> DataFrame:
    """Compare each region's mean price per m² and rank in each crawl with its previous crawl."""
    group_cols = ["region", "crawl_date"]
    mean = col("mean_price_per_sqm")
    region_window = Window.partitionBy("region").orderBy("crawl_date")
    return (
        latest_sightings(
            sightings_with_price_and_size(records), "price_per_sqm", within=group_cols
        )
        .groupBy(*group_cols)
        .agg(*count_and_mean_aggregates())
        .withColumn("rank", rank_by_mean("crawl_date"))
        .withColumn("growth", mean / lag(mean).over(region_window))
        .withColumn("previous_rank", lag("rank").over(region_window))
    )


def chained_index(records: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per search from listings priced in two consecutive crawls."""
    crawl_keys = ["search_id", "crawl_date"]
    calendar = build_crawl_calendar(records)
    log_change = log(col("price") / col("old_price"))
    chain_links = (
        crawl_prices(records, calendar)
        .groupBy(*crawl_keys)
        .agg(count("old_price").alias("matched"), exp(avg(log_change)).alias("link"))
    )
    cumulative_window = Window.partitionBy("search_id").orderBy("crawl_date")
    return (
        calendar.select(crawl_keys)
        .join(chain_links, crawl_keys, "left")
        .fillna({"matched": 0, "link": 1.0})
        .withColumn("price_index", 100 * product("link").over(cumulative_window))
    )


def fixed_effects_index(records: DataFrame) -> DataFrame:
    """Compute a market-wide index per crawl by fitting ln(price) = listing effect + crawl effect.

    Demeaning by listing removes the listing effects and leaves one normal equation per crawl.
    Spark aggregates those equations over all listings. The resulting system has one unknown per
    crawl, regardless of the number of listings, and gives the exact least-squares solution.
    """
    index_rows = _solve_crawl_effects(_build_normal_equations(records).collect())
    schema = "crawl_date date, observations bigint, price_index double"
    return records.sparkSession.createDataFrame(index_rows, schema)


def _build_normal_equations(records: DataFrame) -> DataFrame:
    """Sum the normal equation terms for each pair of crawls over the listings observed in both."""
    observations = latest_sightings(
        sightings_with_price(records), "price", within=["crawl_date"]
    )
    listing_window = Window.partitionBy("listing_id")
    log_price = log("price")
    # Listings seen in the same set of crawls share coefficients, so pre-aggregate them.
    pattern_totals = (
        observations.select(
            "crawl_date",
            sort_array(collect_list("crawl_date").over(listing_window)).alias("crawls"),
            (log_price - avg(log_price).over(listing_window)).alias("deviation"),
        )
        .groupBy("crawl_date", "crawls")
        .agg(count("*").alias("listings"), F.sum("deviation").alias("deviation"))
    )
    return (
        pattern_totals.withColumn("other", explode("crawls"))
        .groupBy("crawl_date", "other")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("deviation").alias("deviation"),
            F.sum(col("listings") / size("crawls")).alias("weight"),
        )
    )


def _solve_crawl_effects(equations: list[Row]) -> list[tuple]:
    diagonal = sorted(row for row in equations if row.crawl_date == row.other)
    crawl_positions = {row.crawl_date: index for index, row in enumerate(diagonal)}
    weights = np.zeros((len(crawl_positions), len(crawl_positions)))
    for row in equations:
        weights[crawl_positions[row.crawl_date], crawl_positions[row.other]] = (
            row.weight
        )

    # Effects are only identifiable for crawls connected to the first through shared listings.
    connected = np.arange(len(crawl_positions)) == 0
    for _ in crawl_positions:
        connected = weights @ connected > 0
    free_idx = np.flatnonzero(connected)[1:]

    matrix = np.diag([float(row.listings) for row in diagonal]) - weights
    deviations = np.array([row.deviation for row in diagonal])
    effects = np.zeros(len(crawl_positions))
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], deviations[free_idx]
    )
    return [
        (
            row.crawl_date,
            row.listings,
            float(100 * np.exp(effect)) if is_connected else None,
        )
        for row, effect, is_connected in zip(diagonal, effects, connected, strict=True)
    ]


def weekly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's mean price per m² and rank across crawls."""
    return region_trend(read_page_records(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per search that controls for changes in the listing mix."""
    return chained_index(read_page_records(spark, data_dir))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-wide price index per crawl from all repeat sightings, even across gaps."""
    return fixed_effects_index(read_page_records(spark, data_dir))
