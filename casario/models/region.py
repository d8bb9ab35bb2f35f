"""Predict a listing's region from its address and coordinates alone.

Each place (building, street, postal sector, grid cell, city, state, and the whole market) votes for
its most frequent region, and the most confident vote wins. A listing's own label is subtracted from
the counts before scoring, so every prediction is an exact leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from casario.models.metrics import report
from casario.models.places import ADDRESS_FIELDS, PLACE_KEYS, with_place_keys
from casario.operators.hot_keys import salted_lookup_join
from casario.plans.sightings import latest_sightings, sightings_with_id
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records

_PLACE_KEY = ["scale", "place"]


def _top_regions_per_place(listing_places: DataFrame) -> DataFrame:
    """Return each place's total vote count (`voters`) and top two regions (`leaders`).

    Two are enough because leaving out one vote cannot promote the third region to first.
    """
    ranked = sort_array(collect_list(struct("count", "region")), asc=False)
    return (
        listing_places.filter(col("region").isNotNull())
        .groupBy(*_PLACE_KEY, "region")
        .count()
        .groupBy(*_PLACE_KEY)
        .agg(F.sum("count").alias("voters"), F.slice(ranked, 1, 2).alias("leaders"))
    )


def _leave_one_out_score(leader: Column) -> Column:
    votes = leader["count"] - leader["region"].eqNullSafe(col("region")).cast("int")
    total_votes = col("voters") - col("region").isNotNull().cast("int")
    # Smooth the denominator by one so that 10 of 10 votes scores higher than 1 of 1.
    return when(
        votes > 0, struct(votes / (total_votes + 1), leader["region"].alias("region"))
    )


def place_listings(records: DataFrame, folder: str) -> DataFrame:
    """Predict every listing's region and write `predictions` and `metrics` to `folder`."""
    latest = latest_sightings(sightings_with_id(records), "region", *ADDRESS_FIELDS)
    listings = materialize(with_place_keys(latest))
    listing_places = listings.unpivot(
        ["listing_id", "region"], PLACE_KEYS, *_PLACE_KEY
    ).dropna(subset="place")
    # State and city keys are heavily skewed, so salt the join to spread their rows across tasks.
    place_votes = salted_lookup_join(
        listing_places,
        _top_regions_per_place(listing_places),
        _PLACE_KEY,
        ["listing_id"],
    )
    # The market-wide counts are a single row, so use a scalar subquery instead of a join.
    market_counts = _top_regions_per_place(
        listings.withColumns(dict.fromkeys(_PLACE_KEY, lit("")))
    )
    market_subquery = (
        market_counts.select(struct("voters", "leaders")).scalar().alias("market")
    )
    market_votes = listings.select("listing_id", "region", market_subquery).selectExpr(
        "* EXCEPT (market)", "market.*"
    )
    table = Table(records.sparkSession, f"{folder}/predictions")
    table.replace(
        market_votes.unionByName(place_votes.drop(*_PLACE_KEY))
        .withColumn("vote", array_max(transform("leaders", _leave_one_out_score)))
        .groupBy("listing_id", "region")
        .agg(F.max("vote")["region"].alias("predicted_region"))
    )
    predictions = table.read()

    is_correct = col("predicted_region").eqNullSafe(col("region")).cast("int")
    metrics = predictions.filter(col("region").isNotNull()).agg(
        count("*").alias("listings"), avg(is_correct).alias("held_out_accuracy")
    )
    report(metrics, folder, "Accuracy of predicted regions")
    return predictions


def predict_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's region from its address, for use where it is missing or incorrect."""
    return place_listings(
        read_page_records(spark, data_dir), create_scratch_folder(spark, "regions")
    )
