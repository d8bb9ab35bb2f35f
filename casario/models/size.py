"""Impute floor sizes for listings whose size is missing or unusable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    nullifzero,
    percentile_approx,
    trim,
    when,
)

from casario.functions.listing_fields import is_plain_size, size_of
from casario.models.metrics import median_relative_error, report
from casario.models.places import ADDRESS_FIELDS, NEIGHBOURHOOD_KEYS, with_place_keys
from casario.models.regression import clip, one_hot_encode_count, cross_fit
from casario.operators.lookup import lookup_join
from casario.plans.sightings import latest_sightings, sightings_with_price
from casario.sinks.scratch import create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records

_ROOM_COUNT_COLUMNS = ["numberOfRooms", "numberOfBedrooms", "numberOfBathroomsTotal"]


def _build_training_examples(records: DataFrame) -> DataFrame:
    """Build one row per priced listing, with log size as the target where `is_plain_size` holds."""
    raw_size = col("floorSize")
    size = nullifzero(size_of(when(is_plain_size(raw_size), raw_size))).alias("size")
    listings = latest_sightings(
        sightings_with_price(records),
        "search_id",
        "price",
        size,
        *_ROOM_COUNT_COLUMNS,
        *ADDRESS_FIELDS,
    )
    price_levels = listings.groupBy("search_id").agg(
        avg(log("price")).alias("price_level")
    )
    # The URL, title and description often contain the size, so exclude them to avoid leakage.
    relative_price = clip(log("price") - col("price_level"), 1.0)
    room_features = [
        indicator
        for column in _ROOM_COUNT_COLUMNS
        for indicator in one_hot_encode_count(column)
    ]
    return with_place_keys(lookup_join(listings, price_levels, ["search_id"])).select(
        "listing_id",
        "price",
        "size",
        trim("numberOfRooms").alias("group"),
        log("size").alias("target"),
        array(relative_price, *room_features).alias("features"),
        array(*NEIGHBOURHOOD_KEYS).alias("places"),
    )


def estimate_sizes(records: DataFrame, folder: str) -> DataFrame:
    """Predict every listing's size from its room counts, price and location by cross-fitting.

    Writes `predictions` and `metrics` to `folder`. The baseline always predicts the median size.
    """
    estimates, _ = cross_fit(_build_training_examples(records))
    predicted = exp("estimate").alias("predicted_size")
    table = Table(records.sparkSession, f"{folder}/predictions")
    table.replace(
        estimates.select("listing_id", "price", "size", predicted, "by_plain_mean")
    )
    predictions = table.read()

    size = col("size")
    median_size = predictions.agg(percentile_approx(size, 0.5)).scalar()
    metrics = predictions.withColumn("median_size", median_size).agg(
        count(size).alias("known_sizes"),
        median_relative_error(col("predicted_size"), size).alias("held_out_error"),
        median_relative_error(col("median_size"), size).alias("baseline_error"),
        count_if("by_plain_mean").alias("by_plain_mean"),
    )
    report(metrics, folder, "Median relative error of predicted sizes")
    return predictions.drop("by_plain_mean")


def impute_floor_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every listing's size, so that listings with a missing size need not be dropped."""
    return estimate_sizes(
        read_page_records(spark, data_dir), create_scratch_folder(spark, "sizes")
    )
