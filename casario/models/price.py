"""Predict a fair asking price for each listing from its size, location and description."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    when,
)

from casario.functions.descriptions import AMENITIES, mentions
from casario.functions.listing_fields import size_range
from casario.models.metrics import median_relative_error, report
from casario.models.places import ADDRESS_FIELDS, NEIGHBOURHOOD_KEYS, with_place_keys
from casario.models.regression import (
    Regressions,
    one_hot_encode_count,
    cross_fit,
    all_fold_ids,
)
from casario.operators.lookup import lookup_join
from casario.operators.parsing import repartition_to_cores
from casario.plans.sightings import (
    listings_with_price_and_size,
    sightings_with_price_and_size,
)
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records

_TYPICAL_AREA = 50
_LISTING_COLUMNS = ["listing_id", "region", "size", "price"]


def _input_columns() -> list[str | Column]:
    """Return the input columns, excluding the URL, title and page offers, which leak the price."""
    description = lower("description")
    amenity_flags = [
        mentions(description, word).cast("double").alias(word) for word in AMENITIES
    ]
    return [
        "region",
        "size",
        "price",
        "floorSize",
        "numberOfRooms",
        *ADDRESS_FIELDS,
        *amenity_flags,
    ]


def _build_examples(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build model inputs from `_input_columns`. The target is log price per m² of parsed area."""
    # `size` concatenates the digits of '48,5m²' and '31 a 64m²', so parse decimals and ranges here.
    min_size, max_size = size_range(col("floorSize"))
    area = when(max_size > 0, (min_size + max_size) / 2).otherwise(col("size"))
    log_area = log(least("area", lit(1_000)) / _TYPICAL_AREA)
    return (
        with_place_keys(listings)
        .withColumn("area", area)
        .select(
            *passthrough_cols,
            *_LISTING_COLUMNS,
            "area",
            col("region").alias("group"),
            log(col("price") / col("area")).alias("target"),
            array(log_area, *one_hot_encode_count("numberOfRooms"), *AMENITIES).alias(
                "features"
            ),
            array(*NEIGHBOURHOOD_KEYS).alias("places"),
        )
    )


@dataclass(frozen=True)
class PriceModel:
    """The per-fold models and training metadata written by `save_price_model`."""

    regressions: Regressions
    known_listings: DataFrame
    # Median price per m² of each search's sightings. A null `search_id` holds the overall median.
    search_rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceModel":
        tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("listings", "search_rates")
        )
        return cls(Regressions.load(spark, f"{folder}/models"), *tables)

    @staticmethod
    def inputs(sightings: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build `with_price` inputs, plus `passthrough_cols`, from sightings with price and size."""
        return _build_examples(
            sightings.select(*passthrough_cols, "listing_id", *_input_columns()),
            *passthrough_cols,
        )

    def with_price(self, inputs: DataFrame) -> DataFrame:
        """Add `predicted_price` from the mean estimate across folds; null if no fold had data."""
        indexed = materialize(inputs.withColumn("row", monotonically_increasing_id()))
        fold_predictions = self.regressions.predict(
            indexed.withColumn("model", explode(all_fold_ids())), ["row"]
        )
        rates = fold_predictions.groupBy("row").agg(exp(avg("estimate")).alias("rate"))
        price = (col("area") * col("rate")).alias("predicted_price")
        return indexed.join(rates, "row").select(*inputs.columns, price)

    def with_baseline(self, df: DataFrame) -> DataFrame:
        """Add `baseline_price`: the row's size times its search's median price per m²."""
        overall_rate = (
            self.search_rates.filter(col("search_id").isNull())
            .agg(F.max("rate"))
            .scalar()
        )
        price = (col("size") * coalesce("rate", overall_rate)).alias("baseline_price")
        return df.join(self.search_rates, "search_id", "left").select(
            *df.columns, price
        )


def save_price_model(records: DataFrame, folder: str) -> DataFrame:
    """Train a `PriceModel`, save it to a new folder and return the out-of-fold `estimate`s."""
    predictions, regressions = cross_fit(
        _build_examples(listings_with_price_and_size(records, *_input_columns()))
    )
    regressions.save(f"{folder}/models")
    sightings = materialize(
        sightings_with_price_and_size(records).select(
            "listing_id", "search_id", "price_per_sqm"
        )
    )
    sightings.select("listing_id").distinct().write.parquet(f"{folder}/listings")
    rates = sightings.rollup("search_id").agg(
        percentile_approx("price_per_sqm", 0.5).alias("rate")
    )
    rates.write.parquet(f"{folder}/search_rates")
    return predictions


def train_price_models(records: DataFrame, folder: str) -> DataFrame:
    """Predict every listing's price by cross-fitting, and report the error against a baseline.

    Writes the `PriceModel`, `predictions` and `metrics` to `folder`, which must be new for each
    training run. The baseline is the listing's size times its region's median price per m².
    """
    predicted = (col("area") * exp(coalesce("estimate", lit(0.0)))).alias(
        "predicted_price"
    )
    table = Table(records.sparkSession, f"{folder}/predictions")
    table.replace(
        save_price_model(records, folder).select(
            *_LISTING_COLUMNS, predicted, "by_plain_mean"
        )
    )
    predictions = table.read()

    price, size = col("price"), col("size")
    rates = predictions.groupBy("region").agg(
        percentile_approx(price / size, 0.5).alias("rate")
    )
    metrics = lookup_join(predictions, rates, ["region"]).agg(
        count("*").alias("listings"),
        median_relative_error(col("predicted_price"), price).alias("held_out_error"),
        median_relative_error(size * col("rate"), price).alias("baseline_error"),
        count_if("by_plain_mean").alias("by_plain_mean"),
    )
    report(metrics, folder, "Median relative error of predicted prices")
    return predictions.drop("by_plain_mean")


def score_prices(records: DataFrame, folder: str) -> DataFrame:
    """Predict prices for the listings in new records using the model saved in `folder`."""
    model = PriceModel.load(records.sparkSession, folder)
    predictions = model.with_price(
        _build_examples(listings_with_price_and_size(records, *_input_columns()))
    )
    return predictions.select(*_LISTING_COLUMNS, "predicted_price")


def predict_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction of each listing's fair asking price."""
    records = repartition_to_cores(read_page_records(spark, data_dir))
    return train_price_models(records, create_scratch_folder(spark, "prices"))
