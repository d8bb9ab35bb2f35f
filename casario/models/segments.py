"""Market segmentation using k-means on standardised log price and log size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    stddev_pop,
    struct,
)

from casario.models.regression import check_convergence
from casario.plans.sightings import listings_with_price_and_size
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records

_FEATURE_COLUMNS = ("price", "size")
MAX_ITERATIONS = 1_000


def _standardised_features(listings: DataFrame) -> Column:
    moments = listings.agg(
        *(
            struct(avg(log(column)), stddev_pop(log(column)))
            for column in _FEATURE_COLUMNS
        )
    ).first()
    z_scores = [
        (log(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(_FEATURE_COLUMNS, moments, strict=True)
    ]
    return array_to_vector(array(*z_scores))


def _with_segment(listings: DataFrame, segments: int, seed: int) -> DataFrame:
    # Prices and sizes are round numbers, so distinct points grow far more slowly than listings.
    distinct_points = listings.groupBy(*_FEATURE_COLUMNS).count()
    if len(distinct_points.take(2)) < 2:
        return listings.withColumn("segment", lit(0))
    features = _standardised_features(listings)
    weighted_points = distinct_points.withColumn("features", features)
    k_means = KMeans(
        k=segments, seed=seed, weightCol="count", maxIter=MAX_ITERATIONS, tol=0.005
    )
    model = k_means.fit(weighted_points)
    check_convergence("the segmentation", model.summary.numIter, MAX_ITERATIONS)
    centroids = model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(clusters_by_price), col("prediction")) - 1
    clustered = model.transform(listings.withColumn("features", features))
    return clustered.select(*listings.columns, segment.cast("int").alias("segment"))


def segment_listings(
    records: DataFrame, folder: str, segments: int = 6, seed: int = 7
) -> DataFrame:
    """Assign each listing a `segment`, numbered in ascending order of centroid price.

    Writes each segment's centroid and listing count to the `<folder>/segments` table.
    """
    listings = materialize(listings_with_price_and_size(records, *_FEATURE_COLUMNS))
    segmented = _with_segment(listings, segments, seed)
    centroids = [
        exp(avg(log(column))).alias(f"centre_{column}") for column in _FEATURE_COLUMNS
    ]
    summary = segmented.groupBy("segment").agg(*centroids, count("*").alias("listings"))
    Table(records.sparkSession, f"{folder}/segments").replace(summary)
    return segmented


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into six market segments by price and size."""
    return segment_listings(
        read_page_records(spark, data_dir), create_scratch_folder(spark, "segments")
    )
