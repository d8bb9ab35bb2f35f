"""Predict the probability that a listing is delisted from a search by the next crawl."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    signum,
    try_divide,
    when,
)

from casario.functions.listing_fields import is_plain_size, extract_page_number
from casario.models.metrics import report
from casario.models.regression import clip, check_convergence
from casario.operators.lookup import lookup_join
from casario.plans.sightings import (
    build_crawl_calendar,
    latest_sightings,
    sightings_with_price_and_size,
)
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records

_CRAWL_KEY = ["search_id", "crawl_date"]
# All features have low cardinality, so the training examples aggregate to a table of bounded size.
_FEATURES = ["size_class", "price_class", "presence", "price_move", "on_last_page"]
_AUC_BINS = 100_000
MAX_ITERATIONS = 1_000


def _build_observations(records: DataFrame) -> DataFrame:
    """Build point-in-time features per listing and crawl, excluding each search's last crawl."""
    sightings = latest_sightings(
        sightings_with_price_and_size(records),
        "price",
        log("price_per_sqm").alias("log_rate"),
        when(is_plain_size(col("floorSize")), col("size")).alias("plain_size"),
        extract_page_number(col("file_name")).alias("page"),
        within=_CRAWL_KEY,
    )
    crawl_stats = sightings.groupBy(*_CRAWL_KEY).agg(
        percentile_approx("log_rate", 0.5, 1_000).alias("typical_rate"),
        F.max("page").alias("last_page"),
    )
    search_window = Window.partitionBy("search_id")
    crawls = (
        build_crawl_calendar(records)
        .withColumn(
            "crawl_number", row_number().over(search_window.orderBy("crawl_date"))
        )
        .withColumn(
            "is_held_out", col("next_crawl") == F.max("crawl_date").over(search_window)
        )
        .join(crawl_stats, _CRAWL_KEY)
    )

    listing_window = Window.partitionBy("search_id", "listing_id").orderBy("crawl_date")
    crawl_number = col("crawl_number")
    times_seen = row_number().over(listing_window)
    crawls_missed = (
        crawl_number - F.min(crawl_number).over(listing_window) + 1 - times_seen
    )
    presence = (
        when(crawl_number == 1, -2).when(times_seen == 1, -1).otherwise(crawls_missed)
    )
    features = {
        "size_class": floor(4 * clip(log(coalesce("plain_size", lit(50)) / 50), 1.0)),
        "price_class": F.round(5 * clip(col("log_rate") - col("typical_rate"), 0.6)),
        "presence": least(presence, lit(3)),
        "price_move": signum(col("price") - lag("price").over(listing_window)),
        "on_last_page": col("page") == col("last_page"),
    }
    is_delisted = ~lead("crawl_date").over(listing_window).eqNullSafe(col("next_crawl"))
    return (
        lookup_join(sightings, crawls, _CRAWL_KEY)
        .withColumns({"is_gone": is_delisted, **features})
        .filter(col("next_crawl").isNotNull())
        .select(
            "search_id",
            "listing_id",
            "crawl_date",
            "is_gone",
            "is_held_out",
            *_FEATURES,
        )
    )


def _with_probability(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the delisting `probability` to `test_df`, defaulting to 0.5 if `train_df` is empty."""
    label = col("is_gone").cast("double").alias("label")
    examples = materialize(train_df.groupBy(*_FEATURES, label).count())
    if examples.isEmpty():
        return test_df.withColumn("probability", lit(0.5))
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=2**10,
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.005, maxIter=MAX_ITERATIONS
    )
    model = Pipeline(stages=[hasher, classifier]).fit(examples)
    check_convergence(
        "the delisting model", model.stages[-1].summary.totalIterations, MAX_ITERATIONS
    )
    scored = model.transform(test_df)
    return scored.withColumn("probability", 1 - vector_to_array("probability")[0])


def _evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics from a bounded histogram of the scores."""
    positives = col("gone")
    negatives = col("stayed")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return (
        scores.groupBy(F.round(col("probability") * _AUC_BINS).alias("step"))
        .agg(
            count_if("is_gone").alias("gone"),
            count_if(~col("is_gone")).cast("double").alias("stayed"),
            F.sum("probability").alias("expected"),
        )
        .withColumn("ordered_pairs", positives * negatives_below)
        .agg(
            try_divide(
                F.sum("ordered_pairs"), F.sum(positives) * F.sum(negatives)
            ).alias("held_out_auc"),
            (F.sum("expected") / F.sum(positives + negatives)).alias(
                "mean_probability"
            ),
            (F.sum(positives) / F.sum(positives + negatives)).alias("share_gone"),
        )
    )


def score_delisting(records: DataFrame, folder: str) -> DataFrame:
    """Score the listings in each search's second-last crawl and evaluate against its last crawl.

    The logistic regression is trained on earlier crawls only. Writes the `predictions` and
    `metrics` tables to `folder`. Without training data, `examples` is 0 and every score is 0.5.
    """
    observations = materialize(_build_observations(records))
    is_held_out = col("is_held_out")
    scored = _with_probability(
        observations.filter(is_held_out), observations.filter(~is_held_out)
    )
    table = Table(records.sparkSession, f"{folder}/predictions")
    table.replace(
        scored.select("search_id", "listing_id", "crawl_date", "is_gone", "probability")
    )
    train_count = lit(observations.filter(~is_held_out).count()).cast("bigint")
    metrics = _evaluate_scores(table.read()).withColumn("examples", train_count)
    report(metrics, folder, "Delisting scores on the held-out crawl")
    return table.read()


def predict_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's probability of delisting by the next crawl, with the actual outcome."""
    return score_delisting(
        read_page_records(spark, data_dir), create_scratch_folder(spark, "delisting")
    )
