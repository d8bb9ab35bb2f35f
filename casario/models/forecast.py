"""Forecast each region's median price per m² as a random walk with drift on the log scale.

A dozen weeks is too little data to estimate a region's drift and volatility, so both are shrunk
towards market-wide estimates. All regions are fitted at once by aggregating over one row per crawl.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    lag,
    lit,
    log,
    max_by,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
)

from casario.operators.quantiles import exact_quantiles
from casario.plans.sightings import latest_sightings, sightings_with_price_and_size
from casario.sources.archive import read_page_records

_DAYS_PER_CRAWL = 7
# Prior weights of the market-wide drift and volatility in each region's estimates.
_PRIOR_WEEKS = 26
_PRIOR_STEPS = 3
# Default weekly variance when no change has been observed yet: about 5% weekly volatility.
_PRIOR_VARIANCE = 0.05**2


def weekly_medians(records: DataFrame) -> DataFrame:
    """Compute the `median` price per m² by region and crawl, counting each listing once."""
    group_cols = ["region", "crawl_date"]
    listings = latest_sightings(
        sightings_with_price_and_size(records), "price_per_sqm", within=group_cols
    )
    return exact_quantiles(listings, group_cols, "price_per_sqm", {"median": 0.5}).drop(
        "count"
    )


def _fit_random_walks(series: DataFrame) -> DataFrame:
    """Return each region's last observation and its estimated weekly `drift` and `variance`."""
    region_window = Window.partitionBy("region").orderBy("crawl_date")
    market_window = Window.partitionBy()
    log_change = log(col("median") / lag("median").over(region_window))
    weeks_elapsed = (
        datediff("crawl_date", lag("crawl_date").over(region_window)) / _DAYS_PER_CRAWL
    )
    change, weeks, sum_squares, steps = map(
        col, ["change", "weeks", "squares", "steps"]
    )

    def market_median(value: Column, fallback: float) -> Column:
        return coalesce(
            percentile_approx(value, 0.5).over(market_window), lit(fallback)
        )

    market_drift = market_median(try_divide(change, weeks), 0.0)
    market_variance = market_median(try_divide(sum_squares, steps), _PRIOR_VARIANCE)
    return (
        series.withColumns({"step": log_change, "span": weeks_elapsed})
        .groupBy("region")
        .agg(
            F.max("crawl_date").alias("last_crawl"),
            max_by("median", "crawl_date").alias("last_median"),
            count("step").alias("steps"),
            F.sum("span").alias("weeks"),
            F.sum("step").alias("change"),
            F.sum(F.pow("step", 2) / col("span")).alias("squares"),
        )
        .fillna(0, ["weeks", "change", "squares"])
        .withColumns(
            {
                "latest_crawl": F.max("last_crawl").over(market_window),
                "drift": (change + _PRIOR_WEEKS * market_drift)
                / (weeks + _PRIOR_WEEKS),
                "variance": (sum_squares + _PRIOR_STEPS * market_variance)
                / (steps + _PRIOR_STEPS),
            }
        )
    )


def _student_t_quantile(probability: float, dof: Column) -> Column:
    """Approximate a Student's t quantile by expanding around the normal quantile (Fisher, 1925)."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def forecast(series: DataFrame, crawls: int = 4, coverage: float = 0.95) -> DataFrame:
    """Forecast `weekly_medians` for the next `crawls` crawls, with `lower` and `upper` bounds."""
    weeks_ahead = datediff("crawl_date", "last_crawl") / _DAYS_PER_CRAWL
    point_forecast = col("last_median") * exp(col("drift") * weeks_ahead)
    # Variance of the random walk plus the uncertainty in the estimated drift.
    variance = (
        col("variance")
        * weeks_ahead
        * (1 + weeks_ahead / (col("weeks") + _PRIOR_WEEKS))
    )
    # The variance is itself estimated from a few steps, which widens the interval.
    critical_value = _student_t_quantile(
        (1 + coverage) / 2, col("steps") + _PRIOR_STEPS
    )
    interval_factor = exp(critical_value * sqrt(variance))
    return (
        _fit_random_walks(series)
        .withColumn("crawls_ahead", explode(sequence(lit(1), lit(crawls))))
        .withColumn(
            "crawl_date", col("latest_crawl") + col("crawls_ahead") * _DAYS_PER_CRAWL
        )
        .select(
            "region",
            "crawl_date",
            "crawls_ahead",
            (col("steps") + 1).alias("crawls_observed"),
            point_forecast.alias("price_per_sqm"),
            (point_forecast / interval_factor).alias("lower"),
            (point_forecast * interval_factor).alias("upper"),
        )
    )


def forecast_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's median price per m² for the next four crawls, with 95% intervals."""
    return forecast(weekly_medians(read_page_records(spark, data_dir)))
