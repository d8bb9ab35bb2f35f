"""Streaming price aggregations: sliding-window means and price band checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casario.functions.listing_fields import price_of
from casario.operators.lookup import with_keys_not_in
from casario.operators.parsing import with_columns_no_pushdown
from casario.plans.listings import extract_raw_listings
from casario.plans.sightings import sightings_with_price_and_size
from casario.sinks.scratch import materialize
from casario.sinks.table import BatchTag, Table
from casario.sources.archive import read_crawl_searches, stream_archive
from casario.streaming.runner import (
    run_in_scratch,
    start_foreach_batch,
    start_aggregate_sink,
)

# Weeks are numbered from Monday, 5 January 1970, at 00:00 UTC.
_FIRST_MONDAY_S, _WEEK_S = 4 * 86_400, 7 * 86_400


def start_sliding_prices(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each region's mean price per square metre over two-week sliding windows.

    Windows are based on fetch time and start every Monday. Late records are never dropped. Records
    are deduplicated against a table of processed IDs, pruned to the week partitions in the batch.
    Totals are committed before IDs, so a retried batch either sees the same records as new or has
    already been counted.
    """
    spark = records.sparkSession
    processed_ids = Table(
        spark,
        f"{output}/_counted",
        partition_by=["week"],
        schema="record_id bigint, week bigint",
    )
    weekly_totals = Table(
        spark,
        f"{output}/_weeks",
        schema="week bigint, region string, sightings bigint, total double",
    )
    window_means = Table(spark, output)
    window_means.create(_compute_rolling_two_week_means(weekly_totals.read()).schema)

    def process_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        deduplicated = materialize(batch_df.distinct())
        batch_weeks = [
            row.week for row in deduplicated.select("week").distinct().collect()
        ]
        new_sightings = with_keys_not_in(
            deduplicated,
            processed_ids.read().filter(col("week").isin(batch_weeks)),
            ["record_id"],
        )
        updated_totals = (
            weekly_totals.read()
            .union(new_sightings.select("week", "region", lit(1), "price_per_sqm"))
            .groupBy("week", "region")
            .agg(F.sum("sightings").alias("sightings"), F.sum("total").alias("total"))
        )
        weekly_totals.replace(updated_totals, tag)
        processed_ids.append(new_sightings.select("record_id", "week"), tag)
        window_means.replace(_compute_rolling_two_week_means(weekly_totals.read()), tag)

    week = floor((unix_seconds("fetched_at") - _FIRST_MONDAY_S) / _WEEK_S).alias("week")
    sightings = sightings_with_price_and_size(records).select(
        "record_id", week, "region", "price_per_sqm"
    )
    return start_foreach_batch(sightings, process_batch, checkpoint, interval)


def _compute_rolling_two_week_means(weekly_totals: DataFrame) -> DataFrame:
    """Compute window means, counting each week in the window it starts and in the previous one."""
    start = timestamp_seconds(col("week") * _WEEK_S + _FIRST_MONDAY_S).alias(
        "window_start"
    )
    mean = (F.sum("total") / F.sum("sightings")).alias("mean_price_per_sqm")
    return (
        weekly_totals.withColumn("week", explode(array(col("week") - 1, "week")))
        .groupBy(start, "region")
        .agg(F.sum("sightings").alias("sightings"), mean)
    )


def start_band_check(
    records: DataFrame,
    searches: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish counts of prices below, inside and above each search's configured price band."""
    price = col("price")
    band_position = (
        when(price < col("min_price"), "below")
        .when(price > col("max_price"), "above")
        .otherwise("inside")
    )
    # Spark broadcasts the searches table as long as it is below the session's broadcast threshold.
    price_bands = searches.select("search_id", "region", "min_price", "max_price")
    counts = (
        with_columns_no_pushdown(
            extract_raw_listings(records, "search_id"), {"price": price_of(col("url"))}
        )
        .select("search_id", price)
        .filter(price.isNotNull())
        .join(price_bands, "search_id", "left")
        .groupBy("search_id", "region")
        .agg(
            *(
                count_if(band_position == name).alias(name)
                for name in ("below", "inside", "above")
            )
        )
    )
    return start_aggregate_sink(counts, output, checkpoint, interval)


def stream_sliding_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return each region's two-week sliding mean price per square metre."""
    records = stream_archive(spark, data_dir, "page_records")
    return Table(spark, run_in_scratch(start_sliding_prices, records)).read()


def stream_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and count the prices below, inside and above each search's price band."""
    records = stream_archive(spark, data_dir, "page_records")
    searches = read_crawl_searches(spark, data_dir)
    return Table(spark, run_in_scratch(start_band_check, records, searches)).read()
