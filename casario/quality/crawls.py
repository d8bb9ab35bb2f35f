"""Crawl quality metrics: coverage, page gaps, request outcomes, landing delays and breadcrumbs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from casario.functions.delays import seconds_between
from casario.functions.listing_fields import listing_id_of
from casario.functions.numbers import parse_digits, is_full_match
from casario.functions.responses import (
    HTTP_OK,
    is_successful_with_jsonld,
    is_successful,
)
from casario.operators.ordered import RunningAggregate, with_preceding_aggregates
from casario.operators.parsing import with_columns_no_pushdown
from casario.plans.listings import has_record_type
from casario.schema import BREADCRUMB_LIST, PRODUCT, SELL_ACTION
from casario.sinks.scratch import materialize
from casario.sources.archive import read_fetched_pages, read_page_records

_CRAWL_KEYS = ["search_id", "crawl_date"]
_DELAY_THRESHOLDS = {
    "over_an_hour": timedelta(hours=1),
    "over_a_day": timedelta(days=1),
    "over_a_week": timedelta(weeks=1),
}


def compute_crawl_coverage(records: DataFrame) -> DataFrame:
    """Compare distinct listings collected with the site's reported total, per search and crawl."""
    raw_fields_df = records.select(
        *_CRAWL_KEYS,
        "file_id",
        when(has_record_type(SELL_ACTION), col("jsonld.object.url")).alias("url"),
        when(has_record_type(PRODUCT), col("jsonld.offers.offerCount")).alias(
            "offer_count"
        ),
    )
    parsed_columns = {
        "listing_id": listing_id_of(col("url")),
        "claimed": parse_digits(replace("offer_count", lit(".")), "bigint"),
    }
    listing_id = col("listing_id")
    return (
        with_columns_no_pushdown(raw_fields_df, parsed_columns)
        .groupBy(*_CRAWL_KEYS)
        .agg(
            count_distinct("file_id").alias("files"),
            count_distinct(when(listing_id > 0, listing_id)).alias("listings"),
            F.max("claimed").alias("claimed"),
        )
        .withColumn("coverage", try_divide("listings", "claimed"))
    )


def find_page_gaps(fetches: DataFrame) -> DataFrame:
    """Find page ranges with no data, up to the highest page requested, per search and crawl.

    Requested pages are grouped by the last preceding page that returned data. Each group spans at
    most one gap, which avoids enumerating the pages that were never requested.
    """
    page = col("page_number")
    has_data = col("obtained")
    requested_pages = materialize(
        fetches.filter(page >= 1)
        .groupBy(*_CRAWL_KEYS, page)
        .agg(bool_or(is_successful_with_jsonld()).alias("obtained"))
    )
    running_aggs = {"last_obtained": RunningAggregate(F.max, when(has_data, page))}
    gap_length = col("last_page") - col("first_page") + 1
    return (
        with_preceding_aggregates(requested_pages, _CRAWL_KEYS, [page], running_aggs)
        .groupBy(
            *_CRAWL_KEYS, (coalesce("last_obtained", lit(0)) + 1).alias("first_page")
        )
        .agg(
            F.max(page - has_data.cast("int")).alias("last_page"),
            count_if(~has_data).alias("failed"),
        )
        .filter(gap_length > 0)
        .withColumn("never_requested", (gap_length - col("failed")).cast("int"))
        .drop("failed")
    )


def summarise_request_outcomes(fetches: DataFrame) -> DataFrame:
    """Summarise request outcomes, retried pages and start and end times per search and crawl."""
    outcomes = {
        "no_answer": col("status_code").isNull(),
        "http_errors": col("status_code") != HTTP_OK,
        "no_data": is_successful() & ~is_successful_with_jsonld(),
        "with_data": is_successful_with_jsonld(),
    }
    page_stats = fetches.groupBy(*_CRAWL_KEYS, "page_number").agg(
        count("*").alias("attempts"),
        *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
    )
    return page_stats.groupBy(*_CRAWL_KEYS).agg(
        F.sum("attempts").alias("fetches"),
        count("*").alias("pages"),
        count_if(col("attempts") > 1).alias("retried_pages"),
        *(F.sum(name).alias(name) for name in outcomes),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def profile_landing_delays(records: DataFrame) -> DataFrame:
    """Count records per crawl that landed over an hour, a day and a week after being fetched."""
    delay = col("landed_at") - col("fetched_at")
    late_counts = [
        count_if(delay > lit(limit)).alias(name)
        for name, limit in _DELAY_THRESHOLDS.items()
    ]
    return records.groupBy("crawl_date").agg(
        count("*").alias("records"),
        *late_counts,
        F.max(seconds_between("fetched_at", "landed_at")).alias("max_delay_s"),
    )


def _parse_breadcrumbs(elements: Column) -> Column:
    """Return the valid items of a breadcrumb list, sorted by position and then by array index."""

    def is_valid(element: Column) -> Column:
        return element["item"]["@id"].isNotNull() & is_full_match(
            element["position"], "[0-9]{1,9}"
        )

    def with_sort_key(element: Column, index: Column) -> Column:
        return struct(
            element["position"].cast("int"), index, element["item"].alias("item")
        )

    return sort_array(transform(F.filter(elements, is_valid), with_sort_key))["item"]


def extract_breadcrumb_edges(records: DataFrame) -> DataFrame:
    """Extract parent-child edges from breadcrumb trails and count the files containing each."""
    return (
        records.filter(has_record_type(BREADCRUMB_LIST))
        .select(
            "file_id", _parse_breadcrumbs(col("jsonld.itemListElement")).alias("trail")
        )
        .select("*", posexplode("trail").alias("place", "child"))
        .groupBy(
            get("trail", col("place") - 1)["@id"].alias("parent_path"),
            col("child.@id").alias("child_path"),
        )
        .agg(
            F.min("child.name").alias("child_name"),
            count_distinct("file_id").alias("files"),
        )
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the site's reported listings that each crawl collected."""
    return compute_crawl_coverage(read_page_records(spark, data_dir))


def missing_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of skipped or failed result pages that need to be fetched again."""
    return find_page_gaps(read_fetched_pages(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, empty responses and retried pages per search and crawl."""
    return summarise_request_outcomes(read_fetched_pages(spark, data_dir))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landing delays to show how much late data a streaming watermark would drop."""
    return profile_landing_delays(read_page_records(spark, data_dir))


def breadcrumb_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the site's location hierarchy from page breadcrumbs."""
    return extract_breadcrumb_edges(read_page_records(spark, data_dir))
