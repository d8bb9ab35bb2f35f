"""Validation funnel counts and field completeness profiles."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    ltrim,
    when,
)

from casario.functions.fingerprints import fingerprint
from casario.functions.listing_fields import price_digits, size_of
from casario.functions.numbers import parse_int
from casario.operators.parsing import repartition_to_cores, with_columns_no_pushdown
from casario.plans.listings import (
    NO_PRICE,
    RAW_FIELDS,
    has_record_type,
    extract_raw_listings,
    rejection_reason,
)
from casario.schema import SELL_ACTION
from casario.sources.archive import read_page_records


def compute_validation_funnel(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count records at each validation step, and invalid prices and sizes that pass, per group."""
    outcome = col("outcome")
    is_clean = outcome == "clean"
    raw_fields_df = records.select(
        *group_cols,
        col("jsonld").isNull().alias("undecoded"),
        has_record_type(SELL_ACTION).alias("is_listing"),
        col("jsonld.object.floorSize.unitText").alias("floorSize"),
        "jsonld.object.url",
    )
    with_price_df = with_columns_no_pushdown(
        raw_fields_df, {"price": price_digits(col("url"))}
    )
    validation_columns = {
        "outcome": when(col("is_listing"), coalesce(rejection_reason(), lit("clean"))),
        "price_value": parse_int(col("price")),
        "size_value": size_of(col("floorSize")),
    }
    count_conditions = {
        "undecoded": col("undecoded"),
        "listings": outcome.isNotNull(),
        "no_price": outcome == NO_PRICE,
        "no_size": ~outcome.isin(NO_PRICE, "clean"),
        "clean": is_clean,
        "bad_price": is_clean & col("price_value").isNull(),
        "bad_size": is_clean & (coalesce("size_value", lit(0)) == 0),
    }
    return (
        with_columns_no_pushdown(with_price_df, validation_columns)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("records"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def _group_by_field(raw_listings: DataFrame) -> GroupedData:
    unpivoted_df = raw_listings.unpivot(
        "crawl_date", list(RAW_FIELDS), "field", "value"
    )
    return unpivoted_df.groupBy("crawl_date", "field")


def _gaps(raw_listings: DataFrame) -> DataFrame:
    """Count null and blank values. Deduplication shuffles a flag per field instead of its text."""
    is_blank = [(ltrim(field) == "").alias(field) for field in RAW_FIELDS]
    return _group_by_field(
        raw_listings.select("record_id", "crawl_date", *is_blank).distinct()
    ).agg(
        count("*").alias("sightings"),
        count_if(col("value").isNull()).alias("null_values"),
        count_if("value").alias("blank_values"),
    )


def _profile_distinct_values(raw_listings: DataFrame) -> DataFrame:
    """Compute distinct counts and maximum lengths, which are unaffected by duplicates."""
    return _group_by_field(raw_listings).agg(
        count_distinct(fingerprint(col("value"))).alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per crawl and raw field."""
    raw_listings = extract_raw_listings(records, "record_id", "crawl_date")
    return _gaps(raw_listings).join(
        _profile_distinct_values(raw_listings), ["crawl_date", "field"]
    )


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected by each validation step, per search and crawl."""
    return compute_validation_funnel(
        read_page_records(spark, data_dir), "search_id", "crawl_date"
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw listing fields per crawl to detect when the site stops populating one."""
    return profile_fields(repartition_to_cores(read_page_records(spark, data_dir)))
