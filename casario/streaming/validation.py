"""Validates landing files as they arrive, quarantining invalid data instead of dropping it."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, when
from pyspark.sql.streaming import StreamingQuery

from casario.functions.json_text import parse_json_objects
from casario.operators.lookup import with_keys_not_in
from casario.plans.listings import NO_PRICE, NO_SIZE, clean_listings, has_record_type
from casario.schema import RECORD_SCHEMA, SELL_ACTION
from casario.sinks.table import BatchTag, Table
from casario.sources.archive import stream_archive
from casario.sources.landing import read_empty_files, stream_landed_texts
from casario.store.listings import open_listing_store, rejected_listings
from casario.streaming.runner import cached, run_in_scratch, start_foreach_batch


class ValidationOutputs(NamedTuple):
    """The three output tables of the validation stream."""

    clean: Table
    rejected: Table
    malformed: Table

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> "ValidationOutputs":
        return cls(
            open_listing_store(spark, f"{output}/clean"),
            Table(spark, f"{output}/rejected"),
            Table(spark, f"{output}/malformed"),
        )

    def tally(self) -> DataFrame:
        """Return the output row count (`total`) per `crawl_date` and `outcome`."""
        outcomes = (
            lit("clean"),
            when(col("reason") == NO_PRICE, NO_PRICE).otherwise(NO_SIZE),
            lit("malformed_file"),
        )
        outcome_dfs = [
            table.read().select("crawl_date", outcome.alias("outcome"))
            for table, outcome in zip(self, outcomes, strict=True)
        ]
        counts = (
            reduce(DataFrame.union, outcome_dfs)
            .groupBy("crawl_date", "outcome")
            .count()
        )
        return counts.withColumnRenamed("count", "total")


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per sale listing and per malformed file, dropping other record types."""
    return (
        parsed_df.withColumn("is_malformed", col("records").isNull())
        .withColumn("jsonld", explode_outer("records"))
        .filter(col("is_malformed") | has_record_type(SELL_ACTION))
        .drop("records")
    )


def _split_validation_outputs(
    exploded_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    records_df = exploded_df.filter(~col("is_malformed")).drop(
        "is_malformed", "content"
    )
    malformed_df = exploded_df.filter(col("is_malformed")).drop(
        "is_malformed", "jsonld"
    )
    return (
        clean_listings(records_df, "crawl_date"),
        rejected_listings(records_df),
        malformed_df,
    )


def start_validation_split(
    files: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    unscanned: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Parse each file (`crawl_date`, `file_name`, `content`) once and route it to three tables.

    `unscanned` returns malformed files that the streaming source skips; each is appended once.
    """
    parsed_df = files.withColumn(
        "records", parse_json_objects(col("content"), RECORD_SCHEMA)
    ).withColumn("content", when(col("records").isNull(), col("content")))
    exploded_df = _explode_records(parsed_df)
    outputs = ValidationOutputs.at(files.sparkSession, output)
    for table, df in zip(outputs, _split_validation_outputs(exploded_df), strict=True):
        table.create(df.schema)

    def write_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        with cached(batch_df):
            clean_df, rejected_df, malformed_df = _split_validation_outputs(batch_df)
            if unscanned:
                new_malformed_df = with_keys_not_in(
                    unscanned(), outputs.malformed.read(), ["crawl_date", "file_name"]
                )
                malformed_df = malformed_df.unionByName(new_malformed_df)
            for table, df in zip(
                outputs, (clean_df, rejected_df, malformed_df), strict=True
            ):
                table.append(df, tag)

    return start_foreach_batch(exploded_df, write_batch, checkpoint, interval)


def start_landing_validation(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `start_validation_split` on a landing directory, including its zero-byte files."""
    files = stream_landed_texts(spark, landing_dir)
    read_empty = partial(read_empty_files, spark, landing_dir)
    return start_validation_split(files, output, checkpoint, interval, read_empty)


def stream_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived files through validation and return the output row counts."""
    files = stream_archive(spark, data_dir, "landing_files")
    return ValidationOutputs.at(
        spark, run_in_scratch(start_validation_split, files)
    ).tally()
