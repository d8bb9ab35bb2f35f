"""Batch jobs that stage, validate, store and export listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casario.plans.listings import (
    clean_listings,
    flatten,
    rejection_reason,
    filter_by_price_band,
)
from casario.schema import LISTING_SCHEMA
from casario.sinks.published import PublishedFolder
from casario.sinks.scratch import create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_page_records


def open_listing_store(spark: SparkSession, folder: str) -> Table:
    """Open an appendable Parquet table of clean listings, partitioned by region."""
    return Table(
        spark,
        folder,
        partition_by=["region"],
        many_partitions=True,
        schema=LISTING_SCHEMA,
    )


def rebuild_store(records: DataFrame, folder: str) -> PublishedFolder:
    """Overwrite a plain Parquet folder with the records' clean listings, partitioned by region."""
    store = PublishedFolder(records.sparkSession, folder)
    store.replace(clean_listings(records))
    return store


def rejected_listings(records: DataFrame) -> DataFrame:
    """Return records that fail validation, with all their columns plus `region` and `reason`."""
    return (
        flatten(records, *records.columns)
        .select(*records.columns, "region", rejection_reason().alias("reason"))
        .filter(col("reason").isNotNull())
    )


def split_by_validation(
    records: DataFrame, store_dir: str, quarantine_dir: str
) -> tuple[PublishedFolder, Table]:
    """Write valid listings to a listing store and rejected records to a quarantine table."""
    quarantine = Table(records.sparkSession, quarantine_dir)
    quarantine.replace(rejected_listings(records))
    return rebuild_store(records, store_dir), quarantine


def export_json(listings: DataFrame, folder: str) -> PublishedFolder:
    """Overwrite the export with the listings as UTF-8 JSON Lines, partitioned by region."""
    export = PublishedFolder(listings.sparkSession, folder)
    export.replace(listings, "json")
    return export


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table: all apartments for sale, flattened to raw, unvalidated strings."""
    return flatten(read_page_records(spark, data_dir), "record_id")


def batch_listings_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean, typed listing store from the whole archive, and read it back."""
    records = read_page_records(spark, data_dir)
    return rebuild_store(records, create_scratch_folder(spark, "listings")).read()


def quarantine_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listings rejected for a missing price or size, and read them back."""
    folder = create_scratch_folder(spark, "validation")
    records = read_page_records(spark, data_dir)
    _, quarantine = split_by_validation(
        records, f"{folder}/accepted", f"{folder}/rejected"
    )
    size_text = col("jsonld.object.floorSize.unitText").alias("size_text")
    return quarantine.read().select(
        "record_id", "region", "jsonld.object.url", size_text, "reason"
    )


def listings_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean listings priced from 100,000 to 500,000, the band that the crawler requests."""
    listings = filter_by_price_band(
        clean_listings(read_page_records(spark, data_dir), "record_id")
    )
    return listings.select(
        "record_id", "region", "url", "price", col("floorSize").alias("size")
    )


def export_listings_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean listings for consumers that can't read Parquet, and read the export back."""
    listings = clean_listings(read_page_records(spark, data_dir), "record_id")
    exported = export_json(listings, create_scratch_folder(spark, "export")).read()
    size = col("floorSize").alias("size")
    return exported.select(
        "record_id", "region", "name", "description", "url", "price", size
    )
