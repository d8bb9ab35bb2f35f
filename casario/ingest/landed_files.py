"""Decodes and audits landed JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    octet_length,
    size,
    struct,
    when,
)

from casario.functions.fingerprints import fingerprint
from casario.functions.json_text import parse_json_objects
from casario.functions.listing_fields import extract_page_number, extract_region
from casario.operators.parsing import repartition_to_cores
from casario.schema import SELL_ACTION
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table
from casario.sources.archive import read_landing_files
from casario.sources.landing import decode_files


def store_decoded_records(files: DataFrame, output_path: str) -> Table:
    """Write records of all types to a table: source columns, then the 13 schema fields."""
    table = Table(files.sparkSession, output_path)
    table.replace(decode_files(files).select("*", "jsonld.*").drop("jsonld"))
    return table


def with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's `status` ('ok', 'empty' or 'malformed'), `records` and `sell_actions`."""
    record_types = parse_json_objects(col("content"), "struct<`@type`: string>")[
        "@type"
    ]
    types_or_empty = coalesce("kinds", array())
    status = when(col("kinds").isNull(), "malformed").when(
        size(types_or_empty) == 0, "empty"
    )
    return (
        files.withColumn("kinds", record_types)
        .withColumns(
            {
                "status": status.otherwise("ok"),
                "records": size(types_or_empty),
                "sell_actions": size(
                    F.filter(types_or_empty, lambda t: t == SELL_ACTION)
                ),
            }
        )
        .drop("kinds")
    )


def audit_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate every file, and copy malformed ones, with name and content, to a quarantine table.

    Returns one row per file, with its status, counts, region, page number and size in `bytes`.
    """
    is_malformed = col("status") == "malformed"
    audited = materialize(
        with_file_status(files)
        .withColumn("bytes", octet_length("content").cast("bigint"))
        .withColumn("content", when(is_malformed, col("content")))
    )
    Table(files.sparkSession, quarantine_path).replace(
        audited.filter(is_malformed).select(files.columns)
    )
    file_name = col("file_name")
    return audited.drop("content").withColumns(
        {
            "region": extract_region(file_name),
            "page_number": extract_page_number(file_name),
        }
    )


def find_rewritten_files(files: DataFrame) -> DataFrame:
    """Return one row per path written more than once, comparing its first and last versions.

    A stream keeps the first version, while a later batch run reads the last.
    """
    version = struct("landed_at", "file_id", "sell_actions", "fingerprint")
    return (
        with_file_status(files)
        .withColumn("fingerprint", fingerprint(col("content")))
        .groupBy("crawl_date", "file_name")
        .agg(
            count("*").cast("int").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(col("versions") > 1)
        .select(
            "crawl_date",
            "file_name",
            "versions",
            col("first.file_id").alias("first_file_id"),
            col("last.file_id").alias("last_file_id"),
            col("first.sell_actions").alias("first_listings"),
            col("last.sell_actions").alias("last_listings"),
            (col("first.fingerprint") != col("last.fingerprint")).alias(
                "content_differs"
            ),
        )
    )


def decode_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed files into a record table, and select a field from each nested structure."""
    files = repartition_to_cores(read_landing_files(spark, data_dir))
    return (
        store_decoded_records(files, create_scratch_folder(spark, "records"))
        .read()
        .select(
            "file_id",
            "record_index",
            col("@type").alias("record_type"),
            col("object.url").alias("listing_url"),
            col("object.numberOfRooms").alias("rooms_text"),
            col("object.address.addressCountry.name").alias("country"),
            col("offers.offerCount").alias("offer_count"),
            array_size("itemListElement").alias("breadcrumbs"),
            array_size("sameAs").alias("links"),
        )
    )


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's status, and quarantine malformed files, which jobs skip silently."""
    files = repartition_to_cores(read_landing_files(spark, data_dir))
    audited = audit_files(files, create_scratch_folder(spark, "quarantine"))
    return audited.select(
        "file_id", "region", "page_number", "status", "records", "sell_actions", "bytes"
    )


def rewritten_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overwritten files, for which streaming and batch runs read different versions."""
    return find_rewritten_files(
        repartition_to_cores(read_landing_files(spark, data_dir))
    )
