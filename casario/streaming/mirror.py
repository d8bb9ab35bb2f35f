"""Sync a listing store with a landing folder whose files are overwritten by every crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from casario.functions.listing_fields import extract_region
from casario.operators.latest import latest_per_key
from casario.operators.lookup import with_keys_in
from casario.plans.listings import clean_listings
from casario.schema import LISTING_SCHEMA
from casario.sinks.scratch import materialize
from casario.sinks.table import BatchTag, Table, UpsertTable
from casario.sources.archive import stream_archive
from casario.sources.landing import decode_files
from casario.streaming.runner import run_in_scratch, start_foreach_batch

_WRITE_ORDER = ["landed_at", "file_id"]
_FILE_VERSION_COLUMNS = ["file_name", *_WRITE_ORDER]
# Each file version stores a marker row (`is_listing` is false) alongside its listings, so a version
# with no listings still supersedes the previous one.
_SCHEMA = f"file_name string, landed_at timestamp, file_id bigint, {LISTING_SCHEMA}, is_listing boolean"


def _open_mirror_table(spark: SparkSession, output: str) -> UpsertTable:
    def filter_latest_versions(df: DataFrame) -> DataFrame:
        markers = df.filter(~col("is_listing"))
        latest_versions = latest_per_key(
            markers, ["file_name"], _WRITE_ORDER, ["file_id"]
        )
        return with_keys_in(df, latest_versions, ["file_id"])

    return UpsertTable(
        spark, output, _SCHEMA, filter_latest_versions, partition_by=["region"]
    )


def read_mirrored_listings(spark: SparkSession, output: str) -> DataFrame:
    """Read the listings of each file's latest version, with the file name, landing time and ID."""
    return (
        _open_mirror_table(spark, output).read().filter("is_listing").drop("is_listing")
    )


def start_landing_mirror(
    files: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Replace a file's listings whenever a newer version with the same file name arrives.

    Stale and duplicate versions are skipped before decoding. Each batch commits atomically, so
    readers see either a file's old listings or its new ones. Only new versions are written;
    superseded rows are filtered out on read and removed during compaction.
    """
    spark = files.sparkSession
    mirror_table = _open_mirror_table(spark, output)
    raw_table = Table(spark, output, schema=_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        incoming = materialize(
            batch_df.select(*_FILE_VERSION_COLUMNS, lit(False).alias("known"))
        )
        stored = (
            raw_table.read()
            .filter(~col("is_listing"))
            .select(*_FILE_VERSION_COLUMNS, lit(True))
        )
        versions = incoming.union(with_keys_in(stored, incoming, ["file_name"]))
        latest_versions = latest_per_key(
            versions, ["file_name"], [*_WRITE_ORDER, "known"], [*_WRITE_ORDER, "known"]
        )
        new_versions = materialize(latest_versions.filter(~col("known")).drop("known"))
        records = decode_files(batch_df.join(new_versions, "file_id", "left_semi"))
        listings = clean_listings(records, *_FILE_VERSION_COLUMNS).withColumn(
            "is_listing", lit(True)
        )
        markers = new_versions.withColumns(
            {"region": extract_region(col("file_name")), "is_listing": lit(False)}
        )
        mirror_table.append(
            listings.unionByName(markers, allowMissingColumns=True), tag
        )

    return start_foreach_batch(
        files.select(*_FILE_VERSION_COLUMNS, "content"),
        process_batch,
        checkpoint,
        interval,
    )


def stream_replace_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived files and return the listings of the latest version of each file."""
    output = run_in_scratch(
        start_landing_mirror, stream_archive(spark, data_dir, "landing_files")
    )
    return read_mirrored_listings(spark, output).select(
        "file_name", "file_id", "region", "url", "price", col("floorSize").alias("size")
    )
