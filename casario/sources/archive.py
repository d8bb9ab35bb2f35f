"""The crawl archive: four Parquet tables (files or folders) named `<data_dir>/<table>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from casario.schema import RECORD_SCHEMA

_LANDED_FILE_SCHEMA = (
    "file_id bigint, search_id bigint, crawl_date date, file_name string, "
    "fetched_at timestamp, landed_at timestamp"
)
ARCHIVE_SCHEMAS = {
    "fetched_pages": (
        "fetch_id bigint, search_id bigint, crawl_date date, region string, page_number int, "
        "request_url string, fetched_at timestamp, status_code int, html string"
    ),
    "landing_files": f"{_LANDED_FILE_SCHEMA}, content string",
    "page_records": f"record_id bigint, {_LANDED_FILE_SCHEMA}, jsonld {RECORD_SCHEMA}",
    "crawl_searches": (
        "search_id bigint, region string, city string, state_code string, base_url string, "
        "min_price int, max_price int"
    ),
}

# Approximate input size per core for each micro-batch when a stream processes a backlog.
_BATCH_MEGABYTES_PER_CORE = 256
# By default a stream skips files over a week older than the newest, such as restored ones.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def target_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes. It scales with the cluster, not the backlog."""
    return _BATCH_MEGABYTES_PER_CORE * 2**20 * spark.sparkContext.defaultParallelism


def build_stream_reader(
    spark: SparkSession, split_backlog: bool = True
) -> DataStreamReader:
    """Build a file stream reader. With `split_backlog=False`, a micro-batch reads all new files."""
    reader = spark.readStream.options(**_NO_FILE_AGE_LIMIT_OPTIONS)
    return (
        reader.option("maxBytesPerTrigger", target_batch_bytes(spark))
        if split_backlog
        else reader
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per crawler HTTP request, including the response HTML."""
    return _read_table(spark, data_dir, "fetched_pages")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per JSON file written by the crawler, including its raw content."""
    return _read_table(spark, data_dir, "landing_files")


def read_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per decoded record. Rows with the same `record_id` are exact duplicates."""
    return _read_table(spark, data_dir, "page_records")


def read_crawl_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per search configured for the crawler."""
    return _read_table(spark, data_dir, "crawl_searches")


def stream_archive(
    spark: SparkSession, data_dir: str, table: str, split_backlog: bool = True
) -> DataFrame:
    """Stream an archive table: existing files first, then new files as they arrive.

    Rows in a backlog have no guaranteed order. Jobs that depend on arrival order read their input
    through `casario.streaming.ordering`.
    """
    reader = build_stream_reader(spark, split_backlog)
    # Use a glob pattern so that the file stream accepts either a single file or a folder.
    return reader.schema(ARCHIVE_SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def collect_crawl_dates(df: DataFrame) -> list[date]:
    """Collect the distinct crawl dates, oldest first. Crawls are weekly, so the result is small."""
    return sorted(
        row.crawl_date for row in df.select("crawl_date").distinct().collect()
    )
