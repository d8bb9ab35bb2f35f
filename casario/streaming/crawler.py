"""Streaming jobs that monitor the crawler: ingestion volume, crawl sessions and retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    octet_length,
    session_window,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from casario.functions.delays import is_late, seconds_between
from casario.functions.responses import is_successful
from casario.operators.lookup import with_keys_in
from casario.operators.ordered import RunningAggregate, with_preceding_aggregates
from casario.sinks.scratch import materialize
from casario.sinks.table import BatchTag, Table, UpsertTable
from casario.sources.archive import stream_archive
from casario.streaming.runner import (
    run_in_scratch,
    small_state_settings,
    start_foreach_batch,
    start_aggregate_sink,
)

SESSION_GAP = "30 minutes"
RETRY_WINDOW = timedelta(hours=1)

_PAGE_KEYS = ["search_id", "crawl_date", "page_number"]
_LOCAL_SESSION_MERGE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_hourly_intake(
    files: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish file counts, bytes and landing delays per UTC hour of arrival."""
    hourly_stats = (
        files.groupBy(window("landed_at", "1 hour"))
        .agg(
            count("*").alias("files"),
            F.sum(octet_length("content")).alias("bytes"),
            count_if(is_late()).alias("late_files"),
            F.max(seconds_between("fetched_at", "landed_at")).alias("max_delay_s"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    return start_aggregate_sink(hourly_stats, output, checkpoint, interval)


def start_crawl_sessions(
    fetches: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish request sessions per search. A gap longer than `SESSION_GAP` ends a session."""
    sessions = (
        fetches.groupBy("search_id", session_window("fetched_at", SESSION_GAP))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("fetches"),
            count_if(~is_successful()).alias("failures"),
        )
        .drop("session_window")
    )
    # Merge sessions map-side, so a high-volume search shuffles sessions rather than requests.
    settings = {
        **small_state_settings(fetches.sparkSession),
        _LOCAL_SESSION_MERGE_SETTING: True,
    }
    return start_aggregate_sink(
        sessions, output, checkpoint, interval, settings=settings
    )


def match_failures_to_retries(fetches: DataFrame) -> DataFrame:
    """Match each failed fetch to its page's next success within `RETRY_WINDOW`, as `retry`.

    In descending time order, this only needs a running minimum over successful fetches. Failures
    sort first on ties, since a success with the same timestamp is not a retry.
    """
    success = when(col("succeeded"), struct("fetched_at", "fetch_id"))
    latest_first = [desc("fetched_at"), "succeeded", "fetch_id"]
    with_next_success = with_preceding_aggregates(
        fetches, _PAGE_KEYS, latest_first, {"retry": RunningAggregate(F.min, success)}
    )
    in_retry_window = col("retry.fetched_at") <= col("fetched_at") + lit(RETRY_WINDOW)
    retry = when(in_retry_window, col("retry")).alias("retry")
    failures = with_next_success.filter(~col("succeeded"))
    return failures.select("fetch_id", "search_id", "page_number", "fetched_at", retry)


def _open_recoveries_table(spark: SparkSession, output: str) -> UpsertTable:
    def keep_earliest_retry(failures: DataFrame) -> DataFrame:
        key_columns = [name for name in failures.columns if name != "retry"]
        return failures.groupBy(*key_columns).agg(F.min("retry").alias("retry"))

    schema = (
        "fetch_id bigint, search_id bigint, page_number int, fetched_at timestamp, "
        "retry struct<fetched_at: timestamp, fetch_id: bigint>"
    )
    return UpsertTable(spark, f"{output}/recoveries", schema, keep_earliest_retry)


def start_retry_recovery(
    fetches: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally match failed requests to their retries, regardless of arrival order.

    An outer stream-stream join would need a watermark, which drops late rows. Instead, requests are
    logged without their HTML, partitioned by fetch hour. Each micro-batch recomputes matches for
    the affected pages, in its own and adjacent hours; each failure keeps its earliest match.
    """
    request_log = Table(
        fetches.sparkSession, f"{output}/requests", partition_by=["hour"]
    )
    recoveries = _open_recoveries_table(fetches.sparkSession, output)

    def process_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        new_requests = materialize(batch_df)
        request_log.append(new_requests, tag)
        batch_hours = [
            row.hour for row in new_requests.select("hour").distinct().collect()
        ]
        partition_filter = col("hour").isin(
            {hour + offset for hour in batch_hours for offset in (-1, 0, 1)}
        )
        affected_requests = materialize(
            with_keys_in(
                request_log.read().filter(partition_filter), new_requests, _PAGE_KEYS
            )
        )
        recoveries.upsert(match_failures_to_retries(affected_requests), tag)

    hour = floor(unix_seconds("fetched_at") / RETRY_WINDOW.total_seconds()).alias(
        "hour"
    )
    requests = fetches.select(
        "fetch_id", *_PAGE_KEYS, "fetched_at", is_successful().alias("succeeded"), hour
    )
    return start_foreach_batch(requests, process_batch, checkpoint, interval)


def read_recoveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the failed requests with their `retry_id` and `wait_s`, both null if unmatched."""
    wait_seconds = (
        seconds_between("fetched_at", "retry.fetched_at").cast("int").alias("wait_s")
    )
    retry_id = col("retry.fetch_id").alias("retry_id")
    failures = _open_recoveries_table(spark, output).read()
    return failures.select(
        "fetch_id", "search_id", "page_number", retry_id, wait_seconds
    )


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files and return file counts, bytes and delays per hour of arrival."""
    files = stream_archive(spark, data_dir, "landing_files")
    return Table(spark, run_in_scratch(start_hourly_intake, files)).read()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return request sessions per search, to show where crawling stalled."""
    fetches = stream_archive(spark, data_dir, "fetched_pages")
    return Table(spark, run_in_scratch(start_crawl_sessions, fetches)).read()


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return each failed request with its successful retry, if any."""
    fetches = stream_archive(spark, data_dir, "fetched_pages")
    return read_recoveries(spark, run_in_scratch(start_retry_recovery, fetches))
