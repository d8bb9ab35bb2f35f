"""Lifecycle and sink helpers for streaming queries."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casario.session import session_settings
from casario.sinks.scratch import create_scratch_folder, scratch_scope
from casario.sinks.table import BatchTag, Table, empty_dataframe

# Trigger interval for queries that a caller blocks on.
MIN_TRIGGER_INTERVAL = "20 milliseconds"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_CORES_PER_SMALL_STATE_PARTITION = 64
_POLL_SECONDS = 1


def small_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for state with at most a few thousand keys and map-side pre-aggregation.

    Each state store partition commits files in every micro-batch, so the partition count is low.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {
        _SHUFFLE_PARTITIONS_SETTING: 1 + num_cores // _CORES_PER_SMALL_STATE_PARTITION
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a checkpointed query with `settings` applied, then restore the session's config."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, settings or {}):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchTag], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and a tag for idempotent writes.

    A batch retried after a failure gets the same tag, which makes table writes exactly-once. The
    tag includes the query ID because batch IDs restart from 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, BatchTag(query_id, batch_id))

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def start_aggregate_sink(
    aggregate_df: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Write a streaming aggregate in complete mode to a `Table`, which is empty until data arrives.

    `transform` receives the full aggregate as a static DataFrame, so it can use ranking and joins
    that are unsupported on the stream. There is no watermark, so late rows are never dropped.
    """
    spark = aggregate_df.sparkSession
    table = Table(spark, output)
    table.create(transform(empty_dataframe(spark, aggregate_df.schema)).schema)
    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        lambda rows, _: table.replace(transform(rows))
    )
    return start(
        spark, writer, checkpoint, interval, settings or small_state_settings(spark)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Stop the query when the context exits, including on an error or interrupt."""
    try:
        yield
    finally:
        query.stop()


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has committed all data currently available in its source."""
    # The first call can return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def uninterrupted() -> Iterator[None]:
    """Defer SIGINT and SIGTERM until the context exits, then raise them as `KeyboardInterrupt`.

    PySpark's own signal handler fails if the signal arrives during a JVM call.
    """
    received_signals = []
    is_main_thread = threading.current_thread() is threading.main_thread()
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in ((signal.SIGINT, signal.SIGTERM) if is_main_thread else ())
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)
    if received_signals:
        raise KeyboardInterrupt


def poll_termination(query: StreamingQuery) -> bool:
    """Return whether the query terminates within the poll timeout; raise its error if it failed."""
    with uninterrupted():
        return query.awaitTermination(_POLL_SECONDS)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates. On interrupt, stop the query and re-raise."""
    with running(query):
        while not poll_termination(query):
            continue


def create_scratch_stream_folders(spark: SparkSession) -> tuple[str, str]:
    """Create a scratch folder for a stream and return its output and checkpoint paths."""
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/output", f"{folder}/checkpoint"


def run_in_scratch(
    start_job: Callable[..., StreamingQuery],
    stream_df: DataFrame,
    *static_inputs: DataFrame,
) -> str:
    """Run a `start_*` job on all currently available data and return its scratch output folder."""
    output, checkpoint = create_scratch_stream_folders(stream_df.sparkSession)
    await_termination(start_job(stream_df, *static_inputs, output, checkpoint))
    return output
