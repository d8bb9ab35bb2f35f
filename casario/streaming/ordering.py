"""Stream archived records in date order, in micro-batches of bounded size.

Spark's file source orders files by modification time, which does not reflect the dates of their
rows. Order-dependent jobs therefore read from a staging queue: an ingest stream writes the few
fields they need, partitioned by date, and the partitions are then released to the job, oldest
first. Both streams are checkpointed, so a failure partway through a backlog replays only one
batch.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from casario.sinks.folder import Folder
from casario.sinks.table import BatchTag, write_partitioned
from casario.sources.archive import (
    ARCHIVE_SCHEMAS,
    target_batch_bytes,
    stream_archive,
    build_stream_reader,
)
from casario.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    await_caught_up,
    await_termination,
    running,
    create_scratch_stream_folders,
    start_foreach_batch,
)


class BatchOrdering(NamedTuple):
    """The column used to order records by date, and the maximum number of dates per micro-batch."""

    column: str
    max_dates: int


BY_LANDING = BatchOrdering("landed_at", max_dates=31)
BY_CRAWL = BatchOrdering("crawl_date", max_dates=1)


def run_in_order(
    spark: SparkSession,
    data_dir: str,
    ordering: BatchOrdering,
    start_job: Callable[..., StreamingQuery],
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Run a `start_*` job over the archive in date order, then keep polling if `interval` is set.

    Only the type, URL and floor size of `jsonld` are passed to the job; its other fields are null.
    """
    queue = _OrderedFolderQueue(spark, f"{checkpoint}/relay", ordering)

    def ingest(
        handler: Callable[[DataFrame, BatchTag], None], trigger_interval: str | None
    ) -> None:
        records = stream_archive(
            spark, data_dir, "page_records", split_backlog=not trigger_interval
        )
        await_termination(
            start_foreach_batch(
                queue.slimmed(records),
                handler,
                f"{checkpoint}/intake",
                trigger_interval,
            )
        )

    def drain_queue() -> None:
        await_caught_up(query)
        for _ in queue.releases():
            await_caught_up(query)

    def stage_and_drain(records: DataFrame, tag: BatchTag) -> None:
        queue.stage(records, tag)
        drain_queue()

    ingest(queue.stage, None)
    query = start_job(queue.stream(), output, checkpoint, MIN_TRIGGER_INTERVAL)
    with running(query):
        drain_queue()
        if interval:
            ingest(stage_and_drain, interval)


def run_in_order_in_scratch(
    spark: SparkSession,
    data_dir: str,
    ordering: BatchOrdering,
    start_job: Callable[..., StreamingQuery],
) -> str:
    """Call `run_in_order` on the current archive in scratch space and return the output folder."""
    output, checkpoint = create_scratch_stream_folders(spark)
    run_in_order(spark, data_dir, ordering, start_job, output, checkpoint)
    return output


class _OrderedFolderQueue:
    """Queue that groups partitions from `waiting/<batch>/` in `next/` and moves them to `released/`."""

    def __init__(self, spark: SparkSession, root_path: str, ordering: BatchOrdering):
        self._spark = spark
        self._order = ordering
        self._root = Folder(spark, root_path)
        for name in ("waiting", "emptied", "released"):
            self._folder(name).create()

    def slimmed(self, records: DataFrame) -> DataFrame:
        pruned_object = struct("jsonld.object.url", "jsonld.object.floorSize").alias(
            "object"
        )
        return records.withColumns(
            {
                "jsonld": struct("jsonld.@type", pruned_object),
                "due": col(self._order.column).cast("date"),
            }
        )

    def stage(self, records: DataFrame, tag: BatchTag) -> None:
        batch_dir = f"{tag.stream}-{tag.number}"
        temp_dir = f"_{uuid.uuid4().hex}"
        if not any(
            self._folder(f"{state}/{batch_dir}").exists()
            for state in ("waiting", "emptied")
        ):
            write_partitioned(records, self._folder(temp_dir).path, ["due"])
            self._root.rename(temp_dir, f"waiting/{batch_dir}")

    def stream(self) -> DataFrame:
        """Stream the released records. A release is never split across micro-batches."""
        reader = build_stream_reader(self._spark, split_backlog=False).schema(
            ARCHIVE_SCHEMAS["page_records"]
        )
        return reader.parquet(self._folder("released").path, recursiveFileLookup=True)

    def releases(self) -> Iterator[None]:
        """Release the next group of date partitions on each iteration until the queue is empty."""
        batches = self._folder("waiting").names()
        batches_by_date = defaultdict(list)
        for batch in batches:
            for name in self._folder(f"waiting/{batch}").names():
                if name.startswith("due="):
                    batches_by_date[name.removeprefix("due=")].append(batch)
        num_dates = 0
        num_bytes = 0
        target_bytes = target_batch_bytes(self._spark)
        for date in sorted(batches_by_date):
            self._folder("next").create()
            for batch in batches_by_date[date]:
                num_bytes += self._folder(f"waiting/{batch}/due={date}").size()
                self._root.rename(f"waiting/{batch}/due={date}", f"next/{date}.{batch}")
            num_dates += 1
            if (
                num_dates == self._order.max_dates
                or num_bytes >= target_bytes
                or date == max(batches_by_date)
            ):
                yield self._release()
                num_dates = num_bytes = 0
        if self._folder("next").exists():
            yield self._release()
        for batch in batches:
            self._root.rename(f"waiting/{batch}", f"emptied/{batch}")

    def _release(self) -> None:
        self._root.rename("next", f"released/{uuid.uuid4().hex}")

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._root.path}/{name}")
