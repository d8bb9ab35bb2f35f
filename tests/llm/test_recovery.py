"""Tests that results are unchanged when shuffle output is lost mid-stage."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from casario.llm import queries
from casario.session import session_settings
from tests.llm.corpus import to_multiset

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output once per partially completed stage."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event, injected_stage_ids = Event(), set()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            for stage_id in set(tracker.getActiveStageIds()) - injected_stage_ids:
                if (
                    stage_info := tracker.getStageInfo(stage_id)
                ) and stage_info.numCompletedTasks:
                    injected_stage_ids.add(stage_id)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    with ThreadPoolExecutor(1) as pool, session_settings(spark, NO_COALESCING):
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.token_record_checksums,
        queries.simhash_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_row_and_shard_numbering_recovers_from_shuffle_output_loss(
    spark, sample_archive, query
):
    baseline = to_multiset(query(spark, sample_archive).collect())
    with losing_shuffle_output(spark):
        assert to_multiset(query(spark, sample_archive).collect()) == baseline
