"""Test atomic table writes, named file output and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, raise_error, when, xxhash64

from casario.session import session_settings
from casario.sinks.folder import Folder
from casario.sinks.named_files import write_named_files
from casario.sinks.published import PublishedFolder
from casario.sinks.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from casario.sinks.table import RETENTION_SETTING, BatchTag, Table, UpsertTable
from casario.sources.landing import read_landed_texts
from tests.builders import monday_of_week, collect_sorted, make_df


def test_table_is_empty_or_missing_before_first_write(spark, tmp_path):
    assert Table(spark, tmp_path, schema="id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_tagged_write_is_idempotent(spark, tmp_path):
    for tag in ("first", "second", "first"):
        Table(spark, tmp_path).append(spark.range(2), tag)
    assert collect_sorted(Table(spark, tmp_path).read()) == [(0,), (0,), (1,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, "retried")
        assert collect_sorted(table.read()) == [(0,), (1,)]
    table.replace(table.read().filter("id = 1"), "retried")
    assert collect_sorted(table.read()) == [(1,)]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    previous_writer = Table(spark, tmp_path)
    current_writer = Table(spark, tmp_path)
    (tmp_path / "2025-notes").mkdir()
    previous_writer.replace(spark.range(1))
    (previous_folder,) = previous_writer.live_folders()
    current_writer.replace(spark.range(2))
    old_snapshot_df = current_writer.read()
    for count in range(3, 16):
        current_writer.replace(spark.range(count, numPartitions=1))
    assert old_snapshot_df.count() == 2
    with session_settings(spark, {RETENTION_SETTING: 0}):
        current_writer.replace(spark.range(16))
    assert current_writer.read().count() == 16 and current_writer.stale_folders() == [
        previous_folder
    ]
    assert (tmp_path / "2025-notes").exists()


def test_streaming_appends_keep_folder_and_commit_counts_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("casario.sinks.table.MERGED_AT_A_TIME", 3)
    table = Table(spark, tmp_path)
    with session_settings(spark, {RETENTION_SETTING: 0}):
        for batch_id in [*range(30), 29, 3]:
            table.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                BatchTag("stream", batch_id),
            )
            assert len(list(tmp_path.glob("0*"))) <= 6
            assert len(list(tmp_path.glob("_commits/0*"))) <= 10
    assert collect_sorted(table.read()) == list(zip(range(30)))


def _make_regions_df(spark, *regions):
    return make_df(spark, "id int, region string", list(enumerate(regions)))


def test_published_folder_exposes_only_last_successful_write(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("mine")
    PublishedFolder(spark, tmp_path).replace(_make_regions_df(spark, "sul", "gone"))
    PublishedFolder(spark, tmp_path).replace(
        _make_regions_df(spark, "norte", "sul", None)
    )
    with pytest.raises(PySparkException):
        failing_df = spark.range(2).select(
            "id", raise_error("made up").cast("string").alias("region")
        )
        PublishedFolder(spark, tmp_path).replace(failing_df)
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [
        (0, "norte"),
        (1, "sul"),
        (2, None),
    ]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    assert (tmp_path / "_notes.txt").read_text() == "mine"

    (tmp_path / "region=foreign").mkdir()
    with pytest.raises(FileExistsError):
        PublishedFolder(spark, tmp_path).replace(_make_regions_df(spark, "foreign"))
    assert PublishedFolder(spark, tmp_path).read().count() == 3


@pytest.mark.parametrize("moves", [2, 4])
def test_interrupted_publish_is_readable_and_recovers(
    spark, tmp_path, monkeypatch, moves
):
    folder = PublishedFolder(spark, tmp_path)
    rename = Folder.rename
    allowed_moves = iter(range(moves))
    folder.replace(_make_regions_df(spark, "a", "b"))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "rename", lambda *args: (next(allowed_moves), rename(*args))
        )
        folder.replace(_make_regions_df(spark, "b", "c"))
    assert collect_sorted(folder.read()) == [(0, "b"), (1, "c")]
    folder.replace(_make_regions_df(spark, "c"))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(0, "c")]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    region = when(col("id") % 100 > 0, "hot").otherwise("small").alias("region")
    df = spark.range(0, 40_000, numPartitions=8).select(
        xxhash64("id").alias("id"), region
    )
    table = Table(spark, tmp_path, partition_by=["region"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.replace(df)
    folders = [Path(file).parent.name for file in table.read().inputFiles()]
    assert folders.count("region=small") == 1 and folders.count("region=hot") >= 4


def test_upserts_read_consistently_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("casario.sinks.table.MERGED_AT_A_TIME", 2)

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    schema, expected = "key string, value int", {}
    table = UpsertTable(spark, tmp_path, schema, get_max_per_key)
    for key, value in [("a", 2), ("a", 1), ("b", 5), ("a", 3), ("c", 1)]:
        table.upsert(make_df(spark, schema, [(key, value), (key, 0)]))
        expected[key] = max(value, expected.get(key, 0))
        assert dict(collect_sorted(table.read())) == expected
    assert len(Table(spark, tmp_path).live_folders()) == 2


def test_special_file_names_stay_in_output_folder_and_round_trip(spark, tmp_path):
    names = [
        "a b (1).json",
        "../up.json",
        "_hidden.json",
        ".dot",
        "é+%20:*.json",
        "packed.gz",
    ]
    files = [(monday_of_week(0), name, f"ção {name}") for name in names]
    df = make_df(spark, "crawl_date date, file_name string, content string", files)
    for _ in range(2):
        write_named_files(df, tmp_path / "my landing", subfolder="crawl_date")
    assert collect_sorted(read_landed_texts(spark, tmp_path / "my landing")) == sorted(
        files
    )
    assert len(list(tmp_path.glob("my landing/2025-01-06/*"))) == len(names)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer = Path(create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner = Path(create_scratch_folder(spark, "inner"))
        assert inner.exists()
    assert outer.exists() and not inner.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
