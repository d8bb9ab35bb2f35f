"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes new ones, and its append mode exposes
partial output and duplicates it on a retry. Here every write goes to a new subfolder, and becomes
visible once the latest file in `_commits` lists it:

    listings/0000000001.3fa4c1d2/region=sul/part-....parquet
    listings/0000000002.9be07a55/region=sul/part-....parquet
    listings/_commits/0000000002

Each commit file holds the full table state: the schema, the live subfolders and each stream's last
committed batch. A table supports concurrent readers, but only one writer at a time.
"""

import json
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casario.session import (
    clone_session_for_small_files,
    bind_to_session,
    with_settings,
)
from casario.sinks.folder import Folder

# How long a writer retains replaced folders, in seconds, so that in-flight reads can finish.
RETENTION_SETTING = "spark.casario.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600

# A stream's subfolders are compacted in groups of this size, so only O(log n) of them stay live.
MERGED_AT_A_TIME = 8

# Rebalancing writes a small partition as one file and splits a large one across tasks. Creating a
# file has a fixed overhead, so even a small write should use all cores.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_DATA_FOLDER_PATTERN = re.compile(r"[0-9]{10}\.[0-9a-f]{8}|_staged-[0-9a-f]{32}")
# A reader opens only the latest commit, immediately after listing the commit files.
_RETAINED_COMMITS = 10


class BatchTag(NamedTuple):
    """Idempotency key for a micro-batch write. A stream commits its batches in ascending order."""

    stream: str
    number: int


CommitTag = BatchTag | str
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass
class _TableState:
    number: int = 0
    schema: dict | None = None
    # Maps each live subfolder, oldest first, to the number of times its rows have been compacted.
    folders: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has(self, tag: CommitTag) -> bool:
        stream, batch_id = _as_batch_tag(tag)
        return self.last_batches.get(stream, -1) >= batch_id

    def new_folder_name(self) -> str:
        return f"{self.number + 1:010d}.{uuid.uuid4().hex[:8]}"


def _as_batch_tag(tag: CommitTag) -> BatchTag:
    return tag if isinstance(tag, BatchTag) else BatchTag(tag, 0)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that requires no Spark tasks to compute."""
    return spark.read.schema(schema).parquet()


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Write to a new folder, coalescing small partitions and splitting large ones across tasks."""
    if partition_by:
        df = with_settings(df.hint("rebalance", *partition_by), PARALLEL_WRITE_SETTINGS)
    df.write.format(file_format).partitionBy(list(partition_by)).save(path)


class Table:
    """A Parquet table. `schema` is only needed to read it before its first write.

    Set `many_partitions` if writes usually span many partitions, so that reads list all the
    subfolders in one job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        many_partitions: bool = False,
        schema: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{self._folder.path}/_commits")
        self._partition_by = list(partition_by)
        self._many_partitions = many_partitions
        self._schema = schema
        self._own_folders: set[str] = set()
        self._own_commits: deque[str] = deque()
        self._replaced: deque[tuple[float, str]] = deque()

    def read(self) -> DataFrame:
        """Read the committed rows. Partition values keep their type: region '015' stays a string."""
        state = self._state()
        return self._rows(state, list(state.folders))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it has no commits yet."""
        state = self._state()
        if not state.number:
            self._commit(state, {}, schema)

    def replace(
        self, df: DataFrame, tag: CommitTag = "", *, rebalance: bool = True
    ) -> None:
        """Atomically overwrite the table with `df`, which may be derived from this table.

        With `rebalance=False`, the write preserves the existing partitioning of `df`.
        """
        state = self._state()
        if not state.has(tag):
            self._commit(state, {self._write(state, df, rebalance): 0}, df.schema, tag)

    def append(self, df: DataFrame, tag: CommitTag = "") -> None:
        """Append `df`. A write whose `tag` is already committed is treated as a retry and skipped.

        Streaming appends are compacted as they accumulate; other appends never rewrite files.
        """
        state = self._appended(df, tag)
        if isinstance(tag, BatchTag):
            self._merge_newest(state)

    def append_each(self, df: DataFrame, tagged_by: str) -> None:
        """Append once per distinct date or number in column `tagged_by`, using it as the tag.

        The appends are committed sequentially, but their files are written in one pass.
        """
        state = self._state()
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        new_df = df.filter(~df[tagged_by].cast("string").isin(list(state.last_batches)))
        write_partitioned(
            new_df,
            f"{self._folder.path}/{staging_dir}",
            [tagged_by, *self._partition_by],
        )
        schema = df.drop(tagged_by).schema
        for partition_dir in Folder(
            self._spark, f"{self._folder.path}/{staging_dir}"
        ).names():
            if partition_dir.startswith(f"{tagged_by}="):
                folder_name = state.new_folder_name()
                self._folder.rename(f"{staging_dir}/{partition_dir}", folder_name)
                state = self._commit(
                    state,
                    state.folders | {folder_name: 0},
                    schema,
                    partition_dir.partition("=")[2],
                )
        self._folder.remove(staging_dir)

    def has(self, tag: CommitTag) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._state().has(tag)

    def live_folders(self) -> list[str]:
        """List the current snapshot's data folders, for consumers that don't use this class."""
        return [f"{self._folder.path}/{name}" for name in self._state().folders]

    def stale_folders(self) -> list[str]:
        """List replaced and orphaned folders, which a retention policy may delete between writes."""
        data_folders = filter(_DATA_FOLDER_PATTERN.fullmatch, self._folder.names())
        live = self._state().folders
        return [
            f"{self._folder.path}/{name}" for name in data_folders if name not in live
        ]

    def _state(self) -> _TableState:
        latest_commit = max(filter(str.isdigit, self._commits.names()), default=None)
        return (
            _TableState(**json.loads(self._commits.read_text(latest_commit)))
            if latest_commit
            else _TableState()
        )

    def _rows(self, state: _TableState, folder_names: list[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema) if state.schema else self._schema
        if schema is None:
            raise FileNotFoundError(
                f"nothing has been committed to {self._folder.path}"
            )
        if not folder_names:
            return empty_dataframe(self._spark, schema)
        list_in_one_job = self._many_partitions and len(folder_names) > 1
        reader = clone_session_for_small_files(
            self._spark, list_together=list_in_one_job
        ).read.schema(schema)
        paths = [f"{self._folder.path}/{name}" for name in folder_names]
        df = bind_to_session(
            reader.load(paths, "parquet", ignoreInvalidPartitionPaths=True), self._spark
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(self, state: _TableState, df: DataFrame, rebalance: bool = True) -> str:
        folder_name = state.new_folder_name()
        if rebalance:
            write_partitioned(
                df, f"{self._folder.path}/{folder_name}", self._partition_by
            )
        else:
            df.write.parquet(
                f"{self._folder.path}/{folder_name}", partitionBy=self._partition_by
            )
        return folder_name

    def _appended(self, df: DataFrame, tag: CommitTag) -> _TableState:
        state = self._state()
        if state.has(tag):
            return state
        return self._commit(
            state, state.folders | {self._write(state, df): 0}, df.schema, tag
        )

    def _merge_newest(self, state: _TableState) -> None:
        """Compact the newest subfolders while they share a compaction level.

        Each row is rewritten O(log n) times.
        """
        while (
            len(candidates := list(state.folders)[-MERGED_AT_A_TIME:])
            == MERGED_AT_A_TIME
        ):
            current_level = state.folders[candidates[-1]]
            if state.folders[candidates[0]] != current_level:
                return
            df = self._rows(state, candidates)
            compacted_folder = self._write(
                state, df if self._partition_by else df.hint("rebalance")
            )
            older_folders = {
                name: level
                for name, level in state.folders.items()
                if name not in candidates
            }
            state = self._commit(
                state, older_folders | {compacted_folder: current_level + 1}, df.schema
            )

    def _commit(
        self,
        prev_state: _TableState,
        folders: dict[str, int],
        schema: StructType,
        tag: CommitTag = "",
    ) -> _TableState:
        last_batches = prev_state.last_batches | (
            dict([_as_batch_tag(tag)]) if tag else {}
        )
        state = _TableState(
            prev_state.number + 1, schema.jsonValue(), folders, last_batches
        )
        commit_name = f"{state.number:010d}"
        self._commits.write_text(commit_name, json.dumps(asdict(state)))

        self._own_commits.append(commit_name)
        self._own_folders |= folders.keys() - prev_state.folders.keys()
        for stale_folder in self._own_folders - folders.keys():
            self._own_folders.remove(stale_folder)
            self._replaced.append((time.monotonic(), stale_folder))
        self._drop_own_leftovers()
        return state

    def _drop_own_leftovers(self) -> None:
        """Delete this writer's expired commits and folders so streams don't accumulate old versions.

        Files written by other runs are never deleted.
        """
        while len(self._own_commits) > _RETAINED_COMMITS:
            self._commits.remove(self._own_commits.popleft())
        retention = float(
            self._spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        while self._replaced and self._replaced[0][0] + retention <= time.monotonic():
            self._folder.remove(self._replaced.popleft()[1])


class UpsertTable(Table):
    """A merge-on-read table whose `merge` function combines updates, e.g. into one row per key.

    `merge` must be order-independent and accept its own output, like min and max. Updates are
    append-only and are merged on read and during compaction, so the cost of an upsert depends on
    the size of the update rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by=partition_by, schema=schema)
        self._merge = merge

    def upsert(self, df: DataFrame, tag: CommitTag = "") -> None:
        """Merge `df` into the table. Rows that `merge` wouldn't change can be appended directly."""
        self._merge_newest(self._appended(self._merge(df), tag))

    def _rows(self, state: _TableState, folder_names: list[str]) -> DataFrame:
        df = super()._rows(state, folder_names)
        return self._merge(df) if len(folder_names) > 1 else df
