"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casario.session import with_settings
from casario.sinks.folder import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Delete shuffle files eagerly; otherwise they fill the disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to the temp directory in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _create_folder(spark: SparkSession, label: str) -> tuple[Folder, str]:
    root = Folder(spark, get_checkpoint_root(spark))
    name = f"casario-{label}-{uuid.uuid4().hex}"
    Folder(spark, f"{root.path}/{name}").create()
    return root, name


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    root, name = _create_folder(spark, label)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(root.remove, name)
    else:
        root.remove_at_exit(name)
    return f"{root.path}/{name}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new, empty directory on shared storage and delete it on exit."""
    root, name = _create_folder(spark, label)
    try:
        yield f"{root.path}/{name}"
    finally:
        root.remove(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch Parquet table and reading it back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics. Later joins
    broadcast the table only if it is below the session's threshold, and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    with_settings(df, _SHUFFLE_CLEANUP_SETTINGS).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
