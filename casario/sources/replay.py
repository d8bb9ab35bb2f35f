"""Replays archived data as landing files, so that batch and streaming jobs can reprocess it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, regexp_replace

from casario.sinks.named_files import write_named_files
from casario.sinks.scratch import temporary_folder
from casario.sources.archive import read_landing_files


def restore_files(files: DataFrame, landing_dir: str) -> None:
    """Write archived files back into a landing folder, one subfolder per crawl.

    The crawler reuses file names, but a stream reads each path only once. To process every version,
    the file id is inserted before the extension: 'results_sul_2.json' becomes
    'results_sul_2.1234.json'.
    """
    stem = regexp_replace("file_name", r"\.json\z", "")
    renamed_files = files.withColumn(
        "file_name", concat_ws(".", stem, "file_id", lit("json"))
    )
    write_named_files(renamed_files, landing_dir, subfolder="crawl_date")


@contextmanager
def restored_landing(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary landing folder with all archived files, scoped to the `with` block."""
    with temporary_folder(spark, "landing") as landing_dir:
        restore_files(read_landing_files(spark, data_dir), landing_dir)
        yield landing_dir
