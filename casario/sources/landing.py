"""The landing folder: one JSON array of records per result page, in subfolders of any depth.

Files are read as whole text and decoded like the archived ones, since Spark's own JSON reader
ignores anything after a file's first value. Decoding produces *records*, the input format of all
plans: a `jsonld` struct in the declared schema, plus the source `file_name`.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, posexplode, substring_index
from pyspark.sql.streaming import DataStreamReader

from casario.functions.json_text import parse_json_objects
from casario.schema import RECORD_SCHEMA
from casario.session import (
    clone_session_for_small_files,
    bind_to_session,
    list_input_files,
)
from casario.sinks.named_files import percent_decode
from casario.sources.archive import build_stream_reader


def _provenance_columns(path_col: str) -> tuple[Column, Column]:
    parent_dir = substring_index(substring_index(path_col, "/", -2), "/", 1)
    # Decode twice: names are percent-encoded for safe storage, and Spark URL-encodes them again.
    file_name = percent_decode(percent_decode(substring_index(path_col, "/", -1)))
    return parent_dir.try_cast("date").alias("crawl_date"), file_name.alias("file_name")


def _load_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = reader.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return files.select(
        *_provenance_columns("_metadata.file_path"), col("value").alias("content")
    )


def read_landed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per non-empty file: `crawl_date` (its folder name), `file_name` and `content`."""
    return bind_to_session(
        _load_text_files(clone_session_for_small_files(spark).read, folder), spark
    )


def stream_landed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `read_landed_texts`. Each path is read once, even if overwritten later."""
    return bind_to_session(
        _load_text_files(
            build_stream_reader(clone_session_for_small_files(spark)), folder
        ),
        spark,
    )


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but never scans, as `read_landed_texts` rows."""
    files = clone_session_for_small_files(spark).read.load(
        str(folder), "binaryFile", recursiveFileLookup=True
    )
    empty_files = list_input_files(files).join(
        files.select("_metadata.file_path"), "file_path", "left_anti"
    )
    return bind_to_session(
        empty_files.select(*_provenance_columns("file_path"), lit("").alias("content")),
        spark,
    )


def read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records from all landed files, skipping malformed files."""
    return decode_files(read_landed_texts(spark, folder))


def stream_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `read_landed_records`."""
    return decode_files(stream_landed_texts(spark, folder))


def decode_files(files: DataFrame) -> DataFrame:
    """Parse `content` and explode it into one row per record, numbered by `record_index`.

    Malformed files produce no rows. The other columns of `files` are preserved.
    """
    records = posexplode(parse_json_objects(col("content"), RECORD_SCHEMA))
    return files.select("*", records.alias("record_index", "jsonld")).drop("content")
