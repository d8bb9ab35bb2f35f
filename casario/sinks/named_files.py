"""Write one text file per row, named from a column, which Spark's writers do not support."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, replace, try_url_decode

from casario.sinks.folder import Folder

# Readers skip names starting with '.' or '_', and infer compression from suffixes like '.gz'.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|\.(?!json\Z)(?=[^.]*\Z)")
_FILE_BATCH_SIZE = 128


def _encode_file_name(file_name: str) -> str:
    """Percent-encode a name to prevent path traversal, invalid paths and misreading by Spark."""
    return _UNSAFE_NAME_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(file_name, safe=" ()")
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, leaving it unchanged if the encoding is invalid."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def write_named_files(files: DataFrame, base_dir: str, subfolder: str) -> None:
    """Write each row's `content` as UTF-8 to `<base_dir>/<subfolder>/<file_name>`, on executors.

    `subfolder` is the name of a date or numeric column; `file_name` may be any string.

    Each file is written to a hidden temporary path and then renamed, so streaming readers never
    see a partial file and task retries are idempotent.
    """
    output_df = files.select(subfolder, "file_name", "content")
    write_named_files_lazily(output_df, base_dir, subfolder).write.format("noop").mode(
        "append"
    ).save()


def write_named_files_lazily(
    files: DataFrame, base_dir: str, subfolder: str
) -> DataFrame:
    """Apply `write_named_files` lazily, emitting each row without `content` once it is written."""
    target_dir = Folder(files.sparkSession, base_dir)
    target_dir.create()
    uri = target_dir.arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            parents = [f"{root}/{name}" for name in batch[subfolder].to_pylist()]
            for parent in set(parents):
                file_system.create_dir(parent)
            names = map(_encode_file_name, batch["file_name"].to_pylist())
            for parent, name, content in zip(
                parents, names, batch["content"], strict=True
            ):
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{parent}/{name}")
            yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)


def with_file_content(files: DataFrame, base_dir: str, subfolder: str) -> DataFrame:
    """Add a `content` column by reading each row's `write_named_files` output on the executors."""
    uri = Folder(files.sparkSession, base_dir).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)

        def read_file(parent: object, name: str) -> bytes:
            with file_system.open_input_file(
                f"{root}/{parent}/{_encode_file_name(name)}"
            ) as stream:
                return stream.read()

        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILE_BATCH_SIZE):
                contents = map(
                    read_file,
                    chunk[subfolder].to_pylist(),
                    chunk["file_name"].to_pylist(),
                )
                yield chunk.append_column("content", pa.array(contents, pa.string()))

    return files.mapInArrow(
        read_partition, files.withColumn("content", lit(None).cast("string")).schema
    )
