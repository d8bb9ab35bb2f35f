"""Read web archives (WARC, ISO 28500) into a DataFrame of captures."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_add,
    try_subtract,
    unhex,
    upper,
    when,
)

from casario.operators.parsing import with_columns_no_pushdown

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"

_BATCH_BYTES = 8 * 2**20
_UP_TO_BLANK_LINE = r"(?:(?!\r?\n)[^\n]*+\n)*+(?:\r?\n|[^\n]*+\z)"
_WARC_HEAD = rf"\AWARC/{_UP_TO_BLANK_LINE}"
_ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE = "%(?:[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"
_URL_PARTS = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def read_warc_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read `.warc` and `.warc.gz` files into one binary `record` row per WARC record.

    Files are streamed, so memory usage scales with the largest record, not the largest file.
    A record truncated by the end of its file is kept with whatever bytes are available.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
            with filesystem.open_input_stream(path, compression=None) as raw:
                stream = (
                    gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
                )
                for records in _iter_record_batches(stream):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.load(
        str(input_dir),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, "record binary"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record` into a capture row.

    The output has the WARC fields `record_id`, `warc_type`, `target_uri`, `captured_at`, `profile`
    and `truncated`, plus the HTTP `status`, `headers` (an array of name/value structs) and raw
    `payload`. A record shorter than its Content-Length is marked as truncated.
    Missing or malformed values are null, as are all named fields of a null record.
    """
    record = col("record")
    # Latin-1 maps each byte to one character, so match lengths are byte offsets into the record.
    as_latin_1 = decode(record, "ISO-8859-1")
    header_blocks = regexp_extract(
        as_latin_1, rf"{_WARC_HEAD}(?:HTTP/{_UP_TO_BLANK_LINE})?", 0
    )
    warc_header_size = length(regexp_extract("heads", _WARC_HEAD, 0))
    with_headers = with_columns_no_pushdown(
        with_columns_no_pushdown(
            records.select(record), {"heads": header_blocks}
        ).withColumn("warc_size", warc_header_size),
        {
            "warc": make_valid_utf8(substring(record, 1, "warc_size").cast("string")),
            "http": substr("heads", col("warc_size") + 1),
        },
    )

    def get_warc_field(name: str) -> Column:
        values = regexp_extract_all("warc", lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*)"), 1)
        return btrim(get(values, 0), lit(" \t<>"))

    block_end = try_add("warc_size", get_warc_field("Content-Length").try_cast("int"))
    payload_size = try_subtract(coalesce(block_end, length(record)), length("heads"))
    is_incomplete = coalesce(length(record) < block_end, lit(False))
    return with_headers.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Target-URI").alias("target_uri"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_warc_field("WARC-Profile").alias("profile"),
        (get_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        regexp_extract("http", r"\AHTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(col("http")).alias("headers"),
        substring(record, length("heads") + 1, payload_size).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda header: lower(header["name"]) == name.lower())
    return get(matches, 0)["value"]


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form. Strings that aren't URLs are only trimmed.

    Scheme and host are lowercased. Credentials, the default port, the fragment and tracking
    parameters are dropped, an empty path becomes '/', and the remaining parameters are sorted.
    Percent-encoding is normalized and dot segments are resolved (RFC 3986, 6.2.2).
    """
    trimmed = trim(url)
    scheme, host, path, query = (
        regexp_extract(trimmed, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"\A(?:(http://.*):80|(https://.*):443)\z", "$1$2"
    )
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    canonical = concat_ws(
        "?",
        concat(origin, _remove_dot_segments(_normalize_percent_encoding(path))),
        nullif(array_join(sort_array(query_params), "&"), lit("")),
    )
    return when(scheme != "", canonical).otherwise(trimmed)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(substring(part, 1, 3))
        rest = substr(part, lit(4))
        character = unhex(substring(part, 2, 2)).cast("string")
        return (
            when(escape.rlike(_UNRESERVED_ESCAPE), concat(character, rest))
            .when(escape.rlike(_ESCAPE), concat(escape, rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, f"(?={_ESCAPE})"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' path segments without traversing above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path that is empty or ends in a dot segment is a directory, so add a trailing slash.
    with_slash = regexp_replace(path, r"(\A|/\.\.?)\z", "$1/")
    return aggregate(split(substr(with_slash, lit(2)), "/"), lit(""), apply_segment)


def _parse_headers(header_block: Column) -> Column:
    unfolded = regexp_replace(header_block, r"\r?\n[ \t]+", " ")

    def parse_header_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\s]++:[^\r\n]*)"), 1),
        parse_header_line,
    )


def _iter_record_batches(stream: BinaryIO) -> Iterator[list[bytes]]:
    records, batch_bytes = [], 0
    for first_line in stream:
        if not first_line.startswith(b"WARC/"):
            continue
        header_lines = [first_line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        length_match = re.search(
            rb"(?im)^Content-Length:[ \t]*([0-9]+)", b"".join(header_lines)
        )
        records.append(
            b"".join(
                [
                    *header_lines,
                    stream.read(int(length_match[1]) if length_match else 0),
                ]
            )
        )
        batch_bytes += len(records[-1])
        if batch_bytes >= _BATCH_BYTES:
            yield records
            records, batch_bytes = [], 0
    yield records
