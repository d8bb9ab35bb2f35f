"""Builders for small test inputs. All listings, addresses and advertisers are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casario.sources.archive import ARCHIVE_SCHEMAS

FIRST_MONDAY = datetime(2025, 1, 6, tzinfo=UTC)


def monday_of_week(week: int) -> date:
    return FIRST_MONDAY.date() + timedelta(weeks=week)


def timestamp_at(week: int = 0, seconds: float = 0) -> datetime:
    return FIRST_MONDAY + timedelta(weeks=week, seconds=seconds)


def flat(listing_id=1, price=200_000, size="50m²", **fields) -> dict:
    """Build a JSON-LD sale listing, merging `fields` into its `object`."""
    url = f"https://portal.example/anuncio/apto-RS{price}/id-{listing_id}/"
    listing = {"url": url, "floorSize": {"unitText": size}, **fields}
    return {"@type": "SellAction", "object": listing}


def _landed(week: int, seconds: float, delay: float, region: str) -> dict:
    return {
        "search_id": 1,
        "crawl_date": monday_of_week(week),
        "file_name": f"results_{region}_1.json",
        "fetched_at": timestamp_at(week, seconds),
        "landed_at": timestamp_at(week, seconds + delay),
    }


def record_row(
    record_id, jsonld, week=0, seconds=0, delay=5, region="sul", **columns
) -> dict:
    """Build a page_records row."""
    ids = {"record_id": record_id, "file_id": record_id}
    return {**ids, **_landed(week, seconds, delay, region), "jsonld": jsonld, **columns}


def file_row(
    file_id, content, week=0, seconds=0, delay=5, region="sul", **columns
) -> dict:
    """Build a landing_files row; `content` is raw text or records to serialize as a JSON array."""
    text = content if isinstance(content, str) else to_landing_json(content)
    return {
        "file_id": file_id,
        **_landed(week, seconds, delay, region),
        "content": text,
        **columns,
    }


def fetch_row(fetch_id, html, page=1, week=0, seconds=0, status=200, **columns) -> dict:
    """Build a fetched_pages row."""
    return {
        "fetch_id": fetch_id,
        "search_id": 1,
        "crawl_date": monday_of_week(week),
        "region": "sul",
        "page_number": page,
        "request_url": f"https://portal.example/sul/?pg={page}",
        "fetched_at": timestamp_at(week, seconds),
        "status_code": status,
        "html": html,
        **columns,
    }


def to_landing_json(records: object) -> str:
    return json.dumps(records, ensure_ascii=False, indent=4)


def page_html(*blocks: object) -> str:
    """Build a results page with one JSON-LD script per block; a block is raw text or a record."""
    bodies = (
        block if isinstance(block, str) else json.dumps(block) for block in blocks
    )
    scripts = "".join(
        f'<script type="application/ld+json">{body}</script>' for body in bodies
    )
    return f"<html><head><title>Flats</title>{scripts}</head></html>"


def write_landing_file(landing_dir: Path, name: str, content: object) -> None:
    """Write a landing file atomically so that a running stream never reads a partial file."""
    path = landing_dir / name
    temp_path = landing_dir / ".unfinished"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(
        (content if isinstance(content, str) else to_landing_json(content)).encode()
    )
    temp_path.replace(path)


def _arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ARCHIVE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_archive_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of an archive table."""
    return spark.createDataFrame(
        _arrow_table(table_name, rows), ARCHIVE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def append_to_archive(archive_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to an archive table as a single Parquet file."""
    table_dir = archive_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def evaluate_column_function(
    spark: SparkSession, column_fn, texts: Sequence[str | None]
) -> list:
    """Apply a column function to each text and return the results in input order."""
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    result: Column | tuple = column_fn(col("text"))
    if isinstance(result, tuple):
        return [tuple(row) for row in input_df.select(*result).collect()]
    return [row[0] for row in input_df.select(result).collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
