"""Extract JSON-LD records from fetched result pages for landing or analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    inline,
    lit,
    posexplode,
    size,
    transform,
)

from casario.functions.html_blocks import jsonld_blocks
from casario.functions.json_text import (
    inspect_record,
    is_json,
    parse_json_object,
    extract_record_types,
    without_unicode_escapes,
)
from casario.functions.listing_fields import page_file_name
from casario.operators.latest import latest_per_key
from casario.operators.parsing import repartition_to_cores, with_columns_no_pushdown
from casario.plans.listings import clean_listings
from casario.plans.reports import rank_regions
from casario.schema import RECORD_SCHEMA
from casario.sinks.named_files import with_file_content, write_named_files_lazily
from casario.sinks.published import PublishedFolder
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table, UpsertTable
from casario.sources.archive import read_fetched_pages

_PAGE_KEY = ["crawl_date", "region", "page_number"]
_FETCH_ORDER = ["fetched_at", "fetch_id"]
_FILES_PER_TASK = 4_000
_MANIFEST_SCHEMA = (
    "crawl_date date, region string, page_number int, fetched_at timestamp, fetch_id bigint, "
    "request_url string, blocks int"
)


def explode_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per JSON-LD block, replacing `html` with `block_index` and `body`."""
    blocks = posexplode(jsonld_blocks(col("html")))
    return pages.select("*", blocks.alias("block_index", "body")).drop("html")


def page_records(pages: DataFrame) -> DataFrame:
    """Parse each block into a row with a `jsonld` struct. Only strict JSON objects yield fields."""
    parsed_columns = {"jsonld": parse_json_object(col("body"), RECORD_SCHEMA)}
    return with_columns_no_pushdown(explode_page_blocks(pages), parsed_columns).drop(
        "body"
    )


def find_superseded_fetches(fetches: DataFrame) -> DataFrame:
    """Return the `fetch_id` of every fetch whose page was refetched later in the same crawl.

    This reads no HTML. Callers anti-join on the result after extraction, so HTML is never
    shuffled, and the join needs no shuffle at all if the result is small enough to broadcast.
    """
    latest = latest_per_key(fetches, _PAGE_KEY, _FETCH_ORDER, ["fetch_id"]).select(
        "fetch_id"
    )
    return materialize(fetches.select("fetch_id").join(latest, "fetch_id", "left_anti"))


def landing_manifest(spark: SparkSession, landing_dir: str) -> UpsertTable:
    """Return the table mapping each landed page to its fetch. It is hidden from landing readers."""

    def get_latest_fetches(fetches: DataFrame) -> DataFrame:
        columns = [*_FETCH_ORDER, "request_url", "blocks"]
        return latest_per_key(fetches, _PAGE_KEY, _FETCH_ORDER, columns)

    return UpsertTable(
        spark, f"{landing_dir}/_manifest", _MANIFEST_SCHEMA, get_latest_fetches
    )


def land_pages(pages: DataFrame, landing_dir: str) -> DataFrame:
    """Write each page's records to `<landing_dir>/<crawl_date>/results_<region>_<page>.json`.

    Each file holds a JSON array of the well-formed blocks from the page's latest fetch across this
    and all earlier runs, or `[]` if there are none. A page with no blocks is likely an error page
    or a bot check. Such pages are recorded with their `request_url` in the table
    `<landing_dir>/_without_blocks`, whose rows are returned.
    """
    manifest = landing_manifest(pages.sparkSession, landing_dir)
    fetch_columns = [*_PAGE_KEY, *_FETCH_ORDER]
    superseded = find_superseded_fetches(
        pages.select(fetch_columns).union(manifest.read().select(fetch_columns))
    )
    extracted = (
        repartition_to_cores(pages)
        .select(
            *fetch_columns, "request_url", jsonld_blocks(col("html")).alias("blocks")
        )
        .join(superseded, "fetch_id", "left_anti")
        .withColumns(
            {"content": _to_json_array(col("blocks")), "blocks": size("blocks")}
        )
    )
    landed = write_named_files_lazily(
        _with_file_name(extracted), landing_dir, subfolder="crawl_date"
    )
    manifest.upsert(landed.drop("file_name"))

    without_blocks = Table(pages.sparkSession, f"{landing_dir}/_without_blocks")
    without_blocks.replace(
        manifest.read().filter("blocks = 0").select(*_PAGE_KEY, "request_url")
    )
    return without_blocks.read()


def _to_json_array(blocks: Column) -> Column:
    records = transform(F.filter(blocks, is_json), without_unicode_escapes)
    return concat(lit("["), array_join(records, ",\n"), lit("]"))


def _with_file_name(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "file_name", page_file_name(col("region"), col("page_number"))
    )


def read_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the pages written by `land_pages`, with their file content and record types.

    The manifest is repartitioned before tasks open the files, so file content is never shuffled.
    """
    pages = _with_file_name(
        landing_manifest(spark, landing_dir).read().select(*_PAGE_KEY, "fetch_id")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, pages.count() // _FILES_PER_TASK
    )
    return (
        with_file_content(
            pages.repartition(num_partitions, "fetch_id"),
            landing_dir,
            subfolder="crawl_date",
        )
        .withColumn("types", extract_record_types(col("content")))
        .select(
            *_PAGE_KEY,
            "fetch_id",
            "file_name",
            size("types").alias("records"),
            array_join("types", ",", null_replacement="?").alias("record_types"),
            "content",
        )
    )


def rank_regions_from_pages(pages: DataFrame, listings_dir: str) -> DataFrame:
    """Store the clean listings of each page's latest fetch by region, and rank the regions."""
    records = page_records(
        repartition_to_cores(pages).select("fetch_id", "region", "html")
    )
    superseded = find_superseded_fetches(pages)
    listings = clean_listings(records, "fetch_id").join(
        superseded, "fetch_id", "left_anti"
    )
    table = PublishedFolder(pages.sparkSession, listings_dir)
    table.replace(listings.drop("fetch_id"))
    # A page's region is never null, but an empty partition value is read back as null.
    stored = table.read().fillna({"region": ""})
    return rank_regions(stored).select(
        "region", "listings", "mean_price_per_sqm", "rank"
    )


def extract_jsonld_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON-LD block of every fetched page, with a well-formed flag and its @type."""
    pages = repartition_to_cores(read_fetched_pages(spark, data_dir))
    blocks = explode_page_blocks(pages.select("fetch_id", "html"))
    return blocks.select("*", inline(array(inspect_record(col("body")))))


def extract_and_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each archived page as a JSON array, then read the landed files back."""
    landing_dir = create_scratch_folder(spark, "landing")
    land_pages(read_fetched_pages(spark, data_dir), landing_dir)
    return read_landed_pages(spark, landing_dir)


def pages_to_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from archived HTML to the published region ranking."""
    return rank_regions_from_pages(
        read_fetched_pages(spark, data_dir), create_scratch_folder(spark, "listings")
    )
