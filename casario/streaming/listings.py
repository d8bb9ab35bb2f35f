"""Listing-level streaming jobs: first sightings, price cut alerts and current-state upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from casario.operators.lookup import filter_new_rows, with_keys_in
from casario.operators.ordered import RunningAggregate, with_preceding_aggregates
from casario.plans.sightings import (
    latest_sightings,
    sightings_with_price_and_size,
    sightings_with_price,
)
from casario.sinks.scratch import materialize
from casario.sinks.table import BatchTag, Table, UpsertTable
from casario.sources.archive import stream_archive
from casario.streaming.ordering import BY_LANDING, run_in_order_in_scratch
from casario.streaming.runner import run_in_scratch, start_foreach_batch

_ARRIVAL_ORDER = ("landed_at", "record_id")
_KNOWN_PRICE_COLUMNS = ["fetched_at", "record_id", "price"]


def announcements(spark: SparkSession, output: str) -> Table:
    """Return the table that `start_first_sightings` appends to."""
    schema = "listing_id bigint, record_id bigint, region string, price int, landed_at timestamp"
    return Table(spark, output, schema=schema)


def start_first_sightings(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream by listing ID, appending the earliest sighting by landing time.

    Partial aggregation reduces a hot listing to one row before the shuffle. A listing is new if
    and only if its ID is not in the output table, so the stream needs no other state. Stored IDs
    are first filtered to the batch's IDs, so a small batch scans that column without shuffling it.
    """
    table = announcements(records.sparkSession, output)

    def append_new_listings(batch_df: DataFrame, tag: BatchTag) -> None:
        earliest = materialize(
            batch_df.groupBy("listing_id").agg(F.min("sighting").alias("first"))
        )
        new_listings = filter_new_rows(earliest, table.read(), ["listing_id"])
        columns = ("first.record_id", "first.region", "first.price", "first.landed_at")
        table.append(new_listings.select("listing_id", *columns), tag)

    sighting = struct(*_ARRIVAL_ORDER, "region", "price").alias("sighting")
    sightings = sightings_with_price(records).select("listing_id", sighting)
    return start_foreach_batch(sightings, append_new_listings, checkpoint, interval)


def price_cut_alerts(spark: SparkSession, output: str) -> Table:
    """Return the table that `start_price_cut_alerts` appends to."""
    schema = "record_id bigint, listing_id bigint, fetched_at timestamp, old_price int, new_price int"
    return Table(spark, f"{output}/alerts", schema=schema)


def price_cuts(incoming: DataFrame, known_prices: DataFrame, percent: int) -> DataFrame:
    """Return the incoming sightings that cut a listing's price by at least `percent`.

    `incoming` must be deduplicated. Each row is compared with the most recently fetched sighting
    among `known_prices` and earlier incoming rows. A row that is not newer than that sighting,
    such as a late or replayed one, is ignored.
    """
    # Stored sightings have a null landing time, so they sort before a listing's incoming rows.
    stored = materialize(with_keys_in(known_prices, incoming, ["listing_id"]))
    sightings = incoming.unionByName(stored, allowMissingColumns=True)
    sighting = struct(*_KNOWN_PRICE_COLUMNS)
    previous = col("replaced")
    aggregates = {"replaced": RunningAggregate(F.max, sighting)}
    new_price = col("price")
    old_price = previous["price"]
    is_price_cut = 100 * new_price.cast("bigint") <= (100 - percent) * old_price.cast(
        "bigint"
    )
    return (
        with_preceding_aggregates(sightings, ["listing_id"], _ARRIVAL_ORDER, aggregates)
        .filter((sighting > previous) & is_price_cut)
        .select(
            "record_id",
            "listing_id",
            "fetched_at",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
    )


def start_price_cut_alerts(
    records: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    percent: int = 5,
) -> StreamingQuery:
    """Append an alert whenever a known listing's price drops by at least `percent`.

    Known prices are stored in a table because a per-key stateful function would send all sightings
    of a paid listing (a hot key) through one task. Alerts are committed before prices, so a
    retried batch either sees the old prices or has already written its alerts.
    """
    spark = records.sparkSession
    alerts_table = price_cut_alerts(spark, output)
    prices_table = UpsertTable(
        spark,
        f"{output}/known_prices",
        "listing_id bigint, fetched_at timestamp, record_id bigint, price int",
        lambda df: latest_sightings(df, *_KNOWN_PRICE_COLUMNS),
    )

    def process_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        deduplicated = materialize(batch_df.distinct())
        alerts_table.append(price_cuts(deduplicated, prices_table.read(), percent), tag)
        prices_table.upsert(deduplicated.drop("landed_at"), tag)

    sightings = sightings_with_price(records).select(
        "listing_id", *_KNOWN_PRICE_COLUMNS, "landed_at"
    )
    return start_foreach_batch(sightings, process_batch, checkpoint, interval)


def current_listings(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by `start_listing_upserts`, with one row per listing."""

    def merge_by_listing(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_seen", "record_id", "region", "price", "size"))
        return df.groupBy("listing_id").agg(
            *(
                latest[name].alias(name)
                for name in ("record_id", "region", "price", "size")
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("lowest_price").alias("lowest_price"),
        )

    schema = (
        "listing_id bigint, record_id bigint, region string, price int, size int, "
        "first_seen timestamp, last_seen timestamp, lowest_price int"
    )
    return UpsertTable(spark, output, schema, merge_by_listing)


def start_listing_upserts(
    records: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert sightings into `current_listings`. The merge is idempotent and order-independent."""
    sightings = sightings_with_price_and_size(records).select(
        "listing_id",
        "record_id",
        "region",
        "price",
        "size",
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        col("price").alias("lowest_price"),
    )
    upsert = current_listings(records.sparkSession, output).upsert
    return start_foreach_batch(sightings, upsert, checkpoint, interval)


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive in landing order and return the first sighting of each listing."""
    output = run_in_order_in_scratch(spark, data_dir, BY_LANDING, start_first_sightings)
    return announcements(spark, output).read()


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive in landing order and return alerts for price cuts of 5% or more."""
    output = run_in_order_in_scratch(
        spark, data_dir, BY_LANDING, start_price_cut_alerts
    )
    return price_cut_alerts(spark, output).read()


def stream_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into the current listings table and return its contents."""
    records = stream_archive(spark, data_dir, "page_records")
    return current_listings(
        spark, run_in_scratch(start_listing_upserts, records)
    ).read()
