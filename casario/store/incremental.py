"""Tables that are bootstrapped from the archive, then updated incrementally from landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from casario.operators.parsing import repartition_to_cores
from casario.plans.listings import clean_listings
from casario.plans.reports import (
    REGION_TOTALS_SCHEMA,
    TOTAL_COLUMNS,
    roll_up_totals,
    mean_price_per_sqm_from_totals,
    aggregate_totals,
)
from casario.plans.sightings import sightings_with_price_and_size
from casario.sinks.scratch import materialize, create_scratch_folder
from casario.sinks.table import Table, UpsertTable
from casario.sources.archive import read_landing_files, read_page_records
from casario.sources.landing import decode_files


class CurrentListings:
    """Stores each listing's latest sighting by fetch time, regardless of arrival order."""

    _SCHEMA = (
        "listing_id bigint, search_id bigint, price int, size int, first_seen timestamp, "
        "last_seen timestamp, archived boolean, landed boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, self._SCHEMA, self._merge)

    def load_archive(self, records: DataFrame) -> None:
        """Upsert listings from archived records."""
        self._take_in(records, archived=True)

    def merge_files(self, files: DataFrame) -> None:
        """Upsert listings from landed files. Reprocessing a file is idempotent."""
        self._take_in(decode_files(files), archived=False)

    def read(self) -> DataFrame:
        """Read the listings with the merge `action` from landed files: inserted, matched or kept."""
        action = when(~col("archived"), "inserted").when(col("landed"), "matched")
        listings = self._table.read()
        return listings.withColumn("action", action.otherwise("kept")).drop(
            "archived", "landed"
        )

    def _take_in(self, records: DataFrame, archived: bool) -> None:
        updates = sightings_with_price_and_size(records).select(
            "listing_id",
            "search_id",
            "price",
            "size",
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
            lit(archived).alias("archived"),
            lit(not archived).alias("landed"),
        )
        self._table.upsert(updates)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_seen", "price", "size", "search_id"))
        return df.groupBy("listing_id").agg(
            *(latest[name].alias(name) for name in ("search_id", "price", "size")),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            bool_or("archived").alias("archived"),
            bool_or("landed").alias("landed"),
        )


class RegionTotals:
    """Stores the region report's aggregates, separately for the archive and for landed files.

    An update commits the totals and ids of its new files atomically, so each file is counted exactly
    once. Already processed files are skipped before parsing. Their ids are stored in a separate
    partition, from which an update reads only the id range of its input files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._archived = Table(spark, f"{folder}/archived", schema=REGION_TOTALS_SCHEMA)
        self._landed = UpsertTable(
            spark,
            f"{folder}/landed",
            f"{REGION_TOTALS_SCHEMA}, file_id bigint, kind string",
            lambda df: self._entries(
                df.filter("kind = 'totals'"), df.filter("kind = 'file'")
            ),
            partition_by=["kind"],
        )

    def load_archive(self, records: DataFrame) -> None:
        """Overwrite the archive totals with aggregates computed from `records`."""
        self._archived.replace(aggregate_totals(clean_listings(records), "region"))

    def apply_files(self, files: DataFrame) -> None:
        """Update the totals from landed files that haven't been processed yet."""
        in_id_range = col("file_id").between(
            *files.agg(F.min("file_id"), F.max("file_id")).first()
        )
        processed_files = self._landed.read().filter(
            (col("kind") == "file") & in_id_range
        )
        new_files = files.join(
            materialize(processed_files.select("file_id")), "file_id", "left_anti"
        )
        totals = aggregate_totals(clean_listings(decode_files(new_files)), "region")
        self._landed.upsert(self._entries(totals, new_files))

    def report(self) -> DataFrame:
        """Return each region's total `listings` and the number `added` by landed files.

        `mean_price_per_sqm` covers both archived and landed listings.
        """
        landed_totals = (
            self._landed.read()
            .filter("kind = 'totals'")
            .withColumn("added", col("listings"))
        )
        return (
            landed_totals.unionByName(self._archived.read(), allowMissingColumns=True)
            .groupBy("region")
            .agg(*(F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, "added")))
            .fillna({"added": 0})
            .select(
                "region",
                "listings",
                "added",
                mean_price_per_sqm_from_totals().alias("mean_price_per_sqm"),
            )
        )

    @staticmethod
    def _entries(totals: DataFrame, files: DataFrame) -> DataFrame:
        file_ids = files.select("file_id", lit("file").alias("kind"))
        region_totals = roll_up_totals(totals, "region").withColumn(
            "kind", lit("totals")
        )
        return region_totals.unionByName(file_ids, allowMissingColumns=True)


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current listings from the archive, then merge the landed files into it."""
    listings = CurrentListings(spark, create_scratch_folder(spark, "current"))
    listings.load_archive(read_page_records(spark, data_dir))
    listings.merge_files(repartition_to_cores(read_landing_files(spark, data_dir)))
    return listings.read()


def merge_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's region totals, then update them incrementally from the landed files."""
    totals = RegionTotals(spark, create_scratch_folder(spark, "totals"))
    totals.load_archive(read_page_records(spark, data_dir))
    totals.apply_files(repartition_to_cores(read_landing_files(spark, data_dir)))
    return totals.report()
