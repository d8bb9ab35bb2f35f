"""The two standard reports: listing counts by price bin and region, and the region ranking.

Both are derived from per-group *totals*: the row count (`listings`), the count of non-null prices
per square metre (`measured`) and their sum (`price_per_sqm_sum`). Totals are additive across files,
batches and groups, so one pass over the listings serves both reports, in batch or streaming mode.
"""

from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, format_number, try_divide

from casario.functions.price_bins import price_bin
from casario.operators.lookup import lookup_join

RankOn = Literal["formatted", "value"]

TOTAL_COLUMNS = ("listings", "measured", "price_per_sqm_sum")
REGION_TOTALS_SCHEMA = (
    "region string, listings bigint, measured bigint, price_per_sqm_sum double"
)
BIN_TOTALS_SCHEMA = f"price_bin string, {REGION_TOTALS_SCHEMA}"


def price_per_sqm() -> Column:
    """Return a clean listing's price per square metre; null if an input is null or size is 0."""
    return try_divide("price", "floorSize")


@cache
def _total_aggregates() -> tuple[Column, ...]:
    aggregates = (count("*"), count("price_per_sqm"), F.sum("price_per_sqm"))
    return tuple(
        expr.alias(name) for name, expr in zip(TOTAL_COLUMNS, aggregates, strict=True)
    )


def aggregate_totals(listings: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate clean listings into totals per group."""
    with_price_per_sqm = listings.withColumn("price_per_sqm", price_per_sqm())
    return with_price_per_sqm.groupBy(*group_cols).agg(*_total_aggregates())


def roll_up_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def mean_price_per_sqm_from_totals() -> Column:
    """Return the mean price per square metre (a mean of ratios, not a ratio of sums)."""
    return try_divide("price_per_sqm_sum", "measured")


def with_price_bin(listings: DataFrame) -> DataFrame:
    """Add a `price_bin` column derived from `price`."""
    return listings.withColumn("price_bin", price_bin(col("price")))


def aggregate_bin_totals(listings: DataFrame) -> DataFrame:
    """Aggregate totals by price bin and region, the input to both reports."""
    return aggregate_totals(with_price_bin(listings), "price_bin", "region")


def rank_by_mean(*partition_cols: str) -> Column:
    """Rank aggregated rows by `mean_price_per_sqm` rounded to cents, descending with nulls last."""
    return F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.round("mean_price_per_sqm", 2).desc()
        )
    )


def rank_totals(totals: DataFrame, rank_on: RankOn, *partition_cols: str) -> DataFrame:
    """Add `mean_price_per_sqm` and `rank` to totals that have one row per region.

    'formatted' matches the published report: the mean is a string like '4,321.50' and is ranked
    lexicographically, so '950.00' ranks above '12,000.00'. 'value' keeps and ranks it as a number.
    """
    if rank_on == "value":
        mean = mean_price_per_sqm_from_totals()
        rank = rank_by_mean(*partition_cols)
    elif rank_on == "formatted":
        mean = format_number(mean_price_per_sqm_from_totals(), 2)
        rank = F.rank().over(
            Window.partitionBy(*partition_cols).orderBy(desc("mean_price_per_sqm"))
        )
    else:
        raise ValueError(f"rank_on must be 'formatted' or 'value', not {rank_on!r}")
    return totals.withColumn("mean_price_per_sqm", mean).withColumn("rank", rank)


def count_by_price_bin(listings: DataFrame) -> DataFrame:
    """Build the standalone count report: `price_bin`, `region` and `count`."""
    return with_price_bin(listings).groupBy("price_bin", "region").count()


def rank_regions(listings: DataFrame, rank_on: RankOn = "formatted") -> DataFrame:
    """Build the standalone rank report, including each region's totals."""
    return rank_totals(aggregate_totals(listings, "region"), rank_on)


class Reports(NamedTuple):
    """The count report and the rank report for the same listings."""

    counts: DataFrame
    ranking: DataFrame

    @classmethod
    def from_totals(cls, totals: DataFrame, rank_on: RankOn = "formatted") -> "Reports":
        """Derive both reports from the output of `aggregate_bin_totals`."""
        counts = totals.select("price_bin", "region", col("listings").alias("count"))
        ranking = rank_totals(roll_up_totals(totals, "region"), rank_on)
        return cls(counts, ranking.select("region", "mean_price_per_sqm", "rank"))

    def combined(self) -> DataFrame:
        """Join the counts with each region's mean and rank."""
        return lookup_join(self.counts, self.ranking, ["region"])

    def show(self, num_rows: int = 20) -> None:
        """Print the first `num_rows` rows of both reports."""
        print("Listings by price range and region")
        self.counts.orderBy(desc("count"), "region", "price_bin").show(num_rows)
        print("Regions by mean price per square metre")
        self.ranking.orderBy("rank", "region").show(num_rows)
