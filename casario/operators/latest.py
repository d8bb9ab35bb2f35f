"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str | Column],
) -> DataFrame:
    """Return one row per key, with `columns` from the row with the greatest `order_by` values.

    Uses an aggregation rather than a window to avoid skew: map-side partial aggregation reduces
    each key to one row per task before the shuffle, so a hot key costs no more than any other.
    """
    # Build the structs first to keep the source text of `columns` out of the aggregation's sort.
    packed = df.select(
        *keys, struct(*order_by).alias("_order"), struct(*columns).alias("_row")
    )
    latest = packed.groupBy(*keys).agg(max_by("_row", "_order").alias("_row"))
    return latest.select(*keys, "_row.*")
