"""Lookup joins, where one side is first reduced to a single row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `rows` using a null-safe join on `keys`.

    There is no broadcast hint, so Spark only broadcasts `lookup_df` if it is below the session's
    size threshold. Otherwise adaptive query execution splits skewed partitions. That requires both
    sides to come directly from a shuffle, which null-safe keys guarantee: the join never reuses
    the partitioning of the aggregation that produced `lookup_df`.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_keys_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `other`.

    Avoids a semi join because the optimizer removes `distinct` from the right side of semi and
    anti joins. All rows of a hot key would then land in one partition that Spark cannot split.
    """
    return lookup_join(rows, other.select(*keys).distinct(), keys)


def with_keys_not_in(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not exist in `other` (the complement of `with_keys_in`)."""
    existing_keys = other.select(*keys).distinct().withColumn("_present", lit(True))
    return (
        lookup_join(rows, existing_keys, keys, "left")
        .filter(col("_present").isNull())
        .drop("_present")
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `incoming_df` whose keys are not in `existing_df`.

    A variant of `with_keys_not_in` for a materialized `incoming_df` that is usually much smaller
    than `existing_df`. An outer join cannot broadcast its preserved side, but the inner join that
    prefilters `existing_df` can.
    """
    return with_keys_not_in(
        incoming_df, with_keys_in(existing_df.select(*keys), incoming_df, keys), keys
    )
