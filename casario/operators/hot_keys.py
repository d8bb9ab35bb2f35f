"""Hot key detection and skew handling for joins and aggregations.

A top-k sketch returns at most 1,000 hot keys, which keeps the resulting query plans small. Keys
outside the top k each hold at most about 0.1% of the rows. Which keys are treated as hot only
affects performance. The sketch requires an extra pass, so the input should be materialized.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from casario.operators.lookup import lookup_join

# Row count at which a key is considered hot. Defaults to half the average shuffle partition size.
HOT_KEY_ROWS_SETTING = "spark.casario.hotKeyRows"
SALT_COLUMN = "_salt"

_MIN_HOT_KEY_ROWS = 256
_MAX_HOT_KEYS = 1_000
_SKETCH_CAPACITY = 10_000


def _key_hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64(" + ", ".join(f"`{key}`" for key in keys) + ")"


def _estimate_tasks_per_hot_key(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated task count, most frequent key first."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    top_k_sql = (
        f"approx_top_k({_key_hash_sql(keys)}, {_MAX_HOT_KEYS}, {_SKETCH_CAPACITY})"
    )
    top_keys, total_rows = df.selectExpr(top_k_sql, "count(*)").first()
    default_threshold = max(_MIN_HOT_KEY_ROWS, total_rows // (2 * num_partitions))
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(default_threshold)))
    return {
        key_hash: min(math.ceil(count / threshold), 2 * num_partitions)
        for key_hash, count in top_keys
        if count >= threshold
    }


def _key_hash_in(keys: Sequence[str], hashes: Mapping[int, int]) -> Column:
    return F.expr(
        f"{_key_hash_sql(keys)} IN ("
        + ", ".join(f"{key_hash}L" for key_hash in hashes)
        + ")"
    )


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys."""
    tasks_per_key = _estimate_tasks_per_hot_key(df, keys)
    return _key_hash_in(keys, tasks_per_key) if tasks_per_key else None


def salt_join_inputs(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a join, for use as a join key alongside `keys`.

    Hot key rows in `skewed_df` are salted by hashing the `salt_by` columns, and the matching rows
    in `lookup_df` are replicated once per salt. The keys must have the same types on both sides.
    """
    tasks_per_key = _estimate_tasks_per_hot_key(skewed_df, keys)
    if not tasks_per_key:
        return skewed_df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    map_entries = ", ".join(
        f"{key_hash}L, {num_tasks}L" for key_hash, num_tasks in tasks_per_key.items()
    )
    hot_key_tasks = F.expr(f"map({map_entries})[{_key_hash_sql(keys)}]")
    num_salts = when(_key_hash_in(keys, tasks_per_key), hot_key_tasks).otherwise(1)
    return (
        skewed_df.withColumn(SALT_COLUMN, pmod(xxhash64(*salt_by), num_salts)),
        lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))),
    )


def salted_lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `lookup_join`, salting hot keys to spread them across tasks."""
    return lookup_join(
        *salt_join_inputs(skewed_df, lookup_df, keys, salt_by),
        [*keys, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row. Each aggregate must have a small, fixed size.

    Regular keys use a window, which takes one shuffle. Hot key rows are not shuffled: their
    aggregates (one row per key, at most 1,000 keys) are added with a broadcast join.
    """
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in aggregates.items()}
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumns(window_exprs)
    hot_df = df.filter(is_hot)
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    regular_df = df.filter(~is_hot).withColumns(window_exprs)
    return regular_df.unionByName(lookup_join(hot_df, broadcast(hot_aggregates), keys))
