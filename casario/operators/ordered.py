"""Per-key running aggregates for heavily skewed tables.

A window sends all rows of a key to one task. That works for nearly every listing, but one paid
listing appears at the top of a large share of all pages. Such hot keys are detected with a sketch
and range-partitioned evenly by sort order. Each partition is then scanned independently, seeded
with the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from casario.operators.hot_keys import build_hot_key_predicate
from casario.sinks.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate that can merge its own partial results (`F.min`, `F.max` or `F.sum`)."""

    aggregate: Callable[[str], Column]
    value: Column


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `aggregates`, each computed over the preceding rows of the same key.

    The first row of each key gets null. An aggregate may reference those listed before it.
    `order_by` must be unique within a key. Which keys are treated as hot only affects performance.
    `df` is read more than once, so it should be materialized or cached.
    """
    is_hot = build_hot_key_predicate(df, keys)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    for name, agg in aggregates.items():
        regular_df = _prefix_scan(
            regular_df.withColumn(name, agg.value), keys, order_by, name, agg
        )
    if is_hot is None:
        return regular_df

    hot_df = _with_range_partition(df.filter(is_hot), keys, order_by)
    for name, agg in aggregates.items():
        hot_df = _prefix_scan_partitions(
            hot_df.withColumn(name, agg.value), keys, order_by, name, agg
        )
    return regular_df.unionByName(hot_df.drop("_slice"))


def with_offset(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `size_col` over all preceding rows in the table.

    The table is range-partitioned, so only the per-partition totals go through a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _with_range_partition(df, [], order_by)
    partition_totals = partitioned.groupBy("_slice").agg(
        F.sum(size_col).alias(size_col)
    )
    partition_offset = F.sum(size_col).over(Window.orderBy("_slice")) - col(size_col)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            broadcast(
                partition_totals.select("_slice", partition_offset.alias("_before"))
            ),
            "_slice",
        )
        .repartitionById(num_partitions, "_slice")
        .withColumn(
            output_col,
            col("_before") + F.sum(size_col).over(running_window) - col(size_col),
        )
        .drop("_slice", "_before")
    )


def _with_range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the range partition id as `_slice`, materialized because the range bounds are sampled."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_col: str,
    agg: RunningAggregate,
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(value_col, agg.aggregate(value_col).over(preceding_window))


def _prefix_scan_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_col: str,
    agg: RunningAggregate,
) -> DataFrame:
    partition_totals = df.groupBy(*keys, "_slice").agg(
        agg.aggregate(value_col).alias(value_col)
    )
    seed_rows = _prefix_scan(
        partition_totals, keys, ["_slice"], value_col, agg
    ).withColumn("_own", lit(False))
    seeded = df.withColumn("_own", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    scanned = _prefix_scan(
        seeded, [*keys, "_slice"], ["_own", *order_by], value_col, agg
    )
    return scanned.filter("_own").drop("_own")
