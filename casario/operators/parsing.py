"""Helpers for expensive column expressions, such as parsing JSON or free text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if `df` would use at most half of the cores.

    Pages and descriptions compress so well that a single input split can take seconds to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns and block predicate pushdown so downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a regex
    or JSON parse is re-evaluated for every reference. Filters on a generator's output are not
    pushed down, and a single-row generator has negligible overhead.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))
