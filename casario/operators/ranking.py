"""Ranking within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from casario.operators.lookup import lookup_join


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark turns the filter into a per-group limit that each map task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_share_and_rank(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add each row's `share` of its group's `count_col` total and its `rank` by descending count.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2 n) distinct
    values, so the window stays small regardless of group size.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_counts = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("tied"))
        .select(
            *keys,
            count_col,
            (
                col(count_col) / F.sum(col(count_col) * col("tied")).over(group_window)
            ).alias("share"),
            (coalesce(F.sum("tied").over(preceding_window), lit(0)) + 1)
            .cast("int")
            .alias("rank"),
        )
    )
    return lookup_join(df, ranked_counts, [*keys, count_col])
