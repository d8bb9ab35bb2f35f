"""Iterative sigma clipping per group: remove outliers until no more values are dropped.

One scan per iteration would be slow, and a whole group doesn't fit in one task. Each pass therefore
aggregates the remaining values into a fine-grained histogram with exact moments, whose size is
bounded by the value range. One task per group iterates on that histogram as long as the clipping
bounds fall between bins. Another pass is only needed when a bound falls inside a bin.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor, lit, var_pop
from pyspark.sql.types import StructType

from casario.operators.lookup import lookup_join
from casario.sinks.scratch import materialize

# Bins per unit of asinh(value): each spans about 0.02% of its values' magnitude.
BINS_PER_UNIT = 4096

_CLIP_STATE_SCHEMA = "count bigint, kept bigint, rounds int, mean double, low double, high double, settled boolean"


def compute_sigma_clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_stddevs: float = 3.0,
    bins_per_unit: int = BINS_PER_UNIT,
) -> DataFrame:
    """Return each group's `count` of values, the number `kept` after clipping, and their `mean`.

    `rounds` counts the iterations that dropped a value. Each iteration drops all values more than
    `num_stddevs` sample standard deviations from the mean of the remaining values.
    """
    values = materialize(
        df.select(*keys, col(value_col).cast("double").alias("value")).dropna(
            subset=["value"]
        )
    )
    schema = StructType(
        values.select(*keys).schema.fields
        + StructType.fromDDL(_CLIP_STATE_SCHEMA).fields
    )

    def clip_group(bins: pd.DataFrame) -> pd.DataFrame:
        return bins.iloc[:1][list(keys)].assign(**_clip_histogram(bins, num_stddevs))

    def run_pass(pending_values: DataFrame) -> DataFrame:
        histogram = _build_histogram(pending_values, keys, bins_per_unit)
        return histogram.groupBy(*keys).applyInPandas(clip_group, schema)

    initial_state = {"count": 0, "rounds": 0, "low": -np.inf, "high": np.inf}
    state = materialize(
        run_pass(values.withColumns({k: lit(v) for k, v in initial_state.items()}))
    )
    while not (unconverged := state.where(~col("settled"))).isEmpty():
        updated_state = run_pass(lookup_join(values, unconverged, keys))
        state = materialize(state.where("settled").unionByName(updated_state))
    return state.select(*keys, "count", "kept", "rounds", "mean")


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bins_per_unit: int
) -> DataFrame:
    value = col("value")
    return (
        values.where(value.between(col("low"), col("high")))
        .withColumn("bin", floor(asinh(value) * bins_per_unit))
        .groupBy(*keys, "count", "rounds", "low", "high", "bin")
        .agg(
            F.count("*").alias("weight"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            avg(value).alias("centre"),
            var_pop(value).alias("variance"),
        )
    )


def _clip_histogram(bins: pd.DataFrame, num_stddevs: float) -> dict:
    """Clip one group's histogram until it converges or a clipping bound falls inside a bin."""
    count, rounds, low, high = (
        bins[name].iloc[0] for name in ("count", "rounds", "low", "high")
    )
    bin_stats = bins[["weight", "least", "greatest", "centre", "variance"]].to_numpy(
        float
    )
    count = count or int(bins["weight"].sum())
    while True:
        bin_count, bin_min, bin_max, bin_mean, bin_variance = bin_stats.T
        retained_count = bin_count.sum()
        mean = bin_count @ bin_mean / retained_count
        sum_squares = bin_count @ (bin_variance + (bin_mean - mean) ** 2)
        threshold = num_stddevs * np.sqrt(sum_squares / max(retained_count - 1, 1))
        in_bounds = (bin_min >= mean - threshold) & (bin_max <= mean + threshold)
        converged = bool(in_bounds.all() or bin_min.min() == bin_max.max())
        if converged:
            break
        rounds = rounds + 1
        low = max(low, mean - threshold)
        high = min(high, mean + threshold)
        if not (in_bounds | (bin_max < low) | (bin_min > high)).all():
            break
        bin_stats = bin_stats[in_bounds]
    return {
        "count": count,
        "kept": int(retained_count),
        "rounds": rounds,
        "mean": mean,
        "low": low,
        "high": high,
        "settled": converged,
    }
