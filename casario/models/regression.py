"""Robust regression with cross-fitting for log prices and log sizes.

An estimate has three components, each fitted to the residuals of the previous ones:

1. the median `target` of the row's `group`;
2. a ridge regression on a fixed number of `features`, solved exactly from one aggregation pass;
3. hierarchical effects for its `places`, from coarsest to finest: each place's mean residual,
   shrunk towards that of its parent.

Place effects are stored as table rows, so a model supports any number of streets and buildings
without collisions. Training residuals are clipped, so a price that is off by an order of magnitude
can't distort the estimate for its street.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    trim,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from casario.operators.hot_keys import salted_lookup_join
from casario.operators.lookup import lookup_join
from casario.sinks.scratch import materialize

FOLDS = 3

_MAX_DEVIATION = 0.6
_MAX_RESIDUAL = 0.4
# Prior strengths: the approximate row count at which a feature or place effect is shrunk by half.
_FEATURE_PRIOR_ROWS = 1.0
_PLACE_PRIOR_ROWS = 3.0
_PLACE_KEYS = ["model", "scale", "place"]


@dataclass(frozen=True)
class Regressions:
    """A set of models trained together. All tables and input rows are keyed by `model`."""

    medians: DataFrame
    coefficients: DataFrame
    places: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "Regressions":
        """Fit on a materialized DataFrame with `group`, `target`, `features` and `places`."""
        medians = materialize(
            df.groupingSets([["model", "group"], ["model"]], "model", "group").agg(
                (grouping("group") == 1).alias("is_overall"),
                percentile_approx("target", 0.5, 1_000).alias("median"),
            )
        )
        train_df = _with_median(df, medians)
        coefficients = _solve_normal_equations(train_df)
        residual = clip(
            col("target") - _estimate_without_place_effects(), _MAX_RESIDUAL
        )
        place_stats = (
            _explode_places(train_df.join(coefficients, "model"))
            .filter(col("place").isNotNull())
            .groupBy(*_PLACE_KEYS)
            .agg(F.sum(residual).alias("total"), F.count("*").alias("rows"))
        )
        return cls(medians, coefficients, materialize(place_stats))

    def predict(self, df: DataFrame, id_cols: list[str]) -> DataFrame:
        """Add an `estimate` to materialized rows keyed by `id_cols`; null if the model is missing."""

        def shrink_towards_parent(parent_effect: Column, place: Column) -> Column:
            total = zeroifnull(place["total"]) + _PLACE_PRIOR_ROWS * parent_effect
            return total / (zeroifnull(place["rows"]) + _PLACE_PRIOR_ROWS)

        coarse_to_fine = sort_array(collect_list(struct("scale", "total", "rows")))
        effects = (
            salted_lookup_join(
                _explode_places(df).select(*id_cols, *_PLACE_KEYS),
                self.places,
                _PLACE_KEYS,
                id_cols,
                "left",
            )
            .groupBy("model", *id_cols)
            .agg(
                aggregate(coarse_to_fine, lit(0.0), shrink_towards_parent).alias(
                    "effect"
                )
            )
        )
        return (
            _with_median(df.join(effects, ["model", *id_cols]), self.medians)
            .join(self.coefficients, "model", "left")
            .select(
                *df.columns,
                (_estimate_without_place_effects() + col("effect")).alias("estimate"),
            )
        )

    def save(self, folder: str) -> None:
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{folder}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Regressions":
        medians, coefficients, places = (
            spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls)
        )
        return cls(medians, broadcast(coefficients), places)


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to the range [-limit, limit]."""
    return greatest(lit(-limit), least(value, lit(limit)))


def one_hot_encode_count(count_col: str) -> list[Column]:
    """One-hot encode a string column of room counts for the values 1 to 5."""
    return [
        trim(count_col).eqNullSafe(str(count)).cast("double") for count in range(1, 6)
    ]


def check_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Raise if training stopped at the iteration limit rather than the convergence tolerance."""
    if iterations >= max_iterations:
        raise RuntimeError(
            f"{model_name} did not converge within {max_iterations} iterations"
        )


def cross_fit(listings: DataFrame) -> tuple[DataFrame, Regressions]:
    """Return the listings with an out-of-fold `estimate` of `target`, and the fitted models.

    Listings without a target are scored but excluded from training. If all labelled listings fall
    in one fold, that fold has no model. Its listings then fall back to the leave-one-out mean and
    are flagged with `by_plain_mean`.
    """
    listings = materialize(
        listings.withColumn("model", pmod(xxhash64("listing_id"), FOLDS))
    )
    target = col("target")
    estimate = col("estimate")
    labelled = listings.filter(target.isNotNull())
    other_folds = array_remove(all_fold_ids(), col("model"))
    models = Regressions.fit(labelled.withColumn("model", explode(other_folds)))

    total, count = labelled.agg(F.sum(target), F.count("*")).first()
    leave_one_out_mean = try_divide(
        (total or 0.0) - zeroifnull(target), count - target.isNotNull().cast("int")
    )
    predictions = models.predict(listings, ["listing_id"]).withColumns(
        {
            "estimate": coalesce(estimate, leave_one_out_mean),
            "by_plain_mean": estimate.isNull(),
        }
    )
    return predictions.drop("model"), models


def all_fold_ids() -> Column:
    """Return an array column of the fold IDs, one for each model that `cross_fit` trains."""
    return sequence(lit(0), lit(FOLDS - 1)).cast("array<bigint>")


def _with_median(df: DataFrame, medians: DataFrame) -> DataFrame:
    # Small enough to broadcast: one row per model, like the coefficients.
    overall_medians = broadcast(
        medians.filter("is_overall").select("model", col("median").alias("overall"))
    )
    group_medians = medians.filter(~col("is_overall")).drop("is_overall")
    joined = lookup_join(
        lookup_join(df, group_medians, ["model", "group"], "left"),
        overall_medians,
        ["model"],
        "left",
    )
    return joined.withColumn("median", coalesce("median", "overall")).drop("overall")


def _explode_places(df: DataFrame) -> DataFrame:
    return df.select("*", posexplode("places").alias("scale", "place"))


def _features_with_intercept() -> Column:
    return array_prepend("features", 1.0)


def _estimate_without_place_effects() -> Column:
    terms = zip_with(
        _features_with_intercept(), "weights", lambda value, weight: value * weight
    )
    deviation = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return col("median") + clip(deviation, 2 * _MAX_DEVIATION)


def _solve_normal_equations(train_df: DataFrame) -> DataFrame:
    """Solve for each model's ridge `weights`, collecting only a small Gram matrix to the driver."""
    label = clip(col("target") - col("median"), _MAX_DEVIATION)
    gram_entries = (
        train_df.select(
            "model", array_append(_features_with_intercept(), label).alias("values")
        )
        .select("*", posexplode("values").alias("row", "one"))
        .select("*", posexplode("values").alias("column", "other"))
        .groupBy("model", "row", "column")
        .agg(F.sum(col("one") * col("other")).alias("total"))
        .collect()
    )
    weights = {}
    for model_id in {entry.model for entry in gram_entries}:
        totals = np.array(
            [entry.total for entry in sorted(gram_entries) if entry.model == model_id]
        )
        equations = totals.reshape(round(len(totals) ** 0.5), -1)[:-1]
        penalty = np.diag([0, *[_FEATURE_PRIOR_ROWS] * (len(equations) - 1)])
        weights[model_id] = np.linalg.solve(
            equations[:, :-1] + penalty, equations[:, -1]
        )
    schema = pa.schema({"model": pa.int64(), "weights": pa.list_(pa.float64())})
    table = pa.table([list(weights), list(weights.values())], schema)
    return broadcast(train_df.sparkSession.createDataFrame(table))
