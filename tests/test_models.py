"""Tests that models beat their baselines on held-out rows and handle very small datasets."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from casario.market.trends import fixed_effects_index, repeat_price_index
from casario.models.delisting import score_delisting
from casario.models.forecast import forecast, forecast_region_prices, weekly_medians
from casario.models.price import score_prices, train_price_models
from casario.models.region import place_listings
from casario.models.regression import Regressions
from casario.models.segments import segment_listings
from casario.models.size import estimate_sizes
from casario.sinks.scratch import materialize
from casario.sinks.table import Table
from casario.sources.archive import collect_crawl_dates, read_page_records
from tests.builders import (
    flat,
    make_archive_df,
    monday_of_week,
    record_row,
    collect_sorted,
    make_df,
)
from tests.compare import query_shared_tables


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _median_relative_error(predicted, actual) -> float:
    return (predicted / actual - 1).abs().median()


def _read_metrics(spark, model_dir):
    return Table(spark, model_dir / "metrics").read().first()


def _make_records_df(spark, *listings):
    return make_archive_df(
        spark,
        "page_records",
        [record_row(*indexed_listing) for indexed_listing in enumerate(listings)],
    )


def test_price_models_beat_regional_baseline_and_score_after_reload(
    spark, large_archive, tmp_path
):
    records_df = read_page_records(spark, large_archive)
    predictions = _to_pandas(train_price_models(records_df, tmp_path))
    regional_price_per_sqm = (
        (predictions.price / predictions["size"])
        .groupby(predictions.region, dropna=False)
        .transform("median")
    )
    error = _median_relative_error(predictions.predicted_price, predictions.price)
    baseline_error = _median_relative_error(
        regional_price_per_sqm * predictions["size"], predictions.price
    )
    assert error < 0.8 * baseline_error
    assert _read_metrics(spark, tmp_path) == pytest.approx(
        (len(predictions), error, baseline_error, 0), rel=0.02
    )

    scores = _to_pandas(score_prices(records_df, tmp_path))
    assert (
        len(scores) == len(predictions)
        and _median_relative_error(scores.predicted_price, scores.price) < error
    )


def test_regression_matches_closed_form_solution_with_separate_location_effects(spark):
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6_000, 2))
    location_effects = rng.uniform(-0.2, 0.2, 2_000).repeat(3)
    target = 8 + features @ [0.2, -0.1] + location_effects
    training_df = make_df(
        spark,
        "id int, model bigint, group string, target double, features array<double>, "
        "places array<int>",
        [(i, 0, None, target[i], features[i], [i // 3]) for i in range(len(target))],
    )
    model = Regressions.fit(training_df)

    design_matrix = np.column_stack([np.ones(len(target)), features])
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0, 1, 1]), design_matrix.T @ target
    )
    residual_sums = (
        (target - design_matrix @ weights).reshape(-1, 3).sum(axis=1).repeat(3)
    )
    actual = [
        estimate
        for _, estimate in collect_sorted(
            model.predict(training_df, ["id"]), "id", "estimate"
        )
    ]
    assert actual == pytest.approx(
        design_matrix @ weights + residual_sums / 6, abs=1e-9
    )


@pytest.mark.parametrize("train", [score_delisting, segment_listings])
def test_training_raises_if_not_converged(
    spark, sample_archive, tmp_path, monkeypatch, train
):
    monkeypatch.setattr(f"{train.__module__}.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        train(read_page_records(spark, sample_archive), tmp_path)


def test_own_price_and_title_do_not_leak_into_price_prediction(spark, tmp_path):
    def predict(price: int) -> float:
        other_listings = [
            flat(i, 150_000 + 1_000 * i, f"{30 + i}m²") for i in range(2, 40)
        ]
        records_df = _make_records_df(
            spark, flat(1, price, name=f"Por R$ {price}"), *other_listings
        )
        predictions_df = train_price_models(records_df, tmp_path / str(price))
        return predictions_df.where("listing_id = 1").first().predicted_price

    assert predict(100_000) == pytest.approx(predict(900_000))


def test_size_model_beats_median_baseline(spark, large_archive, tmp_path):
    predictions = _to_pandas(
        estimate_sizes(read_page_records(spark, large_archive), tmp_path)
    )
    error = _median_relative_error(predictions.predicted_size, predictions["size"])
    baseline_error = _median_relative_error(
        predictions["size"].median(), predictions["size"]
    )
    assert predictions["size"].isna().any() and (predictions.predicted_size > 0).all()
    assert error < 0.5 * baseline_error
    assert _read_metrics(spark, tmp_path)[1:] == pytest.approx(
        (error, baseline_error, 0), rel=0.02
    )


def test_own_size_does_not_leak_into_size_prediction(spark, tmp_path):
    records_df = _make_records_df(
        spark, flat(1, size="40m²"), flat(2, size="--m²"), flat(3, size="1 a 9m²")
    )
    actual = collect_sorted(
        estimate_sizes(records_df, tmp_path), "listing_id", "size", "predicted_size"
    )
    assert actual == [
        (1, 40, None),
        (2, None, pytest.approx(40)),
        (3, None, pytest.approx(40)),
    ]
    assert _read_metrics(spark, tmp_path).by_plain_mean >= 1


def test_regions_are_predicted_from_addresses(spark, large_archive, tmp_path):
    predictions = _to_pandas(
        place_listings(read_page_records(spark, large_archive), tmp_path)
    )
    labelled = predictions.dropna(subset="region")
    accuracy = (labelled.predicted_region == labelled.region).mean()
    assert accuracy > 0.9 and predictions.predicted_region.notna().all()
    assert _read_metrics(spark, tmp_path).held_out_accuracy == pytest.approx(accuracy)


def test_own_region_does_not_leak_into_region_prediction(spark, tmp_path):
    rows = [
        record_row(listing_id, flat(listing_id), region=region)
        for listing_id, region in [(1, "sul"), (2, "")]
    ]
    predictions_df = place_listings(
        make_archive_df(spark, "page_records", rows), tmp_path
    )
    assert collect_sorted(predictions_df) == [(1, "sul", None), (2, None, "sul")]


def test_delisting_scores_beat_random_auc_and_are_calibrated(
    spark, large_archive, tmp_path
):
    scores = _to_pandas(
        score_delisting(read_page_records(spark, large_archive), tmp_path)
    )
    delisted_scores, active_scores = (
        scores.probability[scores.is_gone == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(delisted_scores[:, None] - active_scores).mean() + 1) / 2
    assert auc > 0.55 and abs(scores.probability.mean() - scores.is_gone.mean()) < 0.02
    assert _read_metrics(spark, tmp_path).held_out_auc == pytest.approx(auc, abs=0.001)


def test_last_crawl_does_not_leak_into_delisting_scores(spark, tmp_path):
    rng = random.Random(4)
    history = [
        (listing_id, week)
        for week in range(4)
        for listing_id in range(1, 40)
        if rng.random() < 0.8
    ]

    def score(active_ids: range) -> dict[int, float]:
        observations = history + [(listing_id, 4) for listing_id in active_ids]
        rows = [
            record_row(
                100 * week + listing_id, flat(listing_id, 9_000 * listing_id), week
            )
            for listing_id, week in observations
        ]
        scores_df = score_delisting(
            make_archive_df(spark, "page_records", rows),
            tmp_path / str(len(active_ids)),
        )
        assert all(
            row.is_gone == (row.listing_id not in active_ids)
            for row in scores_df.collect()
        )
        return dict(collect_sorted(scores_df, "listing_id", "probability"))

    assert score(range(1, 5)) == pytest.approx(score(range(1, 35)))


def test_segments_have_lower_inertia_than_price_quantile_bins(
    spark, large_archive, tmp_path
):
    assignments = _to_pandas(
        segment_listings(read_page_records(spark, large_archive), tmp_path)
    )
    assignments = assignments.sort_values(["price", "listing_id"], ignore_index=True)
    log_features = np.log(assignments[["price", "size"]])
    points = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(assignments.segment).mean().to_numpy()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        len(centroids) == 6 and (nearest_centroid == assignments.segment).mean() > 0.98
    )
    assert compute_inertia(assignments.segment) < 0.6 * compute_inertia(
        assignments.index * 6 // len(assignments)
    )
    saved_counts = collect_sorted(
        Table(spark, tmp_path / "segments").read(), "segment", "listings"
    )
    assert dict(saved_counts) == assignments.segment.value_counts().to_dict()


def test_identical_listings_share_a_segment(spark, tmp_path):
    assignments_df = segment_listings(
        _make_records_df(spark, *map(flat, range(1, 9))), tmp_path
    )
    assert collect_sorted(assignments_df, "segment") == [(0,)] * 8


@pytest.mark.parametrize(
    ("train", "sightings", "is_sound"),
    [
        (train_price_models, "measured", "predicted_price BETWEEN 1e-9 AND 1e18"),
        (estimate_sizes, "priced", "predicted_size BETWEEN 1e-9 AND 1e18"),
        (place_listings, "numbered", "predicted_region IS NOT NULL"),
        (segment_listings, "measured", "segment BETWEEN 0 AND 5"),
    ],
)
def test_every_eligible_listing_gets_valid_prediction_on_dirty_data(
    spark, dirty_archive, tmp_path, train, sightings, is_sound
):
    valid_df = train(read_page_records(spark, dirty_archive), tmp_path).where(is_sound)
    listing_ids_sql = f"SELECT DISTINCT listing_id FROM {sightings}"
    assert collect_sorted(valid_df, "listing_id") == sorted(
        query_shared_tables(dirty_archive, listing_ids_sql)
    )


def test_forecast_intervals_cover_held_out_crawls(spark, large_archive):
    series_df = materialize(weekly_medians(read_page_records(spark, large_archive)))
    training_df = series_df.where(
        col("crawl_date") < collect_crawl_dates(series_df)[-3]
    )
    forecasts = _to_pandas(
        forecast(training_df, crawls=3).join(series_df, ["region", "crawl_date"])
    )
    assert (
        len(forecasts) > 100
        and _median_relative_error(forecasts.price_per_sqm, forecasts["median"]) < 0.03
    )
    assert forecasts["median"].between(forecasts.lower, forecasts.upper).mean() > 0.9
    assert (forecasts.upper / forecasts.lower).median() < 1.2


def test_forecast_extrapolates_constant_growth_rate(spark):
    points = [
        ("sul", monday_of_week(week), 1_000 * 1.02**week) for week in (0, 1, 3, 4)
    ]
    series_df = make_df(spark, "region string, crawl_date date, median double", points)
    actual = collect_sorted(
        forecast(series_df, crawls=2), "crawl_date", "price_per_sqm"
    )
    assert actual == [
        (monday_of_week(week), pytest.approx(1_000 * 1.02**week)) for week in (5, 6)
    ]


def test_every_region_gets_valid_forecast_on_dirty_data(spark, dirty_archive):
    forecasts = forecast_region_prices(spark, dirty_archive).collect()
    regions = query_shared_tables(dirty_archive, "SELECT DISTINCT region FROM measured")
    assert len(forecasts) == 4 * len(regions)
    assert all(
        0 < row.lower <= row.price_per_sqm <= row.upper < math.inf for row in forecasts
    )


@pytest.mark.parametrize("archive", ["sample_archive", "dirty_archive"])
def test_repeat_price_index_matches_least_squares_solution(spark, request, archive):
    archive = request.getfixturevalue(archive)
    latest_prices_sql = (
        "SELECT DISTINCT ON (listing_id, crawl_date) listing_id, crawl_date, ln(price) "
        "FROM priced ORDER BY fetched_at DESC, record_id DESC"
    )
    observations = pd.DataFrame(
        query_shared_tables(archive, latest_prices_sql),
        columns=["listing", "crawl", "price"],
    )
    crawl_dummies = pd.get_dummies(observations.crawl)
    design_matrix = np.hstack(
        [crawl_dummies.iloc[:, 1:], pd.get_dummies(observations.listing)]
    ).astype(float)
    effects = [0, *np.linalg.lstsq(design_matrix, observations.price)[0]]
    assert collect_sorted(repeat_price_index(spark, archive)) == [
        (
            crawl_date,
            crawl_dummies[crawl_date].sum(),
            pytest.approx(100 * math.exp(effect), rel=1e-9),
        )
        for crawl_date, effect in zip(crawl_dummies, effects)
    ]


def test_index_is_null_for_crawls_disconnected_from_base_crawl(spark):
    observations = [
        (1, 0, 100),
        (1, 3, 110),
        (2, 3, 220),
        (2, 1, 100),
        (3, 2, 100),
        (3, 4, 100),
    ]
    rows = [
        record_row(10 * listing_id + week, flat(listing_id, price), week)
        for listing_id, week, price in observations
    ]
    actual = collect_sorted(
        fixed_effects_index(make_archive_df(spark, "page_records", rows))
    )
    assert [index for *_, index in actual] == pytest.approx([100, 50, None, 110, None])
