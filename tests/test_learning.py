"""Test the machine learning models, evaluating predictions on holdout data."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import try_instant
from airmart.learning import anomalies, forecast, imputation, regimes
from airmart.operators import curation
from airmart.sources.dataset import state_events
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    event,
    run_reference_sql,
    frame,
    make_clean_positions,
    collect_records,
    collect_tuples,
)

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def events(spark, medium_tables):
    return state_events(spark, medium_tables)


@pytest.fixture(scope="module")
def clean(medium_tables):
    return run_reference_sql("clean_positions", medium_tables)


@pytest.fixture(scope="module")
def held_out_after(clean):
    return max(row["observed_at"] for row in clean) - DAY


def replace_values_after(events_df, cutoff, column_name, value):
    return events_df.withColumn(
        column_name,
        F.when(try_instant(col("observed_at")) > cutoff, value).otherwise(
            col(column_name)
        ),
    )


def test_regime_clusters_are_compact_and_converged(events, clean):
    features = np.array(
        [[row[name] for name in regimes.FEATURES] for row in clean], dtype=float
    )
    features = features[np.isfinite(features).all(axis=1)]
    clusters = collect_records(
        regimes.cluster_regimes(curation.clean_events(events)).orderBy("regime")
    )
    centroids = np.array(
        [[row[name] for name in regimes.FEATURES.values()] for row in clusters]
    )
    scaled_features, centroids = (
        (matrix - features.mean(axis=0)) / features.std(axis=0)
        for matrix in (features, centroids)
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    assert [row["regime"] for row in clusters] == [1, 2, 3, 4, 5]
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert squared_distances.min(axis=1).sum() <= 0.35 * (scaled_features**2).sum()
    for index, row in enumerate(clusters):
        cluster_mask = squared_distances.argmin(axis=1) == index
        assert row["position_events"] == cluster_mask.sum()
        assert row["within_ss"] == pytest.approx(
            squared_distances[cluster_mask, index].sum()
        )
        assert (
            np.linalg.norm(
                scaled_features[cluster_mask].mean(axis=0) - centroids[index]
            )
            <= 0.1
        )


def test_regime_clustering_handles_constant_features_and_few_distinct_points(spark):
    synthetic_events = [
        event(baro_altitude=altitude) for altitude in (100.0, 100.0, 900.0)
    ] + [event(vertical_rate=NAN)]
    clusters_df = regimes.cluster_regimes(make_clean_positions(spark, synthetic_events))
    assert clusters_df.count() == 5
    nonempty_clusters = collect_tuples(
        clusters_df.filter("position_events > 0"),
        "centre_altitude_m",
        "centre_speed_kmh",
        "position_events",
    )
    assert np.array(sorted(nonempty_clusters)) == pytest.approx(
        np.array([(100, 360, 2), (900, 360, 1)])
    )


def test_extreme_vertical_rate_forms_singleton_cluster(spark):
    synthetic_events = [
        event(baro_altitude=300.0 * step, velocity=7.0 * step) for step in range(40)
    ]
    clusters_df = regimes.cluster_regimes(
        make_clean_positions(spark, [*synthetic_events, event(vertical_rate=1e200)])
    )
    assert clusters_df.filter("position_events > 0").count() == 5
    assert collect_tuples(
        clusters_df.filter("position_events = 1"), "centre_vertical_rate"
    ) == [(pytest.approx(1e200),)]


def test_on_ground_prediction_is_accurate_on_holdout_without_leakage(
    events, medium_tables, held_out_after
):
    expected = [
        {
            "icao24": row["icao24"],
            "observed_at": row["observed_at"],
            "role": "missing" if row["on_ground"] is None else "holdout",
            "on_ground": row["on_ground"],
        }
        for row in run_reference_sql("deduplicate_positions", medium_tables)
        if row["on_ground"] is None or row["observed_at"] > held_out_after
    ]
    predictions_df = imputation.predict_on_ground(curation.clean_events(events))
    assert_same_rows(predictions_df.select(*expected[0]), expected)

    rows = collect_records(predictions_df)
    assert all(0 <= row["ground_probability"] <= 1 for row in rows)
    assert all(
        row["predicted_on_ground"] == (row["ground_probability"] >= 0.5) for row in rows
    )
    recalls = [
        fmean(
            row["predicted_on_ground"] == label
            for row in rows
            if row["on_ground"] == label
        )
        for label in (0, 1)
    ]
    assert fmean(recalls) >= 0.85

    perturbed_df = imputation.predict_on_ground(
        curation.clean_events(
            replace_values_after(events, held_out_after, "on_ground", True)
        )
    )
    assert_same_rows(
        perturbed_df.select("ground_probability"),
        predictions_df.select("ground_probability"),
    )


def test_speed_imputation_beats_median_on_holdout_without_leakage(
    events, medium_tables, clean, held_out_after
):
    estimates_df = imputation.estimate_missing_velocity(events)
    rows = collect_records(estimates_df)
    holdout = [row for row in rows if row["role"] == "holdout"]
    invalid_velocity_rows = [
        row
        for row in run_reference_sql("rejected_positions", medium_tables)
        if row["rejection_reason"] == "invalid_velocity"
    ]
    assert len(holdout) == sum(row["observed_at"] > held_out_after for row in clean)
    assert [row["speed_kmh"] for row in rows if row["role"] == "missing"] == [
        None
    ] * len(invalid_velocity_rows)
    assert all(0 <= row["estimated_speed_kmh"] <= 1400 for row in rows)

    training_median = median(
        row["speed_kmh"] for row in clean if row["observed_at"] <= held_out_after
    )
    model_mae = fmean(
        abs(row["estimated_speed_kmh"] - row["speed_kmh"]) for row in holdout
    )
    assert (
        model_mae
        <= fmean(abs(training_median - row["speed_kmh"]) for row in holdout) / 2
    )

    zeroed_velocity = F.when(col("velocity").between(0, 388.89), 0.0).otherwise(
        col("velocity")
    )
    perturbed_df = imputation.estimate_missing_velocity(
        replace_values_after(events, held_out_after, "velocity", zeroed_velocity)
    )
    assert_same_rows(
        perturbed_df.select("estimated_speed_kmh"),
        estimates_df.select("estimated_speed_kmh"),
    )


def test_imputation_keeps_incomplete_rows_with_zero_or_one_training_row(spark):
    recent_events = [
        event(on_ground=None, vertical_rate=NAN),
        event(1, vertical_rate=None),
    ]
    for training_events in ([], [event(-100_000)]):
        predictions_df = imputation.predict_on_ground(
            make_clean_positions(spark, training_events + recent_events)
        )
        estimates_df = imputation.estimate_missing_velocity(
            frame(spark, training_events + recent_events)
        )
        assert (
            predictions_df.filter(col("ground_probability").between(0, 1)).count() == 2
        )
        assert (
            estimates_df.filter(col("estimated_speed_kmh").between(0, 1400)).count()
            == 2
        )


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(events, clean):
    aircraft_by_hour_band = defaultdict(set)
    for row in clean:
        aircraft_by_hour_band[
            row["observed_at"].replace(minute=0, second=0, microsecond=0),
            row["altitude_band"],
        ].add(row["icao24"])
    latest_hour = max(hour for hour, _ in aircraft_by_hour_band)

    rows = collect_tuples(
        forecast.forecast_hourly_traffic(curation.clean_events(events)), "*"
    )
    assert sorted(row[0] for row in rows) == sorted(
        [latest_hour - timedelta(hours=offset) for offset in range(24)] * 4
    )
    for hour, band, actual, naive, predicted in rows:
        assert (actual, naive) == (
            len(aircraft_by_hour_band[hour, band]),
            len(aircraft_by_hour_band[hour - DAY, band]),
        )
        assert 0 <= predicted < math.inf
    naive_mae, model_mae = (
        fmean(abs(row[2] - row[index]) for row in rows) for index in (3, 4)
    )
    assert model_mae <= 1.1 * naive_mae + 0.25


def test_forecast_learns_daily_seasonality_without_leakage(spark):
    daily_fleets = ["ab", "ab", "ab", "ab", "abcdefghi"]
    noon_events = [
        event((day + 0.5) * 86400, icao24=aircraft)
        for day, fleet in enumerate(daily_fleets)
        for aircraft in fleet
    ]
    forecast_df = forecast.forecast_hourly_traffic(
        make_clean_positions(spark, noon_events)
    )
    assert collect_tuples(forecast_df.filter("forecast_aircraft > 0"), "*") == [
        (at(4.5 * 86400), "medium", 9, 2, pytest.approx(2))
    ]


def test_forecast_uses_full_history_but_ignores_epoch_outlier(spark):
    def forecast_noon_traffic(*extra_events):
        noon_events = [
            event((day + 0.5) * 86400, icao24=aircraft)
            for day in range(80)
            for aircraft in "abc"[: 1 + 2 * (day % 2)]
        ]
        forecast_df = forecast.forecast_hourly_traffic(
            make_clean_positions(spark, [*noon_events, *extra_events])
        )
        return forecast_df.agg(F.max("forecast_aircraft")).first()[0]

    baseline = forecast_noon_traffic()
    assert forecast_noon_traffic(event(8.5 * 86400, icao24="d")) > baseline + 0.001
    assert forecast_noon_traffic(
        event(observed_at="1970-01-01T12:00:00Z")
    ) == pytest.approx(baseline)


def test_rarity_distinguishes_extreme_from_high_vertical_rate(spark):
    scores_df = anomalies.score_anomalies(
        make_clean_positions(
            spark, [*[event(vertical_rate=40.0)] * 9, event(vertical_rate=4000.0)]
        )
    )
    assert set(collect_tuples(scores_df, "vertical_rate", "rarity")) == {
        (40.0, 1.0),
        (4000.0, 0.1),
    }


def test_multivariate_outliers_are_flagged_as_anomalies(spark, events, clean):
    # Synthetic anomalies: each value is within its valid range, but the combination is impossible.
    injected_anomalies = [
        event(icao24="fault", on_ground=True, baro_altitude=0.0, velocity=300.0),
        event(icao24="fault", baro_altitude=12000.0, velocity=2.0, vertical_rate=25.0),
        event(icao24="fault", baro_altitude=300.0, velocity=380.0),
    ]
    scores = collect_records(
        anomalies.score_anomalies(
            curation.clean_events(events.union(frame(spark, injected_anomalies)))
        )
    )
    assert len(scores) == len(clean) + len(injected_anomalies)
    assert [row["is_anomaly"] for row in scores if row["icao24"] == "fault"] == [
        True
    ] * len(injected_anomalies)
    assert fmean(row["is_anomaly"] for row in scores) <= 0.002
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
