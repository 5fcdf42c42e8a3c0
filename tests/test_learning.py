"""Tests for ML models and sketches, covering holdout accuracy and data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest

from kickstand.learning import duration, forecast, rider_type, usage_clusters
from kickstand.models.project import Models
from kickstand.storage.scratch import materialize
from tests.builders import make_df
from tests.compare import ExpectedResults, assert_same_rows
from tests.outcomes import EMPTY, MESSY, SAMPLE, parametrize_queries

QUERIES_WITHOUT_SQL = (
    "rider_type_model",
    "trip_duration_model",
    "station_demand_forecast",
    "station_usage_clusters",
    "approx_distinct_routes",
)


def get_holdout_start_date(expected, n_dates):
    return sorted(expected.rows("fct_trips", "DISTINCT trip_date"))[-n_dates][0]


def read_quality_metrics(outcome, model_name):
    return outcome.store.read(f"{model_name}_quality").first()


@pytest.fixture(scope="module")
def messy_fact(spark, messy_dir):
    return materialize(Models(spark, messy_dir).fct_trips)


@parametrize_queries(QUERIES_WITHOUT_SQL, EMPTY)
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_queries(QUERIES_WITHOUT_SQL, MESSY)
def test_messy_input_returns_finite_values(outcome):
    assert outcome.rows and np.isfinite([row[-1] for row in outcome.rows]).all()


@parametrize_queries("rider_type_model", SAMPLE)
def test_rider_type_model_meets_auc_threshold(outcome):
    expected = outcome.expected
    cutoff = get_holdout_start_date(expected, 14)
    trips = expected.rows("fct_trips", "ride_id, started_at, user_type")
    rows = outcome.rows
    holdout_trips = [
        t for t in trips if t[1].date() >= cutoff and t[2] in ("member", "casual")
    ]
    assert_same_rows([row[:3] for row in rows], holdout_trips)

    scores = pd.Series([row.p_casual for row in rows])
    is_casual = np.array([row.user_type == "casual" for row in rows])
    auc = (scores.rank()[is_casual].mean() - (is_casual.sum() + 1) / 2) / (
        ~is_casual
    ).sum()
    assert scores.between(0, 1).all() and auc > 0.78
    assert read_quality_metrics(
        outcome, rider_type.NAME
    ).area_under_roc == pytest.approx(auc, abs=1e-3)


@parametrize_queries("trip_duration_model", SAMPLE)
def test_duration_model_halves_median_baseline_mae(outcome):
    expected = outcome.expected
    cutoff = get_holdout_start_date(expected, 14)
    columns = "ride_id, started_at, trip_duration_minutes, trip_distance_km"
    trips = [
        row[:3] for row in expected.rows("fct_trips", columns) if row[3] is not None
    ]
    rows = outcome.rows
    assert_same_rows(
        [row[:3] for row in rows], [t for t in trips if t[1].date() >= cutoff]
    )

    train_median = median(
        minutes for _, started_at, minutes in trips if started_at.date() < cutoff
    )
    mae = fmean(abs(row.predicted_minutes - row.trip_duration_minutes) for row in rows)
    baseline_mae = fmean(abs(train_median - row.trip_duration_minutes) for row in rows)
    assert mae < 0.5 * baseline_mae
    assert read_quality_metrics(outcome, duration.MODEL_NAME) == pytest.approx(
        (len(rows), mae, baseline_mae)
    )


@pytest.mark.parametrize(
    ("score", "answer", "other_answer", "bounds"),
    [
        (
            rider_type.score_rider_types,
            "user_type",
            "replace(user_type, 'member', 'casual')",
            (0, 1),
        ),
        (duration.predict_durations, "trip_duration_minutes", "1D", (1, 120)),
    ],
)
def test_predictions_ignore_ride_ids_and_holdout_labels(
    store, messy_dir, messy_fact, score, answer, other_answer, bounds
):
    cutoff = get_holdout_start_date(ExpectedResults(messy_dir), 5)
    altered_fact = messy_fact.selectExpr(
        f"* EXCEPT (ride_id, {answer})",
        "'same' AS ride_id",
        f"if(trip_date >= '{cutoff}', {other_answer}, {answer}) AS {answer}",
    )
    original_predictions, altered_predictions = (
        [row[1::2] for row in score(store, df, 5).collect()]
        for df in (messy_fact, altered_fact)
    )
    assert_same_rows(original_predictions, altered_predictions)
    assert all(
        bounds[0] <= prediction <= bounds[1] for _, prediction in original_predictions
    )


@pytest.mark.parametrize(
    "score", [rider_type.score_rider_types, duration.predict_durations]
)
@pytest.mark.parametrize("n_held_out", [5, 99])
def test_scoring_handles_constant_labels_and_empty_training_set(
    store, messy_fact, score, n_held_out
):
    constant_label_trips = messy_fact.where(
        "user_type = 'member' AND trip_duration_minutes = 15"
    )
    predictions = [
        row[-1] for row in score(store, constant_label_trips, n_held_out).collect()
    ]
    assert predictions and np.isfinite(predictions).all()


@parametrize_queries("station_demand_forecast", SAMPLE)
def test_forecast_beats_seasonal_naive_baseline(outcome):
    expected = outcome.expected
    cutoff = get_holdout_start_date(expected, 7)
    columns = "station_id, trip_date, departures"
    departures = Counter(
        {
            (key, day): n
            for key, day, n in expected.rows("station_daily_net_flow", columns)
        }
    )
    stations = {key for (key, day), n in departures.items() if n and day < cutoff}
    holdout_dates = {day for _, day in departures if day >= cutoff}
    rows = outcome.rows
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, d, departures[s, d]) for s in stations for d in holdout_dates],
    )

    mae = fmean(abs(predicted - actual) for *_, actual, predicted in rows)
    baseline_mae = fmean(
        abs(departures[key, day - timedelta(7)] - actual)
        for key, day, actual, _ in rows
    )
    assert (
        mae < 0.9 * baseline_mae and min(row.predicted_departures for row in rows) >= 0
    )
    assert read_quality_metrics(outcome, forecast.NAME) == pytest.approx(
        (len(rows), mae, baseline_mae)
    )


def test_forecast_ignores_outlier_day_and_future_data(spark, store):
    days = [datetime(2025, 5, day).date() for day in (5, 6, 7, 8, 9, 10)]
    volumes = zip(days, (10, 10, 2, 10, 999, 999))
    rows = [
        (key, day, share * n)
        for day, n in volumes
        for key, share in (("a", 1), ("b", 3))
    ]
    daily_flow = make_df(
        spark, "station_id string, trip_date date, departures bigint", rows
    )
    forecasts = forecast.backtest_forecast(
        store, daily_flow, daily_flow.select("trip_date").distinct(), 2
    )
    expected = [
        (key, day, n) for day in days[4:] for key, n in (("a", 10.0), ("b", 30.0))
    ]
    assert_same_rows(forecasts.drop("departures"), expected)


@parametrize_queries("station_usage_clusters", SAMPLE)
def test_clusters_are_compact_and_centroids_are_saved(outcome):
    profiles = {}
    for station_id, event_at, delta in outcome.expected.rows(
        "station_visits", "station_id, event_at, delta"
    ):
        profiles.setdefault(station_id, np.zeros(48))[
            event_at.hour + 24 * (delta > 0)
        ] += 1
    rows = outcome.rows
    eligible_stations = [
        (key, int(counts.sum()))
        for key, counts in profiles.items()
        if counts.sum() >= 50
    ]
    assert_same_rows([row[:2] for row in rows], eligible_stations)

    points = np.array([profiles[row.station_id] / row.n_events for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).all()
    assert (assigned_distances**2).sum() < 0.8 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = (
        outcome.store.read(usage_clusters.CENTROIDS_TABLE)
        .orderBy("cluster_id")
        .collect()
    )
    assert np.array([row.centre for row in saved_centroids]) == pytest.approx(centroids)


@pytest.mark.parametrize("n_shapes", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, store, n_shapes):
    hours = [0] * 30 + list(range(n_shapes))
    rows = [
        (f"s{i}", datetime(2025, 5, 5, hour), False) for i, hour in enumerate(hours)
    ]
    events = make_df(
        spark, "station_id string, event_at timestamp_ntz, is_arrival boolean", rows
    )
    clusters = usage_clusters.cluster_stations(
        store, usage_clusters.build_usage_profiles(events, 1)
    )
    assert {(row.cluster_id, row.distance) for row in clusters.collect()} == {
        (i, 0) for i in range(n_shapes)
    }


@parametrize_queries("approx_distinct_routes", MESSY, SAMPLE)
def test_approx_distinct_counts_are_within_tolerance(outcome):
    exact = outcome.expected.rows("exact_distinct_counts")
    estimates = {row[:3]: row[3:] for row in outcome.rows}
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.03, abs=2) for row in exact
    }
