"""Predict trip duration from features known at departure."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    median,
    rint,
    when,
)

from kickstand.analytics.imbalance import EVENING_RUSH, MORNING_RUSH
from kickstand.learning.holdout import report_metrics, split_by_date, save_model
from kickstand.rules import CASUAL, CLASSIC_BIKE, MAX_TRIP_MINUTES, MIN_TRIP_MINUTES
from kickstand.storage.store import Store

MODEL_NAME = "trip_duration_model"

# Distances outside this range are uninformative: the trip was a loop, or a coordinate is wrong.
_MIN_KM, _MAX_KM = 0.05, 50
_DEFAULT_DURATION_MINUTES = 12.0


def trip_features() -> Column:
    """Build a trip's feature array from its distance, bike type, rider type and departure time."""
    km = col("trip_distance_km")
    is_loop = (km < _MIN_KM) | col("is_round_trip").eqNullSafe(True)
    has_valid_distance = ~is_loop & (km <= _MAX_KM)
    log_km = when(has_valid_distance, rint(log(km + 0.3) * 100) / 100).otherwise(0.0)
    is_casual = col("user_type").eqNullSafe(CASUAL)
    is_classic = col("rideable_type").eqNullSafe(CLASSIC_BIKE)
    features = (
        log_km,
        log_km * log_km,
        is_loop,
        has_valid_distance,
        is_casual,
        is_classic,
        is_casual & is_loop,
        is_classic & has_valid_distance,
        col("is_weekend"),
        ~col("is_weekend") & col("trip_hour").isin(*MORNING_RUSH, *EVENING_RUSH),
    )
    return array(*(feature.cast("double") for feature in features))


def predict_durations(store: Store, fact: DataFrame, n_held_out: int = 14) -> DataFrame:
    """Train and save a linear regression, and return held-out trips with ``predicted_minutes``.

    The label is log duration, so the model predicts the typical trip and is robust to very long
    ones. Trips with identical features are aggregated into one weighted example.
    """
    unused_cols = ("ended_at", "day_of_week", "start_station_id", "end_station_id")
    split = split_by_date(fact.drop(*unused_cols), n_held_out)
    minutes = col("trip_duration_minutes")
    has_distance = isnotnull("trip_distance_km")
    train_df = split.training.filter(has_distance)
    test_df = split.held_out.filter(has_distance)

    if train_df.isEmpty():
        scored = test_df.withColumn("predicted_minutes", lit(_DEFAULT_DURATION_MINUTES))
        path = None
    else:
        estimator = LinearRegression(
            solver="normal", regParam=1e-4, weightCol="n_trips"
        )
        examples = (
            train_df.groupBy(trip_features().alias("traits"))
            .agg(avg(log(minutes)).alias("label"), count("*").alias("n_trips"))
            .withColumn("features", array_to_vector(col("traits")))
        )
        model, path = save_model(store, MODEL_NAME, estimator.fit(examples))
        clamped_minutes = least(
            greatest(exp("prediction"), lit(MIN_TRIP_MINUTES)), lit(MAX_TRIP_MINUTES)
        )
        test_features = test_df.withColumn("features", array_to_vector(trip_features()))
        scored = model.transform(test_features).withColumn(
            "predicted_minutes", clamped_minutes
        )

    baseline = train_df.agg(median(minutes)).scalar()
    metrics = scored.withColumn("baseline", baseline).agg(
        count("*").alias("n_trips"),
        avg(F.abs(col("predicted_minutes") - minutes)).alias("mean_absolute_error"),
        avg(F.abs(col("baseline") - minutes)).alias("baseline_error"),
    )
    report_metrics(store, MODEL_NAME, metrics, path)
    return scored.select("ride_id", "started_at", minutes, "predicted_minutes")
