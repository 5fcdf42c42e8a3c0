"""Queries that each train one model on the raw tables in ``source_dir``.

Models and their holdout metrics are saved to the store in ``output_dir``, or to a new store on
shared storage if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.learning.duration import predict_durations
from kickstand.learning.forecast import backtest_forecast
from kickstand.learning.rider_type import score_rider_types
from kickstand.learning.usage_clusters import cluster_stations, build_usage_profiles
from kickstand.models.project import Models
from kickstand.storage.store import Store


def station_usage_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by hourly usage, with their distance to the centroid."""
    profiles = build_usage_profiles(Models(spark, source_dir).station_events)
    return cluster_stations(Store(spark, output_dir), profiles)


def rider_type_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict casual-rider probability for trips in the last 14 days, training on earlier trips."""
    return score_rider_types(
        Store(spark, output_dir), Models(spark, source_dir).fct_trips
    )


def trip_duration_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the duration of each trip in the last 14 days, training on earlier trips."""
    return predict_durations(
        Store(spark, output_dir), Models(spark, source_dir).fct_trips
    )


def station_demand_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's forecast and actual departures for the last seven loaded days."""
    models = Models(spark, source_dir)
    store = Store(spark, output_dir)
    return backtest_forecast(store, models.station_daily_net_flow, models.trip_dates)
