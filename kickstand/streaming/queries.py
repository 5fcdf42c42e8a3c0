"""Replay the raw tables in ``source_dir`` through one streaming job and return its stored output.

To process live data instead, pass the same job to ``runner.start`` with ``runner.follow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.models.project import Models
from kickstand.storage.store import Store
from kickstand.streaming.feed import FeedChanges
from kickstand.streaming.runner import replay
from kickstand.streaming.stations import HourlyFlow, IdlePeriods, SwingAlerts
from kickstand.streaming.trips import DailyRideCounts, TripIngest


def stream_trip_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest trips into a typed table, deduplicating redelivered rows."""
    return replay(TripIngest(), source_dir, Store(spark, output_dir))


def stream_daily_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily ride counts, handling late and corrected rides."""
    return replay(DailyRideCounts(), source_dir, Store(spark, output_dir))


def stream_station_hourly_flow(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each station's hourly departures, arrivals and net flow."""
    job = HourlyFlow(Models(spark, source_dir).aliases)
    return replay(job, source_dir, Store(spark, output_dir))


def stream_swing_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when the daily range (swing) of a station's bike count first exceeds its capacity."""
    models = Models(spark, source_dir)
    job = SwingAlerts(models.aliases, models.listed_stations)
    return replay(job, source_dir, Store(spark, output_dir))


def stream_idle_spells(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect stations with no activity for at least a day, which may indicate an outage."""
    job = IdlePeriods(Models(spark, source_dir).aliases)
    return replay(job, source_dir, Store(spark, output_dir))


def stream_feed_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a change log of added, removed and resized stations from feed pulls."""
    return replay(FeedChanges(), source_dir, Store(spark, output_dir))
