"""Aggregated data marts for dashboards and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, to_date

from kickstand.functions.clock import TRIP_SECONDS
from kickstand.functions.ratios import rounded_ratio
from kickstand.models.endpoints import activity, flow_sums, net_flow
from kickstand.operators.lookup import Lookup

ROUTE_KEYS = ["start_station_id", "end_station_id"]

STATION_DEMAND_COLUMNS = (
    "station_id",
    "station_name",
    "lat",
    "lng",
    "capacity",
    "borough",
    "departures",
    "departures_member",
    "departures_casual",
    "arrivals",
    "arrivals_member",
    "arrivals_casual",
    "total_station_activity",
    "net_flow",
    "activity_per_dock",
    "net_flow_per_dock",
    "n_days",
    "avg_daily_station_activity",
    "avg_daily_net_flow",
    "avg_daily_activity_per_dock",
    "avg_daily_net_flow_per_dock",
    "avg_daily_net_flow_pct",
    "days_to_fill_or_drain",
    "peak_daily_accumulation",
    "peak_daily_drain",
    "peak_daily_accumulation_per_dock",
    "peak_daily_drain_per_dock",
    "max_daily_swing",
    "avg_daily_swing",
    "avg_daily_swing_to_capacity_pct",
)


def station_balance(
    stations: DataFrame, daily_flow: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute the station mart metrics that depend only on daily flows and capacity.

    Daily averages divide by the number of days the network had trips, including days on which the
    station was idle.
    """
    flows = daily_flow.groupBy("station_id").agg(
        *flow_sums(),
        F.sum(activity()).alias("total_station_activity"),
        F.sum(net_flow()).alias("net_flow"),
        F.max(net_flow()).alias("peak_daily_accumulation"),
        F.min(net_flow()).alias("peak_daily_drain"),
    )
    dock_days = "capacity * n_days"
    # Maps each output column to (numerator, denominator, decimal places).
    ratios = {
        "activity_per_dock": ("total_station_activity", "capacity", 1),
        "net_flow_per_dock": ("net_flow", "capacity", 1),
        "avg_daily_station_activity": ("total_station_activity", "n_days", 1),
        "avg_daily_net_flow": ("net_flow", "n_days", 1),
        "avg_daily_activity_per_dock": ("total_station_activity", dock_days, 2),
        "avg_daily_net_flow_per_dock": ("net_flow", dock_days, 2),
        "avg_daily_net_flow_pct": ("net_flow * 100", dock_days, 0),
        "peak_daily_accumulation_per_dock": ("peak_daily_accumulation", "capacity", 2),
        "peak_daily_drain_per_dock": ("peak_daily_drain", "capacity", 2),
    }
    # This metric is defined on the rounded average daily net flow, expressed here in tenths.
    days_to_fill_or_drain = rounded_ratio(
        "capacity * 10L", "rint(abs(avg_daily_net_flow) * 10)", 1
    )
    return (
        stations.join(flows, "station_id")
        .withColumn("n_days", dates.agg(count("*")).scalar())
        .withColumns({name: rounded_ratio(*ratio) for name, ratio in ratios.items()})
        .withColumn("days_to_fill_or_drain", days_to_fill_or_drain)
    )


def with_swing(balance: DataFrame, swing_stats: DataFrame) -> DataFrame:
    """Add each station's swing statistics and its mean swing as a percentage of capacity."""
    total_swing = "rint(avg_daily_swing * days_observed)"
    swing_pct = rounded_ratio(f"{total_swing} * 100", "capacity * days_observed", 1)
    stations = balance.join(swing_stats, "station_id", "left")
    return stations.withColumn("avg_daily_swing_to_capacity_pct", swing_pct)


def build_station_demand(
    balance: DataFrame,
    swing_stats: DataFrame,
    rider_flows: DataFrame,
    boroughs: DataFrame,
) -> DataFrame:
    """Build the main mart: demand, imbalance, daily peaks and swing per station and per dock."""
    return (
        with_swing(balance, swing_stats)
        .join(rider_flows.drop("departures", "arrivals"), "station_id", "left")
        .join(boroughs, "station_id", "left")
        .selectExpr(*STATION_DEMAND_COLUMNS)
    )


def _trip_measures() -> tuple[Column, ...]:
    avg_minutes = rounded_ratio(f"sum({TRIP_SECONDS})", "count(*) * 60", 2)
    return (
        count("*").alias("trip_count"),
        avg_minutes.alias("avg_duration_minutes"),
        F.round(avg("trip_distance_km"), 2).alias("avg_distance_km"),
    )


def aggregate_demand_by_time(trip_fact: DataFrame) -> DataFrame:
    """Aggregate trip count, mean duration and mean distance by weekday, hour and rider type."""
    return trip_fact.groupBy("day_of_week", "trip_hour", "is_weekend", "user_type").agg(
        *_trip_measures()
    )


def demand_by_date_hour(trip_fact: DataFrame) -> DataFrame:
    """Compute the ``aggregate_demand_by_time`` measures separately for each calendar date."""
    keys = ("trip_date", "trip_hour", "user_type", "day_of_week", "is_weekend")
    return trip_fact.groupBy(*keys).agg(*_trip_measures())


def filter_station_to_station_trips(trip_fact: DataFrame) -> DataFrame:
    """Return the trips that have both a start and an end station."""
    return trip_fact.filter(
        "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
    )


def aggregate_routes(trip_fact: DataFrame) -> DataFrame:
    """Aggregate trip count, mean duration and mean distance by origin-destination pair."""
    return (
        filter_station_to_station_trips(trip_fact)
        .groupBy(ROUTE_KEYS)
        .agg(*_trip_measures())
    )


def routes(trip_fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate route measures, then join the name and coordinates of both stations."""
    station_columns = ("station_id", "station_name", "lat", "lng")
    station_lookup = Lookup(stations.select(*station_columns), "station_id")
    route_stats = aggregate_routes(trip_fact)
    measures = [name for name in route_stats.columns if name not in ROUTE_KEYS]
    for prefix in ("start_", "end_"):
        route_stats = station_lookup.attach(
            route_stats, f"{prefix}station_id", prefix=prefix
        )
    return route_stats.select(
        *(prefix + name for prefix in ("start_", "end_") for name in station_columns),
        *measures,
    )


def count_daily_trips(staged_trips: DataFrame) -> DataFrame:
    """Count loaded trips by start date, before cleaning. Unparseable timestamps get a null date."""
    daily_groups = staged_trips.groupBy(to_date("started_at").alias("trip_date"))
    return daily_groups.agg(count("*").alias("trip_count"))


def count_daily_trips_from_summary(endpoint_days: DataFrame) -> DataFrame:
    """Compute ``count_daily_trips`` without scanning trips, by summing departures (one per trip)."""
    return endpoint_days.groupBy("trip_date").agg(
        F.sum("departures").alias("trip_count")
    )
