"""Departures and arrivals by station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, lit

from kickstand.functions.clock import hour_start
from kickstand.models.endpoints import (
    flow_counts,
    flow_sums,
    net_flow,
    explode_trip_ends,
)
from kickstand.operators.skew import split_duplicate_candidates
from kickstand.rules import MAX_NET_FLOW_RATE, RIDER_TYPES

_DIRECTION_FILTERS = {"departures": "NOT is_arrival", "arrivals": "is_arrival"}


def aggregate_rider_flows(
    trip_fact: DataFrame, *directions: str, is_stored: bool = False
) -> DataFrame:
    """Count each station's ``departures``, ``arrivals`` or both, in total and by rider type.

    Totals count rows, while the rider type columns count distinct rides, so a duplicate ride shows
    up as a difference between them. The deduplication key includes the ride id, which avoids skew
    from busy stations. If ``is_stored`` is set, the fact table is cheap to rescan, so duplicate
    candidates are flagged first and only those rides are shuffled.
    """
    trips = (
        split_duplicate_candidates(trip_fact, "ride_id").marked("may_repeat")
        if is_stored
        else trip_fact
    )
    endpoints = (
        explode_trip_ends(trips)
        .filter(" OR ".join(_DIRECTION_FILTERS[direction] for direction in directions))
        .filter("station_id IS NOT NULL")
    )
    count_exprs = []
    for direction in directions:
        direction_filter = _DIRECTION_FILTERS[direction]
        count_exprs.append(f"sum(if({direction_filter}, count, 0)) AS {direction}")
        count_exprs.extend(
            f"count(ride_id) FILTER (WHERE {direction_filter} AND user_type = '{rider_type}') {direction}_{rider_type}"
            for rider_type in RIDER_TYPES
        )
    if not is_stored:
        rides = endpoints.groupBy(
            "station_id", "is_arrival", "user_type", "ride_id"
        ).count()
        return rides.groupBy("station_id").agg(*map(expr, count_exprs))

    # A station's unique rides share one group. Each duplicate candidate gets its own group and
    # counts only once in the rider type columns.
    partial_counts = (
        endpoints.selectExpr(
            "*", "1L AS count", "if(may_repeat, ride_id, NULL) AS repeated_ride"
        )
        .groupBy("station_id", "repeated_ride")
        .agg(*map(expr, count_exprs))
    )
    total_exprs = []
    for name in partial_counts.drop("station_id", "repeated_ride").columns:
        n_rides = expr(f"if(repeated_ride IS NULL, {name}, least({name}, 1))")
        total_exprs.append(F.sum(name if name in directions else n_rides).alias(name))
    return partial_counts.groupBy("station_id").agg(*total_exprs)


def aggregate_daily_net_flow(usage: DataFrame) -> DataFrame:
    """Aggregate flows by station and day, attributing both endpoints to the trip's start date."""
    daily_flows = usage.groupBy("station_id", "trip_date").agg(*flow_sums())
    return daily_flows.withColumn("net_flow", net_flow())


def bike_type_balance(trip_fact: DataFrame) -> DataFrame:
    """Compare departures and arrivals by bike type and check the imbalance is within tolerance."""
    tolerances = create_map(
        *(lit(item) for pair in MAX_NET_FLOW_RATE.items() for item in pair)
    )
    rate = F.abs(net_flow()) / col("departures")
    max_rate = tolerances[col("rideable_type")]
    return (
        trip_fact.groupBy("rideable_type")
        .agg(
            count("start_station_id").alias("departures"),
            count("end_station_id").alias("arrivals"),
        )
        .filter("rideable_type IS NOT NULL AND departures > 0 AND arrivals > 0")
        .withColumns({"net_flow_rate": rate, "max_rate": max_rate})
        .withColumn("passed", expr("max_rate IS NULL OR net_flow_rate <= max_rate"))
    )


def trip_dates(endpoint_days: DataFrame) -> DataFrame:
    """Return the distinct start dates of valid trips, including trips without a station."""
    return endpoint_days.filter("is_valid").select("trip_date").distinct()


def station_events(trip_fact: DataFrame) -> DataFrame:
    """Return one row per station departure or arrival, dated by its event time."""
    return (
        explode_trip_ends(trip_fact)
        .filter("station_id IS NOT NULL")
        .selectExpr(
            "station_id", "date(event_at) AS event_date", "event_at", "is_arrival"
        )
    )


def aggregate_hourly_flow(events: DataFrame) -> DataFrame:
    """Aggregate flows by station and clock hour."""
    hourly_groups = events.groupBy(
        "station_id", hour_start("event_at").alias("hour_start")
    )
    return hourly_groups.agg(*flow_counts()).withColumn("net_flow", net_flow())
