"""Reports on the direction, severity and timing of station imbalance.

``demand`` is the station mart or its flow subset, ``station_balance``. Windows are partitioned by
station over daily rows, so partition size is bounded by the number of days, not by trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    least,
    min_by,
    percentile,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from kickstand.functions.clock import is_weekend
from kickstand.operators.columns import union_all
from kickstand.operators.ranking import top_n
from kickstand.rules import WATCHLIST_PERCENT
from kickstand.storage.scratch import materialize

# Weekday rush hours, as hours of the day.
MORNING_RUSH = (7, 8, 9)
EVENING_RUSH = (16, 17, 18)

_NET_FLOW_PCT_COLUMN = "avg_daily_net_flow_pct"


def _flow_direction(flow_col: str) -> Column:
    return when(col(flow_col) > 0, "fill").otherwise("drain").alias("direction")


def is_on_watchlist() -> Column:
    """Return whether absolute mean daily net flow is >= 10% of capacity; null without capacity."""
    return F.abs(_NET_FLOW_PCT_COLUMN) >= WATCHLIST_PERCENT


def exceeds_capacity(capacity_col: str = "capacity") -> Column:
    """Return whether absolute daily net flow exceeds station capacity; null without capacity."""
    return F.abs("net_flow") > col(capacity_col)


def net_flow_distribution(demand: DataFrame) -> DataFrame:
    """Return one row with the mean, stddev and exact percentiles of daily net flow (% of capacity).

    The values are whole percentages, so exact percentiles only need a small frequency table.
    """
    quantiles = {"p05_pct": 0.05, "median_pct": 0.5, "p95_pct": 0.95}
    percentiles = percentile(_NET_FLOW_PCT_COLUMN, list(quantiles.values()))
    return demand.agg(
        count(_NET_FLOW_PCT_COLUMN).alias("n_stations"),
        avg(_NET_FLOW_PCT_COLUMN).alias("mean_pct"),
        stddev_samp(_NET_FLOW_PCT_COLUMN).alias("stddev_pct"),
        *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
    )


def net_flow_extremes(demand: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` draining and top ``n`` filling stations relative to capacity."""
    stations = materialize(
        demand.select(
            "station_id",
            "station_name",
            "capacity",
            "avg_daily_net_flow",
            _NET_FLOW_PCT_COLUMN,
        )
    )
    rankings = (
        top_n(
            stations.filter(severity > 0),
            [severity.desc(), "station_id"],
            n,
            "station_rank",
        )
        for severity in (-col(_NET_FLOW_PCT_COLUMN), col(_NET_FLOW_PCT_COLUMN))
    )
    return union_all(rankings).select(_flow_direction(_NET_FLOW_PCT_COLUMN), "*")


def imbalance_watchlist(demand: DataFrame) -> DataFrame:
    """Return stations that meet the watchlist threshold, with their days to fill or drain."""
    return demand.filter(is_on_watchlist()).select(
        "station_id",
        "station_name",
        _flow_direction(_NET_FLOW_PCT_COLUMN),
        "capacity",
        "avg_daily_net_flow",
        _NET_FLOW_PCT_COLUMN,
        "days_to_fill_or_drain",
    )


def peak_day_breaches(daily_flow: DataFrame, stations: DataFrame) -> DataFrame:
    """Return stations whose absolute daily net flow exceeded capacity, with their worst day."""
    flow = col("net_flow")
    severity_order = struct(-F.abs("net_flow"), "trip_date")
    return (
        daily_flow.join(stations, "station_id")
        .filter(exceeds_capacity())
        .groupBy("station_id", "station_name", "capacity")
        .agg(
            count_if(flow > 0).alias("fill_days"),
            count_if(flow < 0).alias("drain_days"),
            min_by("trip_date", severity_order).alias("worst_date"),
            min_by(flow, severity_order).alias("worst_net_flow"),
        )
        .withColumn("capacity_multiple", F.abs("worst_net_flow") / col("capacity"))
    )


def worst_days_ranked(daily_flow: DataFrame) -> DataFrame:
    """Return each station's two most imbalanced days. High ``dominance`` suggests an outlier."""
    severity_window = Window.partitionBy("station_id").orderBy(
        F.abs("net_flow").desc(), "trip_date"
    )
    pivot_exprs = (
        F.max(when(col("place") == rank, col(column))).alias(f"{label}_{suffix}")
        for rank, label in ((1, "worst"), (2, "second"))
        for column, suffix in (("trip_date", "date"), ("net_flow", "net_flow"))
    )
    return (
        daily_flow.withColumn("place", row_number().over(severity_window))
        .filter("place <= 2")
        .groupBy("station_id")
        .agg(*pivot_exprs)
        .withColumn("dominance", F.abs(try_divide("worst_net_flow", "second_net_flow")))
    )


def imbalance_streaks(
    daily_flow: DataFrame, capacities: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find consecutive days when a station meets the watchlist threshold in the same direction."""
    capacity = col("capacity").cast("long")
    streak_window = Window.partitionBy("station_id", "direction").orderBy("trip_date")
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    streak_key = date_sub("trip_date", row_number().over(streak_window))
    return (
        daily_flow.join(capacities, "station_id")
        .filter(
            (capacity > 0) & (F.abs("net_flow") * 100 >= capacity * WATCHLIST_PERCENT)
        )
        .select("*", _flow_direction("net_flow"))
        .withColumn("streak", streak_key)
        .groupBy("station_id", "direction", "streak")
        .agg(
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("net_flow").alias("net_flow"),
        )
        .filter(col("n_days") >= min_days)
        .select(
            "station_id", "first_date", "last_date", "direction", "n_days", "net_flow"
        )
    )


def rush_hour_flows(events: DataFrame) -> DataFrame:
    """Compute each station's morning and evening rush-hour net flow and whether it reverses."""
    hour = F.hour("event_at")
    delta = when(col("is_arrival"), 1).otherwise(-1)
    morning_flow, evening_flow = (
        F.sum(when(hour.isin(*rush_hours), delta).otherwise(0))
        for rush_hours in (MORNING_RUSH, EVENING_RUSH)
    )
    pattern = (
        when((morning_flow > 0) & (evening_flow < 0), "fills_then_drains")
        .when((morning_flow < 0) & (evening_flow > 0), "drains_then_fills")
        .otherwise("no_reversal")
    )
    return (
        events.filter(
            ~is_weekend("event_date") & hour.isin(*MORNING_RUSH, *EVENING_RUSH)
        )
        .groupBy("station_id")
        .agg(
            morning_flow.alias("morning_net_flow"),
            evening_flow.alias("evening_net_flow"),
            count("*").alias("rush_activity"),
            pattern.alias("pattern"),
        )
    )


def corridor_imbalance(fct_trips: DataFrame) -> DataFrame:
    """Compute trip counts per direction and net flow for each pair of distinct stations."""
    start_id = col("start_station_id")
    end_id = col("end_station_id")
    trips_ab = count_if(start_id < end_id)
    trips_ba = count_if(start_id > end_id)
    return (
        fct_trips.filter(start_id != end_id)
        .groupBy(
            least(start_id, end_id).alias("station_a"),
            greatest(start_id, end_id).alias("station_b"),
        )
        .agg(
            trips_ab.alias("trips_ab"),
            trips_ba.alias("trips_ba"),
            (trips_ab - trips_ba).alias("net_to_b"),
            (F.abs(trips_ab - trips_ba) / (trips_ab + trips_ba)).alias(
                "imbalance_ratio"
            ),
        )
    )
