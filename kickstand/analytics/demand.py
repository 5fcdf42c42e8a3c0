"""Trip demand reports by route, station, borough and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lag,
    lit,
    min_by,
    minute,
    sequence,
    struct,
    when,
    zeroifnull,
)

from kickstand.functions.clock import day_name, hour_start, month_start, trip_seconds
from kickstand.models.endpoints import activity, flow_counts, flow_sums, net_flow
from kickstand.models.marts import ROUTE_KEYS
from kickstand.operators.columns import union_all, with_share
from kickstand.operators.ranking import top_n, with_row_number
from kickstand.operators.running import summarize_slices
from kickstand.storage.scratch import materialize

VOLUME_MEASURES = ("departures", "arrivals", "total_station_activity")
DASHBOARD_FILTERS = ("borough", "user_type", "rideable_type", "is_weekend")


def top_routes(
    route_measures: DataFrame, stations: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top ``n`` routes by trip count. Station names are joined after the limit."""
    route_shares = with_share(
        route_measures.drop("avg_distance_km"), "trip_count", "trip_share"
    )
    ranked = top_n(route_shares, [desc("trip_count"), *ROUTE_KEYS], n, "route_rank")
    station_cols = []
    for side in ("start", "end"):
        side_cols = (f"{side}_station_id", f"{side}_station_name")
        ranked = ranked.join(
            stations.select("station_id", "station_name").toDF(*side_cols), side_cols[0]
        )
        station_cols.extend(side_cols)
    return ranked.select(
        "route_rank", *station_cols, "trip_count", "avg_duration_minutes", "trip_share"
    )


def busiest_stations(demand: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stations by departures, by arrivals and by total activity."""
    stations = materialize(
        demand.select("station_id", "station_name", *VOLUME_MEASURES)
    )

    def get_top_stations(measure: str) -> DataFrame:
        volumes = stations.select(
            "station_id", "station_name", col(measure).alias("volume")
        )
        ranked = top_n(volumes, [desc("volume"), "station_id"], n, "station_rank")
        return ranked.select(lit(measure).alias("measure"), "*")

    return union_all(map(get_top_stations, VOLUME_MEASURES))


def demand_concentration(demand: DataFrame) -> DataFrame:
    """Compute each station decile's share of total activity and docks. Decile 1 is the busiest."""
    stations = demand.select("station_id", "capacity", "total_station_activity")
    ranked = with_row_number(
        stations, [desc("total_station_activity"), "station_id"], "place"
    )
    deciles = (
        ranked.withColumn("n_places", ranked.agg(F.max("place")).scalar())
        .groupBy(expr("int((place - 1) * 10 div n_places + 1) AS decile"))
        .agg(
            count("*").alias("n_stations"),
            F.sum("total_station_activity").alias("activity"),
            zeroifnull(F.sum("capacity")).alias("docks"),
        )
    )
    return with_share(
        with_share(deciles, "activity", "activity_share"), "docks", "dock_share"
    )


def demand_by_station_hour(events: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Count departures and arrivals by station, day of week and hour across all weeks."""
    time_cols = {
        "day_of_week": day_name("event_date"),
        "event_hour": F.hour("event_at"),
    }
    return (
        events.withColumns(time_cols)
        .groupBy("station_id", *time_cols)
        .agg(*flow_counts())
        .join(boroughs, "station_id", "left")
        .select("station_id", *time_cols, "borough", "departures", "arrivals")
        .withColumn("net_flow", net_flow())
    )


def demand_by_borough_hour(station_hours: DataFrame) -> DataFrame:
    """Aggregate flows and station surplus (positive net flow) by borough, day of week and hour.

    A ``station_surplus`` well above the net flow means bikes can be rebalanced within the borough.
    """
    return station_hours.groupBy("borough", "day_of_week", "event_hour").agg(
        *flow_sums(),
        F.sum("net_flow").alias("net_flow"),
        F.sum(greatest("net_flow", lit(0))).alias("station_surplus"),
    )


def demand_cube(fct_trips: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Build a cube over ``DASHBOARD_FILTERS``; ``rolled_up`` is a bitmask of omitted dimensions.

    Trips are pre-aggregated by start station to reduce the number of rows the cube expands.
    """
    return (
        fct_trips.groupBy(
            col("start_station_id").alias("station_id"), *DASHBOARD_FILTERS[1:]
        )
        .agg(count("*").alias("n_trips"), F.sum(trip_seconds()).alias("seconds"))
        .join(boroughs, "station_id", "left")
        .cube(*DASHBOARD_FILTERS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_trips").alias("trip_count"),
            count_distinct("station_id").alias("n_start_stations"),
            (F.sum("seconds") / F.sum("n_trips") / 60).alias("avg_duration_minutes"),
        )
        .select(
            "rolled_up",
            *DASHBOARD_FILTERS,
            "trip_count",
            "n_start_stations",
            "avg_duration_minutes",
        )
    )


def station_month_over_month(daily_flow: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute mean activity per loaded day and its month-over-month ratio for each station."""
    month = month_start("trip_date").alias("month_start")
    days_per_month = dates.groupBy(month).agg(count("*").alias("n_days"))
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(station_window) == add_months(
        "month_start", -1
    )
    growth_ratio = col("avg_daily_activity") / lag("avg_daily_activity").over(
        station_window
    )
    return (
        daily_flow.groupBy("station_id", month)
        .agg(F.sum(activity()).alias("activity"), F.sum("net_flow").alias("net_flow"))
        .join(broadcast(days_per_month), "month_start")
        .select("station_id", "month_start", "activity", "net_flow", "n_days")
        .withColumn("avg_daily_activity", col("activity") / col("n_days"))
        .withColumn("growth_ratio", when(is_consecutive, growth_ratio))
    )


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips in each hour and when the peak occurred.

    Trips are split at hour boundaries so that each hour's running total starts from zero, which
    avoids a global window over the whole timeline.
    """
    started_at = col("started_at")
    ended_at = col("ended_at")
    hour = col("hour_start")
    one_hour = expr("INTERVAL 1 HOUR")
    is_start = col("delta") > 0
    event_time = when(is_start, greatest(started_at, hour)).otherwise(ended_at)
    deltas = (
        trips.withColumn(
            "hour_start",
            explode(sequence(hour_start("started_at"), ended_at, one_hour)),
        )
        .filter(hour < ended_at)
        .withColumn("delta", explode(lit([1, -1])))
        .filter(is_start | (ended_at < hour + one_hour))
        .groupBy(hour, event_time.alias("moment"))
        .agg(
            F.sum("delta").alias("delta"),
            count_if(event_time == started_at).alias("n_started"),
        )
        .withColumn("slice", minute("moment"))
    )
    minute_stats = summarize_slices(
        deltas,
        ["hour_start"],
        "moment",
        peak=F.max("level"),
        peak_at=min_by("moment", struct(-col("level"), "moment")),
        n_started=F.sum("n_started"),
    )
    peak = col("opening") + col("peak")
    return minute_stats.groupBy(hour).agg(
        F.max(peak).alias("peak_bikes"),
        min_by("peak_at", struct(-peak, "slice")).alias("peak_at"),
        F.sum("n_started").alias("trips_started"),
    )
