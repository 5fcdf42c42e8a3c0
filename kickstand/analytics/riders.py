"""Reports comparing member and casual riders. Null and unexpected types form their own groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    percentile,
    try_divide,
    when,
)

from kickstand.functions.clock import is_weekend
from kickstand.models.endpoints import activity
from kickstand.models.marts import ROUTE_KEYS, filter_station_to_station_trips
from kickstand.operators.columns import with_share
from kickstand.operators.ranking import with_row_number
from kickstand.rules import CLASSIC_BIKE, ELECTRIC_BIKE, RIDER_TYPES
from kickstand.storage.scratch import materialize


def rider_share(trips: DataFrame) -> DataFrame:
    """Compute trip count and share of all trips by rider type."""
    counts = trips.groupBy("user_type").agg(count("*").alias("trip_count"))
    return with_share(counts, "trip_count", "trip_share")


def duration_by_rider(trips: DataFrame) -> DataFrame:
    """Compute mean and exact median trip duration by rider type.

    Valid trips have only 7,140 possible durations, so the median is computed from a histogram.
    """
    minutes = col("trip_duration_minutes")
    n_trips = col("count")
    histogram = trips.groupBy("user_type", minutes).count()
    return histogram.groupBy("user_type").agg(
        F.sum(n_trips).alias("trip_count"),
        (F.sum(minutes * n_trips) / F.sum(n_trips)).alias("mean_minutes"),
        percentile(minutes, 0.5, n_trips).alias("median_minutes"),
    )


def rider_mix_by_route(fct_trips: DataFrame) -> DataFrame:
    """Compute trip count and mean duration by rider type for each origin-destination pair."""

    def build_rider_aggs(agg_sql: str, suffix: str) -> list[str]:
        return [
            f"{agg_sql} FILTER (WHERE user_type = '{rider_type}') AS {rider_type}_{suffix}"
            for rider_type in RIDER_TYPES
        ]

    measures = build_rider_aggs("count(*)", "trips") + build_rider_aggs(
        "avg(trip_duration_minutes)", "avg_minutes"
    )
    routes = filter_station_to_station_trips(fct_trips).groupBy(
        *ROUTE_KEYS, "is_round_trip"
    )
    return routes.agg(count("*").alias("trip_count"), *map(expr, measures)).selectExpr(
        "* EXCEPT (member_avg_minutes, casual_avg_minutes)",
        "trip_count - member_trips - casual_trips AS other_trips",
        "casual_trips / trip_count AS casual_share",
        "member_avg_minutes",
        "casual_avg_minutes",
    )


def weekend_ratio(trips: DataFrame) -> DataFrame:
    """Compute the weekend-to-weekday trip ratio by rider type, in total and per day with trips."""
    daily_counts = materialize(trips.groupBy("user_type", "trip_date").count())
    weekend = is_weekend("trip_date")
    n_trips = col("count")
    trip_date = col("trip_date")
    totals, daily_means = [], []
    for name, condition in (("weekend_trips", weekend), ("weekday_trips", ~weekend)):
        totals.append(F.sum(when(condition, n_trips).otherwise(0)).alias(name))
        n_days = daily_counts.filter(condition).agg(count_distinct(trip_date)).scalar()
        daily_means.append(try_divide(name, n_days))
    return (
        daily_counts.groupBy("user_type")
        .agg(*totals)
        .withColumn("weekend_ratio", try_divide("weekend_trips", "weekday_trips"))
        .withColumn("per_day_ratio", try_divide(*daily_means))
    )


def bike_mix_by_rider(trips: DataFrame) -> DataFrame:
    """Count classic, electric and other bike trips by rider type."""
    n_classic, n_electric = (
        count_if(col("rideable_type") == bike_type)
        for bike_type in (CLASSIC_BIKE, ELECTRIC_BIKE)
    )
    return trips.groupBy("user_type").agg(
        n_classic.alias("classic_trips"),
        n_electric.alias("electric_trips"),
        (count("*") - n_classic - n_electric).alias("other_trips"),
        (n_electric / count("*")).alias("electric_share"),
    )


def casual_share_by_station(stations: DataFrame, rider_flows: DataFrame) -> DataFrame:
    """Rank stations by casual riders' share of activity and compare it with the network share."""
    shares = (
        stations.join(rider_flows, "station_id")
        .select(
            "station_id",
            "station_name",
            activity().alias("total_station_activity"),
            (col("departures_casual") + col("arrivals_casual")).alias(
                "casual_activity"
            ),
        )
        .withColumn(
            "casual_share", try_divide("casual_activity", "total_station_activity")
        )
    )
    sort_keys = [desc("casual_share"), desc("total_station_activity"), "station_id"]
    ranked = with_row_number(shares, sort_keys, "share_rank")
    network_share = ranked.agg(
        try_divide(F.sum("casual_activity"), F.sum("total_station_activity"))
    )
    casual_index = try_divide("casual_share", network_share.scalar())
    return ranked.select(
        *shares.columns, casual_index.alias("casual_index"), "share_rank"
    )
