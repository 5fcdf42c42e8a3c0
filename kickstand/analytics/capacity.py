"""Dock capacity reports that identify undersized and underused stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from kickstand.analytics.imbalance import exceeds_capacity, is_on_watchlist
from kickstand.concurrency import map_concurrently
from kickstand.functions.clock import is_weekend
from kickstand.models.endpoints import activity, is_out_of_network
from kickstand.operators.ranking import with_row_number, with_rank
from kickstand.operators.running import cumulative_window
from kickstand.storage.scratch import materialize


def has_breach() -> Column:
    """Return whether a station's peak daily net inflow or outflow exceeds its capacity."""
    peak_net_flow = greatest(
        F.abs("peak_daily_accumulation"), F.abs("peak_daily_drain")
    )
    return peak_net_flow > col("capacity")


def capacity_strain_candidates(demand: DataFrame) -> DataFrame:
    """Rank stations by volume and strain (activity per dock), and order breaches for review."""
    base_cols = [
        "station_id",
        "capacity",
        "avg_daily_station_activity",
        "avg_daily_activity_per_dock",
    ]
    stations = materialize(
        demand.filter("capacity IS NOT NULL").select(
            *base_cols,
            col("total_station_activity").alias("volume"),
            try_divide("total_station_activity", "capacity").alias("strain"),
            has_breach().alias("has_breach"),
        )
    )
    review_sort_keys = [desc("strain"), "capacity", "station_id"]
    ranking_tasks = (
        lambda: with_rank(stations, "volume", "station_id", "volume_rank"),
        lambda: with_rank(stations, "strain", "station_id", "strain_rank"),
        lambda: with_row_number(
            stations.filter("has_breach"), review_sort_keys, "review_order"
        ),
    )
    by_volume, by_strain, review_queue = map_concurrently(
        demand.sparkSession, lambda task: task(), ranking_tasks
    )
    candidates = by_volume.join(
        by_strain.select("station_id", "strain_rank"), "station_id"
    )
    candidates = candidates.join(
        review_queue.select("station_id", "review_order"), "station_id", "left"
    )
    return candidates.select(
        *base_cols, "volume_rank", "strain_rank", "has_breach", "review_order"
    )


def chronic_swing_ranking(demand_with_swing: DataFrame) -> DataFrame:
    """Rank stations by mean daily swing relative to capacity, with a net flow watchlist flag."""
    swing_col = "avg_daily_swing_to_capacity_pct"
    stations = materialize(
        demand_with_swing.filter(isnotnull(swing_col)).select(
            "station_id",
            "capacity",
            "days_observed",
            swing_col,
            "avg_daily_net_flow_pct",
        )
    )
    ranked = with_rank(stations, swing_col, "station_id", "swing_rank")
    return ranked.withColumn("on_watchlist", is_on_watchlist())


def docks_needed(swings: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute the extra docks needed to cover each station's p95 and maximum daily swing."""
    station_window = Window.partitionBy("station_id")
    swing = col("day_swing")
    capacity = col("capacity")
    days_covered = row_number().over(station_window.orderBy(swing)).cast("long")
    p95_swing = F.min(when(col("covers_most"), swing))
    return (
        swings.withColumn(
            "covers_most", days_covered * 100 >= count("*").over(station_window) * 95
        )
        .join(capacities, "station_id")
        .groupBy("station_id", capacity)
        .agg(
            count("*").alias("days_observed"),
            count_if(swing > capacity).alias("days_over"),
            p95_swing.alias("p95_swing"),
            greatest(p95_swing - capacity, lit(0)).alias("extra_docks_p95"),
            (F.max(swing) - capacity).alias("extra_docks_all"),
        )
        .filter("days_over > 0")
    )


def opening_stock_targets(daily_ranges: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute each station's target opening stock, separately for weekdays and weekends.

    A day counts as served if every rider would have found a bike or a dock, which gives each day
    an interval of feasible opening stocks. The target is the smallest stock with the maximum
    number of overlapping intervals, or null if no day can be served.
    """
    group_cols = ["station_id", "is_weekend", "capacity"]
    stock_intervals = daily_ranges.join(
        capacities.filter("capacity > 0"), "station_id"
    ).withColumns(
        {
            "is_weekend": is_weekend("event_date"),
            "fewest": expr("greatest(-low, 0)"),
            "most": expr("capacity - greatest(high, 0)"),
        }
    )
    n_served = F.sum(expr("if(fewest <= most, step, 0)"))
    target_stock_sql = "min_by(stock, (-n_served, stock)) FILTER (WHERE n_served > 0)"
    return (
        stock_intervals.selectExpr(
            "*", "stack(2, fewest, 1, most + 1, -1) AS (stock, step)"
        )
        .withColumn(
            "n_served", n_served.over(Window.partitionBy(group_cols).orderBy("stock"))
        )
        .filter("step = 1")
        .groupBy(group_cols)
        .agg(
            count("*").alias("days_observed"),
            expr(target_stock_sql).alias("opening_bikes"),
            F.max("n_served").alias("days_served"),
            expr(
                "count_if(capacity div 2 BETWEEN fewest AND most) AS days_served_half_full"
            ),
        )
    )


def underused_stations(
    listed_stations: DataFrame, daily_flow: DataFrame, swings: DataFrame
) -> DataFrame:
    """Find listed stations, including unused ones, whose capacity exceeds their max daily swing."""
    volumes = daily_flow.groupBy("station_id").agg(
        F.sum(activity()).alias("total_station_activity")
    )
    swing_stats = swings.groupBy("station_id").agg(
        F.max("day_swing").alias("max_daily_swing"),
        F.max("event_date").alias("last_used_date"),
    )
    usage_cols = ["total_station_activity", "max_daily_swing"]
    spare_docks = col("capacity") - col("max_daily_swing")
    return (
        listed_stations.filter(~is_out_of_network("station_id"))
        .join(volumes, "station_id", "left")
        .join(swing_stats, "station_id", "left")
        .fillna(0, usage_cols)
        .filter(spare_docks > 0)
        .select(
            "station_id",
            "capacity",
            *usage_cols,
            spare_docks.alias("spare_docks"),
            (spare_docks / col("capacity")).alias("spare_share"),
            "last_used_date",
        )
    )


def daily_flow_by_capacity_in_effect(
    daily_flow: DataFrame, capacity_history: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Compare each station's daily net flow with its start-of-day and current capacity.

    The as-of join unions days with validity periods and forward-fills the latest period per
    station and area, so the row count is the sum of the inputs rather than their product. Periods
    that contain no midnight are dropped first, leaving at most one per day regardless of how often
    the feed changes. If a station is listed in several areas, the maximum capacity is used.
    """

    def ceil_to_date(timestamp_col: str) -> Column:
        return date_add(to_date(col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")), 1)

    listing_keys = ["station_id", "area_id"]
    flow_cols = ["station_id", "trip_date", "net_flow"]
    end_date = ifnull(ceil_to_date("valid_to"), expr("DATE '+10000-01-01'"))
    periods = capacity_history.select(
        *listing_keys,
        ceil_to_date("valid_from").alias("trip_date"),
        struct(end_date.alias("until"), "capacity").alias("period"),
    ).filter("period.capacity IS NOT NULL AND trip_date < period.until")
    latest_period = last("period", ignorenulls=True).over(
        cumulative_window(listing_keys, "trip_date", "is_day")
    )
    return (
        daily_flow.select(flow_cols)
        .join(periods.select(listing_keys).distinct(), "station_id", "left")
        .unionByName(periods, allowMissingColumns=True)
        .withColumn("is_day", isnull("period"))
        .withColumn("latest", latest_period)
        .filter("is_day")
        .groupBy(flow_cols)
        .agg(
            expr(
                "max(latest.capacity) FILTER (WHERE trip_date < latest.until) capacity_then"
            )
        )
        .join(
            capacities.selectExpr("station_id", "capacity AS capacity_now"),
            "station_id",
            "left",
        )
        .withColumns(
            {
                f"breach_{suffix}": exceeds_capacity(f"capacity_{suffix}")
                for suffix in ("then", "now")
            }
        )
    )
