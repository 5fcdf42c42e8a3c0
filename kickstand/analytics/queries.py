"""Report entry points. Each builds only the models it needs from raw tables in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import (
    capacity,
    demand,
    findings,
    geography,
    imbalance,
    riders,
    stock,
    summaries,
)
from kickstand.models import marts
from kickstand.models.capacity_history import (
    build_capacity_history,
    extract_capacity_pulls,
)
from kickstand.models.project import Models
from kickstand.models.status import build_status_intervals
from kickstand.models.swing import station_instants
from kickstand.sources.station_feed import parse_pulls
from kickstand.sources.tables import read_table
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store


def findings_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the operations report's summary metrics as a single row."""
    models = Models(spark, source_dir)
    return findings.findings_summary(
        models.endpoint_days, models.station_id_mapping, models.station_balance
    )


# Demand


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 100 station-to-station routes by trip count."""
    models = Models(spark, source_dir).prepare("endpoint_days")
    return demand.top_routes(
        marts.aggregate_routes(models.fct_trips), models.dim_stations
    )


def busiest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 stations by departures, by arrivals and by total activity."""
    return demand.busiest_stations(Models(spark, source_dir).station_balance)


def demand_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each station decile's share of total activity and docks."""
    return demand.demand_concentration(Models(spark, source_dir).station_balance)


def demand_by_station_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each station's departures and arrivals by day of week and hour, with its borough."""
    models = Models(spark, source_dir)
    return demand.demand_by_station_hour(models.station_events, models.station_borough)


def demand_by_borough_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each borough's flows and internal imbalance by day of week and hour."""
    return demand.demand_by_borough_hour(demand_by_station_hour(spark, source_dir))


def demand_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube over the dashboard's borough, rider type, bike type and weekend filters."""
    models = Models(spark, source_dir)
    return demand.demand_cube(models.fct_trips, models.station_borough)


def station_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month growth in each station's average daily demand."""
    models = Models(spark, source_dir)
    return demand.station_month_over_month(
        models.station_daily_net_flow, models.trip_dates
    )


def bikes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the peak number of bikes in use in each hour."""
    return demand.bikes_in_use(Models(spark, source_dir).valid_trips)


# Riders


def rider_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trip count and share of all trips by rider type."""
    return riders.rider_share(Models(spark, source_dir).valid_trips)


def duration_by_rider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean and exact median trip duration by rider type."""
    return riders.duration_by_rider(Models(spark, source_dir).valid_trips)


def weekend_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the weekend-to-weekday trip ratio by rider type."""
    return riders.weekend_ratio(Models(spark, source_dir).valid_trips)


def bike_mix_by_rider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare electric and classic bike usage by rider type."""
    return riders.bike_mix_by_rider(Models(spark, source_dir).valid_trips)


def rider_mix_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare member and casual trips per route to distinguish commutes from leisure rides."""
    return riders.rider_mix_by_route(Models(spark, source_dir).fct_trips)


def casual_share_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stations by casual riders' share of activity to target membership offers."""
    models = Models(spark, source_dir)
    return riders.casual_share_by_station(
        models.dim_stations, models.station_rider_flows
    )


# Imbalance


def net_flow_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the distribution of daily net flow relative to capacity."""
    return imbalance.net_flow_distribution(Models(spark, source_dir).station_balance)


def net_flow_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 draining and top 10 filling stations relative to capacity."""
    return imbalance.net_flow_extremes(Models(spark, source_dir).station_balance)


def imbalance_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stations whose average daily net gain or loss is at least 10% of capacity."""
    return imbalance.imbalance_watchlist(Models(spark, source_dir).station_balance)


def peak_day_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stations whose net gain or loss on a single day exceeded their capacity."""
    models = Models(spark, source_dir)
    return imbalance.peak_day_breaches(
        models.station_daily_net_flow, models.dim_stations
    )


def worst_days_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each station's two worst days to distinguish outliers from recurring imbalance."""
    return imbalance.worst_days_ranked(Models(spark, source_dir).station_daily_net_flow)


def imbalance_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days when a station meets the watchlist threshold."""
    models = Models(spark, source_dir)
    return imbalance.imbalance_streaks(
        models.station_daily_net_flow, models.listed_stations
    )


def rush_hour_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each station's morning and evening rush-hour net flow and whether it reverses."""
    return imbalance.rush_hour_flows(Models(spark, source_dir).station_events)


def corridor_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the net flow that needs rebalancing between each pair of stations."""
    return imbalance.corridor_imbalance(Models(spark, source_dir).fct_trips)


# Dock capacity


def capacity_strain_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stations by volume and strain, and prioritize candidates for additional docks."""
    return capacity.capacity_strain_candidates(
        Models(spark, source_dir).station_balance
    )


def chronic_swing_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stations by mean intraday swing relative to capacity."""
    models = Models(spark, source_dir)
    stations = marts.with_swing(models.station_balance, models.station_swing_stats)
    return capacity.chronic_swing_ranking(stations)


def docks_needed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the extra docks needed to cover each station's p95 and maximum daily swing."""
    models = Models(spark, source_dir)
    return capacity.docks_needed(models.station_daily_swing, models.listed_stations)


def opening_stock_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the opening stock per station that maximizes the days served without rebalancing."""
    models = Models(spark, source_dir)
    return capacity.opening_stock_targets(
        models.station_daily_range, models.listed_stations
    )


def underused_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stations whose capacity exceeds their maximum daily swing."""
    models = Models(spark, source_dir)
    return capacity.underused_stations(
        models.listed_stations, models.station_usage, models.station_daily_swing
    )


def daily_flow_by_capacity_in_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each station's daily net flow with its point-in-time and current capacity."""
    models = Models(spark, source_dir)
    snapshots = extract_capacity_pulls(
        parse_pulls(read_table(spark, source_dir, "station_feed"))
    )
    return capacity.daily_flow_by_capacity_in_effect(
        models.station_daily_net_flow,
        build_capacity_history(materialize(snapshots)),
        models.listed_stations,
    )


# Geography


def borough_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate stations, docks, demand and imbalance by borough."""
    models = Models(spark, source_dir).prepare("station_balance", "borough_index")
    stations = models.station_balance.join(models.station_borough, "station_id", "left")
    return geography.borough_rollup(stations)


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a borough origin-destination matrix from trip endpoint coordinates."""
    models = Models(spark, source_dir)
    return geography.borough_flow_matrix(models.valid_trips, models.borough_index)


def grid_cell_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate departures, arrivals and net flow by 0.01-degree grid cell."""
    return geography.grid_cell_demand(read_table(spark, source_dir, "trips_raw"))


# Summaries


def approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per start station and for the whole network."""
    return summaries.compute_duration_percentiles(Models(spark, source_dir).fct_trips)


def approx_distinct_routes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate distinct rides and routes for any period."""
    sketches = summaries.daily_sketches(Models(spark, source_dir).fct_trips)
    return summaries.estimate_distinct_counts(
        Store(spark, output_dir).save("daily_sketches", sketches)
    )


def approx_top_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find destinations that account for at least 5% of a station's trips."""
    return summaries.find_top_destinations(Models(spark, source_dir).fct_trips)


# Observed stock


def station_service_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find periods when a station was empty or full for an hour, and if trip data flagged it."""
    models = Models(spark, source_dir)
    return stock.find_service_failures(
        models.stage_station_status, models.station_balance
    )


def inferred_rebalancing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer how many bikes rebalancing crews add and remove per station and day."""
    models = Models(spark, source_dir).prepare("endpoint_days")
    intervals = build_status_intervals(models.station_status)
    instants = station_instants(models.station_events)
    return stock.infer_rebalancing(intervals, instants, models.dim_stations)


def daily_stock_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate each day from midnight without rebalancing to count rides with no bike or dock."""
    models = Models(spark, source_dir).prepare("endpoint_days")
    return stock.daily_stock_replay(
        models.stage_station_status,
        station_instants(models.station_events),
        models.dim_stations,
        models.station_daily_net_flow,
    )
