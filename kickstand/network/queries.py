"""Entry points that run a single network analysis on the raw tables in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics.stock import get_opening_stocks
from kickstand.models.project import Models
from kickstand.network import dockless, rebalancing, structure, trucks
from kickstand.network.routing import FleetConfig
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store


def station_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stations by trip-weighted PageRank to show where bikes tend to accumulate."""
    models = Models(spark, source_dir)
    return structure.station_flow_rank(models.dim_stations, models.fct_trips)


def corridor_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the connected components formed by frequently used corridors."""
    models = Models(spark, source_dir)
    return structure.find_corridor_components(models.dim_stations, models.fct_trips)


def ride_times_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shortest typical ride time from the busiest station to every other station."""
    models = Models(spark, source_dir)
    return structure.ride_times_from_hub(models.dim_stations, models.fct_trips)


def rebalancing_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's borough and rebalancing zone, chosen so most trips stay in one zone."""
    models = Models(spark, source_dir).prepare("dim_stations", "borough_index")
    return structure.rebalancing_zones(
        models.dim_stations, models.fct_trips, models.station_borough
    )


def rebalancing_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily bike moves from surplus to deficit stations, matching nearest pairs first."""
    models = Models(spark, source_dir)
    return rebalancing.rebalancing_moves(models.station_balance, models.station_info)


def safe_intraday_rebalancing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan same-day truck routes that keep watch-list stations from running empty or full.

    Stations are assumed to start each day half full. Days on which a watch-list station remains
    unsafe, and truck requests that are not fully met, are reported to the store in ``output_dir``.
    """
    return _plan_routes(Models(spark, source_dir), None, output_dir)


def truck_routes_from_observed_stock(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan routes as in ``safe_intraday_rebalancing``, using the stock reported at midnight."""
    models = Models(spark, source_dir)
    stocks = materialize(get_opening_stocks(models.stage_station_status))
    return _plan_routes(models, stocks, output_dir)


def _plan_routes(
    models: Models, stocks: DataFrame | None, output_dir: str | None
) -> DataFrame:
    models.keep("station_daily_net_flow").keep("station_balance")
    events = models.station_events
    demand = models.station_balance
    partner_ranges = trucks.compute_partner_ranges(
        events, models.station_daily_net_flow, demand
    )
    plan = trucks.plan_trucks(events, partner_ranges, demand, FleetConfig(), stocks)
    store = Store(models.spark, output_dir)
    store.report("unsafe_station_days", plan.unsafe_days)
    store.report("short_truck_calls", plan.short_calls)
    return plan.routes


def dockless_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find areas with frequent dockless trip ends, as candidate sites for new stations."""
    return dockless.find_dockless_hotspots(Models(spark, source_dir).trips_raw)


def dockless_nearest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate dockless trip ends by nearest active station, with no distance limit."""
    models = Models(spark, source_dir)
    return dockless.summarize_dockless_by_nearest_station(
        models.trips_raw, models.station_info
    )
