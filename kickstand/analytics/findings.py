"""Summary metrics for the operations report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    try_divide,
    zeroifnull,
)

from kickstand.analytics.capacity import has_breach
from kickstand.analytics.imbalance import is_on_watchlist


def findings_summary(
    endpoint_days: DataFrame, id_mapping: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return a single-row summary of trip counts, merged station ids and station imbalance."""
    n_trips = zeroifnull(F.sum("departures"))
    merged_ids = id_mapping.filter("canonical_station_id != station_id")
    station_stats = demand.agg(
        count("*").alias("n_stations"),
        count("capacity").alias("n_with_capacity"),
        count_if(is_on_watchlist()).alias("n_watchlist"),
        count_if(has_breach()).alias("n_breached"),
        try_divide(count_if(has_breach()), count("capacity")).alias("breach_share"),
        F.min("avg_daily_net_flow_pct").alias("worst_drain_pct"),
        F.max("avg_daily_net_flow_pct").alias("worst_fill_pct"),
    )
    return station_stats.select(
        endpoint_days.agg(n_trips).scalar().alias("raw_trips"),
        endpoint_days.filter("is_valid").agg(n_trips).scalar().alias("valid_trips"),
        merged_ids.agg(count_distinct("station_id")).scalar().alias("ids_merged"),
        "*",
    )
