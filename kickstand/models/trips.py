"""Build the trip fact table from staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour, to_date, when

from kickstand.functions.clock import day_name, is_weekend
from kickstand.functions.geo import haversine_distance
from kickstand.models.endpoints import is_out_of_network, is_valid_trip
from kickstand.models.station_ids import resolve_ids
from kickstand.operators.columns import prevent_filter_pushdown
from kickstand.operators.lookup import Lookup
from kickstand.rules import TRIP_SPHERE_RADIUS_KM

FACT_COLUMNS = (
    "ride_id",
    "start_station_id",
    "end_station_id",
    "user_type",
    "rideable_type",
    "started_at",
    "ended_at",
    "trip_date",
    "trip_hour",
    "day_of_week",
    "is_weekend",
    "is_round_trip",
    "trip_duration_minutes",
    "trip_distance_km",
)


def valid_trips(staged_trips: DataFrame) -> DataFrame:
    """Filter to trips of plausible duration and add ``trip_date``, leaving ids unresolved.

    Trips to or from a neighbouring network are still valid, so they are kept with the
    out-of-network endpoint set to null.
    """
    masked_columns = {}
    for side in ("start", "end"):
        keep_endpoint = ~is_out_of_network(f"{side}_station_id").eqNullSafe(True)
        for field in ("station_id", "station_name", "lat", "lng"):
            name = f"{side}_{field}"
            masked_columns[name] = when(keep_endpoint, expr(name))
    return (
        prevent_filter_pushdown(
            staged_trips, "started_at", "ended_at", "trip_duration_minutes"
        )
        .filter(is_valid_trip())
        .selectExpr(*staged_trips.columns)
        .withColumns({**masked_columns, "trip_date": to_date("started_at")})
    )


def enrich_trips(trips: DataFrame, aliases: Lookup) -> DataFrame:
    """Enrich valid trips with canonical station ids and derived columns."""
    return with_derived_columns(
        resolve_ids(trips, aliases, "start_station_id", "end_station_id")
    )


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add date parts, a round-trip flag and the haversine distance."""
    start = ("start_lat", "start_lng")
    end = ("end_lat", "end_lng")
    return trips.withColumns(
        {
            "trip_hour": hour("started_at"),
            "day_of_week": day_name("trip_date"),
            "is_weekend": is_weekend("trip_date"),
            "is_round_trip": expr("start_station_id = end_station_id"),
            "trip_distance_km": haversine_distance(start, end, TRIP_SPHERE_RADIUS_KM),
        }
    )


def build_trip_fact(enriched_trips: DataFrame) -> DataFrame:
    """Select the fact columns, omitting names and coordinates stored in the station dimension."""
    return enriched_trips.selectExpr(*FACT_COLUMNS)
