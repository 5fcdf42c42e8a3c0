"""Data quality check definitions for the warehouse."""

from __future__ import annotations

from kickstand.quality.checks import (
    RowCheck,
    ValueCheck,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from kickstand.rules import (
    BIKE_TYPES,
    MAX_TRIP_MINUTES,
    MIN_TRIP_MINUTES,
    NEIGHBOUR_PREFIXES,
    RIDER_TYPES,
)

_KEYS = {
    "stage_trips": "ride_id",
    "stage_boroughs": "borough",
    "station_id_mapping": "station_id",
    "station_borough": "station_id",
    "station_swing_stats": "station_id",
    "fct_trips": "ride_id",
    "dim_stations": "station_id",
    "agg_station_demand": "station_id",
    "agg_daily_trips": "trip_date",
}

_REQUIRED_COLUMNS = {
    "stage_trips": ("ride_id", "user_type", "rideable_type", "started_at", "ended_at"),
    "stage_boroughs": ("borough", "county_geom"),
    "station_id_mapping": ("station_id", "station_name", "canonical_station_id"),
    "station_daily_net_flow": ("station_id", "trip_date", "net_flow"),
    "station_borough": ("station_id", "borough"),
    "station_daily_swing": ("station_id", "event_date", "day_swing"),
    "station_swing_stats": (
        "station_id",
        "max_daily_swing",
        "avg_daily_swing",
        "days_observed",
    ),
    "fct_trips": ("ride_id", "user_type", "trip_duration_minutes"),
    "dim_stations": ("station_id", "station_name"),
    "agg_station_demand": (
        "station_id",
        "departures",
        "arrivals",
        "total_station_activity",
        "net_flow",
        "n_days",
        "avg_daily_station_activity",
        "avg_daily_net_flow",
    ),
    "agg_demand_by_time": ("trip_count", "user_type"),
    "agg_routes": ("trip_count", "start_station_id", "end_station_id"),
    "agg_daily_trips": ("trip_date", "trip_count"),
}

_STATION_ID_COLUMNS = ("start_station_id", "end_station_id")

UNIQUE = tuple(unique(model, key) for model, key in _KEYS.items())

NOT_NULL = tuple(
    not_null(model, column)
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

ACCEPTED_VALUES = (
    accepted_values("stage_trips", "user_type", RIDER_TYPES),
    accepted_values("stage_trips", "rideable_type", BIKE_TYPES),
    accepted_values("fct_trips", "user_type", RIDER_TYPES),
)

RELATIONSHIPS = tuple(
    relationship("fct_trips", column, "dim_stations", "station_id")
    for column in _STATION_ID_COLUMNS
)

MART_ASSERTIONS = (
    RowCheck(
        "assertion",
        "agg_station_demand",
        "net_flow_arithmetic",
        fails_when="departures + net_flow IS DISTINCT FROM arrivals",
    ),
    RowCheck(
        "assertion",
        "agg_station_demand",
        "capacity_null_parity",
        fails_when=" OR ".join(
            f"isnull({ratio}) != isnull(capacity)"
            for ratio in ("activity_per_dock", "net_flow_per_dock")
        ),
    ),
    RowCheck(
        "assertion",
        "fct_trips",
        "duration_bounds",
        fails_when=f"trip_duration_minutes < {MIN_TRIP_MINUTES} "
        f"OR trip_duration_minutes >= {MAX_TRIP_MINUTES}",
    ),
    RowCheck(
        "assertion",
        "fct_trips",
        "out_of_scope",
        fails_when=" OR ".join(
            f"startswith({column}, '{prefix}')"
            for column in _STATION_ID_COLUMNS
            for prefix in NEIGHBOUR_PREFIXES
        ),
    ),
    ValueCheck(
        "assertion",
        "station_daily_net_flow",
        "daily_grain",
        columns=("station_id", "trip_date"),
        fails_when="n_rows > 1",
        skips_nulls=False,
    ),
)

CONSERVATION = RowCheck(
    "assertion",
    "bike_type_balance",
    "conservation_by_bike_type",
    fails_when="NOT passed",
)

ALL_CHECKS = (
    *UNIQUE,
    *NOT_NULL,
    *ACCEPTED_VALUES,
    *RELATIONSHIPS,
    *MART_ASSERTIONS,
    CONSERVATION,
)

# Small but expensive views used by several checks. Materialize them once up front.
SHARED_VIEWS = ("station_id_mapping", "station_borough", "station_daily_swing")
