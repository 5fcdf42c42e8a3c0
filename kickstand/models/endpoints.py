"""Trip endpoints (departures and arrivals) and their pre-aggregated summaries.

The summaries are keyed by raw station id and hold only sums, counts and distinct values. As a
result, one scan of the trips serves both id resolution and most station models, incremental loads
are append-only, and changes to the station id mapping do not invalidate the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, grouping, struct, to_date, when

from kickstand.models.staging import COORDINATE_COLUMNS
from kickstand.operators.columns import prevent_filter_pushdown
from kickstand.rules import MAX_TRIP_MINUTES, MIN_TRIP_MINUTES, NEIGHBOUR_PREFIXES
from kickstand.storage.scratch import materialize

# Maps each endpoint column to its (start, end) source columns in the trips table.
_ENDPOINT_COLUMN_PAIRS = {
    "station_id": ("start_station_id", "end_station_id"),
    "station_name": ("start_station_name", "end_station_name"),
    "lat": ("start_lat", "end_lat"),
    "lng": ("start_lng", "end_lng"),
    "event_at": ("started_at", "ended_at"),
}
_DAY_KEYS = ("trip_date", "is_valid")


def is_valid_trip() -> Column:
    """Return whether a trip's duration is in the valid range, or null if it is unknown."""
    duration_column = "trip_duration_minutes"
    return expr(
        f"{duration_column} >= {MIN_TRIP_MINUTES} AND {duration_column} < {MAX_TRIP_MINUTES}"
    )


def is_out_of_network(id_column: str) -> Column:
    """Return whether a station id belongs to a neighbouring network, or null for a null id."""
    conditions = (
        f"startswith({id_column}, '{prefix}')" for prefix in NEIGHBOUR_PREFIXES
    )
    return expr(" OR ".join(conditions))


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows, distinguished by ``is_arrival``, in a single scan.

    Each row keeps the trip's columns and adds the endpoint's ``station_id``, ``station_name``,
    ``lat``, ``lng`` and ``event_at``, where the source columns exist in ``trips``.
    """
    endpoint_exprs = (
        f"if(is_arrival, {end}, {start}) AS {name}"
        for name, (start, end) in _ENDPOINT_COLUMN_PAIRS.items()
        if {start, end} <= set(trips.columns)
    )
    exploded = trips.selectExpr("*", "explode(array(false, true)) AS is_arrival")
    return exploded.selectExpr("*", *endpoint_exprs)


def flow_counts() -> tuple[Column, Column]:
    """Return aggregates that count ``departures`` and ``arrivals`` over trip endpoints."""
    return (
        expr("count_if(NOT is_arrival) AS departures"),
        expr("count_if(is_arrival) AS arrivals"),
    )


def flow_sums() -> tuple[Column, Column]:
    """Return aggregates that sum pre-aggregated ``departures`` and ``arrivals``."""
    return expr("sum(departures) AS departures"), expr("sum(arrivals) AS arrivals")


def net_flow() -> Column:
    """Return arrivals minus departures, which is positive when a station gains bikes."""
    return expr("arrivals - departures")


def activity() -> Column:
    """Return arrivals plus departures. Summing this across stations double-counts most trips."""
    return expr("arrivals + departures")


def _endpoint_measures() -> tuple[Column, ...]:
    coordinate_aggs = (
        expr(f"{agg_func}({axis}) AS {axis}_{agg_func}")
        for axis in ("lat", "lng")
        for agg_func in ("sum", "count")
    )
    return *flow_counts(), *coordinate_aggs


def _with_day_keys(staged_trips: DataFrame) -> DataFrame:
    key_exprs = (to_date("started_at"), is_valid_trip())
    return staged_trips.withColumns(dict(zip(_DAY_KEYS, key_exprs)))


def aggregate_endpoints(staged_trips: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts and coordinate sums by raw id, name and ``keys``, including null ids."""
    endpoints = explode_trip_ends(
        prevent_filter_pushdown(staged_trips, *COORDINATE_COLUMNS, *keys)
    )
    return endpoints.groupBy("station_id", "station_name", *keys).agg(
        *_endpoint_measures()
    )


def mean_position() -> tuple[Column, ...]:
    """Return mean ``lat`` and ``lng`` aggregates over endpoint totals, weighted by count."""
    return tuple(
        expr(f"try_divide(sum({axis}_sum), sum({axis}_count)) AS {axis}")
        for axis in ("lat", "lng")
    )


def endpoint_days(staged_trips: DataFrame) -> DataFrame:
    """Aggregate endpoint totals by ``trip_date`` and ``is_valid``."""
    return aggregate_endpoints(_with_day_keys(staged_trips), *_DAY_KEYS)


def endpoint_positions(valid_trips: DataFrame) -> DataFrame:
    """Return the distinct coordinates of each raw station id in valid trips."""
    endpoints = explode_trip_ends(
        prevent_filter_pushdown(valid_trips, *COORDINATE_COLUMNS)
    )
    return endpoints.select("station_id", "lat", "lng").dropna().distinct()


def endpoint_summaries(staged_trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute ``endpoint_days`` and ``endpoint_positions`` in a single scan."""
    endpoints = explode_trip_ends(
        prevent_filter_pushdown(
            _with_day_keys(staged_trips), *COORDINATE_COLUMNS, *_DAY_KEYS
        )
    )
    has_valid_position = expr("is_valid AND isnotnull(lat + lng)") & ~is_out_of_network(
        "station_id"
    )
    daily_keys = ["station_id", "station_name", *_DAY_KEYS]
    position_keys = ["station_id", "place"]
    summaries = materialize(
        endpoints.withColumn("place", when(has_valid_position, struct("lat", "lng")))
        .groupingSets([daily_keys, position_keys], *daily_keys, "place")
        .agg(*_endpoint_measures(), (grouping("place") == 1).alias("is_day"))
    )
    positions = summaries.filter("place IS NOT NULL").select("station_id", "place.*")
    return summaries.filter("is_day").drop("place", "is_day"), positions
