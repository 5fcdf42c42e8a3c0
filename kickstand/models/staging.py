"""Staging models that cast and rename raw columns without dropping any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    flatten,
    nullifzero,
    when,
)

from kickstand.functions.clock import seconds_between
from kickstand.functions.parsing import blank_to_null, parse_decimal, parse_wall_clock
from kickstand.operators.polygons import parse_polygons, rings_are_closed
from kickstand.sources.tables import TRIP_FILE_COLUMNS

STAGED_TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "user_type",
    "started_at",
    "ended_at",
    "trip_duration_minutes",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lng",
)

COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

_PARSERS = {
    "started_at": parse_wall_clock,
    "ended_at": parse_wall_clock,
    **dict.fromkeys(COORDINATE_COLUMNS, parse_decimal),
}


def stage_trips(trips_raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse raw trip columns and derive the duration, keeping ``passthrough_columns`` as is."""
    parsed_columns = {
        name: _PARSERS.get(name, blank_to_null)(name) for name in TRIP_FILE_COLUMNS
    }
    return (
        trips_raw.withColumns(parsed_columns)
        .withColumnRenamed("member_casual", "user_type")
        .withColumn(
            "trip_duration_minutes", seconds_between("started_at", "ended_at") / 60
        )
        .selectExpr(*STAGED_TRIP_COLUMNS, *passthrough_columns)
    )


def unreadable_trips(trips_raw: DataFrame) -> DataFrame:
    """Return raw rows with an unparseable timestamp or coordinate, listing the failed columns."""
    failed_columns = (
        when((col(name) != "") & parse(name).isNull(), name)
        for name, parse in _PARSERS.items()
    )
    flagged = trips_raw.withColumn(
        "unreadable_columns", concat_ws(",", *failed_columns)
    )
    return flagged.filter("unreadable_columns != ''")


def stage_station_info(station_info: DataFrame) -> DataFrame:
    """Replace zero capacity with null, as it marks an inactive station of unknown capacity."""
    return station_info.withColumn("capacity", nullifzero("capacity"))


def parse_borough_boundaries(boundaries: DataFrame) -> DataFrame:
    """Parse each boundary into a ``polygons`` column, which is null for malformed geometry."""
    parsed = boundaries.withColumn("polygons", parse_polygons("county_geom"))
    return parsed.withColumn(
        "polygons", when(rings_are_closed("polygons"), col("polygons"))
    )


def stage_boroughs(boundaries: DataFrame) -> DataFrame:
    """Return boundaries with polygon, hole and edge counts and a bounding box to verify parsing."""
    geometries = (
        parse_borough_boundaries(boundaries)
        .withColumn("rings", flatten("polygons"))
        .withColumn("points", flatten("rings"))
    )
    n_polygons, n_rings, n_points = (
        array_size(name).cast("long") for name in ("polygons", "rings", "points")
    )
    return geometries.select(
        "borough",
        "county_geom",
        n_polygons.alias("n_polygons"),
        (n_rings - n_polygons).alias("n_holes"),
        (n_points - n_rings).alias("n_edges"),
        array_min("points.lng").alias("min_lng"),
        array_min("points.lat").alias("min_lat"),
        array_max("points.lng").alias("max_lng"),
        array_max("points.lat").alias("max_lat"),
    )
