"""Analyse trips ending outside any station to find dock demand missing from arrival counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from kickstand.analytics.geography import get_trip_end_grid_cells
from kickstand.functions.geo import is_finite
from kickstand.models.endpoints import is_out_of_network
from kickstand.models.staging import stage_trips
from kickstand.models.trips import valid_trips
from kickstand.operators.components import connected_components
from kickstand.operators.nearest import find_nearest_sites
from kickstand.storage.scratch import materialize

# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _filter_dockless_trips(trips_raw: DataFrame) -> DataFrame:
    """Filter raw trips to those with no end station, so only this small subset is parsed."""
    return trips_raw.filter("end_station_id IS NULL OR end_station_id = ''")


def find_dockless_hotspots(
    trips_raw: DataFrame, digits: int = 3, min_ends: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_ends`` dockless trip ends."""

    def cell_id(lat_offset: int = 0, lng_offset: int = 0) -> Column:
        return concat_ws(
            ":", col("cell_lat") + lat_offset, col("cell_lng") + lng_offset
        )

    dense_cells = materialize(
        get_trip_end_grid_cells(_filter_dockless_trips(trips_raw), digits)
        .filter("is_arrival")
        .groupBy("cell_lat", "cell_lng")
        .agg(
            count("*").alias("n_ends"),
            F.sum("lat").alias("lat"),
            F.sum("lng").alias("lng"),
        )
        .filter(col("n_ends") >= min_ends)
        .withColumn("node", cell_id())
    )
    neighbour_id = explode(array(*(cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS)))
    edges = dense_cells.select(
        col("node").alias("src"), neighbour_id.alias("dst")
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    n_ends = F.sum("n_ends")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("cell_lat", "cell_lng")).alias("least"),
            count("*").alias("n_cells"),
            n_ends.alias("n_ends"),
            *((F.sum(axis) / n_ends).alias(axis) for axis in ("lat", "lng")),
        )
        .select("least.*", "n_cells", "n_ends", "lat", "lng")
    )


def summarize_dockless_by_nearest_station(
    trips_raw: DataFrame, station_info: DataFrame
) -> DataFrame:
    """Aggregate dockless trip end counts and distances by nearest active station."""
    layer = lit("stations").alias("layer")
    end_locations = materialize(
        valid_trips(stage_trips(_filter_dockless_trips(trips_raw)))
        .select(layer, col("end_lat").alias("lat"), col("end_lng").alias("lng"))
        .dropna()
        .groupBy("layer", "lat", "lng")
        .count()
    )
    active_stations = station_info.filter(
        is_finite(("lat", "lng"))
        & (col("capacity") > 0)
        & ~is_out_of_network("station_id")
    ).select(layer, col("station_id").alias("site_id"), "lat", "lng")
    return (
        find_nearest_sites(end_locations, active_stations)
        .groupBy(col("site_id").alias("station_id"))
        .agg(
            F.sum("count").alias("dockless_ends"),
            expr("sum(if(distance_m <= 100, count, 0))").alias("ends_within_100m"),
            floor(F.max("distance_m") + 0.5).alias("max_distance_m"),
        )
    )
