"""Station models: the station dimension, locations and dock capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from kickstand.models.endpoints import activity, is_out_of_network, mean_position
from kickstand.models.station_ids import resolve_ids
from kickstand.operators.lookup import Lookup
from kickstand.operators.polygons import RegionIndex


def listed_stations(staged_station_info: DataFrame) -> DataFrame:
    """Return one row per listed id with its maximum capacity and row count (``list_rows``)."""
    return (
        staged_station_info.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(count("*").alias("list_rows"), F.max("capacity").alias("capacity"))
    )


def station_usage(endpoint_days: DataFrame, aliases: Lookup) -> DataFrame:
    """Return daily endpoint aggregates for valid trips at in-network stations, with canonical ids.

    The original id is kept as ``raw_station_id``.
    """
    in_network = endpoint_days.filter(
        col("is_valid") & ~is_out_of_network("station_id")
    )
    return resolve_ids(
        in_network.withColumn("raw_station_id", col("station_id")),
        aliases,
        "station_id",
    )


def dim_stations(usage: DataFrame, station_list: DataFrame) -> DataFrame:
    """Return one row per station used by valid trips, located at the mean of its trip endpoints."""
    stations = usage.groupBy("station_id").agg(
        F.max("station_name").alias("station_name"),
        *mean_position(),
        F.sum(activity()).alias("appearance_count"),
    )
    return stations.join(
        station_list.select("station_id", "capacity"), "station_id", "left"
    )


def station_borough(
    positions: DataFrame, aliases: Lookup, boroughs: RegionIndex
) -> DataFrame:
    """Return the borough containing the centroid of each station's distinct positions, or null."""
    centroids = (
        resolve_ids(positions, aliases, "station_id")
        .distinct()
        .groupBy("station_id")
        .agg(avg("lat").alias("lat"), avg("lng").alias("lng"))
    )
    return boroughs.locate(centroids, ("lat", "lng"), "borough").select(
        "station_id", "borough"
    )
