"""Graph analyses with stations as nodes and trips as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, greatest, least

from kickstand.functions.clock import trip_seconds
from kickstand.operators.communities import find_communities, relabel
from kickstand.operators.components import connected_components
from kickstand.operators.lookup import Lookup
from kickstand.operators.pagerank import pagerank
from kickstand.operators.paths import find_shortest_paths
from kickstand.storage.scratch import materialize


def _select_nodes(stations: DataFrame) -> DataFrame:
    return stations.selectExpr("station_id AS node")


def _filter_one_way_trips(trips: DataFrame) -> DataFrame:
    edges = trips.withColumnsRenamed(
        {"start_station_id": "src", "end_station_id": "dst"}
    )
    return edges.filter("src != dst")


def _aggregate_corridors(trips: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return (
        _filter_one_way_trips(trips).groupBy(*endpoints).agg(count("*").alias("weight"))
    )


def _label_components(stations: DataFrame, edges: DataFrame, prefix: str) -> DataFrame:
    """Label each station with the minimum station id and the size of its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "station_id")
    members = materialize(
        stations.join(components, "station_id", "left").withColumn(
            "component", coalesce("component", "station_id")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("station_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return (
        Lookup(component_stats, "component")
        .attach(members, "component")
        .drop("component")
    )


def station_flow_rank(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate each station's long-run share of bikes using PageRank weighted by trip count."""
    edges = (
        _filter_one_way_trips(trips)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return pagerank(_select_nodes(stations), edges).withColumnRenamed(
        "node", "station_id"
    )


def find_corridor_components(
    stations: DataFrame, trips: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Find the connected components formed by corridors with at least ``min_trips`` trips."""
    frequent_corridors = _aggregate_corridors(trips).filter(col("weight") >= min_trips)
    return _label_components(
        stations.select("station_id"), frequent_corridors, "component"
    )


def ride_times_from_hub(
    stations: DataFrame, trips: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute shortest-path ride times from the busiest station to every other station.

    Only edges with at least ``min_trips`` trips are used. Each is weighted by its lower median
    duration, computed from counts of at most 7,140 distinct durations.
    """
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
    edges = (
        _filter_one_way_trips(trips)
        .withColumn("seconds", trip_seconds())
        .groupBy("src", "dst")
        .agg(median.alias("weight"), count("*").alias("n_trips"))
        .filter(col("n_trips") >= min_trips)
    )
    hub = stations.orderBy(desc("appearance_count"), "station_id").limit(1)
    paths = find_shortest_paths(_select_nodes(stations), edges, _select_nodes(hub))
    ride_times = paths.selectExpr(
        "node AS station_id", "cost AS ride_seconds", "n_links AS n_legs"
    )
    return stations.select("station_id").join(ride_times, "station_id", "left")


def rebalancing_zones(
    stations: DataFrame, trips: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return each station's borough and rebalancing zone.

    Zones come from community detection, so most trips stay within one zone. A community that is
    not internally connected is split into its connected components.
    """
    corridors = materialize(_aggregate_corridors(trips))
    edges = corridors.selectExpr("src", "dst", "src AS src_zone", "dst AS dst_zone")
    zoned_edges = relabel(
        edges, Lookup(find_communities(corridors), "node"), "src_zone", "dst_zone"
    )
    station_boroughs = stations.select("station_id").join(
        boroughs, "station_id", "left"
    )
    return _label_components(
        station_boroughs, zoned_edges.filter("src_zone = dst_zone"), "zone"
    )
