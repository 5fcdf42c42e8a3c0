"""Demand reports by borough and spatial grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from kickstand.functions.clock import trip_seconds
from kickstand.functions.parsing import grid_index
from kickstand.models.endpoints import (
    activity,
    flow_counts,
    flow_sums,
    net_flow,
    explode_trip_ends,
)
from kickstand.models.staging import COORDINATE_COLUMNS, stage_trips
from kickstand.models.trips import valid_trips
from kickstand.operators.columns import prevent_filter_pushdown, with_share
from kickstand.operators.polygons import RegionIndex
from kickstand.rules import CASUAL


def borough_rollup(demand_with_borough: DataFrame) -> DataFrame:
    """Aggregate stations, docks, demand and imbalance by borough, keeping null as its own group."""
    activity_with_known_capacity = F.sum(when(isnotnull("capacity"), activity()))
    borough_stats = demand_with_borough.groupBy("borough").agg(
        count("*").alias("n_stations"),
        F.sum("capacity").alias("docks"),
        *flow_sums(),
        F.sum(net_flow()).alias("net_flow"),
        try_divide(activity_with_known_capacity, F.sum("capacity")).alias(
            "activity_per_dock"
        ),
    )
    return with_share(borough_stats, "departures", "departure_share")


def borough_flow_matrix(trips: DataFrame, borough_index: RegionIndex) -> DataFrame:
    """Build a borough origin-destination matrix from coordinates, so dockless trips count too."""
    geocoded = prevent_filter_pushdown(trips, *COORDINATE_COLUMNS)
    for side in ("start", "end"):
        geocoded = borough_index.locate_many(
            geocoded, (f"{side}_lat", f"{side}_lng"), f"{side}_borough"
        )
    return geocoded.groupBy("start_borough", "end_borough").agg(
        count("*").alias("trip_count"),
        count_if(col("user_type") == CASUAL).alias("casual_trips"),
        (F.sum(trip_seconds()) / count("*") / 60).alias("avg_duration_minutes"),
    )


def get_trip_end_grid_cells(trips_raw: DataFrame, digits: int) -> DataFrame:
    """Map valid trips' endpoints that have coordinates to grid cells of ``10**-digits`` degrees.

    Takes raw trips because cells are derived from the original coordinate strings.
    """
    raw_coords = {f"{name}_text": col(name) for name in COORDINATE_COLUMNS}
    endpoints = explode_trip_ends(
        valid_trips(stage_trips(trips_raw.withColumns(raw_coords), *raw_coords))
    )
    for axis in ("lat", "lng"):
        coord_text = expr(f"if(is_arrival, end_{axis}_text, start_{axis}_text)")
        endpoints = endpoints.withColumn("text", coord_text).withColumn(
            f"cell_{axis}", grid_index("text", digits)
        )
    endpoint_cells = endpoints.select(
        "is_arrival", "station_id", "lat", "lng", "cell_lat", "cell_lng"
    )
    return endpoint_cells.filter("lat IS NOT NULL AND lng IS NOT NULL")


def grid_cell_demand(trips_raw: DataFrame, digits: int = 2) -> DataFrame:
    """Aggregate departures, arrivals and net flow by grid cell, including dockless endpoints."""
    departures, arrivals = flow_counts()
    n_dockless = count_if(col("is_arrival") & isnull("station_id"))
    return (
        get_trip_end_grid_cells(trips_raw, digits)
        .groupBy("cell_lat", "cell_lng")
        .agg(
            departures,
            arrivals,
            (arrivals - departures).alias("net_flow"),
            n_dockless.alias("dockless_arrivals"),
        )
    )
