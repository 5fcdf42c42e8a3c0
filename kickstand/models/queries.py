"""Entry points that run a single model on the raw tables in ``source_dir``.

Marts and data quality reports are written to the store in ``output_dir``, or to a new store on
shared storage if no directory is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.models import marts, staging, station_ids, status
from kickstand.models.project import Models
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store


def stage_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all loaded trips with typed columns and duration, and report unparseable values."""
    models = Models(spark, source_dir)
    Store(spark, output_dir).report(
        "unreadable_trips", staging.unreadable_trips(models.trips_raw)
    )
    return models.stage_trips


def stage_station_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the station list, treating zero capacity as unknown."""
    return Models(spark, source_dir).stage_station_info


def stage_station_status(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one availability reading per station and timestamp, and report invalid rows."""
    models = Models(spark, source_dir)
    Store(spark, output_dir).report(
        "unusable_status", status.get_unusable_rows(models.station_status)
    )
    return models.stage_station_status


def stage_boroughs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return borough boundaries with geometry statistics, and report unparseable boundaries."""
    boroughs = Models(spark, source_dir).stage_boroughs
    Store(spark, output_dir).report(
        "unreadable_boundaries", boroughs.filter("n_polygons IS NULL")
    )
    return boroughs


def station_id_mapping(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each raw id and name to a canonical id, and report ids with multiple names."""
    mapping = materialize(Models(spark, source_dir).station_id_mapping)
    multi_name_ids = station_ids.ids_with_several_names(mapping)
    Store(spark, output_dir).report("ids_with_several_names", multi_name_ids)
    return mapping


def station_id_case_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the ids in each of the seven id resolution cases."""
    return station_ids.count_resolution_cases(Models(spark, source_dir).judged_ids)


def trips_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid trips with canonical ids, date parts and distance.

    Out-of-network endpoints are set to null.
    """
    return Models(spark, source_dir).trips_enriched


def fct_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the trip fact table, partitioned by date."""
    trips = Models(spark, source_dir).fct_trips
    return Store(spark, output_dir).save("fct_trips", trips, partition_by="trip_date")


def dim_stations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the stations used by valid trips, with coordinates and dock capacity."""
    return _materialize_mart(spark, source_dir, output_dir, "dim_stations")


def station_borough(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's borough, and report stations outside all boroughs."""
    boroughs = materialize(Models(spark, source_dir).station_borough)
    Store(spark, output_dir).report(
        "stations_outside_boroughs", boroughs.filter("borough IS NULL")
    )
    return boroughs


def station_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid trips departing from each station, in total and by rider type."""
    return Models(spark, source_dir).station_departures


def station_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid trips arriving at each station, in total and by rider type."""
    return Models(spark, source_dir).station_arrivals


def station_daily_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net flow (arrivals minus departures) per station and day."""
    return Models(spark, source_dir).station_daily_net_flow


def station_daily_swing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the range of the running bike count per station and day."""
    return Models(spark, source_dir).station_daily_swing


def station_swing_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's maximum and mean intraday swing."""
    return Models(spark, source_dir).station_swing_stats


def agg_station_demand(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the main mart: demand, imbalance, peak days and swing by station."""
    models = Models(spark, source_dir).keep("stage_trips")
    return Store(spark, output_dir).save(
        "agg_station_demand", models.agg_station_demand
    )


def agg_demand_by_time(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return demand by weekday, hour and rider type."""
    models = Models(spark, source_dir).ignoring_station_identity()
    return Store(spark, output_dir).save(
        "agg_demand_by_time", models.agg_demand_by_time
    )


def demand_by_date_hour(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return demand by calendar date, hour and rider type."""
    trips = Models(spark, source_dir).ignoring_station_identity().fct_trips
    return Store(spark, output_dir).save(
        "demand_by_date_hour", marts.demand_by_date_hour(trips)
    )


def agg_routes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return station-to-station routes, with names and coordinates of both endpoints."""
    return _materialize_mart(spark, source_dir, output_dir, "agg_routes")


def agg_daily_trips(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return daily counts of loaded trips, before any cleaning."""
    return _materialize_mart(spark, source_dir, output_dir, "agg_daily_trips")


def _materialize_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None, mart_name: str
) -> DataFrame:
    return Store(spark, output_dir).save(
        mart_name, Models(spark, source_dir)[mart_name]
    )
