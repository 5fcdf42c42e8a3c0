"""Entry points for batch jobs that run on the raw tables in ``source_dir``.

Each job writes its tables to the store in ``output_dir`` and resumes from any existing state.
If ``output_dir`` is omitted, the job uses a new store on shared storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kickstand.functions.clock import month_start, trip_seconds
from kickstand.plans import corrections, loading, recovery
from kickstand.plans.inputs import (
    union_trip_inputs,
    archive_trips,
    daily_input,
    month_of,
    source_input,
    source_inputs,
    stored_input,
)
from kickstand.plans.validation import validate
from kickstand.plans.warehouse import Warehouse, register_views, diff_stations
from kickstand.quality.suite import SHARED_VIEWS
from kickstand.sources.tables import read_table
from kickstand.storage.store import Store


def load_trip_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV lines into the raw trips table as strings, quarantining malformed lines."""
    lines = read_table(spark, source_dir, "trip_csv_lines")
    return loading.load_trip_files(Store(spark, output_dir), lines)


def load_station_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the station list with the entries in each area's latest valid feed document."""
    feed = read_table(spark, source_dir, "station_feed")
    return loading.load_station_feed(Store(spark, output_dir), feed)


def build_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the six marts, register all models as views, and return control totals."""
    warehouse = Warehouse(Store(spark, output_dir))
    register_views(warehouse.build(source_inputs(spark, source_dir)))
    return warehouse.control_totals()


def check_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the marts, run all data quality checks, and return the stored report."""
    store = Store(spark, output_dir)
    models = Warehouse(store).build(source_inputs(spark, source_dir), keep=SHARED_VIEWS)
    return validate(store, models).report


def resume_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a build, restart it, and report which completed marts were reused."""
    return recovery.simulate_restart(spark, source_dir, output_dir)


def publish_marts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts twice, interrupt a third build, and return the published control totals."""
    return recovery.simulate_interrupted_publish(spark, source_dir, output_dir)


def refresh_feed_and_rebuild(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the station list from the feed, update the marts, and return the changed stations."""
    store = Store(spark, output_dir)
    inputs = source_inputs(spark, source_dir)
    old_models = Warehouse(store).build(inputs)
    loading.load_station_feed(store, read_table(spark, source_dir, "station_feed"))
    refreshed_inputs = replace(
        inputs, stations=stored_input(store, loading.STATION_INFO_TABLE)
    )
    new_models = Warehouse(store).build(refreshed_inputs)
    return diff_stations(old_models.agg_station_demand, new_models.agg_station_demand)


def backfill_months(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the marts with additional trip files and return station demand metrics."""
    store = Store(spark, output_dir)
    inputs = source_inputs(spark, source_dir)
    archived = archive_trips(store, inputs.trips)
    boroughs = None
    if "fct_trips" not in store:
        boroughs = Warehouse(store).build(replace(inputs, trips=archived)).borough_index
    loading.load_trip_files(store, read_table(spark, source_dir, "trip_csv_lines"))
    trips = union_trip_inputs(archived, stored_input(store, loading.RAW_TRIPS_TABLE))
    models = Warehouse(store).build(replace(inputs, trips=trips), boroughs=boroughs)
    return models.agg_station_demand.select(
        "station_id",
        "borough",
        "capacity",
        "departures",
        "arrivals",
        "net_flow",
        "n_days",
        "avg_daily_station_activity",
        "avg_daily_net_flow",
        "avg_daily_net_flow_pct",
        "max_daily_swing",
    )


def incremental_fact_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the fact table one load month at a time and return totals by date and route."""
    store = Store(spark, output_dir)
    trips = daily_input(read_table(spark, source_dir, "trips_raw"))
    stations = source_input(spark, source_dir, "station_info")
    Warehouse(store).update_fact_in_batches(trips, stations, month_of)
    return (
        store.read("fct_trips")
        .groupBy("trip_date", "start_station_id", "end_station_id")
        .agg(
            count("*").alias("trip_count"), F.sum(trip_seconds()).alias("total_seconds")
        )
    )


def upsert_trip_corrections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised trip files into the rides table and return each ride with its outcome."""
    store = Store(spark, output_dir)
    trips = source_input(spark, source_dir, "trips_raw")
    if store.note(corrections.RIDES_TABLE) != trips.version:
        corrections.store_current_rides(store, trips.read_all(), trips.version)
    return corrections.merge_corrections(
        store, read_table(spark, source_dir, "trip_csv_lines")
    )


def station_capacity_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge feed pulls into the stored history of each station's dock capacity.

    The initial run commits completed months before processing the current month.
    """
    store = Store(spark, output_dir)
    feed = read_table(spark, source_dir, "station_feed")
    if loading.CAPACITY_HISTORY_TABLE not in store:
        current_month = feed.agg(F.max(month_start("fetched_at"))).scalar()
        loading.merge_feed_pulls(
            store, feed.filter(month_start("fetched_at") < current_month)
        )
    return loading.merge_feed_pulls(store, feed)
