"""Recovery simulations: inject a failure mid-build and report its effect on restarts and readers.

Run both once against any new storage system, since they depend on its rename semantics.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from kickstand.models.project import Models
from kickstand.operators.polygons import RegionIndex
from kickstand.plans.inputs import Input, Inputs, union_trip_inputs, source_inputs
from kickstand.plans.publishing import get_published_path, publish
from kickstand.plans.warehouse import MARTS, Warehouse, control_totals
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Change, Store, replace


class SimulatedBuildError(RuntimeError):
    """Raised to interrupt a build during a recovery simulation."""


class FailingStore(Store):
    """A store that fails while writing the given mart, leaving partial output on disk."""

    def __init__(
        self, spark: SparkSession, root: str | None, mart: str = "agg_station_demand"
    ) -> None:
        super().__init__(spark, root)
        self._mart = mart

    def write(self, change: Change) -> list[str]:
        if change.table != self._mart:
            return super().write(change)
        super().write(replace(change.table, change.rows.filter("xxhash64(*) > 0")))
        raise SimulatedBuildError(change.table)


def simulate_restart(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Interrupt and restart a build, and return control totals with a ``reused`` flag per mart."""
    failing_store = FailingStore(spark, output_dir)
    with suppress(SimulatedBuildError):
        Warehouse(failing_store, threads=1).build(source_inputs(spark, source_dir))

    # Use a new Store instance so that the restart relies only on persisted state.
    store = Store(spark, failing_store.root)
    committed = {mart: store.folders(mart) for mart in MARTS if mart in store}
    warehouse = Warehouse(store)
    warehouse.build(source_inputs(spark, source_dir))
    reused = [
        mart for mart, folders in committed.items() if store.folders(mart) == folders
    ]
    return warehouse.control_totals().withColumn("reused", col("mart").isin(reused))


def simulate_interrupted_publish(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Return the published marts' control totals after two successful builds and a failed third.

    The first and third builds exclude the last day's loads; the second includes all loads.
    ``first_row_count`` is the published row count after the first build.
    """
    store = Store(spark, output_dir)
    source = source_inputs(spark, source_dir)
    partial_inputs, full_inputs = (
        Inputs(trips, source.stations, source.boundaries)
        for trips in _get_partial_and_full_inputs(source.trips)
    )

    def build_and_publish(
        target: Store, inputs: Inputs, boroughs: RegionIndex | None = None
    ) -> Models:
        models = Warehouse(target).build(inputs, boroughs=boroughs)
        publish(target)
        return models

    def get_published_totals() -> DataFrame:
        return control_totals(
            lambda mart: spark.read.parquet(get_published_path(store, mart))
        )

    boroughs = build_and_publish(store, partial_inputs).borough_index
    first_counts = materialize(
        get_published_totals().selectExpr("mart", "row_count AS first_row_count")
    )
    build_and_publish(store, full_inputs, boroughs)
    with suppress(SimulatedBuildError):
        build_and_publish(
            FailingStore(spark, store.root, "fct_trips"), partial_inputs, boroughs
        )
    return first_counts.join(get_published_totals(), "mart")


def _get_partial_and_full_inputs(trips: Input) -> tuple[Input, Input]:
    """Return the trips loaded before the last day, and all trips as a superset of those loads."""
    last_day = trips.read_all().agg(F.max(to_date("loaded_at"))).first()[0]
    is_before_last_day = (to_date("loaded_at") < lit(last_day)).eqNullSafe(True)

    def filter_input(label: str, predicate: Column) -> Input:
        source_loads = {f"{load} {label} {last_day}": load for load in trips.loads}
        return Input(
            list(source_loads),
            lambda loads: trips.read([*map(source_loads.get, loads)]).filter(predicate),
        )

    partial_input = filter_input("before", is_before_last_day)
    return partial_input, union_trip_inputs(
        partial_input, filter_input("since", ~is_before_last_day)
    )
