"""Build the marts and update them incrementally.

Each table's commit note records the loads it was built from. Initial builds, restarts, backfills
and station refreshes therefore share one code path: rebuild whatever the notes show to be stale.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from kickstand.concurrency import DEFAULT_THREADS, map_concurrently
from kickstand.functions.clock import trip_seconds
from kickstand.models.endpoints import endpoint_summaries, is_out_of_network
from kickstand.models.project import Models
from kickstand.models.staging import stage_trips
from kickstand.operators.columns import union_all
from kickstand.operators.polygons import RegionIndex
from kickstand.plans.inputs import Input, Inputs
from kickstand.storage.store import Change, Store, replace, replace_partitions

log = logging.getLogger(__name__)

# The marts in build order, each mapped to the inputs it depends on.
MARTS = {
    "fct_trips": ("trips", "stations"),
    "dim_stations": ("trips", "stations"),
    "agg_station_demand": ("trips", "stations", "boundaries"),
    "agg_demand_by_time": ("trips",),
    "agg_routes": ("trips", "stations"),
    "agg_daily_trips": ("trips",),
}

# The staging and intermediate models, which are queried as views and not stored.
VIEWS = (
    "stage_trips",
    "stage_station_info",
    "stage_boroughs",
    "station_id_mapping",
    "trips_enriched",
    "station_borough",
    "station_departures",
    "station_arrivals",
    "station_daily_net_flow",
    "station_daily_swing",
    "station_swing_stats",
)

_SUMMARY_TABLES = ("endpoint_days", "endpoint_positions")
_ALIASES_TABLE = "station_aliases"


class Warehouse:
    """Manages the marts in a store, building up to ``threads`` independent tables concurrently."""

    def __init__(self, store: Store, threads: int = DEFAULT_THREADS) -> None:
        self.store = store
        self._threads = threads

    def build(
        self,
        inputs: Inputs,
        keep: Sequence[str] = (),
        boroughs: RegionIndex | None = None,
    ) -> Models:
        """Update all marts and return the models, with each mart backed by its stored table.

        The views named in ``keep`` are computed once and shared by the marts and the caller.
        When rebuilding with the same boundaries, pass the previous build's ``borough_index`` as
        ``boroughs`` to reuse it.
        """
        models = Models(
            self.store.spark,
            trips_raw=inputs.trips.read_all(),
            station_info=inputs.stations.read_all(),
            borough_boundaries=inputs.boundaries.read_all(),
        )
        if boroughs is not None:
            models.use(borough_index=boroughs)
        upstream_tasks = (
            lambda: self.update_fact(inputs.trips, inputs.stations),
            lambda: models.borough_index,
        )
        map_concurrently(
            self.store.spark, lambda task: task(), upstream_tasks, self._threads
        )
        stored_tables = (*_SUMMARY_TABLES, _ALIASES_TABLE, "fct_trips")
        models.use(**{table: self.store.read(table) for table in stored_tables}).keep(
            *keep
        )

        def update_mart(mart: str) -> None:
            input_versions = {
                name: getattr(inputs, name).version for name in MARTS[mart]
            }
            if self.store.note(mart) != input_versions:
                log.info("building %s", mart)
                self.store.commit(replace(mart, models[mart]), note=input_versions)
            models.use(**{mart: self.store.read(mart)})

        _, dimension, *aggregates = MARTS
        update_mart(dimension)
        map_concurrently(self.store.spark, update_mart, aggregates, self._threads)
        return models

    def update_fact(self, trips: Input, stations: Input) -> None:
        """Incrementally update the trip fact table.

        New trips, including late-arriving ones, are appended to their date partitions. Existing
        partitions are rewritten only if they contain an ID whose canonical station has changed.
        """
        self._update_summaries(trips)
        input_versions = {"trips": trips.loads, "stations": stations.version}
        if self.store.note("fct_trips") == input_versions:
            return
        endpoint_days = self.store.read("endpoint_days")
        models = Models(
            self.store.spark,
            endpoint_days=endpoint_days,
            station_info=stations.read_all(),
        )
        aliases = models.aliases.table

        applied, pending = self._split_fact_loads(trips)
        stale_dates = (
            _dates_with_changed_ids(
                endpoint_days, self.store.read(_ALIASES_TABLE), aliases
            )
            if applied
            else []
        )
        log.info(
            "fct_trips: adding %d loads, rewriting %d dates",
            len(pending),
            len(stale_dates),
        )
        trips_raw = trips.read(pending)
        if stale_dates:
            trips_raw = trips_raw.unionByName(
                trips.read(applied).filter(_starts_on(stale_dates))
            )
        fact = models.use(trips_raw=trips_raw).fct_trips
        if applied:
            change = replace_partitions("fct_trips", fact, "trip_date", stale_dates)
        else:
            change = replace("fct_trips", fact, "trip_date")
        self.store.commit(change, replace(_ALIASES_TABLE, aliases), note=input_versions)
        self.store.compact("fct_trips", *_SUMMARY_TABLES)

    def update_fact_in_batches(
        self, trips: Input, stations: Input, batch_key: Callable[[str], str]
    ) -> None:
        """Apply pending loads in batches, so that a failure loses at most one batch of work."""
        applied, pending = self._split_fact_loads(trips)
        for _, batch in groupby(pending, batch_key):
            applied = [*applied, *batch]
            self.update_fact(
                Input(sorted(applied, key=trips.loads.index), trips.read), stations
            )
        # The station list may have changed even if no trips are pending.
        self.update_fact(trips, stations)

    def invalidate(self) -> None:
        """Force a full refresh on the next build. Required after a business rule changes."""
        self.store.clear_notes(*_SUMMARY_TABLES, *MARTS)

    def control_totals(self) -> DataFrame:
        """Return the ``control_totals`` of the stored marts."""
        return control_totals(self.store.read)

    def _update_summaries(self, trips: Input) -> None:
        """Summarize new loads and reprocess any that shared a batch with a removed load."""
        days_note, positions_note = map(self.store.note, _SUMMARY_TABLES)
        note = days_note if days_note == positions_note else None
        if note and note["trips"] == trips.loads:
            return
        batches = note.get("batches", [note["trips"]]) if note else []
        current_loads = set(trips.loads)
        valid_batches = [batch for batch in batches if current_loads.issuperset(batch)]
        folders = list(map(self.store.folders, _SUMMARY_TABLES))
        if valid_batches and valid_batches == batches:
            stale_folders = [[] for _ in folders]
        elif all(len(names) == len(batches) for names in folders):
            stale_folders = [
                [
                    name
                    for name, batch in zip(names, batches)
                    if batch not in valid_batches
                ]
                for names in folders
            ]
        else:
            # After compaction, folders no longer map to batches, so recompute everything.
            valid_batches, stale_folders = [], folders

        _, pending = trips.split([load for batch in valid_batches for load in batch])
        summaries = endpoint_summaries(stage_trips(trips.read(pending)))
        changes = (
            Change(table, df, superseded_folders=names)
            for table, df, names in zip(_SUMMARY_TABLES, summaries, stale_folders)
        )
        self.store.commit(
            *changes, note={"trips": trips.loads, "batches": [*valid_batches, pending]}
        )

    def _split_fact_loads(self, trips: Input) -> tuple[list[str], list[str]]:
        return trips.split((self.store.note("fct_trips") or {}).get("trips", []))


def control_totals(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Return each mart's row count and a control total for reconciling builds."""
    measures = {
        "fct_trips": trip_seconds(),
        "dim_stations": col("appearance_count"),
        "agg_station_demand": F.abs("net_flow"),
    }
    return union_all(
        read_mart(mart).agg(
            lit(mart).alias("mart"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(measures.get(mart, "trip_count"))).alias("check_total"),
        )
        for mart in MARTS
    )


def register_views(models: Models) -> None:
    """Register every model and mart as a Spark SQL temporary view."""
    for name in (*VIEWS, *MARTS):
        models[name].createOrReplaceTempView(name)


def _dates_with_changed_ids(
    endpoint_days: DataFrame, old_aliases: DataFrame, new_aliases: DataFrame
) -> list[date]:
    changed_aliases = (
        old_aliases.unionByName(new_aliases)
        .groupBy(old_aliases.columns)
        .count()
        .filter("count = 1")
    )
    valid_endpoints = endpoint_days.filter(
        col("is_valid") & ~is_out_of_network("station_id")
    )
    dates = (
        valid_endpoints.join(changed_aliases, "station_id", "left_semi")
        .select("trip_date")
        .distinct()
    )
    return sorted(row.trip_date for row in dates.collect())


def _starts_on(dates: list[date]) -> Column:
    """Match raw trips starting on one of the sorted dates. The range is pushed down to Parquet."""
    started_at = col("started_at")
    iso_dates = [day.isoformat() for day in dates]
    return started_at.between(iso_dates[0], f"{iso_dates[-1]}~") & substring(
        started_at, 1, 10
    ).isin(iso_dates)


def diff_stations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the stations whose capacity, activity or net flow differs between two mart versions."""
    metric_columns = {
        "capacity": "capacity",
        "activity": "total_station_activity",
        "net_flow": "net_flow",
    }
    metrics = struct(
        *(col(column).alias(name) for name, column in metric_columns.items())
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    metric_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in metric_columns
        for side in ("old", "new")
    )
    return (
        old.select("station_id", metrics.alias("old"))
        .join(new.select("station_id", metrics.alias("new")), "station_id", "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change", change_type)
        .selectExpr("station_id", "change", *metric_exprs)
    )
