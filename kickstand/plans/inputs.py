"""Warehouse inputs, tracked as named loads so that later runs can detect changes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from kickstand.concurrency import map_concurrently
from kickstand.operators.columns import union_all
from kickstand.plans.loading import RAW_TRIPS_TABLE, STATION_INFO_TABLE
from kickstand.sources.tables import (
    TRIP_FILE_COLUMNS,
    list_file_versions,
    read_files,
    table_path,
)
from kickstand.storage import files
from kickstand.storage.store import Store, append, replace

ARCHIVED_TRIPS = "archived_trips"
_BOUNDARIES = "borough_boundaries"


@dataclass(frozen=True)
class Input:
    """A raw table represented as a list of named, immutable loads."""

    loads: list[str]
    read: Callable[[Sequence[str]], DataFrame]

    @property
    def version(self) -> str:
        """A hash that identifies this exact list of loads."""
        return hashlib.sha256(repr(self.loads).encode()).hexdigest()

    def read_all(self) -> DataFrame:
        """Read the rows of all loads."""
        return self.read(self.loads)

    def split(self, applied: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split loads into applied and pending. If an applied load was removed, all are pending."""
        processed = set(applied) if set(applied) <= set(self.loads) else set()
        pending = [load for load in self.loads if load not in processed]
        return [load for load in self.loads if load in processed], pending


@dataclass(frozen=True)
class Inputs:
    """The three raw tables that the marts are built from."""

    trips: Input
    stations: Input
    boundaries: Input


def source_input(spark: SparkSession, source_dir: str, table: str) -> Input:
    """Create an input from a table in the source directory, with one load per file."""
    # List files first, so that a file arriving in the meantime is neither tracked nor read.
    paths = list_file_versions(spark, source_dir, table)
    scan = spark.read.parquet(table_path(source_dir, table))
    return Input(
        list(paths),
        lambda loads: read_files(scan, table, [paths[load] for load in loads]),
    )


def stored_input(store: Store, table: str) -> Input:
    """Create an input from a table in the store, with one load per write."""
    return Input(store.folders(table), lambda loads: store.read_folders(table, loads))


def daily_input(trips_raw: DataFrame) -> Input:
    """Create a trip input with one load per ``loaded_at`` date, oldest first.

    Load names include the row count, so a date that has gained rows is not treated as applied.
    """
    load_date = to_date("loaded_at")
    files_by_day = trips_raw.groupBy(load_date.alias("day"), "source_file").count()
    daily_stats = files_by_day.groupBy("day").agg(
        F.sum("count").alias("n_rows"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    loads = {
        f"{load.day}/{load.n_rows}": load for load in sorted(daily_stats.collect())
    }

    def read_loads(names: Sequence[str]) -> DataFrame:
        if not names:
            return trips_raw.limit(0)
        dates, _, first_files, last_files = zip(*(loads[name] for name in names))
        # The file name range is redundant with the date filter, but allows predicate pushdown.
        in_file_range = col("source_file").between(min(first_files), max(last_files))
        return trips_raw.filter(in_file_range & load_date.isin(*dates))

    return Input(list(loads), read_loads)


def month_of(daily_load: str) -> str:
    """Extract the month (``YYYY-MM``) from a ``daily_input`` load name."""
    return daily_load[: len("YYYY-MM")]


def source_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Create the warehouse inputs from the source directory only."""
    tables = (RAW_TRIPS_TABLE, STATION_INFO_TABLE, _BOUNDARIES)
    return Inputs(
        *map_concurrently(spark, lambda t: source_input(spark, source_dir, t), tables)
    )


def inputs_with_loads(store: Store, source_dir: str) -> Inputs:
    """Combine the tables in the source directory with the data loaded into the store.

    Loaded trip files are unioned with the source trips, if any. A loaded station feed replaces
    the source station list.
    """
    spark = store.spark
    trips = [stored_input(store, RAW_TRIPS_TABLE)] if RAW_TRIPS_TABLE in store else []
    if not trips or files.exists(spark, table_path(source_dir, RAW_TRIPS_TABLE)):
        trips.insert(0, source_input(spark, source_dir, RAW_TRIPS_TABLE))
    if STATION_INFO_TABLE in store:
        stations = stored_input(store, STATION_INFO_TABLE)
    else:
        stations = source_input(spark, source_dir, STATION_INFO_TABLE)
    return Inputs(
        union_trip_inputs(*trips),
        stations,
        source_input(spark, source_dir, _BOUNDARIES),
    )


def union_trip_inputs(*sources: Input) -> Input:
    """Union several trip inputs into one."""

    def read_loads(loads: Sequence[str]) -> DataFrame:
        requested = set(loads)
        dfs = (
            source.read([load for load in source.loads if load in requested])
            for source in sources
        )
        return union_all(df.select(*TRIP_FILE_COLUMNS) for df in dfs)

    return Input([load for source in sources for load in source.loads], read_loads)


def archive_trips(store: Store, trips: Input) -> Input:
    """Sync ``trips`` to the store's archive table and return the archive as an input."""
    if store.note(ARCHIVED_TRIPS) != trips.loads:
        archived, pending = trips.split(store.note(ARCHIVED_TRIPS) or [])
        change = (append if archived else replace)(ARCHIVED_TRIPS, trips.read(pending))
        store.commit(change, note=trips.loads)
    return stored_input(store, ARCHIVED_TRIPS)
