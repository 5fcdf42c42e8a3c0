"""Streaming jobs that process station departure and arrival events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lead,
    lit,
    struct,
    to_date,
)

from kickstand.functions.clock import seconds_between
from kickstand.models.endpoints import flow_sums, net_flow
from kickstand.models.flows import aggregate_hourly_flow, station_events
from kickstand.models.staging import stage_trips
from kickstand.models.swing import STATION_DAY_KEYS, station_instants, swing_alerts
from kickstand.models.trips import enrich_trips, valid_trips
from kickstand.operators.columns import union_all
from kickstand.operators.lookup import Lookup
from kickstand.operators.skew import broadcast_if_small, materialize_sized
from kickstand.storage.scratch import materialize
from kickstand.storage.store import (
    Change,
    Store,
    append,
    bucket_column,
    materialize_with_partitions,
    replace_partitions,
)
from kickstand.streaming.runner import StreamJob, content_digest

_MIN_IDLE_SECONDS = 24 * 3600
_IDLE_PERIODS_SCHEMA = """
    station_id string, idle_from timestamp_ntz, idle_until timestamp_ntz, idle_seconds bigint,
    end_date date
"""


def _compute_digest(df: DataFrame) -> str:
    return df.agg(content_digest(*df.columns)).first()[0]


class StationJob(StreamJob):
    """Base class for jobs that resolve station IDs through a static alias lookup."""

    def __init__(self, aliases: Lookup) -> None:
        self._aliases = aliases
        self.basis = f"aliases {_compute_digest(aliases.table)}"

    def events(self, batch_df: DataFrame) -> DataFrame:
        """Return the departure and arrival events of a batch's valid trips."""
        return station_events(
            enrich_trips(valid_trips(stage_trips(batch_df)), self._aliases)
        )


class HourlyFlow(StationJob):
    """Merge each batch into the hourly station totals, rewriting only affected date partitions."""

    target = "station_hourly_flow"

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        hourly_df = aggregate_hourly_flow(self.events(batch_df)).withColumn(
            "event_date", to_date("hour_start")
        )
        new_df, dates = materialize_with_partitions(hourly_df, "event_date")
        totals_df = (
            store.read(self.target, dates, empty=new_df.schema)
            .unionByName(new_df)
            .groupBy("station_id", "hour_start", "event_date")
            .agg(*flow_sums())
            .withColumn("net_flow", net_flow())
        )
        return [replace_partitions(self.target, totals_df, "event_date", dates)]

    def result(self, store: Store) -> DataFrame:
        return store.read(self.target).drop("event_date")


class SwingAlerts(StationJob):
    """Alert on station-days whose bike count range (swing) exceeds the station's capacity.

    A late event shifts all later running counts for its day, so every station-day in a batch is
    re-evaluated from its stored events. This may create, update or retract an alert.
    """

    target = "swing_alerts"
    instants = "station_instants"
    state = (instants,)

    def __init__(self, aliases: Lookup, capacities_df: DataFrame) -> None:
        super().__init__(aliases)
        self._capacities = materialize(
            capacities_df.select("station_id", "capacity").dropna()
        )
        self.basis += f", capacities {_compute_digest(self._capacities)}"

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        new_df, dates = materialize_with_partitions(
            station_instants(self.events(batch_df)), "event_date"
        )
        affected_keys_df = new_df.select(STATION_DAY_KEYS).distinct()
        combined_df = store.read(self.instants, dates, empty=new_df.schema).unionByName(
            new_df
        )
        # Prefilter: the swing cannot exceed the greater of total departures and total arrivals.
        candidates_df = (
            combined_df.groupBy(STATION_DAY_KEYS)
            .agg(*flow_sums())
            .join(affected_keys_df, STATION_DAY_KEYS, "left_semi")
            .join(self._capacities, "station_id")
            .filter("greatest(departures, arrivals) > capacity")
        )
        join_key = struct(*STATION_DAY_KEYS)
        candidate_lookup = Lookup(
            candidates_df.select(join_key.alias("day"), lit(True).alias("is_at_risk")),
            "day",
        )
        grouped_instants = (
            candidate_lookup.attach(combined_df, join_key)
            .filter("is_at_risk")
            .groupBy(*STATION_DAY_KEYS, "event_at")
        )
        new_alerts_df = swing_alerts(
            materialize(grouped_instants.agg(*flow_sums())), self._capacities
        )
        stored_alerts_df = store.read(self.target, dates, empty=new_alerts_df.schema)
        alerts_df = stored_alerts_df.join(
            affected_keys_df, STATION_DAY_KEYS, "left_anti"
        ).unionByName(new_alerts_df)
        return [
            replace_partitions(self.target, alerts_df, "event_date", dates),
            append(self.instants, new_df, "event_date"),
        ]


class IdlePeriods(StationJob):
    """Detect gaps of at least a day between consecutive events at a station.

    Such a gap always runs from one date's last event to a later date's first. A batch can only
    change gaps adjacent to its own station-days. The event at the other end of such a gap is on an
    adjacent date, is a boundary of a stored idle period, or is the station's first or last event.
    """

    target = "idle_spells"
    active_days = "station_active_days"
    lifetimes = "station_lifetimes"
    state = (active_days, lifetimes)

    def __init__(self, aliases: Lookup, n_buckets: int = 32) -> None:
        super().__init__(aliases)
        self._bucket = bucket_column("station_id", n_buckets)
        self.basis += f", {n_buckets} buckets"

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        new_df, dates = materialize_with_partitions(
            self.events(batch_df).groupBy(STATION_DAY_KEYS).agg(*_event_time_bounds()),
            "event_date",
        )
        stations_df, size = materialize_sized(
            new_df.select("station_id", self._bucket).distinct()
        )
        buckets = [
            bucket for (bucket,) in stations_df.select("bucket").distinct().collect()
        ]

        def filter_to_batch_stations(df: DataFrame) -> DataFrame:
            return df.join(
                broadcast_if_small(stations_df, size), "station_id", "left_semi"
            )

        lifetimes_df = _explode_event_times(
            store.read(self.lifetimes, buckets, empty=new_df.schema)
        )
        adjacent_dates = {
            day + timedelta(offset) for day in dates for offset in (-1, 0, 1)
        }
        daily_bounds_df = _explode_event_times(
            store.read(self.active_days, adjacent_dates, empty=new_df.schema)
        )
        periods_df = filter_to_batch_stations(
            store.read_since(
                self.target, min(dates, default=None), _IDLE_PERIODS_SCHEMA
            )
        )
        boundary_dfs = [
            filter_to_batch_stations(lifetimes_df),
            filter_to_batch_stations(daily_bounds_df),
            _explode_event_times(periods_df, "idle_from", "idle_until"),
        ]
        gaps_df = materialize(
            _find_adjacent_gaps(_explode_event_times(new_df), union_all(boundary_dfs))
        )

        dated_periods_df = periods_df.withColumn("event_date", to_date("idle_from"))
        superseded_df = dated_periods_df.join(
            gaps_df, STATION_DAY_KEYS, "left_semi"
        ).select(periods_df.columns)
        recomputed_df = gaps_df.filter(col("idle_seconds") >= _MIN_IDLE_SECONDS).select(
            periods_df.columns
        )
        lifetimes_df = (
            lifetimes_df.union(_explode_event_times(new_df))
            .groupBy("station_id", self._bucket)
            .agg(*_event_time_bounds())
        )
        return [
            store.correction(self.target, superseded_df, recomputed_df, "end_date"),
            append(self.active_days, new_df, "event_date"),
            replace_partitions(self.lifetimes, lifetimes_df, "bucket", buckets),
        ]

    def result(self, store: Store) -> DataFrame:
        return store.read(self.target).drop("end_date")


def _event_time_bounds() -> tuple[Column, Column]:
    return F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at")


def _explode_event_times(
    df: DataFrame, start_col: str = "first_at", end_col: str = "last_at"
) -> DataFrame:
    return df.select("station_id", explode(array(start_col, end_col)).alias("event_at"))


def _find_adjacent_gaps(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the gaps before and after each station-day in ``new_df``, keyed by gap start date."""
    station_window = Window.partitionBy("station_id").orderBy("event_date")
    return (
        new_df.withColumn("is_new", lit(True))
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy("station_id", to_date("event_at").alias("event_date"))
        .agg(*_event_time_bounds(), bool_or("is_new").alias("is_new"))
        .withColumn("idle_until", lead("first_at").over(station_window))
        .withColumn("is_affected", col("is_new") | lead("is_new").over(station_window))
        .filter("is_affected")
        .select(
            *STATION_DAY_KEYS,
            col("last_at").alias("idle_from"),
            "idle_until",
            seconds_between("last_at", "idle_until").alias("idle_seconds"),
            to_date("idle_until").alias("end_date"),
        )
    )
