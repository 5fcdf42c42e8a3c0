"""The model dependency graph, with every model accessible by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kickstand.concurrency import map_concurrently
from kickstand.models import (
    endpoints,
    flows,
    marts,
    staging,
    station_ids,
    stations,
    swing,
    trips,
)
from kickstand.models.status import build_status_readings
from kickstand.operators.lookup import Lookup
from kickstand.operators.polygons import RegionIndex
from kickstand.sources.tables import read_table
from kickstand.storage.scratch import materialize


class Models:
    """The models for one set of raw tables, each built on first access.

    Raw tables are read from ``source_dir``. Any raw table or model can be overridden with a
    DataFrame, which all downstream models then use::

        Models(spark, source_dir, station_info=updated_station_info).dim_stations

    Most models are lazy DataFrames. A few widely reused summaries are materialized to scratch
    storage on first access.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str | None = None, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self._source_dir = source_dir
        self._given: set[str] = set()
        self.use(**overrides)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, **overrides: DataFrame) -> Models:
        """Override the named models with the given DataFrames for all subsequent access."""
        unknown_names = [name for name in overrides if not hasattr(type(self), name)]
        if unknown_names:
            raise ValueError(f"there are no models named {', '.join(unknown_names)}")
        vars(self).update(overrides)
        self._given.update(overrides)
        return self

    def keep(self, *names: str) -> Models:
        """Materialize the named models so a job can reuse them without recomputation."""
        tables = map_concurrently(
            self.spark, materialize, [self[name] for name in names]
        )
        return self.use(**dict(zip(names, tables)))

    def prepare(self, *names: str) -> Models:
        """Build independent models concurrently, including any Spark jobs this triggers.

        Preparing ``endpoint_days`` before the trip fact table also saves a scan in id resolution.
        """
        map_concurrently(self.spark, lambda name: getattr(self, name), names)
        return self

    def ignoring_station_identity(self) -> Models:
        """Keep raw station ids in the fact table, for jobs that do not distinguish stations.

        This avoids the scan required for id resolution.
        """
        return self.use(
            fct_trips=trips.build_trip_fact(
                trips.with_derived_columns(self.valid_trips)
            )
        )

    def _raw(self, name: str) -> DataFrame:
        if self._source_dir is None:
            raise LookupError(
                f"{name} was not given, and there is no source folder to read it from"
            )
        return read_table(self.spark, self._source_dir, name)

    @property
    def _is_summarized(self) -> bool:
        return "endpoint_days" in vars(self)

    # Raw tables

    @cached_property
    def trips_raw(self) -> DataFrame:
        return self._raw("trips_raw")

    @cached_property
    def station_info(self) -> DataFrame:
        return self._raw("station_info")

    @cached_property
    def borough_boundaries(self) -> DataFrame:
        return self._raw("borough_boundaries")

    @cached_property
    def station_status(self) -> DataFrame:
        return self._raw("station_status")

    # Staging

    @cached_property
    def stage_trips(self) -> DataFrame:
        return staging.stage_trips(self.trips_raw)

    @cached_property
    def stage_station_info(self) -> DataFrame:
        return staging.stage_station_info(self.station_info)

    @cached_property
    def stage_station_status(self) -> DataFrame:
        return build_status_readings(self.station_status)

    @cached_property
    def stage_boroughs(self) -> DataFrame:
        return staging.stage_boroughs(self.borough_boundaries)

    @cached_property
    def borough_index(self) -> RegionIndex:
        return RegionIndex(
            staging.parse_borough_boundaries(self.borough_boundaries),
            "borough",
            "polygons",
        )

    # Trip summaries and station id resolution

    @cached_property
    def endpoint_days(self) -> DataFrame:
        return materialize(endpoints.endpoint_days(self.stage_trips))

    @cached_property
    def endpoint_positions(self) -> DataFrame:
        return endpoints.endpoint_positions(self.valid_trips)

    @cached_property
    def judged_ids(self) -> DataFrame:
        """Classify station ids using the daily summary if available, else a cheaper aggregate."""
        if self._is_summarized:
            return station_ids.classify_ids(self.endpoint_days, self.station_info)
        return station_ids.classify_ids(
            endpoints.aggregate_endpoints(self.stage_trips), self.station_info
        )

    @cached_property
    def station_id_mapping(self) -> DataFrame:
        return self.judged_ids.drop("case_no")

    @cached_property
    def station_aliases(self) -> DataFrame:
        return station_ids.station_aliases(self.station_id_mapping)

    @cached_property
    def aliases(self) -> Lookup:
        return Lookup(self.station_aliases, "station_id")

    # Trips

    @cached_property
    def valid_trips(self) -> DataFrame:
        return trips.valid_trips(self.stage_trips)

    @cached_property
    def trips_enriched(self) -> DataFrame:
        return trips.enrich_trips(self.valid_trips, self.aliases)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return trips.build_trip_fact(self.trips_enriched)

    @cached_property
    def trip_dates(self) -> DataFrame:
        return flows.trip_dates(self.endpoint_days)

    # Stations

    @cached_property
    def listed_stations(self) -> DataFrame:
        return stations.listed_stations(self.stage_station_info)

    @cached_property
    def station_usage(self) -> DataFrame:
        return stations.station_usage(self.endpoint_days, self.aliases)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return stations.dim_stations(self.station_usage, self.listed_stations)

    @cached_property
    def station_borough(self) -> DataFrame:
        self.prepare("aliases", "borough_index")
        return stations.station_borough(
            self.endpoint_positions, self.aliases, self.borough_index
        )

    # Flows

    @cached_property
    def station_departures(self) -> DataFrame:
        return flows.aggregate_rider_flows(self.fct_trips, "departures")

    @cached_property
    def station_arrivals(self) -> DataFrame:
        return flows.aggregate_rider_flows(self.fct_trips, "arrivals")

    @cached_property
    def station_rider_flows(self) -> DataFrame:
        is_stored = "fct_trips" in self._given
        return flows.aggregate_rider_flows(
            self.fct_trips, "departures", "arrivals", is_stored=is_stored
        )

    @cached_property
    def station_daily_net_flow(self) -> DataFrame:
        return flows.aggregate_daily_net_flow(self.station_usage)

    @cached_property
    def bike_type_balance(self) -> DataFrame:
        return flows.bike_type_balance(self.fct_trips)

    @cached_property
    def station_events(self) -> DataFrame:
        return flows.station_events(self.fct_trips)

    @cached_property
    def station_daily_range(self) -> DataFrame:
        self.prepare("endpoint_days")
        return swing.compute_daily_ranges(
            self.station_events, self.station_daily_net_flow
        )

    @cached_property
    def station_daily_swing(self) -> DataFrame:
        return swing.compute_daily_swing(self.station_daily_range)

    @cached_property
    def station_swing_stats(self) -> DataFrame:
        return swing.compute_swing_stats(self.station_daily_swing)

    # Aggregated marts

    @cached_property
    def station_balance(self) -> DataFrame:
        return marts.station_balance(
            self.dim_stations, self.station_daily_net_flow, self.trip_dates
        )

    @cached_property
    def agg_station_demand(self) -> DataFrame:
        self.prepare("station_balance", "borough_index")
        return marts.build_station_demand(
            self.station_balance,
            self.station_swing_stats,
            self.station_rider_flows,
            self.station_borough,
        )

    @cached_property
    def agg_demand_by_time(self) -> DataFrame:
        return marts.aggregate_demand_by_time(self.fct_trips)

    @cached_property
    def agg_routes(self) -> DataFrame:
        self.prepare("endpoint_days")
        return marts.routes(self.fct_trips, self.dim_stations)

    @cached_property
    def agg_daily_trips(self) -> DataFrame:
        if self._is_summarized:
            return marts.count_daily_trips_from_summary(self.endpoint_days)
        return marts.count_daily_trips(self.stage_trips)
