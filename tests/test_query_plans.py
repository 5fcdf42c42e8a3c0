"""Query plan tests for trip data: column pruning, single-pass parsing and minimal shuffling."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrameReader

from kickstand.analytics.riders import bike_mix_by_rider
from kickstand.catalog import discover_queries
from kickstand.models.endpoints import endpoint_days
from kickstand.models.flows import aggregate_rider_flows
from kickstand.models.project import Models
from kickstand.operators.skew import BROADCAST_LIMIT_SETTING
from kickstand.plans.inputs import daily_input
from kickstand.plans.warehouse import MARTS
from tests.builders import ALDER, BIRCH, make_df, raw, make_trip
from tests.compare import ExpectedResults, assert_same_rows, physical_plan
from tests.settings import changed_settings
from tests.work import recorded_work


@pytest.fixture(scope="module")
def models(spark, messy_dir):
    return Models(spark, messy_dir).prepare("endpoint_days")


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_endpoint_days_scans_once_and_parses_each_column_once(models):
    plan = physical_plan(endpoint_days(models.stage_trips))
    assert (
        len(get_scanned_columns(plan)),
        count_shuffles(plan),
        plan.count("RLIKE"),
    ) == (1, 1, 6)


def test_fct_trips_has_no_shuffle(models):
    plan = physical_plan(models.fct_trips)
    assert (count_shuffles(plan), plan.count("RLIKE")) == (0, 6)


def test_bike_mix_by_rider_prunes_scan_to_four_columns(models):
    plan = physical_plan(bike_mix_by_rider(models.valid_trips))
    assert get_scanned_columns(plan) == [
        {"rideable_type", "member_casual", "started_at", "ended_at"}
    ]


def test_station_balance_does_not_rescan_trips(models):
    scans = get_scanned_columns(physical_plan(models.station_balance))
    assert scans and not any("started_at" in columns for columns in scans)


def test_daily_swing_without_skew_shuffles_once(models):
    assert count_shuffles(physical_plan(models.station_daily_swing)) == 1


def test_daily_load_filter_is_pushed_down_to_scan(spark, models):
    daily_trips = daily_input(models.trips_raw)
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = physical_plan(
            daily_trips.read(daily_trips.loads[:1])
        ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(source_file" in pushed_filters
        and "LessThanOrEqual(source_file" in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("agg_station_demand", 1),
        ("build_warehouse", 2),
        ("dq_unique", 1),
        ("dq_not_null", 1),
    ],
)
def test_raw_trip_scan_count_across_all_job_steps(spark, messy_dir, name, n_scans):
    with recorded_work(spark) as metrics:
        discover_queries()[name](spark, messy_dir).collect()
    assert metrics.scans_of("trips_raw.parquet") == n_scans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(metrics.plans)
    )


def test_station_mart_and_quality_checks_share_one_window_over_events(spark, messy_dir):
    with recorded_work(spark) as metrics:
        report = discover_queries()["check_warehouse"](spark, messy_dir)
    ExpectedResults(messy_dir).assert_matches("check_warehouse", report)
    assert "".join(metrics.plans).count("Window [") == 1


def test_rider_flows_on_materialized_fact_shuffle_only_hashes_for_unique_rides(spark):
    rng = random.Random(1)
    rides = [make_trip(ride_id=rng.randbytes(8).hex()) for _ in range(10_000)]
    duplicates = [
        rides[0],
        rides[1] | {"member_casual": "casual"},
        *[make_trip(ride_id=None)] * 2,
    ]
    trips = raw(spark, "trips_raw", rides + duplicates)
    stations = raw(spark, "station_info", [])
    materialized_models = Models(spark, trips_raw=trips, station_info=stations).keep(
        "fct_trips"
    )
    with recorded_work(spark) as metrics:
        flows = materialized_models.station_rider_flows.collect()
    counts = (10_004, 10_000, 1)
    zero_counts = (0, 0, 0)
    expected = [
        (ALDER.station_id, *counts, *zero_counts),
        (BIRCH.station_id, *zero_counts, *counts),
    ]
    assert_same_rows(flows, expected)
    assert metrics.shuffled_bytes < 25 * len(rides)


# The limits allow broadcasting the duplicate keys, only a Bloom filter, and nothing, respectively.
@pytest.mark.parametrize("limit", ["1000000", "128", "-1"])
def test_rider_flows_count_unique_and_duplicate_rides_in_one_scan(spark, store, limit):
    rides = [
        ("once", "member", "1", "2"),
        *[("copied", "member", "1", "2")] * 3,
        ("revised", "member", "1", "2"),
        ("revised", "casual", "1", "1"),
        *[(None, "casual", "1", None)] * 2,
        *[("", "casual", None, "2")] * 2,
        ("untyped", None, "2", "3"),
    ]
    schema = "ride_id string, user_type string, start_station_id string, end_station_id string"
    fact_df = store.save("stored_rides", make_df(spark, schema, rides))
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        with recorded_work(spark) as metrics:
            flows = aggregate_rider_flows(
                fact_df, "departures", "arrivals", is_stored=True
            ).collect()
        assert aggregate_rider_flows(
            fact_df.limit(0), "departures", is_stored=True
        ).isEmpty()
    expected = [
        ("1", 8, 3, 1, 1, 0, 1),
        ("2", 1, 0, 0, 7, 3, 1),
        ("3", 0, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(flows, expected)
    # The additional scan finds the duplicate rides.
    assert metrics.scans_of("stored_rides") == 2


def test_backfill_reuses_borough_index_for_both_builds(spark, messy_dir):
    with recorded_work(spark) as metrics:
        discover_queries()["backfill_months"](spark, messy_dir)
    # Building an index takes one scan to size its bands and one to populate them.
    assert metrics.scans_of("borough_boundaries.parquet") == 2


def test_publish_indexes_boroughs_once_and_reads_marts_only_for_reporting(
    spark, messy_dir, monkeypatch
):
    read_paths = []
    original_read = DataFrameReader.parquet

    def read_parquet_spy(reader, *paths):
        read_paths.extend(path for path in paths if "/published/" in path)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    with recorded_work(spark) as metrics:
        discover_queries()["publish_marts"](spark, messy_dir).collect()
    assert metrics.scans_of("borough_boundaries.parquet") == 2
    # Mart statistics are collected after the first and last runs.
    assert len(read_paths) == 2 * len(MARTS)
