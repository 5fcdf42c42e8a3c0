"""Warehouse marts match a full rebuild over the same inputs, regardless of load history."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from kickstand.models.endpoints import endpoint_summaries
from kickstand.plans import queries
from kickstand.plans.inputs import Input, daily_input, month_of, source_inputs
from kickstand.plans.publishing import get_published_path, publish
from kickstand.plans.recovery import SimulatedBuildError, FailingStore
from kickstand.plans.warehouse import MARTS, VIEWS, Warehouse
from kickstand.sources.tables import RAW_TABLES, table_path
from kickstand.storage.store import Store
from tests.builders import (
    ALDER,
    BIRCH,
    Place,
    make_csv_file,
    raw,
    make_trip,
    write_file,
    write_tables,
)
from tests.compare import ExpectedResults, assert_same_rows
from tests.faults import InjectedFailure, stop
from tests.messy_network import get_messy_tables


def get_mart_folders(spark, root):
    store = Store(spark, root)
    return {mart: store.folders(mart) for mart in MARTS if mart in store}


def get_rewritten_marts(before, after):
    return {mart for mart in after if after[mart] != before.get(mart)}


def assert_marts_match(spark, root, expected):
    for mart in MARTS:
        expected.assert_matches(mart, Store(spark, root).read(mart))


def get_expected_as_raw_rows(table, expected, query_name):
    return [dict(zip(RAW_TABLES[table], row)) for row in expected.rows(query_name)]


def test_build_resumes_after_failure_and_rebuilds_only_when_input_changes(
    spark, store, tmp_path
):
    tables = get_messy_tables()
    source_dir = write_tables(tmp_path / "raw", **tables)
    failing_store = FailingStore(spark, store.root)
    with pytest.raises(SimulatedBuildError):
        Warehouse(failing_store, threads=1).build(source_inputs(spark, source_dir))
    partial_folders = get_mart_folders(spark, store.root)
    assert set(partial_folders) == {"fct_trips", "dim_stations"}
    assert list((tmp_path / "store" / "agg_station_demand").glob("*/*.parquet"))

    ExpectedResults(source_dir).assert_matches(
        "build_warehouse", queries.build_warehouse(spark, source_dir, store.root)
    )
    complete_folders = get_mart_folders(spark, store.root)
    assert get_rewritten_marts(partial_folders, complete_folders) == set(MARTS) - set(
        partial_folders
    )
    assert_marts_match(spark, store.root, ExpectedResults(source_dir))
    assert all(map(spark.catalog.tableExists, VIEWS))
    ExpectedResults(source_dir).assert_matches(
        "station_arrivals", spark.sql("SELECT * FROM station_arrivals")
    )

    queries.build_warehouse(spark, source_dir, store.root)
    assert get_mart_folders(spark, store.root) == complete_folders

    write_file(
        table_path(source_dir, "trips_raw"), "trips_raw", tables["trips_raw"][:300]
    )
    queries.build_warehouse(spark, source_dir, store.root)
    assert get_rewritten_marts(
        complete_folders, get_mart_folders(spark, store.root)
    ) == set(MARTS)
    assert_marts_match(spark, store.root, ExpectedResults(source_dir))


def test_backfill_matches_full_rebuild(spark, store, messy_dir, tmp_path):
    tables = get_messy_tables()
    tables["trips_raw"] += get_expected_as_raw_rows(
        "trips_raw", ExpectedResults(messy_dir), "load_trip_files"
    )
    expected = ExpectedResults(write_tables(tmp_path / "all", **tables))

    stations_df = queries.backfill_months(spark, messy_dir, store.root)
    assert_same_rows(
        stations_df, expected.rows("agg_station_demand", ", ".join(stations_df.columns))
    )
    assert_marts_match(spark, store.root, expected)

    folders = get_mart_folders(spark, store.root)
    assert_same_rows(queries.backfill_months(spark, messy_dir, store.root), stations_df)
    assert get_mart_folders(spark, store.root) == folders


def test_refresh_applies_feed_and_reports_changed_stations(
    spark, store, messy_dir, tmp_path
):
    expected_before = ExpectedResults(messy_dir)
    tables = get_messy_tables() | {
        "station_info": get_expected_as_raw_rows(
            "station_info", expected_before, "load_station_feed"
        )
    }
    expected_after = ExpectedResults(write_tables(tmp_path / "refreshed", **tables))
    old, new = (
        {
            station_id: metrics
            for station_id, *metrics in expected.rows(
                "agg_station_demand",
                "station_id, capacity, total_station_activity, net_flow",
            )
        }
        for expected in (expected_before, expected_after)
    )
    expected_changes = []
    for station_id in old.keys() | new.keys():
        if old.get(station_id) != new.get(station_id):
            change_type = (
                "added"
                if station_id not in old
                else "removed" if station_id not in new else "changed"
            )
            pairs = zip(
                old.get(station_id, [None] * 3), new.get(station_id, [None] * 3)
            )
            expected_changes.append(
                (station_id, change_type, *(value for pair in pairs for value in pair))
            )
    assert {row[1] for row in expected_changes} == {"added", "removed", "changed"}

    # A previously stored station list must not be used in place of the source station list.
    queries.load_station_feed(spark, messy_dir, store.root)
    assert_same_rows(
        queries.refresh_feed_and_rebuild(spark, messy_dir, store.root), expected_changes
    )
    assert_marts_match(spark, store.root, expected_after)


def test_build_and_backfill_include_new_source_rows(spark, store, tmp_path):
    def count_loaded_trips():
        return (
            Store(spark, store.root).read("agg_daily_trips").groupBy().sum().first()[0]
        )

    first_trip = make_trip()
    backfill_lines = make_csv_file("april.csv", [make_trip(at="2025-04-01")] * 10)
    source_dir = write_tables(
        tmp_path / "raw", trips_raw=[first_trip], trip_csv_lines=backfill_lines
    )
    queries.backfill_months(spark, source_dir, store.root)
    write_file(
        table_path(source_dir, "trips_raw"), "trips_raw", [first_trip, make_trip()]
    )
    queries.build_warehouse(spark, source_dir, store.root)
    assert count_loaded_trips() == 2
    queries.backfill_months(spark, source_dir, store.root)
    assert count_loaded_trips() == 12


def test_corrections_are_upserted_into_current_source_rides(spark, store, tmp_path):
    first_trip = make_trip(ride_id="a")
    correction_lines = make_csv_file(
        "fix.csv", [first_trip | {"member_casual": "casual"}]
    )
    for trips in ([first_trip], [first_trip, make_trip(ride_id="b")]):
        source_dir = write_tables(
            tmp_path / "raw", trips_raw=trips, trip_csv_lines=correction_lines
        )
        rides_df = queries.upsert_trip_corrections(spark, source_dir, store.root)
    assert_same_rows(
        rides_df.select("ride_id", "outcome"), [("a", "updated"), ("b", "unchanged")]
    )


def test_new_source_file_does_not_rewrite_existing_trips(spark, store, tmp_path):
    source_dir = tmp_path / "raw tables"
    for table in ("station_info", "borough_boundaries"):
        write_file(table_path(str(source_dir), table), table, [])
    folders = []
    for day in ("2025-05-01", "2025-05-02"):
        write_file(
            source_dir / "trips_raw.parquet" / f"{day}.parquet",
            "trips_raw",
            [make_trip(at=day)],
        )
        totals_df = queries.build_warehouse(spark, str(source_dir), store.root)
        folders.append(get_mart_folders(spark, store.root)["fct_trips"])
    assert folders[1][:-1] == folders[0]
    assert {("fct_trips", 2, 1200), ("agg_daily_trips", 2, 2)} <= set(
        totals_df.collect()
    )


def test_parquet_readers_see_current_marts_after_two_builds_and_a_failure(
    spark, store, messy_dir
):
    expected = ExpectedResults(messy_dir)
    totals_df = queries.publish_marts(spark, messy_dir, store.root)
    expected.assert_matches("build_warehouse", totals_df.drop("first_row_count"))
    fact_totals = totals_df.filter("mart = 'fct_trips'").first()
    assert 0 < fact_totals.first_row_count < fact_totals.row_count

    for mart in MARTS:
        table = pq.read_table(get_published_path(store, mart))
        assert table.column_names == [name for name, _ in expected.dtypes(mart)]
        assert_same_rows(
            [row.values() for row in table.to_pylist()], expected.rows(mart)
        )
    assert publish(Store(spark, store.root)) == []


def test_publishing_three_times_summarizes_each_trip_once(
    spark, store, tmp_path, monkeypatch
):
    summarized_counts = []

    def spy_endpoint_summaries(trips_df):
        summarized_counts.append(trips_df.count())
        return endpoint_summaries(trips_df)

    monkeypatch.setattr(
        "kickstand.plans.warehouse.endpoint_summaries", spy_endpoint_summaries
    )
    trips = [
        make_trip(),
        make_trip(),
        make_trip(),
        make_trip(loaded_at=datetime(2025, 5, 19)),
    ]
    source_dir = write_tables(tmp_path / "raw", trips_raw=trips)
    assert ("fct_trips", 3, 4, 2400) in queries.publish_marts(
        spark, source_dir, store.root
    ).collect()
    assert summarized_counts == [3, 1, 0]
    endpoint_days_df = Store(spark, store.root).read("endpoint_days")
    assert endpoint_days_df.groupBy().sum("departures").first()[0] == 3


def test_empty_marts_are_published_with_schema(spark, store, empty_dir):
    queries.build_warehouse(spark, empty_dir, store.root)
    assert publish(Store(spark, store.root)) == list(MARTS)
    assert pq.read_table(get_published_path(store, "fct_trips")).shape == (0, 14)


def test_incremental_load_rewrites_only_affected_partitions_and_resumes_after_failure(
    spark, store, monkeypatch
):
    cedar = Place("3.1", "Cedar St")
    june_overrides = {"loaded_at": datetime(2025, 6, 9)}
    may_batch = [
        make_trip(ALDER, BIRCH, "2025-05-01"),
        make_trip(cedar, BIRCH, "2025-05-02"),
    ]
    june_batch = [
        make_trip(cedar._replace(station_id="3.10"), BIRCH, day, **june_overrides)
        for day in ("2025-05-03", "2025-06-01")
    ]
    stations_input = Input(["none"], lambda _: raw(spark, "station_info", []))

    def load_trips(rows):
        warehouse = Warehouse(Store(spark, store.root))
        trips_input = daily_input(raw(spark, "trips_raw", rows))
        warehouse.update_fact_in_batches(trips_input, stations_input, month_of)
        return warehouse.store

    may_1_files = (
        load_trips(may_batch).read("fct_trips", [date(2025, 5, 1)]).inputFiles()
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr("kickstand.plans.warehouse.replace_partitions", stop)
        load_trips(may_batch + june_batch)

    resumed_store = load_trips(may_batch + june_batch)
    assert (
        resumed_store.read("fct_trips", [date(2025, 5, 1)]).inputFiles() == may_1_files
    )
    assert_same_rows(
        resumed_store.read("fct_trips").selectExpr(
            "string(trip_date)", "start_station_id"
        ),
        [
            ("2025-05-01", "1.10"),
            ("2025-05-02", "3.10"),
            ("2025-05-03", "3.10"),
            ("2025-06-01", "3.10"),
        ],
    )
    assert (
        resumed_store.read("endpoint_days").groupBy().sum("departures").first()[0] == 4
    )
    assert load_trips(may_batch + june_batch).folders(
        "fct_trips"
    ) == resumed_store.folders("fct_trips")

    late_trip = make_trip(at="2025-05-01", loaded_at=datetime(2025, 6, 16))
    updated_store = load_trips([*may_batch, *june_batch, late_trip])
    assert updated_store.folders("fct_trips")[:-1] == resumed_store.folders("fct_trips")
    assert updated_store.read("fct_trips").count() == 5
