"""Tests that loads and merges are idempotent, order-independent and safe to retry on failure."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import pytest

from kickstand.operators.skew import BROADCAST_LIMIT_SETTING
from kickstand.plans import corrections, loading
from kickstand.sources.tables import read_table
from kickstand.storage import files
from kickstand.storage.store import Store
from tests.builders import make_csv_file, pull, raw, make_trip
from tests.compare import ExpectedResults, assert_same_rows
from tests.faults import InjectedFailure, stop
from tests.settings import changed_settings
from tests.work import recorded_work


def test_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, store, monkeypatch
):
    duplicate = make_trip()
    file_a = make_csv_file("a.csv", [duplicate, duplicate, "broken"])
    file_b = make_csv_file("b.csv", [make_trip()])
    all_lines = raw(spark, "trip_csv_lines", file_a + file_b)
    loading.load_trip_files(store, raw(spark, "trip_csv_lines", file_a))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(files, "create_text", stop)
        loading.load_trip_files(store, all_lines)

    for _ in range(2):
        store = Store(spark, store.root)
        loaded = loading.load_trip_files(store, all_lines)
        assert_same_rows(
            loaded.groupBy("source_file").count(), [("a.csv", 2), ("b.csv", 1)]
        )
    assert_same_rows(
        store.read(loading.REJECTED_LINES_TABLE),
        [("a.csv", 4, "broken", "wrong_field_count")],
    )


def test_feed_load_overwrites_stations_and_reports_failed_pulls(spark, store):
    pulls = [
        pull("2025-05-01", {"old": 1}),
        pull("2025-05-02", {"1": 0}),
        pull("2025-05-03", {"stale": 1}, http_status=504),
        pull("2025-05-04", {}),
        pull("2025-05-05", {}, body='{"data": {"sta'),
    ]
    for _ in range(2):
        stations = loading.load_station_feed(store, raw(spark, "station_feed", pulls))
        assert_same_rows(stations, [("1", "1 St", 0, None, None)])
    failed_pulls = (
        store.read(loading.FAILED_PULLS_TABLE).orderBy("fetched_at").collect()
    )
    assert [row.problem for row in failed_pulls] == [
        "request_failed",
        "no_stations",
        "unreadable",
    ]


def test_feed_merge_closes_and_opens_scd2_periods(spark, store):
    capacities = [{"1": 5, "2": 0}, {"1": 5, "2": None}, {"1": 6}, {"1": 6, "2": 3}]
    days = [datetime(2025, 5, day) for day in (1, 2, 3, 4)]
    pulls = [pull(str(day), snapshot) for day, snapshot in zip(days, capacities)]
    loading.merge_feed_pulls(store, raw(spark, "station_feed", pulls[:1]))
    history = loading.merge_feed_pulls(store, raw(spark, "station_feed", pulls))
    assert_same_rows(
        history.drop("area_id"),
        [
            ("1", days[0], days[2], 5),
            ("1", days[2], None, 6),
            ("2", days[0], days[2], None),
            ("2", days[3], None, 3),
        ],
    )


def test_feed_merge_handles_out_of_order_and_duplicate_batches(spark, store, messy_dir):
    feed = read_table(spark, messy_dir, "station_feed")
    for batch in (2, 0, 1, 0):
        history = loading.merge_feed_pulls(
            store, feed.filter(feed.pull_id % 3 == batch)
        )
    ExpectedResults(messy_dir).assert_matches("station_capacity_history", history)


def test_corrections_rewrite_only_affected_partitions_and_are_retryable(
    spark, store, monkeypatch
):
    march_trip, moved_trip, unchanged_trip = (
        make_trip(at=f"2025-0{month}-01", ride_id=key)
        for month, key in zip("344", "abc")
    )
    corrections.store_current_rides(
        store,
        raw(
            spark,
            "trips_raw",
            [march_trip, moved_trip, unchanged_trip, make_trip(ride_id="")],
        ),
    )
    original_rides = store.read(corrections.RIDES_TABLE)
    march_files = store.read(corrections.RIDES_TABLE, [date(2025, 3, 1)]).inputFiles()
    revised = [
        moved_trip | {"started_at": None},
        unchanged_trip,
        make_trip(ride_id="d"),
        make_trip(ride_id=None),
        "broken",
    ]
    lines = raw(spark, "trip_csv_lines", make_csv_file("revised.csv", revised))

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(files, "create_text", stop)
        corrections.merge_corrections(store, lines)
    store = Store(spark, store.root)
    assert_same_rows(store.read(corrections.RIDES_TABLE), original_rides)

    merged = corrections.merge_corrections(store, lines)
    expected_outcomes = {
        "a": "unchanged",
        "b": "updated",
        "c": "unchanged",
        "d": "inserted",
    }
    assert_same_rows(
        merged.select("ride_id", "outcome"), list(expected_outcomes.items())
    )
    assert (
        store.read(corrections.RIDES_TABLE, [date(2025, 3, 1)]).inputFiles()
        == march_files
    )

    folders = store.folders(corrections.RIDES_TABLE)
    assert_same_rows(
        corrections.merge_corrections(store, lines).drop("outcome"),
        merged.drop("outcome"),
    )
    assert store.folders(corrections.RIDES_TABLE) == folders
    assert store.read(corrections.ROWS_WITHOUT_RIDE_ID_TABLE).count() == 2
    assert store.read(corrections.REJECTED_CORRECTIONS_TABLE).count() == 1


def test_merge_above_broadcast_limit_does_not_shuffle_unaffected_rides(spark, store):
    # Use random synthetic station names so that they do not compress.
    rng = random.Random(1)
    rides = [make_trip(end_station_name=rng.randbytes(60).hex()) for _ in range(6000)]
    revised = [ride | {"member_casual": "casual"} for ride in rides[:400]]
    reloaded = rides[-1] | {"member_casual": "", "loaded_at": datetime(2025, 6, 1)}
    trips = raw(spark, "trips_raw", [reloaded, *rides])
    lines = raw(
        spark,
        "trip_csv_lines",
        make_csv_file("revised.csv", [*revised, rides[400], make_trip()]),
    )
    with recorded_work(spark) as baseline_metrics:
        trips.repartition("ride_id").collect()

    broadcast_limits = {
        BROADCAST_LIMIT_SETTING: "16000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, broadcast_limits), recorded_work(spark) as metrics:
        corrections.store_current_rides(store, trips)
        merged = corrections.merge_corrections(store, lines).collect()
    assert Counter((ride.outcome, ride.member_casual) for ride in merged) == {
        ("unchanged", "member"): 5599,
        ("unchanged", None): 1,
        ("updated", "casual"): 400,
        ("inserted", "member"): 1,
    }
    assert metrics.shuffled_bytes < baseline_metrics.shuffled_bytes / 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
