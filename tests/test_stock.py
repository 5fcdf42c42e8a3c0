"""Test observed-stock reports against hand-calculated edge cases and an event-by-event simulation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time, timedelta

from kickstand.analytics import queries, stock
from kickstand.models.project import Models
from kickstand.models.queries import stage_station_status
from kickstand.models.swing import station_instants
from kickstand.storage.store import Store
from tests.builders import (
    ALDER,
    NULL_PLACE,
    make_station,
    reading,
    make_trip,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.outcomes import EMPTY, MESSY, SAMPLE, get_expected, parametrize_queries


def at(time_str):
    return datetime.fromisoformat(f"2025-05-05 {time_str}")


def simulate_stock_by_event(expected):
    events = defaultdict(list)
    readings = defaultdict(list)
    for station_id, timestamp, delta in expected.rows(
        "station_visits", "station_id, event_at, delta"
    ):
        events[station_id, timestamp.date()].append((timestamp, delta))
    for station_id, timestamp, bikes, *_ in expected.rows("stage_station_status"):
        readings[station_id].append((timestamp, bikes))
    for station_id, capacity in expected.rows(
        "dim_stations", "station_id, ifnull(capacity, 0)"
    ):
        for day in {day for _, day in events}:
            midnight = datetime.combine(day, time())
            lookback_start = midnight - timedelta(hours=6)
            recent_readings = [
                entry
                for entry in readings[station_id]
                if lookback_start <= entry[0] <= midnight
            ]
            if capacity > 0 and recent_readings:
                opening_stock = bikes = min(max(recent_readings)[1], capacity)
                misses = {-1: [], 1: []}
                for timestamp, delta in sorted(events.get((station_id, day), [])):
                    if 0 <= bikes + delta <= capacity:
                        bikes += delta
                    else:
                        misses[delta].append(timestamp)
                first_miss_at = min(misses[-1] + misses[1], default=None)
                yield station_id, day, capacity, opening_stock, len(misses[-1]), len(
                    misses[1]
                ), first_miss_at, bikes


@parametrize_queries("daily_stock_replay", MESSY, SAMPLE, EMPTY)
def test_stock_replay_matches_event_simulation(outcome):
    assert_same_rows(outcome.rows, list(simulate_stock_by_event(outcome.expected)))
    expected_dtypes = "string date int int bigint bigint timestamp_ntz int"
    assert [dtype for _, dtype in outcome.dtypes] == expected_dtypes.split()


def test_slicing_skewed_days_does_not_change_stock_replay(spark, messy_dir):
    models = Models(spark, messy_dir).prepare("endpoint_days")
    replay_df = stock.daily_stock_replay(
        models.stage_station_status,
        station_instants(models.station_events),
        models.dim_stations,
        models.station_daily_net_flow,
        events_per_slice=3,
    )
    assert_same_rows(replay_df, list(simulate_stock_by_event(get_expected(messy_dir))))


def test_reading_is_valid_for_exactly_six_hours_and_invalid_rows_are_quarantined(
    spark, store, tmp_path
):
    invalid_rows = [reading("1", at("07:00"), -1, 3), reading("", at("07:00"), 1, 1)]
    rows = [reading("1", at("05:00"), *counts) for counts in ((2, 9), (3, 0), (3, 1))]
    rows += [
        reading("1", at("11:00"), 0, 0),
        reading("1", at("17:00:00.001"), 4, 4),
        *invalid_rows,
    ]
    assert_same_rows(
        stage_station_status(
            spark, write_tables(tmp_path, station_status=rows), store.root
        ),
        [
            ("1", at("05:00"), 3, 1, at("11:00")),
            ("1", at("11:00"), 0, 0, None),
            ("1", at("17:00:00.001"), 4, 4, None),
        ],
    )
    quarantined_df = Store(spark, store.root).read("unusable_status")
    assert_same_rows(quarantined_df, [row.values() for row in invalid_rows])


def test_service_failure_requires_full_hour_in_same_state_without_reporting_gap(
    spark, tmp_path
):
    counts_by_time = {
        "01:00": (0, 4),
        "01:30": (0, 5),
        "02:00": (5, 0),
        "02:59:59.9": (0, 0),
        "05:00": (0, 5),
        "11:01": (0, 5),
        "11:30": (2, 3),
    }
    rows = [
        reading("1.10", at(time_str), *counts)
        for time_str, counts in counts_by_time.items()
    ]
    source_dir = write_tables(
        tmp_path,
        station_status=rows,
        trips_raw=[make_trip()],
        station_info=[make_station(ALDER, 5)],
    )
    assert_same_rows(
        queries.station_service_failures(spark, source_dir),
        [("1.10", at("01:00"), at("02:00"), "empty", 3600, True, False)],
    )


def test_ride_at_reading_timestamp_counts_toward_previous_interval(spark, tmp_path):
    bikes_by_time = {"05:00": 5, "07:00": 1, "08:00": 9}
    rows = [
        reading("1.10", at(time_str), count, 1)
        for time_str, count in bikes_by_time.items()
    ]
    trips = [
        make_trip(ALDER, NULL_PLACE, at(time_str))
        for time_str in ("05:00", "06:30", "07:00", "08:01")
    ]
    source_dir = write_tables(tmp_path, station_status=rows, trips_raw=trips)
    assert_same_rows(
        queries.inferred_rebalancing(spark, source_dir),
        [("1.10", date(2025, 5, 5), 2, 4, -2, 8, 2)],
    )
