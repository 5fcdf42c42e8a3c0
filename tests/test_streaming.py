"""Streaming results are independent of batch boundaries, batch order and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from kickstand.models.project import Models
from kickstand.operators.lookup import Lookup
from kickstand.plans.corrections import (
    RIDES_TABLE,
    merge_corrections,
    store_current_rides,
)
from kickstand.storage.store import Store
from kickstand.streaming.feed import FeedChanges
from kickstand.streaming.runner import follow, replay, start
from kickstand.streaming.stations import HourlyFlow, IdlePeriods, SwingAlerts
from kickstand.streaming.trips import DailyRideCounts, TripIngest
from tests.builders import (
    ALDER,
    NULL_PLACE,
    Place,
    make_csv_file,
    make_df,
    make_station,
    pull,
    raw,
    make_trip,
    write_file,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure
from tests.work import recorded_work

JOBS = {
    "stream_trip_ingest": lambda models: TripIngest(),
    "stream_daily_trips": lambda models: DailyRideCounts(),
    "stream_station_hourly_flow": lambda models: HourlyFlow(models.aliases),
    "stream_swing_alerts": lambda models: SwingAlerts(
        models.aliases, models.listed_stations
    ),
    "stream_idle_spells": lambda models: IdlePeriods(models.aliases),
    "stream_feed_changes": lambda models: FeedChanges(),
}


class CrashAfterCommit(Store):
    """A store that fails after committing but before Spark checkpoints, forcing a batch retry."""

    def commit(self, *changes, note=None):
        super().commit(*changes, note=note)
        raise InjectedFailure


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows as one input file, run the job from its checkpoint and return its store."""
    input_dir = tmp_path / "inbox"

    def run_batch(job, rows, store_class=Store):
        write_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source, rows
        )
        store = store_class(spark, str(tmp_path / "store"))
        start(job, follow(spark, str(input_dir), job.source), store).awaitTermination()
        return store

    return run_batch


@pytest.fixture
def no_aliases(spark):
    return Lookup(
        make_df(spark, "station_id string, canonical_station_id string", []),
        "station_id",
    )


def test_replay_processes_only_new_archive_rows(spark, store, tmp_path, no_aliases):
    early, late = (
        make_trip(ALDER, NULL_PLACE, loaded_at=datetime(2025, 5, day))
        for day in (12, 19)
    )
    for archive in ([early], [early, late], [early, late, early], [early, late, early]):
        source_dir = write_tables(tmp_path / "archive", trips_raw=archive)
        hourly_df = replay(HourlyFlow(no_aliases), source_dir, Store(spark, store.root))
        assert [row.departures for row in hourly_df.collect()] == [len(archive)]


def generate_large_history():
    """Generate trips and feed snapshots for 3,000 stations, every other day for a week."""
    days = [datetime(2025, 5, 1) + timedelta(days=n) for n in range(0, 8, 2)]
    places = [Place(f"{random.Random(n).getrandbits(64):x}", None) for n in range(3000)]
    daily_capacities = [
        {place.station_id: 1 + n for place in places[:1500]} for n in range(len(days))
    ]
    return {
        "trips_raw": [
            make_trip(place, NULL_PLACE, day) for place in places for day in days
        ],
        "station_feed": [
            *(
                pull(str(day), capacities, area_id=2)
                for day, capacities in zip(days, daily_capacities)
            ),
            pull("2025-05-01", {"1.10": 4}),
        ],
    }


@pytest.mark.parametrize(
    "name", ["stream_daily_trips", "stream_idle_spells", "stream_feed_changes"]
)
def test_small_batch_does_not_shuffle_or_rewrite_unrelated_state(
    spark, empty_dir, deliver, name
):
    def get_table_folders(store):
        tables = job.state if name == "stream_daily_trips" else (job.target, *job.state)
        return {(table, folder) for table in tables for folder in store.folders(table)}

    job = JOBS[name](Models(spark, empty_dir))
    history = generate_large_history()[job.source]
    small_batches = {
        "trips_raw": [
            make_trip(
                Place(history[0].get("start_station_id"), None),
                NULL_PLACE,
                "2025-05-09",
            )
        ],
        "station_feed": [pull("2025-05-09", {"1.10": 5})],
    }
    with recorded_work(spark) as initial_metrics:
        folders_before = get_table_folders(deliver(job, history))
    with recorded_work(spark) as incremental_metrics:
        folders_after = get_table_folders(deliver(job, small_batches[job.source]))
    assert 0 < incremental_metrics.shuffled_bytes < initial_metrics.shuffled_bytes / 20
    assert [table for table, _ in folders_before - folders_after] in (
        [],
        [IdlePeriods.lifetimes],
    )


def test_small_merge_shuffles_only_affected_rides(spark, store):
    june_trip = make_trip(at="2025-06-01")
    with recorded_work(spark) as initial_metrics:
        store_current_rides(
            store,
            raw(
                spark, "trips_raw", [*generate_large_history()["trips_raw"], june_trip]
            ),
        )
    may_folder = store.folders(RIDES_TABLE)[0]
    csv_lines = make_csv_file("fix.csv", [june_trip | {"end_lat": "1"}, make_trip()])
    with recorded_work(spark) as merge_metrics:
        rides = merge_corrections(
            store, raw(spark, "trip_csv_lines", csv_lines)
        ).collect()
    assert 0 < merge_metrics.shuffled_bytes < initial_metrics.shuffled_bytes / 20
    assert may_folder in store.folders(RIDES_TABLE)
    assert len(rides) == len({ride.ride_id for ride in rides}) == 12_002


def test_rows_with_invalid_id_or_timestamps_are_quarantined_with_raw_values(deliver):
    invalid_rows = [
        make_trip(ride_id=""),
        make_trip(started_at="31 June"),
        make_trip(ended_at=None),
    ]
    store = deliver(TripIngest(), [*invalid_rows, make_trip(seconds=-5)])
    quarantined_df = store.read(TripIngest.quarantine)
    assert_same_rows(
        quarantined_df,
        [tuple(map(row.get, quarantined_df.columns)) for row in invalid_rows],
    )
    assert store.read(TripIngest.target).count() == 1


def test_correction_removes_ride_from_previous_group(deliver):
    job = DailyRideCounts()
    deliver(job, [make_trip(ride_id="a")])
    store = deliver(
        job, [make_trip(ride_id="a", started_at="", loaded_at=datetime(2025, 6, 1))]
    )
    assert_same_rows(job.result(store), [(None, "member", 1, 0)])


def test_late_arrival_retracts_alert(spark, deliver, no_aliases):
    job = SwingAlerts(no_aliases, raw(spark, "station_info", [make_station(ALDER, 1)]))
    store = deliver(
        job,
        [make_trip(ALDER, NULL_PLACE, f"2025-05-05 0{hour}:00") for hour in (7, 8, 9)],
    )
    assert_same_rows(
        job.result(store).select("alert_at", "direction"),
        [(datetime(2025, 5, 5, 9), "drain")],
    )
    assert job.result(
        deliver(job, [make_trip(NULL_PLACE, ALDER, "2025-05-05 08:10")])
    ).isEmpty()


def test_late_trip_splits_idle_period(deliver, no_aliases):
    job = IdlePeriods(no_aliases)
    store = deliver(
        job,
        [
            make_trip(ALDER, NULL_PLACE, day)
            for day in ("2025-05-05", "2025-05-06 23:59:59")
        ],
    )
    assert [row.idle_seconds for row in job.result(store).collect()] == [2 * 86400 - 1]
    store = deliver(job, [make_trip(ALDER, NULL_PLACE, "2025-05-06")])
    assert_same_rows(
        job.result(store), [("1.10", datetime(2025, 5, 5), datetime(2025, 5, 6), 86400)]
    )
