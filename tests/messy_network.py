"""Synthetic bike-share data with frequent edge cases. All data corruption is deliberate.

Trips span the spring daylight saving transition, coarse-grained timestamps produce ties, and a
third of all rows are duplicates of a single trip.
"""

from __future__ import annotations

import csv
import json
import random
from datetime import datetime, timedelta
from functools import cache

from tests.builders import (
    Place,
    make_csv_file,
    make_csv_line,
    make_station,
    pull,
    reading,
    make_trip,
)

HUB = Place("1.10", "Hub", 10.05, -20.05)
TWIN = Place("7.06", "Twin", 10.15, -20.05)
ORPHAN = Place("5.10", "Orphan", 10.02, -20.17)

# Dock capacity of each listed station, including zero (inactive), null and invalid values.
LISTED_CAPACITIES = {
    HUB: 12,
    TWIN: 3,
    TWIN._replace(station_id="7.06_").north(10): 4,
    Place("2.01", 'Pier, "North"', 10.01, -20.02): 2,
    Place("2.02", "In the hole", 10.075, -20.075): 5,
    Place("2.03", "On the border", 10.1, -20.03): 0,
    Place("2.04", "Île 🚲", 10.31, -20.31): None,
    Place("2.05", "At sea", 10.5, -20.5): -3,
    Place("2.06", "Namesake", 10.12, -20.12): 40,
    Place("JC01", "Across the river", 10.19, -20.19): 9,
}
UNLISTED_PLACES = (
    HUB._replace(station_id="1.1").north(5),
    HUB._replace(station_name="hub "),
    TWIN._replace(station_id="7.6"),
    ORPHAN,
    ORPHAN._replace(station_id="5.1"),
    ORPHAN._replace(station_id="5.2").north(500),
    Place("2.60", "Namesake", 10.13, -20.12),
    Place("8.01", None, 10.03, -20.03),
    Place("8.02", "Nowhere", None, None),
    Place("8.03", "Across the river", 10.19, -20.19),
    Place("HB02", "Other bank", 10.18, -20.18),
    Place("jc03", "Lower case", 10.17, -20.11),
)
DOCKLESS_PLACES = tuple(
    Place("", "", lat, lng)
    for lat, lng in (
        ("10.029", "-20.06"),
        ("10.0301", "-20.0601"),
        ("10.031", "-20.0615"),
        ("10.29", "-20.601"),
        ("0.0", "0.0"),
        ("10.04", ""),
    )
)

_DIRTY_VALUES = {
    "ride_id": (None, "", "SAME"),
    "rideable_type": (None, "", "Classic_Bike", "scooter"),
    "member_casual": (None, "", "Member", "casual "),
    "started_at": (
        None,
        "n/a",
        "2025-02-30 08:00:00",
        "2025-03-01T08:00:00",
        "2025-3-1 8:00:00",
    ),
    "ended_at": ("", "2025-03-01 24:00:00", "2025-03-01 08:00:00.1234567"),
    "start_lat": (None, "NaN", "10,05", "1e1", " 10.05"),
    "end_lng": ("", "+20", "-20.", "Infinity"),
}
_TRIP_DURATIONS_SECONDS = (
    -30,
    -0.5,
    0,
    59.999,
    60,
    7199.999,
    7200,
    90_000,
    *(300, 900, 1800, 3600) * 8,
)

_BOUNDARIES = {
    "Holey": "POLYGON((-20.1 10, -20 10, -20 10.1, -20.1 10.1, -20.1 10), "
    "(-20.08 10.07, -20.07 10.07, -20.07 10.08, -20.08 10.08, -20.08 10.07))",
    "Ísles": "multipolygon ( ((-20.2 10.1,-20 10.1,-20 10.2,-20 10.2,-20.16 10.21,-20.2 10.1)) ,\n"
    " ((-20.32 10.3, -20.3 10.3, -20.31 10.33, -20.32 10.3)) )",
    "Overlap": "POLYGON((-20.21 10, -20.04 10.04, -20.04 10.06, -20.21 10.06, -20.21 10))",
}


def _generate_trips(
    rng: random.Random, first_day: datetime, n_days: int, n_trips: int
) -> list[dict]:
    places = [HUB] * 6 + [*LISTED_CAPACITIES, *UNLISTED_PLACES]
    rows = []
    for _ in range(n_trips):
        started_at = first_day + timedelta(
            days=rng.randrange(n_days), minutes=30 * rng.randrange(48)
        )
        loaded_at = started_at.replace(hour=3, minute=0) + timedelta(
            days=rng.choice((1, 1, 1, 30))
        )
        row = make_trip(
            rng.choice([*places, TWIN, TWIN, *DOCKLESS_PLACES[:1]]),
            rng.choice([*places, *DOCKLESS_PLACES]),
            started_at,
            rng.choice(_TRIP_DURATIONS_SECONDS),
            rideable_type=rng.choice(("classic_bike", "electric_bike")),
            member_casual=rng.choice(("member", "member", "casual")),
            source_file=f"{loaded_at:%Y-%W}.csv",
            loaded_at=loaded_at,
        )
        if rng.random() < 0.15:
            column = rng.choice(list(_DIRTY_VALUES))
            row[column] = rng.choice(_DIRTY_VALUES[column])
        rows.append(row)
    return rows


def _generate_csv_lines(rng: random.Random, loaded_trips: list[dict]) -> list[dict]:
    january_trips = _generate_trips(rng, datetime(2025, 1, 27), 5, 120)
    # Make an unlisted station's alternate ID its most frequent one, which changes stored months.
    january_trips += [
        make_trip(ORPHAN._replace(station_id="5.01"), HUB, "2025-01-30 09:00")
        for _ in range(150)
    ]
    well_formed_line = make_csv_line(january_trips[0])
    malformed_lines = [
        "",
        "ride_id,again",
        "a,b,c",
        well_formed_line + ",extra",
        '"' + well_formed_line,
        'x"y' + well_formed_line,
        well_formed_line * 90,
    ]
    revised_trips = [row | {"member_casual": "casual"} for row in loaded_trips[:40]]
    return [
        *make_csv_file(
            "202501-a.csv", [*january_trips[:60], *malformed_lines, january_trips[0]]
        ),
        *make_csv_file(
            "202501-b.csv",
            [make_csv_line(row, csv.QUOTE_ALL) for row in january_trips[60:]],
        ),
        *make_csv_file(
            "202504-revised.csv",
            [*revised_trips, january_trips[1] | {"end_station_id": None}],
        ),
        *make_csv_file("202504-nothing.csv", []),
    ]


def _generate_feed_snapshots(rng: random.Random) -> list[dict]:
    snapshots = []
    for area_id, station_ids in (
        (1, ("1.10", "7.06", "2.01", "5.1")),
        (2, ("2.01", "2.02", "2.06")),
    ):
        for day in range(0, 30, 2):
            fetched_at = datetime(2025, 2, 20) + timedelta(
                days=day, hours=rng.choice((0, 5))
            )
            for _ in range(rng.choice((1, 1, 2))):
                capacities = {
                    station_id: rng.choice((4, 4, 4, 6, 0, None))
                    for station_id in station_ids
                    if rng.random() < 0.8
                }
                row = pull(str(fetched_at), capacities, area_id)
                faults = (
                    {"http_status": 504},
                    {"http_status": None},
                    {"body": row["body"][:-1]},
                )
                snapshots.append(
                    row | (rng.choice(faults) if rng.random() < 0.2 else {})
                )
    invalid_stations = [
        {"short_name": "9", "capacity": 1},
        {"short_name": "9", "capacity": 7},
        {"lon": 3},
    ]
    snapshots.append(
        pull(
            "2025-03-01",
            {},
            3,
            body=json.dumps({"data": {"stations": invalid_stations}}),
        )
    )
    snapshots += [
        pull("2025-03-01", {}, 4, body=body)
        for body in (None, "<html>", '{"data": {}}')
    ]
    return snapshots


def _generate_station_status(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in (
        "1.10",
        "7.06",
        "2.01",
        "2.02",
        "2.03",
        "3.01",
        "JC01",
        "1.1",
        "",
        None,
    ):
        reported_at = datetime(2025, 2, 23, 18)
        counts = (0, 3)
        while reported_at < datetime(2025, 3, 13):
            for _ in range(rng.choice((1, 1, 1, 2))):
                if rng.random() < 0.4:
                    counts = rng.choices((0, 0, 0, 0, 1, 2, 3, 5, 8, 50, -1, None), k=2)
                rows.append(reading(station_id, reported_at, *counts))
            reported_at += timedelta(
                minutes=rng.choice((30, 30, 60, 120, 360, 360, 390))
            )
    return rows


def get_messy_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every raw table, keyed by table name."""
    return {name: list(rows) for name, rows in _generate_raw_tables().items()}


@cache
def _generate_raw_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    trips = _generate_trips(rng, datetime(2025, 2, 24), 16, 1100)
    late_load_metadata = {"source_file": "late.csv", "loaded_at": datetime(2025, 4, 20)}
    trips += [row | late_load_metadata for row in trips[:30]]
    trips += [
        row | late_load_metadata | {"member_casual": "casual", "ended_at": None}
        for row in trips[20:50]
    ]
    trips += [make_trip(HUB, TWIN, "2025-03-09 01:45", 3600, **late_load_metadata)] * (
        len(trips) // 2
    )
    manifest_row_counts = {
        "late.csv": 640,
        "2025-08.csv": None,
        "2025-09.csv": 1,
        "2025-10.csv": 999,
        "no.csv": 5,
    }
    return {
        "trips_raw": trips,
        "trip_csv_lines": _generate_csv_lines(rng, trips),
        "trip_manifest": [
            {
                "file_name": name,
                "published_at": datetime(2025, 4, 1),
                "stated_rows": row_count,
            }
            for name, row_count in manifest_row_counts.items()
        ],
        "station_info": [
            *(
                make_station(place, capacity)
                for place, capacity in LISTED_CAPACITIES.items()
            ),
            make_station(HUB, 12),
            make_station(HUB.north(30), 8),
            make_station(Place(None, None, None, None), 6),
            make_station(Place("3.01", "Unused", 10.03, -20.06), 7),
            make_station(Place("3.02", "Unused too", 10.03, -20.06), 7),
            make_station(Place("3.03", "Unplaced", float("nan"), -20.06), 7),
        ],
        "station_feed": _generate_feed_snapshots(rng),
        "station_status": _generate_station_status(rng),
        "borough_boundaries": [
            {"borough": name, "county_geom": wkt} for name, wkt in _BOUNDARIES.items()
        ],
    }
