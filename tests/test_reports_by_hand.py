"""Test each report on small edge-case inputs against hand-calculated results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from kickstand.catalog import discover_queries
from tests.builders import (
    NULL_PLACE,
    Place,
    make_csv_file,
    make_station,
    pull,
    make_trip,
    write_tables,
)
from tests.compare import assert_same_rows

# A and C are inside the only borough; B and D are outside it.
A, B, C, D = (
    Place(key, f"{key} St", lat) for key, lat in zip("ABCD", (10.0, 12.0, 10.5, 13.0))
)
TOWN_BOUNDARIES = [
    {"borough": "Town", "county_geom": "POLYGON((19 9, 21 9, 21 11, 19 11, 19 9))"}
]
DOCKLESS = Place(None, None)
FOREIGN = Place("JC1", "Across")
MON, TUE, WED, SAT = (date(2025, 5, day) for day in (5, 6, 7, 10))


def at(time_str):
    return datetime.fromisoformat(f"{MON} {time_str}")


def make_net_flow_trips(place, *daily_net_flows, **overrides):
    """Build trips that produce the given daily net flows at a station, starting on Monday."""
    return [
        make_trip(
            *((NULL_PLACE, place) if net_flow > 0 else (place, NULL_PLACE)),
            MON + timedelta(n),
            **overrides,
        )
        for n, net_flow in enumerate(daily_net_flows)
        for _ in range(abs(net_flow))
    ]


def network(trips=(), capacities=None, **tables):
    stations = [
        make_station(place, capacity) for place, capacity in (capacities or {}).items()
    ]
    return {
        "trips_raw": trips,
        "station_info": stations,
        "borough_boundaries": TOWN_BOUNDARIES,
        **tables,
    }


# A gains 9.5% of its capacity and B loses 9.4%. C has no capacity, and one trip is too short.
IMBALANCE_THRESHOLD_NETWORK = network(
    [
        *make_net_flow_trips(A, 19),
        *make_net_flow_trips(B, -47),
        *make_net_flow_trips(C, -5),
        make_trip(A, B, seconds=59),
    ],
    {A: 200, B: 500},
)
TIED_PEAKS_NETWORK = network(
    make_net_flow_trips(A, -3, 3, 2) + make_net_flow_trips(B, 2), {A: 2, B: 2}
)
TIED_ROUTES_NETWORK = network(
    [make_trip(B, A)] * 3 + [make_trip(A, C), make_trip(A, B), make_trip(A, A)]
)
TIED_STRAIN_NETWORK = network(
    make_net_flow_trips(A, 4)
    + make_net_flow_trips(B, 2)
    + make_net_flow_trips(C, 4)
    + make_net_flow_trips(D, 5),
    {A: 2, B: 1, C: 50, D: 4},
)
CROSS_BOROUGH_NETWORK = network(
    [make_trip(A, C), make_trip(A, C), make_trip(C, B)], {A: 4}
)
RIDER_MIX_NETWORK = network(
    [
        make_trip(A, B, MON, 60),
        make_trip(A, B, TUE, 120, rideable_type="electric_bike"),
        make_trip(A, B, SAT, 240, rideable_type="Classic_Bike"),
        make_trip(A, B, SAT, 1200, rideable_type="electric_bike", ride_id="twice"),
        make_trip(A, B, SAT, 600, member_casual=None, ride_id="twice"),
        make_trip(A, B, WED, 7200),
    ]
)
SPLIT_STATION_ID_NETWORK = network(
    make_net_flow_trips(A, 3)
    + make_net_flow_trips(A._replace(station_id="A_"), -2)
    + make_net_flow_trips(B, 1)
    + make_net_flow_trips(C, 1),
    {A: 5, A.north(1): 7, B: 0, D: 2},
)

CASES = {
    "imbalance_watchlist": (
        IMBALANCE_THRESHOLD_NETWORK,
        [("A", "A St", "fill", 200, 19.0, 10.0, 10.5)],
    ),
    "findings_summary": (
        IMBALANCE_THRESHOLD_NETWORK,
        [(72, 71, 0, 3, 2, 1, 0, 0.0, -9.0, 10.0)],
    ),
    "net_flow_distribution": (
        IMBALANCE_THRESHOLD_NETWORK,
        [(2, 0.5, 19 / 2**0.5, -8.05, 0.5, 9.05)],
    ),
    "net_flow_extremes": (
        network(
            [
                *make_net_flow_trips(B, 1),
                *make_net_flow_trips(A, 1),
                make_trip(C, C),
                *make_net_flow_trips(D, -2),
            ],
            dict.fromkeys((A, B, C, D), 10),
        ),
        [
            ("fill", 1, "A", "A St", 10, 1.0, 10.0),
            ("fill", 2, "B", "B St", 10, 1.0, 10.0),
            ("drain", 1, "D", "D St", 10, -2.0, -20.0),
        ],
    ),
    "peak_day_breaches": (TIED_PEAKS_NETWORK, [("A", "A St", 2, 1, 1, MON, -3, 1.5)]),
    "worst_days_ranked": (
        TIED_PEAKS_NETWORK,
        [("A", MON, -3, TUE, 3, 1.0), ("B", MON, 2, None, None, None)],
    ),
    "imbalance_streaks": (
        network(
            make_net_flow_trips(A, 1, 1, 2, 0, 1, 1, -1)
            + make_net_flow_trips(B, 1, 1, 1),
            {A: 10, B: 11},
        ),
        [("A", MON, WED, "fill", 3, 4)],
    ),
    "rush_hour_flows": (
        network(
            [make_trip(NULL_PLACE, A, at(time_str)) for time_str in ("06:50", "09:50")]
            + [
                make_trip(A, NULL_PLACE, started_at)
                for started_at in (at("18:59:59"), f"{SAT} 08:00")
            ]
            + [make_trip(B, NULL_PLACE, at("16:00"))]
        ),
        [("A", 1, -1, 2, "fills_then_drains"), ("B", 0, -1, 1, "no_reversal")],
    ),
    "corridor_imbalance": (
        TIED_ROUTES_NETWORK,
        [("A", "B", 1, 3, -2, 0.5), ("A", "C", 1, 0, 1, 1.0)],
    ),
    "top_routes": (
        TIED_ROUTES_NETWORK,
        [(1, "B", "B St", "A", "A St", 3, 10.0, 0.5)]
        + [
            (rank, "A", "A St", key, f"{key} St", 1, 10.0, 1 / 6)
            for rank, key in enumerate("ABC", 2)
        ],
    ),
    "busiest_stations": (
        TIED_ROUTES_NETWORK,
        [
            (measure, rank, key, f"{key} St", volume)
            for measure, volumes in (
                ("departures", (3, 3, 0)),
                ("arrivals", (4, 1, 1)),
                ("total_station_activity", (7, 4, 1)),
            )
            for rank, key, volume in zip((1, 2, 3), "ABC", volumes)
        ],
    ),
    "demand_concentration": (
        network(make_net_flow_trips(A, 3) + make_net_flow_trips(B, 1), {A: 1, B: 3}),
        [(1, 1, 3, 1, 0.75, 0.25), (6, 1, 1, 3, 0.25, 0.75)],
    ),
    "demand_by_station_hour": (
        network([make_trip(A, B, "2025-05-04 23:50")]),
        [("A", "Sunday", 23, "Town", 1, 0, -1), ("B", "Monday", 0, None, 0, 1, 1)],
    ),
    "demand_by_borough_hour": (
        CROSS_BOROUGH_NETWORK,
        [("Town", "Monday", 8, 3, 2, -1, 1), (None, "Monday", 8, 0, 1, 1, 1)],
    ),
    # The mean is 1.025 minutes, which is just below the rounding midpoint in floating point.
    "demand_by_date_hour": (
        network(
            [
                make_trip(A, NULL_PLACE, f"{SAT} 23:59", seconds)
                for seconds in (61, 62.9)
            ]
        ),
        [(SAT, 23, "member", "Saturday", True, 2, 1.03, None)],
    ),
    "demand_cube": (
        network([make_trip(B, A, member_casual=None)]),
        [
            (
                n,
                None,
                None,
                None if n & 2 else "classic_bike",
                None if n & 1 else False,
                1,
                1,
                10.0,
            )
            for n in range(16)
        ],
    ),
    "station_month_over_month": (
        network(
            [
                make_trip(A, NULL_PLACE, day)
                for day in ["2025-03-31", MON, MON] + ["2025-06-01"] * 3
            ]
            + [make_trip(NULL_PLACE, NULL_PLACE, TUE)]
        ),
        [
            ("A", date(2025, 3, 1), 1, -1, 1, 1.0, None),
            ("A", date(2025, 5, 1), 2, -2, 2, 1.0, None),
            ("A", date(2025, 6, 1), 3, -3, 1, 3.0, 3.0),
        ],
    ),
    "bikes_in_use": (
        network(
            [
                make_trip(at=at("08:10"), seconds=1200),
                make_trip(at=at("08:30"), seconds=5400),
            ]
        ),
        [(at("08:00"), 1, at("08:10"), 2), (at("09:00"), 1, at("09:00"), 0)],
    ),
    "rider_share": (RIDER_MIX_NETWORK, [("member", 4, 0.8), (None, 1, 0.2)]),
    "duration_by_rider": (
        RIDER_MIX_NETWORK,
        [("member", 4, 6.75, 3.0), (None, 1, 10.0, 10.0)],
    ),
    "weekend_ratio": (
        RIDER_MIX_NETWORK,
        [("member", 2, 2, 1.0, 2.0), (None, 1, 0, None, None)],
    ),
    "bike_mix_by_rider": (
        RIDER_MIX_NETWORK,
        [("member", 1, 2, 1, 0.5), (None, 1, 0, 0, 0.0)],
    ),
    "rider_mix_by_route": (
        RIDER_MIX_NETWORK,
        [("A", "B", False, 5, 4, 0, 1, 0.0, 6.75, None)],
    ),
    "approx_distinct_routes": (
        RIDER_MIX_NETWORK,
        [("day", MON, 1, 1, 1), ("day", TUE, 1, 1, 1), ("day", SAT, 3, 2, 1)]
        + [("month", date(2025, 5, 1), 5, 4, 1), ("all", None, 5, 4, 1)],
    ),
    "approx_duration_percentiles": (
        network(
            [make_trip(A, B, seconds=60)] * 700
            + [make_trip(NULL_PLACE, B, seconds=600)] * 300
        ),
        [("A", 700, 1.0, 1.0, 1.0), (None, 1000, 1.0, 10.0, 10.0)],
    ),
    "approx_top_destinations": (
        network(
            [make_trip(A, B)] * 19
            + [make_trip(A, C)]
            + [make_trip(B, A)] * 30
            + [make_trip(B, C)]
        ),
        [("A", "B", 20, 19), ("A", "C", 20, 1), ("B", "A", 31, 30)],
    ),
    "casual_share_by_station": (
        network(
            make_net_flow_trips(A, 1, member_casual="casual") * 2
            + make_net_flow_trips(B, 2, member_casual="casual")
            + make_net_flow_trips(B, -2)
            + make_net_flow_trips(C, 1)
        ),
        [
            ("B", "B St", 4, 2, 0.5, 7 / 6, 1),
            ("A", "A St", 2, 1, 0.5, 7 / 6, 2),
            ("C", "C St", 1, 0, 0.0, 0.0, 3),
        ],
    ),
    "capacity_strain_candidates": (
        TIED_STRAIN_NETWORK,
        [
            ("A", 2, 4.0, 2.0, 2, 1, True, 2),
            ("B", 1, 2.0, 2.0, 4, 1, True, 1),
            ("C", 50, 4.0, 0.08, 2, 4, False, None),
            ("D", 4, 5.0, 1.25, 1, 3, True, 3),
        ],
    ),
    "chronic_swing_ranking": (
        TIED_STRAIN_NETWORK,
        [
            ("A", 2, 1, 150.0, 200.0, 1, True),
            ("B", 1, 1, 100.0, 200.0, 2, True),
            ("D", 4, 1, 100.0, 125.0, 2, True),
            ("C", 50, 1, 6.0, 8.0, 4, False),
        ],
    ),
    "docks_needed": (
        network(
            make_net_flow_trips(A, 6, *[2] * 19) + make_net_flow_trips(B, 3),
            {A: 2, B: 2},
        ),
        [("A", 2, 20, 1, 1, 0, 3)],
    ),
    "opening_stock_targets": (
        network(make_net_flow_trips(A, -3, -4, 2), {A: 4}),
        [("A", False, 4, 3, 4, 2, 1)],
    ),
    "underused_stations": (
        network(
            make_net_flow_trips(A, 3) + make_net_flow_trips(B, 3),
            {A: 3, B: 2, C: 4, D: 0, FOREIGN: 9},
        ),
        [("A", 3, 3, 2, 1, 1 / 3, MON), ("C", 4, 0, 0, 4, 1.0, None)],
    ),
    "daily_flow_by_capacity_in_effect": (
        network(
            make_net_flow_trips(A, 3, 3, 3),
            {A: 5},
            station_feed=[
                pull(f"{MON} 00:00:01", {"A": 2}),
                pull(f"{WED} 00:00", {"A": 3}),
            ],
        ),
        [
            ("A", MON, 3, None, 5, None, False),
            ("A", TUE, 3, 2, 5, True, False),
            ("A", WED, 3, 3, 5, False, False),
        ],
    ),
    "borough_rollup": (
        CROSS_BOROUGH_NETWORK,
        [("Town", 2, 4, 3, 2, -1, 0.5, 1.0), (None, 1, None, 0, 1, 1, None, 0.0)],
    ),
    "borough_flow_matrix": (
        network(
            [make_trip(A, DOCKLESS, member_casual="casual"), make_trip(A, FOREIGN)]
        ),
        [("Town", "Town", 1, 1, 10.0), ("Town", None, 1, 0, 10.0)],
    ),
    "grid_cell_demand": (
        network(
            [make_trip(Place("A", "A St", "41.29", "-38.601"), Place(None, None, 0, 0))]
        ),
        [(4129, -3861, 1, 0, -1, 0), (0, 0, 0, 1, 1, 1)],
    ),
    "dq_network_conservation": (
        network(
            [make_trip(A, B), *make_net_flow_trips(A, -2), *make_net_flow_trips(B, 1)]
        ),
        [(4, 3, 2, -1, 1, 2, 1 / 3, True)],
    ),
    "dq_plausibility": (
        network(
            [make_trip(at=at(time_str)) for time_str in ("09:59", "10:00", "15:59")]
            + [
                make_trip(at=started_at, member_casual="Member")
                for started_at in (at("16:00"), at("18:59"), SAT)
            ]
        ),
        [
            ("member_share", 3, 6, 0.5, 0.5, False),
            ("morning_peak", 1, 2, 1.0, 1.0, False),
            ("evening_peak", 2, 2, 2.0, 1.0, True),
        ],
    ),
    "trip_reconciliation": (
        network(
            [make_trip(source_file=name) for name in "abcde"]
            + [make_trip(source_file="a", ended_at="")],
            trip_manifest=[
                {"file_name": name, "stated_rows": n}
                for name, n in zip("abcdf", (2, 2, 0, None, 0))
            ],
        ),
        [
            ("a", 2, 2, 1, 1, 0, "ok"),
            ("b", 2, 1, 1, 0, -1, "short"),
            ("c", 0, 1, 1, 0, 1, "over"),
            ("d", None, 1, 1, 0, None, "unstated"),
            ("e", None, 1, 1, 0, None, "unlisted"),
            ("f", 0, 0, 0, 0, 0, "not_loaded"),
        ],
    ),
    "duration_profile": (
        network(
            [
                make_trip(seconds=seconds)
                for seconds in (-0.5, 59.999, 60, 7199.999, 7200)
            ]
        ),
        [("unknown", 0, 0.0), ("negative", 0, 0.0), ("too_short", 2, 0.4)]
        + [("valid", 2, 0.4), ("too_long", 1, 0.2)],
    ),
    "endpoint_profile": (
        network(
            [
                make_trip(FOREIGN, DOCKLESS),
                make_trip(Place("jc1", None), Place("", "", None), seconds=1),
            ]
        ),
        [
            ("start", "classic_bike", kind, 1, 0.5)
            for kind in ("out_of_network", "station")
        ]
        + [("end", "classic_bike", kind, 1, 0.5) for kind in ("dockless", "missing")],
    ),
    "repeated_ride_audit": (
        network(
            [make_trip(ride_id="a", end_lat=lat) for lat in (None, "", "10.0")]
            + [
                make_trip(
                    ride_id="a", end_lat="10.00", source_file="2", loaded_at=at("23:00")
                )
            ]
            + [make_trip(ride_id=key) for key in ("", "", "A")]
        ),
        [("a", 4, 3, 2, at("23:00"), datetime(2025, 5, 12))],
    ),
    "capacity_match_rate": (
        SPLIT_STATION_ID_NETWORK,
        [("before", 4, 1, 0.25), ("after", 3, 1, 1 / 3)],
    ),
    "merge_impact": (
        SPLIT_STATION_ID_NETWORK,
        [("A", "A", 3, 3, 1), ("A_", "A", 2, -2, 1)],
    ),
    "station_feed_coverage": (
        SPLIT_STATION_ID_NETWORK,
        [("A", "matched", 5, 2, 7), ("B", "no_capacity", 1, 1, None)]
        + [("C", "trips_only", 1, 0, None), ("D", "list_only", 0, 1, 2)],
    ),
    "trip_file_audit": (
        network(trip_csv_lines=make_csv_file("a.csv", [make_trip(), "", "too,few"])),
        [("a.csv", 4, 1, 2, 1)],
    ),
    "feed_health": (
        network(
            station_feed=[
                pull(f"{MON} 08:00", {"A": 1}),
                pull(f"{MON} 09:00", {"A": 1}, http_status=500),
                pull(f"{MON} 10:00", {}),
            ]
        ),
        [(1, 3, 1, 0, 1, at("10:00"), at("08:00"), 7200)],
    ),
}


@pytest.fixture(scope="module")
def started_reports(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since their small inputs leave most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query, source_dir: query(spark, source_dir).collect(),
                discover_queries()[name],
                write_tables(tmp_path_factory.mktemp(name), **CASES[name][0]),
            )
            for name in (item.callspec.params["name"] for item in selected_items)
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_results(started_reports, name):
    assert_same_rows(started_reports[name].result(), CASES[name][1])
