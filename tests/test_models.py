"""Tests for the models' business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kickstand.models import queries
from kickstand.models.project import Models
from kickstand.models.staging import unreadable_trips
from kickstand.models.station_ids import ResolutionCase, ids_with_several_names
from kickstand.models.swing import (
    compute_daily_ranges,
    compute_daily_swing,
    station_instants,
    swing_alerts,
)
from kickstand.storage.store import Store
from tests.builders import ALDER, BIRCH, NULL_PLACE, Place, make_station, raw, make_trip
from tests.compare import ExpectedResults, assert_same_rows

MONDAY = date(2025, 5, 5)
TUESDAY = date(2025, 5, 6)


def build_models(spark, trips, stations=(), boundaries=None):
    boundary_rows = [
        {"borough": name, "county_geom": wkt}
        for name, wkt in (boundaries or {}).items()
    ]
    return Models(
        spark,
        trips_raw=raw(spark, "trips_raw", trips),
        station_info=raw(spark, "station_info", stations),
        borough_boundaries=raw(spark, "borough_boundaries", boundary_rows),
    )


def test_station_id_resolution_covers_all_cases(spark):
    # Input: name, ID, offset north in metres, trip endpoint count, whether listed in station_info.
    # Expected: canonical ID, resolution case.
    cases = [
        ("A", "1.1", 0, 1, True, "1.1", ResolutionCase.ALONE_AND_LISTED),
        ("B", "2.1", 0, 1, False, "2.1", ResolutionCase.ALONE_AND_UNLISTED),
        ("C", "3.10", 0, 1, True, "3.10", ResolutionCase.NEAR_THE_LISTED_ID),
        ("C", "3.1", 99.9, 5, False, "3.10", ResolutionCase.NEAR_THE_LISTED_ID),
        ("C", "3.2", 100.1, 1, False, "3.2", ResolutionCase.FAR_FROM_THE_LISTED_ID),
        ("C", "3.3", None, 1, False, "3.3", ResolutionCase.FAR_FROM_THE_LISTED_ID),
        ("D", "5.1", 0, 3, False, "5.10", ResolutionCase.NEAR_THE_BUSIEST_ID),
        ("D", "5.10", 0, 4, False, "5.10", ResolutionCase.NEAR_THE_BUSIEST_ID),
        ("D", "5.11", 0, 4, False, "5.10", ResolutionCase.NEAR_THE_BUSIEST_ID),
        ("D", "5.2", 500, 1, False, "5.2", ResolutionCase.FAR_FROM_THE_BUSIEST_ID),
        ("E", "7.06", 0, 1, True, "7.06", ResolutionCase.SEVERAL_LISTED),
        ("E", "7.06_", 10, 1, True, "7.06_", ResolutionCase.SEVERAL_LISTED),
        ("E", "7.6", 0, 1, False, "7.6", ResolutionCase.SEVERAL_LISTED),
    ]
    trips = [make_trip(Place("8.1", ""), NULL_PLACE)]
    stations = []
    for name, station_id, offset_m, n_endpoints, is_listed, *_ in cases:
        place = (
            Place(station_id, name, lat=None)
            if offset_m is None
            else Place(station_id, name).north(offset_m)
        )
        trips += [make_trip(place, NULL_PLACE, seconds=5)] * n_endpoints
        stations += [make_station(place, 0)] * 2 * is_listed
    resolved_ids = build_models(spark, trips, stations).judged_ids
    expected = [
        (station_id, canonical_id, case.value)
        for _, station_id, *_, canonical_id, case in cases
    ]
    assert_same_rows(
        resolved_ids.select("station_id", "canonical_station_id", "case_no"), expected
    )


def test_id_with_multiple_names_is_reported_without_join_fanout(spark):
    corrupted = ALDER._replace(station_id="1.1")
    trips = [
        make_trip(ALDER),
        make_trip(corrupted),
        make_trip(corrupted),
        make_trip(corrupted._replace(station_name="A")),
    ]
    models = build_models(spark, trips, [make_station(ALDER), make_station(ALDER, 20)])
    assert [row.start_station_id for row in models.fct_trips.collect()] == ["1.10"] * 4
    name_conflicts = ids_with_several_names(models.station_id_mapping)
    assert_same_rows(
        name_conflicts.select("station_id", "station_name"),
        [("1.1", "A"), ("1.1", "Alder St")],
    )


def test_valid_trips_last_from_one_minute_to_just_under_two_hours(spark):
    trips = [make_trip(seconds=s) for s in (-600, 59.999, 60, 7199.999, 7200)] + [
        make_trip(ended_at="n/a")
    ]
    models = build_models(spark, trips)
    assert_same_rows(
        models.valid_trips.select("trip_duration_minutes"), [(1.0,), (7199 / 60,)]
    )
    assert_same_rows(models.agg_daily_trips, [(MONDAY, 6)])


def test_out_of_network_endpoint_is_nulled_and_dockless_endpoint_keeps_coordinates(
    spark,
):
    destinations = [Place("JC1", "Far bank"), Place("", "", 10.0, 20.0), ALDER]
    enriched = build_models(
        spark, [make_trip(ALDER, end) for end in destinations]
    ).trips_enriched
    assert_same_rows(
        enriched.select(
            "end_station_id",
            "end_station_name",
            "end_lat",
            "is_round_trip",
            "trip_distance_km",
        ),
        [
            (None,) * 5,
            (None, None, 10.0, None, 0.0),
            ("1.10", "Alder St", 10.0, True, 0.0),
        ],
    )


def test_overnight_arrival_uses_start_date_for_flow_and_end_date_for_swing(spark):
    models = build_models(spark, [make_trip(at="2025-05-05 23:55")])
    assert_same_rows(
        models.station_daily_net_flow,
        [("1.10", MONDAY, 1, 0, -1), ("2.01", MONDAY, 0, 1, 1)],
    )
    assert_same_rows(
        models.station_daily_swing, [("1.10", MONDAY, 0), ("2.01", TUESDAY, 0)]
    )


def test_departures_precede_arrivals_at_same_timestamp(spark):
    # The running total is 1 at 07:10. At 08:00, departures take it to 0, -1, -2, then
    # arrivals to -1, 0, 1, 2.
    trips = [make_trip(NULL_PLACE, ALDER, "2025-05-05 07:00")]
    trips += [make_trip(NULL_PLACE, ALDER, "2025-05-05 07:50")] * 4 + [
        make_trip(ALDER, NULL_PLACE)
    ] * 3
    models = build_models(spark, trips)
    assert_same_rows(models.station_daily_swing, [("1.10", MONDAY, 4)])
    for capacity, directions in ((2, ["drain"]), (3, ["fill"]), (4, [])):
        capacities = raw(spark, "station_info", [make_station(ALDER, capacity)])
        alerts = swing_alerts(station_instants(models.station_events), capacities)
        expected = [
            ("1.10", MONDAY, datetime(2025, 5, 5, 8), direction, capacity, 4)
            for direction in directions
        ]
        assert_same_rows(alerts, expected)


@pytest.mark.parametrize("max_events", [0, 100])
def test_slicing_skewed_stations_does_not_change_swing(spark, messy_dir, max_events):
    models = Models(spark, messy_dir)
    ranges = compute_daily_ranges(
        models.station_events, models.station_daily_net_flow, max_events
    )
    ExpectedResults(messy_dir).assert_matches(
        "station_daily_swing", compute_daily_swing(ranges)
    )


def test_station_demand_mart_metrics(spark):
    trips = [make_trip(ALDER, BIRCH, ride_id="twice")] * 2 + [
        make_trip(ALDER, BIRCH, member_casual="casual")
    ]
    trips += [
        make_trip(BIRCH, ALDER, "2025-05-06 08:00"),
        make_trip(NULL_PLACE, NULL_PLACE, "2025-05-07 08:00"),
    ]
    boundaries = {"West": "POLYGON((19 9, 20.005 9, 20.005 11, 19 11, 19 9))"}
    mart = build_models(
        spark, trips, [make_station(ALDER, 8), make_station(BIRCH, 0)], boundaries
    ).agg_station_demand
    alder, birch = mart.orderBy("station_id").collect()
    assert alder.asDict() == {
        **make_station(ALDER, 8),
        "borough": "West",
        "departures": 3,
        "departures_member": 1,
        "departures_casual": 1,
        "arrivals": 1,
        "arrivals_member": 1,
        "arrivals_casual": 0,
        "total_station_activity": 4,
        "net_flow": -2,
        "activity_per_dock": 0.5,
        "net_flow_per_dock": -0.3,
        "n_days": 3,
        "avg_daily_station_activity": 1.3,
        "avg_daily_net_flow": -0.7,
        "avg_daily_activity_per_dock": 0.17,
        "avg_daily_net_flow_per_dock": -0.08,
        "avg_daily_net_flow_pct": -8.0,
        "days_to_fill_or_drain": 11.4,
        "peak_daily_accumulation": 1,
        "peak_daily_drain": -3,
        "peak_daily_accumulation_per_dock": 0.13,
        "peak_daily_drain_per_dock": -0.38,
        "max_daily_swing": 2,
        "avg_daily_swing": 1.0,
        "avg_daily_swing_to_capacity_pct": 12.5,
    }
    assert (birch.capacity, birch.borough, birch.activity_per_dock, birch.net_flow) == (
        None,
        None,
        None,
        2,
    )


def test_coordinates_are_trip_weighted_in_dim_stations_but_not_in_borough_lookup(spark):
    trips = [make_trip(ALDER, NULL_PLACE)] * 3 + [
        make_trip(ALDER._replace(lng=24.0), NULL_PLACE)
    ]
    models = build_models(
        spark, trips, [], {"Middle": "POLYGON((21.5 9, 23 9, 23 11, 21.5 11, 21.5 9))"}
    )
    assert models.dim_stations.first().lng == 21.0
    assert models.station_borough.first().borough == "Middle"


def test_parse_error_report_keeps_raw_text_and_ignores_missing_values(spark):
    trips = [
        make_trip(started_at="n/a", end_lat="NaN"),
        make_trip(ended_at="", start_lat=None),
        make_trip(),
    ]
    report = unreadable_trips(raw(spark, "trips_raw", trips))
    assert_same_rows(
        report.select("started_at", "unreadable_columns"),
        [("n/a", "started_at,end_lat")],
    )


def test_invalid_boundary_is_retained_with_null_metrics(spark):
    boundaries = {
        "spaced": " polygon ( ( 0 0 , 2e0  0,2 1, 0 0 ) ) ",
        "open": "POLYGON((0 0, 2 0, 2 1, 0 1))",
        "cut off": "POLYGON((0 0, 2 0, 2 1, 0 0",
        "point": "POINT(1 2)",
    }
    staged = build_models(spark, [], [], boundaries).stage_boroughs.drop("county_geom")
    invalid_rows = [(name, *[None] * 7) for name in ("open", "cut off", "point")]
    assert_same_rows(staged, [("spaced", 1, 0, 3, 0.0, 0.0, 2.0, 1.0), *invalid_rows])


def test_mart_is_overwritten_on_rerun_and_reports_are_saved(spark, messy_dir, store):
    first_result = queries.agg_daily_trips(spark, messy_dir, store.root)
    assert_same_rows(
        queries.agg_daily_trips(spark, messy_dir, store.root), first_result
    )
    queries.station_borough(spark, messy_dir, store.root)
    unmatched_stations = Store(spark, store.root).read("stations_outside_boroughs")
    assert {"2.02", "2.03", "2.05"} <= {
        row.station_id for row in unmatched_stations.collect()
    }


def test_errors_name_the_unknown_or_missing_model(spark):
    with pytest.raises(ValueError, match="trips_rare"):
        Models(spark, trips_rare=spark.range(1))
    with pytest.raises(LookupError, match="trips_raw"):
        Models(spark)["stage_trips"]
