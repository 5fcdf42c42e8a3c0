"""Tests for network analyses with no SQL equivalent, using brute-force results and invariants."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest

from kickstand.models.project import Models
from kickstand.network import queries
from kickstand.network.routing import FleetConfig, build_truck_routes
from kickstand.network.trucks import compute_partner_ranges, compute_slot_bounds
from kickstand.operators.pooling import serve_from_nearby
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store
from tests import brute_force
from tests.builders import (
    ALDER,
    NULL_PLACE,
    Place,
    make_station,
    reading,
    make_trip,
    write_tables,
)
from tests.compare import ExpectedResults, assert_same_rows
from tests.outcomes import EMPTY, MESSY, SAMPLE, parametrize_queries
from tests.settings import changed_settings
from tests.work import recorded_work

QUERIES_WITHOUT_SQL = (
    "station_flow_rank",
    "ride_times_from_hub",
    "rebalancing_zones",
    "rebalancing_moves",
    "safe_intraday_rebalancing",
)


@parametrize_queries(QUERIES_WITHOUT_SQL, EMPTY)
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_queries("station_flow_rank", MESSY, SAMPLE)
def test_flow_rank_matches_reference_pagerank(outcome):
    stations = [key for (key,) in outcome.expected.rows("dim_stations", "station_id")]
    routes = outcome.expected.rows(
        "agg_routes", "start_station_id, end_station_id, trip_count"
    )
    expected_ranks = brute_force.pagerank(
        stations, [route for route in routes if route[0] != route[1]]
    )
    assert dict(outcome.rows) == pytest.approx(expected_ranks, abs=1e-9)


@parametrize_queries("ride_times_from_hub", MESSY, SAMPLE)
def test_ride_times_match_shortest_paths_over_median_durations(outcome):
    durations = defaultdict(list)
    columns = (
        "start_station_id, end_station_id, date_sub('second', started_at, ended_at)"
    )
    for start, end, seconds in outcome.expected.rows("fct_trips", columns):
        if start and end and start != end:
            durations[start, end].append(seconds)
    edges = [
        (*pair, median_low(times))
        for pair, times in durations.items()
        if len(times) >= 3
    ]
    stations = outcome.expected.rows("dim_stations", "-appearance_count, station_id")
    shortest_paths = brute_force.cheapest_paths(edges, min(stations)[1])
    assert_same_rows(
        outcome.rows,
        [(key, *shortest_paths.get(key, (None, None))) for _, key in stations],
    )


@parametrize_queries("rebalancing_zones", MESSY, SAMPLE)
def test_zones_are_connected_and_meet_borough_modularity_baseline(outcome):
    edges = outcome.expected.rows(
        "corridor_imbalance", "station_a, station_b, trips_ab + trips_ba"
    )
    boroughs = dict(outcome.expected.rows("agg_station_demand", "station_id, borough"))
    zones = {row.station_id: row.zone_id for row in outcome.rows}

    intra_zone_edges = [edge for edge in edges if zones[edge[0]] == zones[edge[1]]]
    components = brute_force.components(intra_zone_edges, boroughs)
    expected = [
        (key, boroughs[key], min(nodes), len(nodes))
        for nodes in components
        for key in nodes
    ]
    assert_same_rows(outcome.rows, expected)
    assert brute_force.modularity(edges, zones) >= brute_force.modularity(
        edges, boroughs
    )


@pytest.mark.parametrize(("size", "within", "between"), [(300, 1, 0), (150, 0.9, 0.1)])
def test_zones_detect_two_dense_communities(spark, tmp_path, size, within, between):
    rng = random.Random(1)
    places = [Place(f"s{n}", f"Station {n}", 10.0 + n % 2) for n in range(2 * size)]
    pairs = combinations(places, 2)
    connected_pairs = [
        (a, b)
        for a, b in pairs
        if rng.random() < (within if a.lat == b.lat else between)
    ]
    input_dir = write_tables(
        tmp_path, trips_raw=[make_trip(*pair) for pair in connected_pairs]
    )

    zones = dict(
        queries.rebalancing_zones(spark, input_dir)
        .select("station_id", "zone_id")
        .collect()
    )
    edges = [(a.station_id, b.station_id, 1) for a, b in connected_pairs]
    boroughs = {place.station_id: place.lat for place in places}
    assert brute_force.modularity(edges, zones) >= 0.9 * brute_force.modularity(
        edges, boroughs
    )


@parametrize_queries("rebalancing_moves", MESSY, SAMPLE)
def test_moves_equal_brute_force_greedy_matching(outcome):
    expected_moves = brute_force.match_nearest_first(
        outcome.expected.rows("daily_station_amounts")
    )
    assert expected_moves
    assert_same_rows(outcome.rows, expected_moves)


def find_empty_or_full_station_days(expected, legs):
    """Return the (station ID, date) pairs where a station becomes empty or full.

    Trips and truck legs are replayed in time order, with stations starting each day half full.
    """
    capacities = dict(expected.rows("dim_stations", "station_id, capacity"))
    daily_events = defaultdict(list)
    for station, event_at, delta in expected.rows(
        "station_visits", "station_id, event_at, delta"
    ):
        daily_events[station, event_at.date()].append((event_at, 1, delta))
    for leg in legs:
        daily_events[leg.donor_id, leg.service_date].append(
            (leg.pickup_at, 0, -leg.bikes)
        )
        daily_events[leg.recipient_id, leg.service_date].append(
            (leg.dropoff_at, 0, leg.bikes)
        )
    return {
        (station, day)
        for (station, day), events in daily_events.items()
        if capacities[station]
        for stock in accumulate(
            (delta for *_, delta in sorted(events)), initial=capacities[station] // 2
        )
        if not 0 < stock < capacities[station]
    }


def get_watchlist_stations(expected):
    watchlists = ("imbalance_watchlist", "peak_day_breaches")
    return {row[0] for name in watchlists for row in expected.rows(name)}


@parametrize_queries("safe_intraday_rebalancing", MESSY, SAMPLE)
def test_unsafe_watchlist_station_days_are_reported(outcome):
    watchlist = get_watchlist_stations(outcome.expected)
    unsafe_days = find_empty_or_full_station_days(outcome.expected, outcome.rows)
    reported = outcome.store.read("unsafe_station_days").select(
        "station_id", "event_date"
    )
    assert_same_rows(reported, [day for day in unsafe_days if day[0] in watchlist])


@parametrize_queries("safe_intraday_rebalancing", SAMPLE)
def test_rebalancing_resolves_most_unsafe_watchlist_days_and_adds_none(outcome):
    legs = outcome.rows
    expected = outcome.expected
    fleet = FleetConfig()
    watchlist = get_watchlist_stations(expected)

    unsafe_before, unsafe_after = (
        find_empty_or_full_station_days(expected, plan) for plan in ([], legs)
    )
    assert unsafe_after <= unsafe_before
    n_before, n_after = (
        sum(station in watchlist for station, _ in days)
        for days in (unsafe_before, unsafe_after)
    )
    assert n_after <= 0.2 * n_before

    coords = {
        key: lat_lng
        for key, *lat_lng in expected.rows("dim_stations", "station_id, lat, lng")
    }
    routes = defaultdict(list)
    for leg in sorted(legs, key=lambda leg: leg.leg_no):
        routes[leg.route_id].append(leg)
        assert (
            leg.leg_no == len(routes[leg.route_id])
            and 0 < leg.bikes <= fleet.bikes_per_truck
        )
        assert {leg.donor_id, leg.recipient_id} & watchlist == {leg.watched_station_id}
        served_at = leg.pickup_at if leg.donor_id in watchlist else leg.dropoff_at
        assert (
            timedelta(0)
            <= leg.due_at - served_at
            <= timedelta(minutes=fleet.slot_minutes)
        )
    assert len(routes) < len(legs)
    for prev_leg, next_leg in (
        pair for route in routes.values() for pair in pairwise(route)
    ):
        deadhead_m = brute_force.great_circle_metres(
            coords[prev_leg.recipient_id], coords[next_leg.donor_id]
        )
        gap_seconds = (next_leg.pickup_at - prev_leg.dropoff_at).total_seconds()
        assert gap_seconds >= math.floor(deadhead_m / fleet.metres_per_second)


def test_donors_retain_required_stock_despite_unmet_demand(spark, store, tmp_path):
    near = Place("2", "Near").north(100)
    far = Place("3", "Far").north(900)
    trips = [
        make_trip(ALDER, NULL_PLACE, f"2025-05-05 {hour:02d}:00")
        for hour in range(6, 20)
    ]
    trips += [make_trip(near, NULL_PLACE, "2025-05-05 23:00")] * 2 + [
        make_trip(NULL_PLACE, far)
    ]
    trips += [make_trip(NULL_PLACE, NULL_PLACE, f"2025-05-0{day}") for day in (6, 7, 8)]
    stations = [make_station(ALDER, 6), make_station(near, 8), make_station(far, 4)]
    input_dir = write_tables(tmp_path, trips_raw=trips, station_info=stations)

    bikes_by_donor = Counter()
    for leg in queries.safe_intraday_rebalancing(
        spark, input_dir, store.root
    ).collect():
        bikes_by_donor[leg.donor_id] += leg.bikes
    assert bikes_by_donor == {"2": 1, "3": 1}

    # A six-dock station can take four bikes at a time, so a deficit of twelve needs three requests.
    shortfalls = (
        Store(spark, store.root).read("short_truck_calls").orderBy("slot").collect()
    )
    assert [(row.bikes, row.bikes_short) for row in shortfalls] == [
        (4, 2),
        (4, 4),
        (4, 4),
    ]


def test_shortfalls_trigger_replanning_and_unserviceable_stations_are_reported(
    spark, store, tmp_path
):
    near = Place("2", "Near").north(100)
    single_dock = Place("3", "Tiny")
    no_coords = Place("4", "Lost", None, None)
    trips = [
        make_trip(ALDER, NULL_PLACE, f"2025-05-05 0{hour}:00") for hour in range(1, 5)
    ]
    trips += [
        make_trip(NULL_PLACE, ALDER, f"2025-05-05 {hour}:00") for hour in range(10, 20)
    ]
    # The only partner station has spare docks, but needs all but one of its bikes for its own trips.
    trips += (
        [make_trip(near, near)] * 9
        + [make_trip(single_dock, NULL_PLACE)]
        + [make_trip(no_coords, NULL_PLACE)] * 2
    )
    stations = [
        make_station(ALDER, 6),
        make_station(near, 20),
        make_station(single_dock, 1),
        make_station(no_coords, 4),
    ]
    input_dir = write_tables(tmp_path, trips_raw=trips, station_info=stations)

    legs = queries.safe_intraday_rebalancing(spark, input_dir, store.root).collect()
    # The two bikes that were not delivered in the morning are deducted from the evening pickup.
    assert [(leg.donor_id, leg.recipient_id, leg.bikes) for leg in legs] == [
        ("1.10", "2", 6 - 2)
    ]
    assert_same_rows(
        Store(spark, store.root)
        .read("unsafe_station_days")
        .select("station_id", "reason"),
        [("1.10", "no_partner_in_reach"), ("3", "too_few_docks"), ("4", "no_position")],
    )
    assert ("2", date(2025, 5, 5)) not in find_empty_or_full_station_days(
        ExpectedResults(input_dir), legs
    )


def test_observed_stock_determines_donors_and_recipients(spark, tmp_path):
    low_stock = Place("2", "Bare").north(100)
    no_status = Place("3", "Unread").north(900)
    trips = [make_trip(ALDER, NULL_PLACE)] * 3 + [
        make_trip(low_stock, low_stock),
        make_trip(no_status, no_status),
    ]
    input_dir = write_tables(
        tmp_path,
        trips_raw=trips,
        station_info=[
            make_station(place, 10) for place in (ALDER, low_stock, no_status)
        ],
        station_status=[
            reading(key, "2025-05-04 23:00", 2, 8) for key in ("1.10", "2")
        ],
    )
    legs = queries.truck_routes_from_observed_stock(spark, input_dir)
    assert_same_rows(
        legs.select("donor_id", "recipient_id", "bikes"), [("3", "1.10", 2)]
    )


def test_partners_with_observed_stock_are_shuffled_once_per_pass(
    spark, tmp_path, monkeypatch
):
    shuffle_ratios = []

    def serve_with_metrics(participants, *args):
        with recorded_work(spark) as baseline_metrics:
            participants.repartition("market").collect()
        with recorded_work(spark) as metrics:
            result = serve_from_nearby(participants, *args)
        shuffle_ratios.append(metrics.shuffled_bytes / baseline_metrics.shuffled_bytes)
        return result

    monkeypatch.setattr(
        "kickstand.network.trucks.serve_from_nearby", serve_with_metrics
    )
    partners = [Place(f"p{n}", f"Partner {n}").north(10 * n) for n in range(1, 500)]
    input_dir = write_tables(
        tmp_path,
        trips_raw=[make_trip(ALDER, NULL_PLACE)] * 3
        + [make_trip(place, place) for place in partners],
        station_info=[make_station(place, 10) for place in (ALDER, *partners)],
        station_status=[
            reading(key, "2025-05-04 23:00", 2, 8) for key in ("1.10", "p1")
        ],
    )
    legs = queries.truck_routes_from_observed_stock(spark, input_dir)
    assert_same_rows(
        legs.select("donor_id", "recipient_id", "bikes"), [("p2", "1.10", 2)]
    )
    assert max(shuffle_ratios) < 2


def test_slot_bounds_do_not_shuffle_stock_of_non_watchlist_stations(spark):
    station_days = spark.range(20_000).selectExpr(
        "string(id) AS station_id", "DATE'2025-05-05' event_date"
    )
    stocks = materialize(station_days.selectExpr("*", "2 AS bikes"))
    departure_exprs = (
        "TIMESTAMP_NTZ'2025-05-05 08:00:00' AS event_at",
        "false AS is_arrival",
    )
    events = materialize(station_days.selectExpr("*", *departure_exprs))
    watchlist = spark.sql(
        "SELECT '7' AS station_id, 10 AS capacity, 1D AS lat, 2D AS lng"
    )
    auto_broadcast_disabled = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, recorded_work(spark) as metrics:
        slots = compute_slot_bounds(events, watchlist, stocks, FleetConfig()).collect()
    assert_same_rows(slots, [("7", date(2025, 5, 5), 1.0, 2.0, 10, 16, 0, 7)])
    assert metrics.shuffled_bytes < stocks.count()


def test_partner_ranges_do_not_shuffle_watchlist_station_events(spark, tmp_path):
    near = Place("2", "Near").north(100)
    n_rides = 5000
    input_dir = write_tables(
        tmp_path,
        trips_raw=[make_trip(ALDER, NULL_PLACE)] * n_rides + [make_trip(near, near)],
        station_info=[make_station(ALDER, 10), make_station(near, 10)],
    )
    models = (
        Models(spark, input_dir).keep("station_daily_net_flow").keep("station_balance")
    )
    inputs = (
        models.station_events,
        models.station_daily_net_flow,
        models.station_balance,
    )
    with recorded_work(spark) as metrics:
        ranges = compute_partner_ranges(*inputs).collect()
    assert_same_rows(ranges, [("2", date(2025, 5, 5), -1, 0)])
    assert metrics.shuffled_bytes < n_rides / 10


def test_route_splits_only_when_next_load_exceeds_time_limit(spark):
    rng = random.Random(2)
    place_type = "struct<station_id: string, lat: double, lng: double>"
    distances = {f"r{n:02d}": rng.choice((0, 0, 400, 2000)) for n in range(90)}
    rows = [
        (
            key,
            date(2025, 5, day),
            16,
            False,
            distance_m,
            ("d", 1.0, 1.0),
            (key, 1.0, 1.0),
            5,
        )
        for day in (5, 6)
        for key, distance_m in distances.items()
    ]
    moves = spark.createDataFrame(
        rows,
        "station_id string, event_date date, slot int, is_timed boolean, distance_m long, "
        f"donor {place_type}, recipient {place_type}, amount long",
    )
    expected, leg_no, elapsed = [], 0, 0
    for key, distance_m in distances.items():
        duration = 240 + distance_m // 4
        leg_no, elapsed = (
            (leg_no + 1, elapsed + duration)
            if elapsed + duration <= 1800
            else (1, duration)
        )
        expected += [(key, leg_no)] * 2
    for loads_per_block in (8, 256):
        legs = build_truck_routes(moves, FleetConfig(), loads_per_block)
        assert_same_rows(legs.select("recipient_id", "leg_no"), expected)
