"""Test point-in-polygon, nearest-neighbour search and nearest-first matching against brute force."""

from __future__ import annotations

import logging
import math
import random

import pytest

from kickstand.models.staging import parse_borough_boundaries
from kickstand.operators import matching
from kickstand.operators.front import settle_front
from kickstand.operators.nearest import compute_distance_to_quota, find_nearest_sites
from kickstand.operators.polygons import RegionIndex
from kickstand.operators.pooling import serve_from_nearby
from kickstand.storage.scratch import materialize
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.work import recorded_work


def locate(spark, regions, points):
    boundaries = make_df(
        spark, "borough string, county_geom string", list(regions.items())
    )
    index = RegionIndex(parse_borough_boundaries(boundaries), "borough", "polygons")
    points_df = make_df(spark, "x double, y double", list(points))
    located = index.locate(points_df, ("y", "x"), "region").collect()
    assert len(located) == len(points)
    assert_same_rows(index.locate_many(points_df, ("y", "x"), "region"), located)
    return {(row.x, row.y): row.region for row in located}


def test_locate_handles_boundaries_holes_multipolygons_and_overlaps(spark):
    regions = {
        "ring": "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
        "isles": "MULTIPOLYGON(((3 3, 5 3, 5 5, 3 5, 3 3)), ((7 0, 8.2 0.3, 7 0.6, 6 0.3, 7 0)))",
        "unreadable": "POLYGON((0 0, 9 0, 9 9, 0 9))",
    }
    inside = {
        (0.5, 1): "ring",
        (0.5, 2): "ring",
        (3, 3): "ring",
        (3.5, 3.5): "isles",
        (7, 0.3): "isles",
    }
    on_boundary = [
        (0, 0),
        (2, 0),
        (0, 2),
        (2, 4),
        (1, 1.5),
        (1.5, 2),
        (7.4, 0.1),
        (8.2, 0.3),
    ]
    outside = [(1.5, 1.5), (-1, 0), (5, 0.3), (6.5, 0.6), (1, 99), (None, 1), (1, None)]
    expected = inside | dict.fromkeys(on_boundary + outside)
    assert locate(spark, regions, expected) == expected


@pytest.mark.parametrize("joins", ["default_joins", "no_broadcasts"])
def test_locate_matches_winding_number_for_concave_polygon(request, spark, joins):
    request.getfixturevalue(joins)
    rng = random.Random(1)
    polar_coords = ((rng.uniform(0.5, 1), math.tau * i / 300) for i in range(300))
    ring = [
        complex(round(r * math.cos(a), 6), round(r * math.sin(a), 6))
        for r, a in polar_coords
    ]
    ring_wkt = ", ".join(f"{vertex.real} {vertex.imag}" for vertex in [*ring, ring[0]])

    def is_inside(point):
        rotations = (
            (b - point) / (a - point) for a, b in zip(ring, [*ring[1:], ring[0]])
        )
        return (
            abs(sum(math.atan2(rotation.imag, rotation.real) for rotation in rotations))
            > 1
        )

    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(1500)]
    expected = {
        point: "star" if is_inside(complex(*point)) else None for point in points
    }
    assert locate(spark, {"star": f"POLYGON(({ring_wkt}))"}, points) == expected


def generate_random_points(rng, n, lat, lng, stddev):
    return [(lat + rng.gauss(0, stddev), lng + rng.gauss(0, stddev)) for _ in range(n)]


@pytest.mark.parametrize(("k", "joins"), [(1, "default_joins"), (5, "no_broadcasts")])
def test_nearest_sites_handles_dense_clusters_antimeridian_and_distant_points(
    request, spark, k, joins
):
    request.getfixturevalue(joins)
    rng = random.Random(2)
    coords = (
        generate_random_points(rng, 300, 41, -38, 0.1)
        + generate_random_points(rng, 300, 41, -38, 1e-4)
        + [(41.01, -38)] * 300
    )
    sites = [
        ("a", f"s{i:03d}", *coord)
        for i, coord in enumerate([*coords, (5, 179.99), (5, -179)])
    ]
    sites.append(("b", "only", 0, 0))
    coords = generate_random_points(rng, 60, 41, -38, 0.2) + generate_random_points(
        rng, 20, 41, -38, 2e-4
    )
    points = [
        ("a", *coord)
        for coord in [*coords, (41.01, -38), (0, 0), (5, -179.99), (-89, 10)]
    ]
    points += [("b", 41, -38), ("c", 41, -38)]

    result_df = find_nearest_sites(
        make_df(spark, "layer string, lat double, lng double", points),
        make_df(spark, "layer string, site_id string, lat double, lng double", sites),
        k,
    )
    expected = []
    for layer, *origin in points:
        ranked = sorted(
            (brute_force.great_circle_metres(origin, site[2:]), site[1])
            for site in sites
            if site[0] == layer
        )
        expected += [
            (layer, *map(float, origin), rank, site_id)
            for rank, (_, site_id) in enumerate(ranked[:k], 1)
        ]
    assert_same_rows(
        result_df.select("layer", "lat", "lng", "site_rank", "site_id"), expected
    )


def test_distance_to_quota_matches_brute_force(spark):
    rng = random.Random(4)
    coords = generate_random_points(rng, 3000, 41, -38, 0.1) + [(41.01, -38)] * 50
    sites = [("a", *coord, rng.randint(1, 5)) for coord in coords]
    total_weight = sum(weight for *_, weight in sites)
    quotas = (1, 40, 2000, total_weight, total_weight + 1)
    points = [
        ("a", *coord, n)
        for n in quotas
        for coord in generate_random_points(rng, 3, 41, -38, 0.2)
    ]

    result_df = compute_distance_to_quota(
        make_df(spark, "layer string, lat double, lng double, quota bigint", points),
        make_df(spark, "layer string, lat double, lng double, weight bigint", sites),
    )
    expected = []
    for layer, *origin, quota in points:
        unit_distances = [
            brute_force.great_circle_metres(origin, coord)
            for _, *coord, weight in sites
            for _ in range(weight)
        ]
        expected += [
            (layer, *origin, distance)
            for distance in sorted(unit_distances)[quota - 1 : quota]
        ]
    rounded = [
        [(*row[:3], round(row[3], 3)) for row in rows]
        for rows in (result_df.collect(), expected)
    ]
    assert_same_rows(*rounded)


def assert_matches_brute_force(spark, amounts_and_coords, list_length=12):
    parties = [
        (f"p{i:03d}", amount, *coord)
        for i, (amount, coord) in enumerate(amounts_and_coords)
    ]
    parties_df = make_df(
        spark, "party_id string, amount bigint, lat double, lng double", parties
    )
    moves = matching.match_nearest_first(parties_df, list_length)
    assert_same_rows(moves, brute_force.match_nearest_first(parties))


def test_matching_in_many_blocks_with_ties_and_distant_clusters(spark, monkeypatch):
    monkeypatch.setattr(matching, "_PAIRS_PER_TASK", 1500)
    rng = random.Random(3)
    mixed = [
        (rng.randint(-5, 5), coord)
        for coord in generate_random_points(rng, 300, 41, -38, 0.01)
    ]
    distant = [
        (sign * 2, coord)
        for sign in (1, -1)
        for coord in generate_random_points(rng, 20, 41 + sign, -38, 0.01)
    ]
    ties = [
        (rng.choice((-2, 3)), (41, -38 + rng.randrange(2) / 1000)) for _ in range(30)
    ]
    assert_matches_brute_force(spark, [*mixed, *distant, *ties, (30, (41.001, -38))])


def test_matching_high_degree_hubs_converges_in_few_passes(spark, monkeypatch, caplog):
    monkeypatch.setattr(matching, "_PAIRS_PER_TASK", 1500)
    rng = random.Random(5)
    donors = [
        (rng.randint(1, 3), coord)
        for coord in generate_random_points(rng, 600, 41, -38, 0.05)
    ]
    recipients = [
        (-2, coord) for coord in generate_random_points(rng, 30, 41, -38, 0.05)
    ]
    hubs = [(-700, (41, -38)), (-200, (41.05, -38))]
    with caplog.at_level(logging.DEBUG, matching.log.name):
        assert_matches_brute_force(spark, donors + recipients + hubs)
    assert sum(record.name == matching.log.name for record in caplog.records) <= 5


def test_pass_count_for_distant_clusters_grows_sublinearly_with_party_count(
    spark, caplog
):
    rng, n_passes = random.Random(6), []
    for n in (150, 1200):
        clusters = [
            (1, generate_random_points(rng, n, 41, -38, 0.01)),
            (-1, generate_random_points(rng, n, 41.1, -38, 0.01)),
        ]
        parties = [
            (sign * rng.randint(1, 3), coord)
            for sign, coords in clusters
            for coord in coords
        ]
        caplog.clear()
        with caplog.at_level(logging.DEBUG, matching.log.name):
            assert_matches_brute_force(spark, parties, list_length=32)
        n_passes.append(
            sum(record.name == matching.log.name for record in caplog.records)
        )
    assert n_passes[1] <= 3 * n_passes[0] <= 6


def test_independent_cluster_pairs_are_matched_across_multiple_tasks(
    spark, monkeypatch
):
    n_tasks = []

    def settle_front_spy(*args):
        moves = materialize(
            settle_front(*args).selectExpr("*", "spark_partition_id() task")
        )
        n_tasks.append(moves.select("task").distinct().count())
        return moves.drop("task")

    monkeypatch.setattr(matching, "settle_front", settle_front_spy)
    rng = random.Random(7)
    parties = [
        (sign * rng.randint(1, 3), coord)
        for pair in range(6)
        for sign in (1, -1)
        for coord in generate_random_points(rng, 100, 41 + sign / 20, -38 + pair, 0.005)
    ]
    assert_matches_brute_force(spark, parties, list_length=8)
    assert n_tasks[0] >= 3


def test_settle_front_defers_match_when_another_group_has_a_closer_candidate(spark):
    collinear_parties = [
        ("a", 5, 0.0),
        ("b", -1, 0.01),
        ("c", -4, 0.05),
        ("d", -3, -0.02),
        ("e", 1, -0.03),
    ]
    schema = "party_id string, amount bigint, lat double, lng double, nearest_m bigint"
    parties_df = make_df(
        spark, schema, [(*party, 0.0, 0) for party in collinear_parties]
    )
    edges_df = make_df(
        spark, "src string, dst string", [("a", "b"), ("a", "c"), ("d", "e")]
    )
    moves = settle_front(parties_df, edges_df, depth=10).drop("distance_m").collect()
    required_moves = {("a", "b", 1), ("e", "d", 1)}
    optional_moves = {("a", "d", 2), ("a", "c", 2)}
    assert required_moves <= set(map(tuple, moves)) <= required_moves | optional_moves


def test_matching_two_clusters_of_colocated_parties(spark):
    parties = [(2, (41, -38))] * 400 + [(-3, (41.01, -38))] * 300
    assert_matches_brute_force(spark, parties)


def run_serve_from_nearby(spark, parties, *options):
    columns = (
        "market string, party_id string, is_need boolean, amount bigint, priority int"
    )
    return serve_from_nearby(
        make_df(spark, f"{columns}, lat double, lng double", parties), *options
    )


def test_demand_is_served_by_priority_from_nearest_offers_in_same_market(spark):
    parties = [
        ("m", "urgent", True, 3, 1, 0.1, 0.1),
        ("m", "later", True, 9, 2, 0.1, 0.1),
        ("m", "next door", False, 2, None, 0.2, 0.1),
        ("m", "nearby", False, 3, None, 0.9, 0.1),
        ("m", "far", False, 4, None, 3.0, 0.1),
        ("m", "out of range", False, 9, None, 9.0, 0.1),
        ("other", "need", True, 2, 1, 1e-5, 1e-5),
        ("other", "across every grid line", False, 2, None, -1e-5, -1e-5),
        ("other", "unneeded", False, 2, None, 0.001, 0.001),
    ]
    assert_same_rows(
        run_serve_from_nearby(spark, parties, 500_000),
        [
            ("m", "urgent", "next door", 2),
            ("m", "urgent", "nearby", 1),
            ("m", "later", "nearby", 2),
            ("m", "later", "far", 4),
            ("other", "need", "across every grid line", 2),
        ],
    )


def test_high_stop_cost_favours_one_large_offer(spark):
    small_offers = [
        ("m", f"crumb {n}", False, 1, None, n / 1000, 0.0) for n in (1, 2, 3)
    ]
    parties = [
        ("m", "need", True, 3, 1, 0.0, 0.0),
        ("m", "heap", False, 5, None, 0.004, 0.0),
    ]
    allocations = run_serve_from_nearby(spark, parties + small_offers, 10_000, 1_000)
    assert_same_rows(allocations, [("m", "need", "heap", 3)])


def generate_random_market(rng, market, n_demands, n_offers):
    coords = generate_random_points(rng, n_demands + n_offers, 41, -38, 0.02)
    demands = [
        (True, rng.choice((2, 9, 60)), rng.choice((None, 1, 2)))
        for _ in range(n_demands)
    ]
    offers = [(False, rng.randint(0, 6), None) for _ in range(n_offers)]
    return [
        (market, f"p{n}", *party, *rng.choice(coords))
        for n, party in enumerate(demands + offers)
    ]


def test_single_task_and_distributed_allocations_match(spark):
    rng = random.Random(8)
    sizes = {
        "large": (15, 150),
        "scarce": (25, 40),
        "small": (4, 20),
        "no offers": (3, 0),
    }
    parties = [
        party
        for name, size in sizes.items()
        for party in generate_random_market(rng, name, *size)
    ]
    single_task_rows = run_serve_from_nearby(spark, parties, 3_000, 500).collect()
    assert {row.market for row in single_task_rows} == {"large", "scarce", "small"}
    assert_same_rows(
        run_serve_from_nearby(spark, parties, 3_000, 500, 30), single_task_rows
    )


def test_allocation_shuffles_parties_but_not_candidate_lists(spark):
    rng = random.Random(9)
    parties = [
        party
        for market in "abcd"
        for party in generate_random_market(rng, market, 20, 1500)
    ]
    with recorded_work(spark) as metrics:
        allocations = run_serve_from_nearby(spark, parties, 50_000, 500).collect()
    assert sum(row.amount for row in allocations) == sum(
        party[3] for party in parties if party[2]
    )
    assert metrics.shuffled_bytes < 250 * len(parties)


def test_additional_pass_does_not_reshuffle_offers(spark):
    offers = [
        ("m", f"o{n}", False, 1, None, 41 + n / 77_777, -38.0) for n in range(4000)
    ]
    shuffled_bytes = []
    # The first candidate list covers the small demand, but not the large one.
    for amount in (5, 50):
        parties = [("m", "need", True, amount, 1, 41.0, -38.0), *offers]
        with recorded_work(spark) as metrics:
            allocations = run_serve_from_nearby(spark, parties, 50_000).collect()
        assert_same_rows(
            allocations, [("m", "need", f"o{n}", 1) for n in range(amount)]
        )
        shuffled_bytes.append(metrics.shuffled_bytes)
    one_pass_bytes, two_pass_bytes = shuffled_bytes
    assert two_pass_bytes < 1.1 * one_pass_bytes


def test_later_passes_allocate_only_remaining_supply_and_skip_parties_without_location(
    spark,
):
    offers = [("m", f"o{n // 2}", False, 3, None, n / 1000, 0.0) for n in range(40)]
    parties = [
        ("m", "first", True, 4, 1, 0.0, 0.0),
        ("m", "second", True, 500, 2, 0.0, 0.0),
        ("m", "nowhere", False, 9, None, None, 0.0),
        ("unplaced", "need", True, 2, 1, float("nan"), 0.0),
        (None, "need", True, 2, 1, 0.0, 0.0),
        (None, "offer", False, 2, None, 0.0, 0.0),
    ]
    split_allocations = [("m", "first", "o0", 4), ("m", "second", "o0", 2)]
    full_allocations = [("m", "second", f"o{n}", 6) for n in range(1, 20)]
    assert_same_rows(
        run_serve_from_nearby(spark, parties + offers, 50_000),
        split_allocations + full_allocations,
    )
