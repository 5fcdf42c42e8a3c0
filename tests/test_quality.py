"""Tests that each type of data quality check detects deliberately invalid data."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from kickstand.plans.validation import VERDICT_TABLE, VIOLATIONS_TABLE, validate
from kickstand.quality import suite
from kickstand.quality.checks import (
    accepted_values,
    evaluate,
    not_null,
    relationship,
    summarize,
    unique,
    get_violating_rows,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.outcomes import MESSY, parametrize_queries
from tests.work import recorded_work


@pytest.fixture
def broken(spark):
    return {
        "fct_trips": make_df(
            spark,
            "ride_id string, user_type string, start_station_id string, end_station_id string, "
            "trip_duration_minutes double",
            [
                ("a", "member", "1", None, 1.0),
                ("a", "Member", "1", "9", 120.0),
                (None, "Member", "JC1", "HB1", 0.9),
                (None, None, "1", "9", 5.0),
            ],
        ),
        "dim_stations": make_df(spark, "station_id string", [("1",), ("1",), (None,)]),
        "agg_station_demand": make_df(
            spark,
            "departures int, arrivals int, net_flow int, capacity int, activity_per_dock double, "
            "net_flow_per_dock double",
            [
                (1, 3, 2, 4, 1.0, 0.5),
                (1, 3, -2, None, None, None),
                (1, 1, 0, 4, 0.5, None),
            ],
        ),
        "station_daily_net_flow": make_df(
            spark,
            "station_id string, trip_date date",
            [("1", None)] * 3 + [("2", None)],
        ),
    }


def test_suite_has_62_distinct_checks():
    counts_by_kind = Counter(
        kind for kind, _ in {(check.kind, check.name) for check in suite.ALL_CHECKS}
    )
    assert counts_by_kind == {
        "unique": 9,
        "not_null": 42,
        "accepted_values": 3,
        "relationships": 2,
        "assertion": 6,
    }


def test_summary_counts_match_violating_rows(broken):
    checks = [
        unique("fct_trips", "ride_id"),
        accepted_values("fct_trips", "user_type", ["member", "it's casual"]),
        not_null("dim_stations", "station_id"),
        *suite.RELATIONSHIPS,
        *suite.MART_ASSERTIONS,
    ]
    expected = {
        "fct_trips.ride_id": (2, 1, 2),
        "fct_trips.user_type": (3, 1, 2),
        "dim_stations.station_id": (3, 1, 1),
        "fct_trips.start_station_id": (4, 1, 1),
        "fct_trips.end_station_id": (3, 3, 3),
        "net_flow_arithmetic": (3, 1, 1),
        "capacity_null_parity": (3, 1, 1),
        "duration_bounds": (4, 2, 2),
        "out_of_scope": (4, 1, 1),
        "daily_grain": (4, 1, 3),
    }
    summary = summarize(broken, checks).select(
        "name", "n_checked", "n_violations", "n_bad_rows"
    )
    assert_same_rows(summary, [(name, *counts) for name, counts in expected.items()])
    for check in checks:
        violations = get_violating_rows(broken, check)
        assert (violations.columns, violations.count()) == (
            broken[check.model].columns,
            expected[check.name][2],
        )


def test_validate_saves_violations_and_clears_them_when_all_checks_pass(broken, store):
    passing_check = not_null("fct_trips", "start_station_id")
    failing_checks = [
        not_null("fct_trips", "user_type"),
        unique("dim_stations", "station_id"),
    ]

    result = validate(store, broken, [*failing_checks, passing_check])
    assert (
        not result.passed
        and result.failed == failing_checks
        and result.report.count() == 3
    )
    violations = [
        (row.test_name, json.loads(row.violating_row))
        for row in store.read(VIOLATIONS_TABLE).collect()
    ]
    assert violations.count(("dim_stations.station_id", {"station_id": "1"})) == 2
    assert (
        dict(violations)["fct_trips.user_type"]["trip_duration_minutes"] == 5.0
        and len(violations) == 3
    )
    assert_same_rows(store.read(VERDICT_TABLE), [(3, 2, False)])

    assert validate(store, broken, [passing_check]).passed
    assert store.read(VIOLATIONS_TABLE).isEmpty()


def test_failed_checks_do_not_recompute_aggregations(spark, broken, store):
    tables = {"fct_trips": store.save("tested_trips", broken["fct_trips"])}
    checks = [
        unique("fct_trips", "ride_id"),
        not_null("fct_trips", "ride_id"),
        accepted_values("fct_trips", "user_type", ["member"]),
        accepted_values("fct_trips", "start_station_id", ["1"]),
    ]
    with recorded_work(spark) as metrics:
        assert validate(store, tables, checks).failed == checks
    # One scan groups by the unique key, one runs the other checks, and one fetches violating rows.
    assert metrics.scans_of("tested_trips") == 3


@pytest.mark.parametrize("joins", ["default_joins", "no_broadcasts"])
def test_checks_handle_nulls_blanks_duplicates_and_empty_tables(spark, request, joins):
    request.getfixturevalue(joins)
    rows = [
        ("a", "member"),
        ("a", ""),
        ("", ""),
        ("", "Member"),
        (None, None),
        (None, None),
    ]
    df = make_df(spark, "id string, rider string", rows)
    tables = {"odd": df, "empty": df.limit(0)}
    expected = {
        unique("odd", "id"): (4, 2, 4),
        not_null("odd", "id"): (6, 2, 2),
        accepted_values("odd", "id", ["a", ""]): (4, 0, 0),
        accepted_values("odd", "rider", ["member"]): (4, 2, 3),
        relationship("odd", "id", "empty", "id"): (4, 4, 4),
        unique("empty", "id"): (0, 0, 0),
        not_null("empty", "id"): (0, 0, 0),
        accepted_values("empty", "id", ["a"]): (0, 0, 0),
        accepted_values("empty", "rider", ["member"]): (0, 0, 0),
        relationship("empty", "id", "odd", "id"): (0, 0, 0),
    }
    summary, _, violations = evaluate(tables, list(expected))
    expected_summary = [
        (check.kind, check.name, *counts) for check, counts in expected.items()
    ]
    assert_same_rows(summary.drop("model", "subject"), expected_summary)
    assert_same_rows(
        violations.groupBy("test_kind", "test_name").count(),
        [
            (kind, name, n_bad_rows)
            for kind, name, *_, n_bad_rows in expected_summary
            if n_bad_rows
        ],
    )


@parametrize_queries("dq_accepted_values", MESSY)
def test_saved_accepted_values_violations_match_reported_counts(outcome):
    saved_counts = (
        outcome.store.read("accepted_values_violations").groupBy("test_name").count()
    )
    reported_counts = [
        (f"{row.model}.{row.column_name}", row.n_bad_rows) for row in outcome.rows
    ]
    assert_same_rows(saved_counts, reported_counts)
