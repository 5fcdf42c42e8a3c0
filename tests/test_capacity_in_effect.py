"""Tests for the point-in-time lookup of station capacity as of the start of each day."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from kickstand.analytics.capacity import daily_flow_by_capacity_in_effect
from kickstand.models.capacity_history import HISTORY_SCHEMA
from tests.compare import assert_same_rows

START = datetime(2025, 5, 1)


def generate_capacity_history(rng, area_id, station_id):
    """Generate validity periods of hours to days, with gaps, null capacities and midnight changes."""
    change_times = [
        START + timedelta(hours=6 * n) for n in sorted(rng.sample(range(200), 60))
    ]
    return [
        (area_id, station_id, valid_from, valid_to, rng.choice([None, 10, 20, 30]))
        for valid_from, valid_to in pairwise([*change_times, None])
        if valid_to is None or rng.random() < 0.8
    ]


def test_point_in_time_capacity_matches_brute_force(spark):
    rng = random.Random(1)
    listings = [(1, "in one area"), (1, "in two"), (2, "in two"), (2, "unused")]
    history = [
        period
        for listing in listings
        for period in generate_capacity_history(rng, *listing)
    ]
    dates = [START.date() + timedelta(days=n) for n in range(-2, 55)] + [
        date(2999, 1, 1)
    ]
    station_ids = ("in one area", "in two", "unlisted")
    daily_flows = [(station_id, day, 15) for station_id in station_ids for day in dates]

    def get_capacity_as_of(station_id, day):
        midnight = datetime.combine(day, time())
        capacities = (
            capacity
            for _, listed_id, valid_from, valid_to, capacity in history
            if listed_id == station_id
            and capacity
            and valid_from <= midnight < (valid_to or datetime.max)
        )
        return max(capacities, default=None)

    result_df = daily_flow_by_capacity_in_effect(
        spark.createDataFrame(
            daily_flows, "station_id string, trip_date date, net_flow long"
        ),
        spark.createDataFrame(history, HISTORY_SCHEMA),
        spark.createDataFrame([], "station_id string, capacity int"),
    )
    expected = [
        (station_id, day, get_capacity_as_of(station_id, day))
        for station_id, day, _ in daily_flows
    ]
    assert_same_rows(
        result_df.select("station_id", "trip_date", "capacity_then"), expected
    )
