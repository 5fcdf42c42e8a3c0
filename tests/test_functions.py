"""Tests that compare column expressions with exact reference values computed in Python."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from kickstand.functions.clock import day_name, hour_start, is_weekend, seconds_between
from kickstand.functions.geo import haversine_distance, is_finite, z_order
from kickstand.functions.parsing import grid_index, parse_decimal, parse_wall_clock
from kickstand.functions.ratios import rounded_ratio
from kickstand.rules import EARTH_RADIUS_METRES
from tests.builders import make_df


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_parse_wall_clock_enforces_timestamp_format(spark):
    valid_cases = {
        "2025-05-10 14:29:22": datetime(2025, 5, 10, 14, 29, 22),
        "2025-05-10 14:29:22.1": datetime(2025, 5, 10, 14, 29, 22, 100_000),
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        *(None, "", "n/a", "2025-05-10", "2025-05-10T14:29:22", "2025-5-10 14:29:22"),
        *("2025-06-31 08:15:00", "2025-05-10 24:00:00", "2025-05-10 14:29:60"),
        *(
            "2025-05-10 14:29:22.",
            "2025-05-10 14:29:22.1234567",
            "2025-05-10 14:29:22Z",
        ),
        *("2025-05-10 14:29:22\n", " 2025-05-10 14:29:22", "0000-01-01 00:00:00"),
        *("2025-05-10 14:29:2Z", "2025-05-10 14:29:2 ", "2025-05-10 14:29:22.1+01"),
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, "t string", cases, parse_wall_clock("t")) == list(
        cases.values()
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid_inputs = [
        None,
        "",
        "NaN",
        "inf",
        "41,3",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1d",
        " 1",
        "1\n",
        "٤١",
    ]
    cases = {"41.3052": 41.3052, "-38": -38.0, "007.50": 7.5} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate_expression(spark, "t string", cases, parse_decimal("t")) == list(
        cases.values()
    )


@pytest.mark.parametrize("digits", [2, 3])
def test_grid_index_uses_exact_decimal_value(spark, digits):
    texts = [
        "41.29",
        "-38.601",
        "-38.6000",
        "-0.0001",
        "-0.0",
        "7",
        "41.28999999999999999999",
    ]
    expected = [math.floor(Decimal(text).scaleb(digits)) for text in texts]
    assert evaluate_expression(
        spark, "t string", [*texts, "x"], grid_index("t", digits)
    ) == [*expected, None]


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_ratio_rounds_half_away_from_zero(spark, digits):
    pairs = [
        *product(range(-210, 211, 3), (-8, 1, 3, 20, 200)),
        (9 * 10**18 + 50, 10**4),
    ]

    def reference_ratio(numerator, denominator):
        value = Fraction(numerator, denominator) * 10**digits
        return (
            math.floor(abs(value) + Fraction(1, 2))
            * (1 if value > 0 else -1)
            / 10**digits
        )

    ratio = rounded_ratio("n", "d", digits)
    assert evaluate_expression(spark, "n bigint, d bigint", pairs, ratio) == [
        reference_ratio(*pair) for pair in pairs
    ]


def test_rounded_ratio_is_null_for_zero_denominator_or_null_input(spark):
    pairs = [(1, 0), (None, 1), (1, None), (201, 200)]
    ratio = rounded_ratio("n", "d", 2)
    assert evaluate_expression(spark, "n bigint, d int", pairs, ratio) == [
        None,
        None,
        None,
        1.01,
    ]


def test_seconds_between_truncates_toward_zero_and_ignores_dst(spark):
    start = datetime(2025, 3, 9, 1, 59, 0, 900_000)
    ends = [start.replace(hour=3), start.replace(hour=2, minute=0, microsecond=0)]
    pairs = [(start, end) for end in (*ends, start.replace(microsecond=0), None)]
    seconds = evaluate_expression(
        spark, "a timestamp_ntz, b timestamp_ntz", pairs, seconds_between("a", "b")
    )
    assert seconds == [7200, 59, 0, None]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    starts = evaluate_expression(
        spark, "t timestamp_ntz", [datetime(2025, 3, 9, 2, 30)], hour_start("t")
    )
    assert starts == [datetime(2025, 3, 9, 2)]


def test_day_name_and_is_weekend(spark):
    days = [date(2025, 5, day) for day in (2, 3, 4, 5)]
    assert evaluate_expression(spark, "d date", days, day_name("d")) == [
        "Friday",
        "Saturday",
        "Sunday",
        "Monday",
    ]
    assert evaluate_expression(spark, "d date", days, is_weekend("d")) == [
        False,
        True,
        True,
        False,
    ]


def test_great_circle_distances(spark):
    pairs = [
        (1, 2, 1, 2),
        (0, 0, 90, 0),
        (0, 179.5, 0, -179.5),
        (30, 40, -30, -140),
        (None, 0, 0, 0),
    ]
    schema = "a double, b double, c double, d double"
    *distances, null_distance = evaluate_expression(
        spark, schema, pairs, haversine_distance(("a", "b"), ("c", "d"))
    )
    assert distances == pytest.approx(
        [math.radians(d) * EARTH_RADIUS_METRES for d in (0, 90, 1, 180)]
    )
    assert null_distance is None


def test_is_finite_handles_nan_infinity_and_null(spark):
    points = [(1, 2), (math.nan, 2), (1, -math.inf), (None, 2)]
    assert evaluate_expression(
        spark, "a double, b double", points, is_finite(("a", "b"))
    ) == [
        True,
        False,
        False,
        None,
    ]


def test_z_order_sorts_points_by_quadrant(spark):
    points = [(1, 1), (1, 30), (30, 1), (30, 30), (1, 50), (50, 1)]
    keys = evaluate_expression(
        spark, "a double, b double", points, z_order(col("a"), col("b"))
    )
    assert keys == sorted(set(keys))
