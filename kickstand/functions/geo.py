"""Spherical geometry expressions. A position is a (latitude, longitude) pair of column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, floor, getbit, lit, pmod, sequence

from kickstand.rules import EARTH_RADIUS_METRES

Position = tuple[str, str]

_Z_ORDER_BITS = 28


def haversine_distance(
    a: Position, b: Position, radius: float = EARTH_RADIUS_METRES
) -> Column:
    """Return the haversine distance in the unit of ``radius``, or null if a coordinate is null."""
    (lat_a, lng_a), (lat_b, lng_b) = a, b
    lat_term, lng_term = (
        f"pow(sin(radians({end} - {start}) / 2), 2)"
        for end, start in ((lat_b, lat_a), (lng_b, lng_a))
    )
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lng_term}"
    )
    # abs() guards against floating-point error for identical and antipodal points.
    half_angle = f"atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
    return expr(f"{half_angle} * {2 * radius}D")


def unit_vector(position: Position) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere. Chord length is monotonic in arc length."""
    lat, lng = (f"radians({name})" for name in position)
    axes = {
        "x": f"cos({lat}) * cos({lng})",
        "y": f"cos({lat}) * sin({lng})",
        "z": f"sin({lat})",
    }
    return {axis: expr(value) for axis, value in axes.items()}


def z_order(lat: Column, lng: Column) -> Column:
    """Return a Z-order (Morton) sort key, which tends to keep nearby positions adjacent."""
    row, column = (
        floor(pmod(axis, 360) / 360 * 2**_Z_ORDER_BITS) for axis in (lat, lng)
    )
    return aggregate(
        sequence(lit(_Z_ORDER_BITS - 1), lit(0)),
        lit(0).cast("long"),
        lambda key, bit: key * 4 + getbit(row, bit) * 2 + getbit(column, bit),
    )


def is_finite(position: Position) -> Column:
    """Return whether both coordinates are finite. NaN fails, as Spark orders it above infinity."""
    lat_is_finite, lng_is_finite = (F.abs(name) < float("inf") for name in position)
    return lat_is_finite & lng_is_finite
