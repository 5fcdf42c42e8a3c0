"""Strict parsers for string fields in trip files. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A plain cast would also accept "2025-5-1", " 1e3" or "NaN", so validate the format first.
_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def _parse_if_matches(name: str, pattern: str, parse_sql: str) -> Column:
    return expr(f"CASE WHEN {name} RLIKE r'{pattern}' THEN {parse_sql} END")


def blank_to_null(name: str) -> Column:
    """Replace empty strings in column ``name`` with null."""
    return expr(f"if({name} = '', NULL, {name})")


def parse_wall_clock(name: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a timestamp without time zone."""
    return _parse_if_matches(
        name, _TIMESTAMP_PATTERN, f"try_cast({name} AS timestamp_ntz)"
    )


def parse_decimal(name: str) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return _parse_if_matches(name, _DECIMAL_PATTERN, f"try_cast({name} AS double)")


def grid_index(name: str, digits: int) -> Column:
    """Compute ``floor(value * 10**digits)`` directly from a decimal string.

    Casting to double would misplace points that lie on a grid line: 41.29 * 100 is 4128.99...
    """
    integer_part, fraction = (f"split_part({name}, '.', {part})" for part in (1, 2))
    truncated = f"try_cast({integer_part} || rpad({fraction}, {digits}, '0') AS bigint)"
    has_remainder = f"length(trim(TRAILING '0' FROM {fraction})) > {digits}"
    floor = f"{truncated} - int(startswith({name}, '-') AND {has_remainder})"
    return _parse_if_matches(name, _DECIMAL_PATTERN, floor)
