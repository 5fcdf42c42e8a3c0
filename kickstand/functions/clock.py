"""Wall-clock date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Trip duration in integer seconds, which sum exactly, unlike fractional minutes.
TRIP_SECONDS = "CAST(rint(trip_duration_minutes * 60) AS bigint)"


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"CAST({end} - {start} AS bigint)")


def trip_seconds() -> Column:
    """Return ``TRIP_SECONDS`` as a column."""
    return expr(TRIP_SECONDS)


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which applies daylight saving."""
    return expr(f"timestampadd(HOUR, hour({ts}), CAST(date({ts}) AS timestamp_ntz))")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(to_date(ts), "month")


def day_name(day: str) -> Column:
    """Return the English weekday name for a date."""
    names = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return expr(f"array({names})[weekday({day})]")


def is_weekend(day: str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return expr(f"weekday({day}) >= {DAY_NAMES.index('Saturday')}")
