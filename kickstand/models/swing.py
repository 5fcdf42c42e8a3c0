"""Intraday swing: the range of a station's running bike count over a day's events.

A station that empties every morning and refills every evening has zero net flow, but its swing
shows how many docks it needs. Departures sort before arrivals with the same timestamp, and the
initial zero before the day's first event is excluded from the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from kickstand.models.endpoints import activity, flow_counts, net_flow
from kickstand.operators.lookup import Lookup
from kickstand.operators.running import (
    preceding_window,
    summarize_slices,
    cumulative_window,
)

STATION_DAY_KEYS = ["station_id", "event_date"]

_MAX_EVENTS_IN_ONE_SORT = 50_000
_SLICE_MINUTES = 15


def station_instants(events: DataFrame) -> DataFrame:
    """Count events by station and timestamp, so duplicate trips do not add rows."""
    return events.groupBy(*STATION_DAY_KEYS, "event_at").agg(*flow_counts())


def _with_slice_and_delta(event_counts: DataFrame, slice_minutes: int) -> DataFrame:
    slice_index = expr(
        f"int((hour(event_at) * 60 + minute(event_at)) div {slice_minutes})"
    )
    return event_counts.withColumns({"slice": slice_index, "delta": net_flow()})


def _level_bounds() -> tuple[Column, Column]:
    """Return the min and max count after any event at a timestamp, given its final ``level``."""
    return (
        expr("level - arrivals + if(departures > 0, 0, 1)"),
        expr("if(departures > 0, greatest(level - delta - 1, level), level)"),
    )


def compute_slice_ranges(
    event_counts: DataFrame, slice_minutes: int = _SLICE_MINUTES
) -> DataFrame:
    """Compute the ``opening``, ``low`` and ``high`` running count per station-day ``slice``."""
    low, high = _level_bounds()
    slices = summarize_slices(
        _with_slice_and_delta(event_counts, slice_minutes),
        STATION_DAY_KEYS,
        "event_at",
        low=F.min(low),
        high=F.max(high),
    )
    return slices.withColumns(
        {name: expr(f"opening + {name}") for name in ("low", "high")}
    )


def compute_daily_ranges(
    events: DataFrame, daily_flow: DataFrame, max_events: int = _MAX_EVENTS_IN_ONE_SORT
) -> DataFrame:
    """Compute the ``low`` and ``high`` running count for each station-day with events.

    ``daily_flow`` identifies skewed stations, those with more than ``max_events`` on any day. Their
    events are pre-aggregated by timestamp and processed in time slices. All other stations need
    only a single shuffle.
    """
    skewed_stations = (
        daily_flow.filter(activity() > max_events).select("station_id").distinct()
    )
    if skewed_stations.isEmpty():
        return _compute_unsliced_ranges(events)
    skew_lookup = Lookup(
        skewed_stations.withColumn("is_crowded", lit(True)), "station_id"
    )
    flagged = skew_lookup.attach(events, "station_id")
    slices = compute_slice_ranges(station_instants(flagged.filter("is_crowded")))
    skewed_ranges = slices.groupBy(STATION_DAY_KEYS).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    return skewed_ranges.unionByName(
        _compute_unsliced_ranges(flagged.filter("is_crowded IS NULL"))
    )


def _compute_unsliced_ranges(events: DataFrame) -> DataFrame:
    running_window = cumulative_window(STATION_DAY_KEYS, "event_at", "is_arrival")
    return (
        events.withColumn(
            "level", expr("sum(if(is_arrival, 1, -1))").over(running_window)
        )
        .groupBy(STATION_DAY_KEYS)
        .agg(F.min("level").alias("low"), F.max("level").alias("high"))
    )


def compute_daily_swing(ranges: DataFrame) -> DataFrame:
    """Compute the swing (``high - low``) for each station-day."""
    return ranges.selectExpr(*STATION_DAY_KEYS, "high - low AS day_swing")


def compute_swing_stats(swings: DataFrame) -> DataFrame:
    """Compute each station's maximum and mean swing over days with events."""
    return swings.groupBy("station_id").agg(
        F.max("day_swing").alias("max_daily_swing"),
        avg("day_swing").alias("avg_daily_swing"),
        count("*").alias("days_observed"),
    )


def swing_alerts(event_counts: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the first event of each station-day at which the swing exceeds capacity, if any.

    Slice summaries identify the first slice where the cumulative range exceeds capacity. Only that
    slice is then evaluated per timestamp.
    """
    preceding = preceding_window(STATION_DAY_KEYS, "slice")
    slices = compute_slice_ranges(event_counts).withColumns(
        {
            "low_before": F.min("low").over(preceding),
            "high_before": F.max("high").over(preceding),
        }
    )
    exceeds_capacity = expr(
        "greatest(high, high_before) - least(low, low_before) > capacity"
    )
    opening_state = struct("slice", "opening", "low_before", "high_before")
    breach_slices = (
        slices.join(capacities.select("station_id", "capacity"), "station_id")
        .groupBy(*STATION_DAY_KEYS, "capacity")
        .agg(
            expr("max(high) - min(low) AS day_swing"),
            F.min(when(exceeds_capacity, opening_state)).alias("entry"),
        )
        .filter("day_swing > capacity")
        .select(*STATION_DAY_KEYS, "capacity", "day_swing", "entry.*")
    )

    slice_keys = [*STATION_DAY_KEYS, "slice"]
    preceding = preceding_window(slice_keys, "event_at")
    level = col("opening") + F.sum("delta").over(
        cumulative_window(slice_keys, "event_at")
    )
    low, high = _level_bounds()
    running_ranges = (
        _with_slice_and_delta(event_counts, _SLICE_MINUTES)
        .join(breach_slices, slice_keys)
        .withColumn("level", level)
        .withColumns({"low": low, "high": high})
        .withColumns(
            {
                "low_before": least("low_before", F.min("low").over(preceding)),
                "high_before": greatest("high_before", F.max("high").over(preceding)),
            }
        )
    )

    pre_arrival_swing = (
        "greatest(high_before, level - delta - 1) - least(low, low_before)"
    )
    direction = expr(
        f"if(departures > 0 AND {pre_arrival_swing} > capacity, 'drain', 'fill')"
    )
    return (
        running_ranges.filter(exceeds_capacity)
        .groupBy(*slice_keys, "capacity", "day_swing")
        .agg(
            F.min("event_at").alias("alert_at"),
            min_by(direction, "event_at").alias("direction"),
        )
        .select(*STATION_DAY_KEYS, "alert_at", "direction", "capacity", "day_swing")
    )
