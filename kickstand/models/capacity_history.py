"""Station dock capacity history (SCD Type 2), built from successive pulls of the station feed.

A listing is valid from its pull until the area's next pull. A change is a timestamp at which the
ending period differs from the starting one, and the history holds the periods between changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from kickstand.operators.running import with_next_time
from kickstand.storage.scratch import materialize

HISTORY_SCHEMA = (
    "area_id bigint, station_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "capacity int"
)

_STATION_KEYS = ["area_id", "station_id"]


def extract_capacity_pulls(parsed_pulls: DataFrame) -> DataFrame:
    """Return valid pulls with each station's id and capacity, treating zero capacity as null."""
    stations = transform(
        "stations",
        lambda station: struct(
            station["short_name"].alias("station_id"),
            when(station["capacity"] != 0, station["capacity"]).alias("capacity"),
        ),
    )
    valid_pulls = parsed_pulls.filter("problem IS NULL")
    return valid_pulls.select(
        "pull_id", "area_id", "fetched_at", stations.alias("stations")
    )


def build_listing_periods(pulls: DataFrame) -> DataFrame:
    """Build one period per pull and listed station. The highest pull id wins timestamp ties."""
    # Sort only one narrow row per area and timestamp, then join the station lists back in.
    grouped_pulls = pulls.groupBy("area_id", col("fetched_at").alias("valid_from"))
    deduplicated_pulls = grouped_pulls.agg(F.max("pull_id").alias("pull_id"))
    periods = with_next_time(deduplicated_pulls, ["area_id"], "valid_from", "valid_to")
    return (
        periods.join(pulls.select("pull_id", "stations"), "pull_id")
        .select("area_id", "valid_from", "valid_to", inline("stations"))
        .filter("station_id IS NOT NULL")
    )


def detect_capacity_changes(periods: DataFrame) -> DataFrame:
    """Return a change event for each time a station is 'added', 'removed' or 'resized'."""
    is_start = col("begins")
    capacity = col("capacity")
    changed_at = when(is_start, col("valid_from")).otherwise(col("valid_to"))
    boundaries = (
        periods.withColumn("begins", explode(lit([True, False])))
        .withColumn("changed_at", changed_at)
        .filter("changed_at IS NOT NULL")
        .groupBy(*_STATION_KEYS, "changed_at")
    )
    old_capacity = F.max(when(~is_start, capacity))
    new_capacity = F.max(when(is_start, capacity))
    change_type = (
        when(bool_and(is_start), "added")
        .when(~bool_or(is_start), "removed")
        .when(~old_capacity.eqNullSafe(new_capacity), "resized")
    )
    changes = boundaries.agg(
        change_type.alias("change"),
        old_capacity.alias("old_capacity"),
        new_capacity.alias("new_capacity"),
    )
    return changes.filter("change IS NOT NULL")


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with equal capacity, sorting only each station's change events."""
    return (
        with_next_time(
            materialize(detect_capacity_changes(periods)),
            _STATION_KEYS,
            "changed_at",
            "valid_to",
        )
        .filter("change != 'removed'")
        .selectExpr(
            *_STATION_KEYS,
            "changed_at AS valid_from",
            "valid_to",
            "new_capacity AS capacity",
        )
    )


def build_capacity_history(pulls: DataFrame) -> DataFrame:
    """Build one row per station and run of consecutive pulls listing it with the same capacity."""
    return _merge_adjacent_periods(build_listing_periods(pulls))


def extend_history(
    history: DataFrame, existing_pulls: DataFrame, new_pulls: DataFrame
) -> DataFrame:
    """Incrementally merge new pulls into the existing capacity history.

    Each area's history is retained up to its earliest new pull and recomputed from there. Existing
    pulls are only reprocessed when a new pull arrives out of order.
    """
    cutoffs = new_pulls.groupBy("area_id").agg(F.min("fetched_at").alias("cut_at"))
    retained_history = (
        history.join(cutoffs, "area_id", "left")
        .filter("cut_at IS NULL OR valid_from < cut_at")
        .withColumn("valid_to", least("valid_to", "cut_at"))
        .drop("cut_at")
    )
    pulls_to_replay = (
        existing_pulls.join(cutoffs, "area_id")
        .filter("fetched_at >= cut_at")
        .drop("cut_at")
    )
    return _merge_adjacent_periods(
        retained_history.unionByName(
            build_listing_periods(new_pulls.unionByName(pulls_to_replay))
        )
    )
