"""Historical readings of bike and dock availability at each station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, struct

from kickstand.rules import MAX_READING_AGE_HOURS

READING_TTL = f"INTERVAL {MAX_READING_AGE_HOURS} HOURS"

_IS_USABLE = (
    "(station_id != '' AND bikes_available >= 0 AND docks_available >= 0) IS TRUE"
)


def get_unusable_rows(station_status: DataFrame) -> DataFrame:
    """Return rows with a missing station id, or a null or negative count."""
    return station_status.filter(f"NOT ({_IS_USABLE})")


def time_bucket(timestamp: str) -> Column:
    """Return the index of the bucket containing ``timestamp``. Buckets are ``READING_TTL`` wide."""
    epoch_hours = f"24L * unix_date(date({timestamp})) + hour({timestamp})"
    return expr(f"floor(({epoch_hours}) / {MAX_READING_AGE_HOURS})")


def build_status_intervals(station_status: DataFrame) -> DataFrame:
    """Return ``build_status_readings`` rows plus ``next_bikes``, the bike count at ``valid_until``.

    The window is partitioned by station and time bucket. A successor within the TTL is either in
    the same bucket or first in the next, so only that first reading is copied across buckets.
    """
    max_counts = F.max(struct("bikes_available", "docks_available"))
    readings = (
        station_status.filter(_IS_USABLE)
        .groupBy("station_id", "observed_at")
        .agg(max_counts.alias("counts"))
        .select(
            "station_id",
            time_bucket("observed_at").alias("watch"),
            "observed_at",
            "counts",
        )
    )
    reading = struct("observed_at", "counts")
    lookahead_rows = (
        readings.groupBy("station_id", expr("watch - 1 AS watch"))
        .agg(F.min(reading).alias("first"))
        .selectExpr("station_id", "watch", "first.*", "true AS is_preview")
    )
    bucket_window = Window.partitionBy("station_id", "watch").orderBy("observed_at")
    next_within_ttl = expr(
        f"if(next.observed_at - observed_at <= {READING_TTL}, next, NULL)"
    )
    return (
        readings.unionByName(lookahead_rows, allowMissingColumns=True)
        .withColumn("next", lead(reading).over(bucket_window))
        .filter("is_preview IS NULL")
        .withColumn("next", next_within_ttl)
        .selectExpr(
            "station_id",
            "observed_at",
            "counts.*",
            "next.observed_at AS valid_until",
            "next.counts.bikes_available AS next_bikes",
        )
    )


def build_status_readings(station_status: DataFrame) -> DataFrame:
    """Deduplicate readings by station and timestamp, preferring most bikes, then most docks.

    ``valid_until`` is the next reading's timestamp, or null if none follows within six hours.
    """
    return build_status_intervals(station_status).drop("next_bikes")
