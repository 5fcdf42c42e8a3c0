"""Streaming jobs that ingest and aggregate trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, struct, to_date, when

from kickstand.models.endpoints import is_valid_trip
from kickstand.models.staging import STAGED_TRIP_COLUMNS, stage_trips
from kickstand.operators.columns import prevent_filter_pushdown, union_all
from kickstand.operators.skew import prefilter_by_keys
from kickstand.storage.scratch import materialize
from kickstand.storage.store import (
    Change,
    Store,
    append,
    bucket_column,
    materialize_with_partitions,
    replace,
)
from kickstand.streaming.runner import StreamJob


class TripIngest(StreamJob):
    """Deduplicate incoming trips and append them to a typed table.

    A duplicate has the same date as its original, so only the batch's date partitions are scanned.
    """

    target = "ingested_trips"
    quarantine = "quarantined_trips"
    state = (quarantine,)

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        staged_df = stage_trips(
            batch_df.withColumn("original", struct("*")), "original"
        )
        typed_df = prevent_filter_pushdown(
            staged_df, "started_at", "ended_at", "trip_duration_minutes"
        )
        is_usable = isnotnull("ride_id") & isnotnull("trip_duration_minutes")
        trips_df = typed_df.filter(is_usable).selectExpr(*STAGED_TRIP_COLUMNS)
        trips_df = trips_df.withColumn("trip_date", to_date("started_at"))
        dates = [
            row.trip_date for row in trips_df.select("trip_date").distinct().collect()
        ]
        stored_df = store.read(self.target, dates, empty=trips_df.schema)
        if self.target in store:
            stored_df = prefilter_by_keys(stored_df, batch_df.select("ride_id"))
        # Deduplicate within the batch and against stored rows in a single aggregation.
        new_df = (
            stored_df.withColumn("is_new", lit(False))
            .unionByName(trips_df.withColumn("is_new", lit(True)))
            .groupBy(trips_df.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        return [
            append(self.target, new_df, "trip_date"),
            append(self.quarantine, typed_df.filter(~is_usable).select("original.*")),
        ]

    def result(self, store: Store) -> DataFrame:
        return store.read(self.target).drop("trip_date")


class DailyRideCounts(StreamJob):
    """Count rides by day and rider type. A newer version of a ride retracts the previous one.

    Counted versions are hashed by ride ID into ``n_buckets`` partitions. A batch reads only the
    buckets containing its rides and filters out all other rides before the shuffle.
    """

    target = "daily_ride_counts"
    versions = "counted_ride_versions"
    state = (versions,)

    def __init__(self, n_buckets: int = 32) -> None:
        self._bucket = bucket_column("ride_id", n_buckets)
        self.basis = f"{n_buckets} buckets"

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        version = struct(
            "loaded_at", "started_at", "ended_at", "user_type", "trip_duration_minutes"
        )
        rides_df = stage_trips(batch_df.filter("ride_id != ''"), "loaded_at")
        incoming_df, buckets = materialize_with_partitions(
            rides_df.select("ride_id", self._bucket, version.alias("version")), "bucket"
        )
        stored_df = store.read(self.versions, buckets, empty=incoming_df.schema)
        if self.versions in store:
            stored_df = prefilter_by_keys(stored_df, incoming_df.select("ride_id"))
        upserts_df = materialize(
            stored_df.withColumn("old", col("version"))
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("ride_id", "bucket")
            .agg(F.max("version").alias("version"), F.max("old").alias("old"))
            .filter("version IS DISTINCT FROM old")
        )

        additions_df, retractions_df = (
            upserts_df.filter(isnotnull(column))
            .select(f"{column}.*")
            .select(
                to_date("started_at").alias("trip_date"),
                "user_type",
                lit(sign).alias("ride_count"),
                when(is_valid_trip(), sign).otherwise(0).alias("valid_rides"),
            )
            for column, sign in (("version", 1), ("old", -1))
        )
        counts_df = (
            union_all(
                [
                    store.read(self.target, empty=additions_df.schema),
                    additions_df,
                    retractions_df,
                ]
            )
            .groupBy("trip_date", "user_type")
            .agg(
                F.sum("ride_count").alias("ride_count"),
                F.sum("valid_rides").alias("valid_rides"),
            )
            .filter("ride_count > 0")
        )
        latest_df = upserts_df.drop("old")
        return [
            replace(self.target, counts_df),
            append(self.versions, latest_df, "bucket"),
        ]
