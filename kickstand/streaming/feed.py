"""Streaming change detection for the station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from kickstand.models.capacity_history import (
    detect_capacity_changes,
    extract_capacity_pulls,
    build_listing_periods,
)
from kickstand.operators.lookup import Lookup
from kickstand.sources.station_feed import parse_pulls
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Change, Store, append, materialize_with_partitions
from kickstand.streaming.runner import StreamJob


class FeedChanges(StreamJob):
    """Log stations that are added, removed or resized between consecutive valid pulls.

    Each area's cutoff is its earliest pull in the batch. The change log is recomputed from the
    cutoff onward, using the last pull before it and all later ones. Only timestamps are read from
    the other pulls, and in-order pulls only ever append to the log.
    """

    source = "station_feed"
    target = "station_changes"
    pulls = "logged_pulls"
    state = (pulls,)

    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        valid_df = extract_capacity_pulls(parse_pulls(batch_df)).withColumn(
            "pull_date", to_date("fetched_at")
        )
        new_df, dates = materialize_with_partitions(valid_df, "pull_date")
        cutoffs = Lookup(
            new_df.groupBy("area_id").agg(F.min("fetched_at").alias("cut_at")),
            "area_id",
        )

        lookback_start = expr(
            "ifnull(max(if(fetched_at < cut_at, fetched_at, NULL)), min(cut_at))"
        )
        stored_pulls_df = cutoffs.attach(
            store.read(self.pulls, empty=new_df.schema), "area_id"
        )
        start_times = Lookup(
            stored_pulls_df.filter("cut_at IS NOT NULL")
            .groupBy("area_id")
            .agg(lookback_start.alias("start_at")),
            "area_id",
        )
        start_date = start_times.table.agg(F.min(to_date("start_at"))).first()[0]
        recent_df = start_times.attach(
            store.read_since(self.pulls, start_date, new_df.schema), "area_id"
        )
        pulls_df = new_df.unionByName(
            recent_df.filter("fetched_at >= start_at").drop("start_at")
        )

        def filter_since_cutoff(df: DataFrame) -> DataFrame:
            return (
                cutoffs.attach(df, "area_id")
                .filter("changed_at >= cut_at")
                .drop("cut_at")
            )

        changes_df = detect_capacity_changes(build_listing_periods(pulls_df))
        recomputed_df = materialize(
            filter_since_cutoff(
                changes_df.withColumn("change_date", to_date("changed_at"))
            )
        )
        stored_changes_df = store.read_since(
            self.target, min(dates, default=None), recomputed_df.schema
        )
        return [
            store.correction(
                self.target,
                filter_since_cutoff(stored_changes_df),
                recomputed_df,
                "change_date",
            ),
            append(self.pulls, new_df, "pull_date"),
        ]

    def result(self, store: Store) -> DataFrame:
        return store.read(self.target).drop("change_date")
