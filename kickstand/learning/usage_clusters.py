"""Cluster stations by hourly usage profile, such as residential, workplace and leisure."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from kickstand.learning import UNLIMITED_ITERATIONS
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store

CENTROIDS_TABLE = "station_cluster_centres"

_HOURS_PER_DAY = 24
# A profile this close to its centroid counts as equal, allowing for rounding error in the mean.
_PROFILE_TOLERANCE = 1e-12


def build_usage_profiles(events: DataFrame, min_events: int = 50) -> DataFrame:
    """Build each busy station's ``profile`` of hourly event shares: departures, then arrivals."""
    slot = hour("event_at") + col("is_arrival").cast("int") * _HOURS_PER_DAY
    shares = transform(
        sequence(lit(0), lit(2 * _HOURS_PER_DAY - 1)),
        lambda index: coalesce(col("counts")[index] / col("n_events"), lit(0.0)),
    )
    return (
        events.groupBy("station_id", slot.alias("slot"))
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("n_events"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .filter(col("n_events") >= min_events)
        .select("station_id", "n_events", shares.alias("profile"))
    )


def cluster_stations(store: Store, profiles: DataFrame, k: int = 4) -> DataFrame:
    """Assign profiles to ``k`` clusters using k-means, and save the centroids."""
    profiles = materialize(profiles.sortWithinPartitions("station_id"))
    if len(profiles.select("profile").distinct().take(k + 1)) > k:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        estimator = KMeans(
            k=k,
            predictionCol="cluster_id",
            seed=1,
            initSteps=k,
            maxIter=UNLIMITED_ITERATIONS,
        )
        assignments = estimator.fit(vectors).transform(vectors)
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))

    # Seed each empty cluster with the profile farthest from its centroid, if any differs from it.
    while True:
        mean = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
        centroids = store.save(
            CENTROIDS_TABLE, assignments.groupBy("cluster_id").agg(mean.alias("centre"))
        )
        distances = _with_centroid_distance(assignments, centroids)
        unused_ids = set(range(k)) - {
            row.cluster_id for row in centroids.select("cluster_id").collect()
        }
        candidates = distances.filter(col("distance") > _PROFILE_TOLERANCE)
        farthest = (
            candidates.orderBy(desc("distance"), "station_id").first()
            if unused_ids
            else None
        )
        if farthest is None:
            return distances.select("station_id", "n_events", "cluster_id", "distance")
        new_id = when(col("profile") == lit(farthest.profile), min(unused_ids))
        assignments = assignments.withColumn(
            "cluster_id", new_id.otherwise(col("cluster_id"))
        )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    diffs = zip_with("profile", "centre", lambda value, mean: value - mean)
    sum_squares = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").withColumn(
        "distance", sqrt(sum_squares)
    )
