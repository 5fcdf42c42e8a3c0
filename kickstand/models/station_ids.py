"""Resolve duplicate ids for the same physical station to one canonical id.

Trip files contain corrupted ids: a dropped trailing zero, an appended character or a changed digit.
If left unmerged, a station's ids show large, spurious imbalances in opposite directions. String
similarity is unreliable because distinct stations also have similar ids. Matching instead uses a
shared name and geographic proximity, with the station list identifying the real id.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, min_by

from kickstand.functions.geo import haversine_distance
from kickstand.models.endpoints import activity, mean_position
from kickstand.operators.columns import fill_missing_labels
from kickstand.operators.lookup import Lookup
from kickstand.rules import MAX_MERGE_DISTANCE_METRES

# Salt the join on station name to avoid skew when many ids share a placeholder name.
_NAME_SALT_BUCKETS = 32


class ResolutionCase(IntEnum):
    """Classification of a station id relative to other ids with the same name."""

    ALONE_AND_LISTED = 1
    ALONE_AND_UNLISTED = 2
    NEAR_THE_LISTED_ID = 3
    FAR_FROM_THE_LISTED_ID = 4
    NEAR_THE_BUSIEST_ID = 5
    FAR_FROM_THE_BUSIEST_ID = 6
    SEVERAL_LISTED = 7


def classify_ids(endpoint_totals: DataFrame, station_info: DataFrame) -> DataFrame:
    """Return one row per id and name with its candidate id, canonical id and ``case_no``."""
    is_listed = station_info.filter(
        col("station_id") == col("seen.station_id").outer()
    ).exists()
    ids = (
        endpoint_totals.filter("station_id IS NOT NULL AND station_name IS NOT NULL")
        .groupBy("station_id", "station_name")
        .agg(F.sum(activity()).alias("n_trip_rows"), *mean_position())
        .alias("seen")
        .withColumn("has_capacity_match", is_listed)
    )

    # Select one anchor id per name to avoid pairwise comparison of all ids with that name.
    precedence = "(NOT has_capacity_match, -n_trip_rows, station_id)"
    shared_names = (
        ids.groupBy("station_name")
        .agg(
            expr("count(*) AS n_ids"),
            expr("count_if(has_capacity_match) AS n_listed"),
            expr(f"min_by((station_id, lat, lng), {precedence}) AS anchor"),
        )
        .filter("n_ids > 1")
        .withColumn("salt", expr(f"explode(sequence(0, {_NAME_SALT_BUCKETS - 1}))"))
    )

    is_near = f"(station_id = anchor.station_id OR anchor_metres <= {MAX_MERGE_DISTANCE_METRES})"
    case_conditions = {
        ResolutionCase.ALONE_AND_LISTED: "n_ids IS NULL AND has_capacity_match",
        ResolutionCase.ALONE_AND_UNLISTED: "n_ids IS NULL",
        ResolutionCase.NEAR_THE_LISTED_ID: f"n_listed = 1 AND {is_near}",
        ResolutionCase.FAR_FROM_THE_LISTED_ID: "n_listed = 1",
        ResolutionCase.NEAR_THE_BUSIEST_ID: f"n_listed = 0 AND {is_near}",
        ResolutionCase.FAR_FROM_THE_BUSIEST_ID: "n_listed = 0",
        ResolutionCase.SEVERAL_LISTED: "n_listed > 1",
    }
    branches = (
        f"WHEN {cond} THEN {case.value}" for case, cond in case_conditions.items()
    )
    return (
        ids.withColumn("salt", expr(f"pmod(hash(station_id), {_NAME_SALT_BUCKETS})"))
        .join(shared_names, ["station_name", "salt"], "left")
        .withColumn(
            "anchor_metres",
            haversine_distance(("lat", "lng"), ("anchor.lat", "anchor.lng")),
        )
        .selectExpr(
            "station_id",
            "station_name",
            "n_trip_rows",
            "has_capacity_match",
            "if(n_listed <= 1, anchor.station_id, station_id) AS candidate_canonical_id",
            f"if(n_listed <= 1 AND {is_near}, anchor.station_id, station_id) canonical_station_id",
            f"CASE {' '.join(branches)} END AS case_no",
        )
    )


def count_resolution_cases(classified_ids: DataFrame) -> DataFrame:
    """Count ids, merges and trip endpoints per ``ResolutionCase``, including empty cases."""
    counts = classified_ids.groupBy("case_no").agg(
        count("*").alias("n_ids"),
        count_if(col("canonical_station_id") != col("station_id")).alias("n_merged"),
        F.sum("n_trip_rows").alias("n_trip_rows"),
    )
    return fill_missing_labels(
        counts, "case_no", [case.value for case in ResolutionCase]
    )


def ids_with_several_names(mapping: DataFrame) -> DataFrame:
    """Return the mapping rows for ids with multiple names (renames or spelling variants)."""
    multi_name_ids = mapping.groupBy("station_id").count().filter("count > 1")
    return mapping.join(multi_name_ids, "station_id", "left_semi")


def station_aliases(mapping: DataFrame) -> DataFrame:
    """Map each alias id to its canonical id, based on the alias's most frequent name.

    Ids that map to themselves are omitted to keep the lookup applied to trips small.
    """
    precedence = expr("(-n_trip_rows, station_name)")
    return (
        mapping.groupBy("station_id")
        .agg(min_by("canonical_station_id", precedence).alias("canonical_station_id"))
        .filter("canonical_station_id != station_id")
    )


def resolve_ids(df: DataFrame, aliases: Lookup, *id_columns: str) -> DataFrame:
    """Replace raw ids in ``id_columns`` with canonical ids. Resolution is not transitive."""
    for column in id_columns:
        canonical_id = coalesce("canonical_station_id", column)
        df = aliases.attach(df, column).withColumn(column, canonical_id)
        df = df.drop("canonical_station_id")
    return df
