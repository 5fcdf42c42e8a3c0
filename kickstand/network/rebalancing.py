"""Plan daily bike moves to correct the network's persistent imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from kickstand.functions.geo import is_finite
from kickstand.functions.ratios import rounded_ratio
from kickstand.operators.matching import match_nearest_first


def rebalancing_moves(demand: DataFrame, station_info: DataFrame) -> DataFrame:
    """Allocate mean daily surpluses to stations with a deficit, matching nearest pairs first."""
    positions = (
        station_info.filter(is_finite(("lat", "lng")))
        .groupBy("station_id")
        .agg(F.min(struct("lat", "lng")).alias("position"))
    )
    imbalances = demand.join(positions, "station_id").select(
        col("station_id").alias("party_id"),
        rounded_ratio("net_flow", "n_days", 0).cast("long").alias("amount"),
        "position.*",
    )
    moves = match_nearest_first(imbalances)
    return moves.selectExpr("donor_id", "recipient_id", "amount AS bikes", "distance_m")
