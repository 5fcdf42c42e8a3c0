"""Classify trips as casual or member. Member-like casual trips are conversion targets."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from kickstand.learning import UNLIMITED_ITERATIONS
from kickstand.learning.holdout import report_metrics, split_by_date, save_model
from kickstand.rules import CASUAL, RIDER_TYPES
from kickstand.storage.store import Store

NAME = "rider_type_model"

# Station ids are hashed, so the model has a fixed size and handles unseen stations.
_N_FEATURES = 2**15
_MAX_KM = 50
_SCORE_DIGITS = 4


def with_features(fact: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector of start time, duration, pace, bike type and route."""
    km = least(zeroifnull("trip_distance_km"), lit(_MAX_KM))
    log_minutes = log("trip_duration_minutes")
    features = {
        "hour_of_week": concat_ws("/", "is_weekend", "trip_hour"),
        "goes_nowhere": km < 0.05,
        "log_minutes": log_minutes,
        "log_pace": when(km >= 0.05, log_minutes - log(km + 0.3)).otherwise(0.0),
    }
    hasher = FeatureHasher(
        numFeatures=_N_FEATURES,
        inputCols=[
            *features,
            "rideable_type",
            "is_round_trip",
            "start_station_id",
            "end_station_id",
        ],
        outputCol="features",
    )
    return hasher.transform(fact.withColumns(features))


def score_rider_types(store: Store, fact: DataFrame, n_held_out: int = 14) -> DataFrame:
    """Train and save a logistic regression, and return held-out trips with ``p_casual``."""
    split = split_by_date(fact.drop("ended_at", "day_of_week"), n_held_out)
    has_label = col("user_type").isin(*RIDER_TYPES)
    label = col("user_type") == CASUAL
    train_df = with_features(split.training.filter(has_label)).withColumn(
        "label", label.cast("double")
    )
    test_df = split.held_out.filter(has_label)

    if train_df.isEmpty():
        scored = test_df.withColumn("p_casual", lit(0.5))
        path = None
    else:
        estimator = LogisticRegression(
            family="binomial", regParam=0.005, maxIter=UNLIMITED_ITERATIONS
        )
        model, path = save_model(store, NAME, estimator.fit(train_df))
        p_casual = vector_to_array(col("probability"))[1]
        scored = model.transform(with_features(test_df)).withColumn(
            "p_casual", p_casual
        )
    scored = scored.select("ride_id", "started_at", "user_type", "p_casual")
    report_metrics(store, NAME, area_under_roc(scored), path)
    return scored


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the trip count and ROC AUC, computed from a histogram of the scores."""
    is_casual = col("user_type") == CASUAL
    bins = scored.groupBy(F.round("p_casual", _SCORE_DIGITS).alias("score")).agg(
        count_if(is_casual).alias("casuals"), count_if(~is_casual).alias("members")
    )
    members_ranked_below = (
        F.sum("members").over(Window.orderBy("score")) - col("members") / 2
    )
    return bins.withColumn("beaten", members_ranked_below).selectExpr(
        "zeroifnull(sum(casuals + members)) AS n_trips",
        "try_divide(sum(casuals * beaten), double(sum(casuals)) * sum(members)) AS area_under_roc",
    )
