"""Forecast each station's daily departures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    datediff,
    desc,
    explode,
    lit,
    percentile,
    when,
)

from kickstand.functions.clock import is_weekend
from kickstand.learning.holdout import report_metrics
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store

NAME = "station_demand_forecast"

_HALF_LIFE_DAYS = 14
# Weight of weekday history when estimating a station's share of weekend trips, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.1
_STATION_DAY_KEYS = ["station_id", "trip_date"]


def forecast_departures(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return ``predicted_departures`` per station on ``dates`` from daily counts in ``history``.

    Per-station counts are noisy and weather affects all stations together, so the forecast is the
    station's share of network departures times the network's median daily total. Both are weighted
    toward recent days of the same type (weekday or weekend).
    """
    age = datediff(history.agg(F.max("trip_date")).scalar(), "trip_date")
    day_type_weight = when(is_weekend("trip_date") == col("for_weekend"), 1.0)
    weight = day_type_weight.otherwise(_OTHER_DAY_TYPE_WEIGHT) * F.pow(
        0.5, age / _HALF_LIFE_DAYS
    )
    weighted = history.withColumn("for_weekend", explode(lit([False, True])))
    weighted = weighted.withColumn("weight", weight)

    weighted_sum = F.sum(col("departures") * col("weight"))
    weighted_median = percentile("departures", 0.5, ceil(col("weight") * 1e6))
    scale_factors = (
        weighted.groupBy("for_weekend", "trip_date", "weight")
        .agg(F.sum("departures").alias("departures"))
        .groupBy("for_weekend")
        .agg((weighted_median / weighted_sum).alias("trips_per_mass"))
    )
    return (
        weighted.groupBy("station_id", "for_weekend")
        .agg(weighted_sum.alias("mass"))
        .join(broadcast(scale_factors), "for_weekend")
        .withColumn("trip_date", explode(lit(list(dates)).cast("array<date>")))
        .filter(is_weekend("trip_date") == col("for_weekend"))
        .selectExpr(*_STATION_DAY_KEYS, "mass * trips_per_mass AS predicted_departures")
    )


def backtest_forecast(
    store: Store, daily_flow: DataFrame, dates: DataFrame, n_held_out: int = 7
) -> DataFrame:
    """Forecast the latest dates from earlier ones, and save the forecasts with the actuals.

    The reported baseline is seasonal naive: each station's departures one week earlier.
    """
    test_dates = [
        row.trip_date for row in dates.orderBy(desc("trip_date")).take(n_held_out)
    ]
    actuals = materialize(
        daily_flow.filter("departures > 0").select(*_STATION_DAY_KEYS, "departures")
    )
    forecasts = (
        forecast_departures(
            actuals.filter(~col("trip_date").isin(test_dates)), test_dates
        )
        .join(actuals, _STATION_DAY_KEYS, "left")
        .selectExpr(
            *_STATION_DAY_KEYS,
            "zeroifnull(departures) AS departures",
            "predicted_departures",
        )
    )
    saved_forecasts = store.save(NAME, forecasts)

    baseline = actuals.selectExpr(
        "station_id", "trip_date + 7 AS trip_date", "departures AS naive"
    )
    metrics = saved_forecasts.join(baseline, _STATION_DAY_KEYS, "left").selectExpr(
        "count(*) AS n_forecasts",
        "avg(abs(predicted_departures - departures)) AS mean_absolute_error",
        "avg(abs(zeroifnull(naive) - departures)) AS baseline_error",
    )
    report_metrics(store, NAME, metrics, model_path=None)
    return saved_forecasts
