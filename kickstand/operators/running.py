"""Running totals and lead values for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lead, to_date


def cumulative_window(keys: Sequence[Column | str], *order: str) -> WindowSpec:
    """Return a window over a group's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_window(keys: Sequence[Column | str], *order: str) -> WindowSpec:
    """Return a window over a group's rows before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the next ``time_col`` value in each group; null for the last row.

    The window is partitioned by day. Each day's last row gets the first timestamp of the next day
    with data, which is computed from just one row per day.
    """
    dated = df.withColumn("_day", to_date(time_col))
    day_keys = [*keys, "_day"]
    next_day_first = lead(F.min(time_col)).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    next_in_day = lead(time_col).over(Window.partitionBy(*day_keys).orderBy(time_col))
    days = dated.groupBy(day_keys).agg(next_day_first.alias("_next_day"))
    return dated.join(days, day_keys).select(
        *df.columns, ifnull(next_in_day, "_next_day").alias(name)
    )


def summarize_slices(
    deltas: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Summarize the running total of each group, one slice at a time.

    ``deltas`` has one row per group and value of ``order``, with the change in ``delta`` and a
    ``slice`` that is non-decreasing in that order. The ``aggregates`` are computed per slice and
    may reference ``level``, the running total within the slice. The result has one row per slice,
    with its aggregates and the group's total before the slice as ``opening``.

    No task sorts more than one slice's rows, or one row for each slice of a group, at a time.
    """
    slice_keys = [*keys, "slice"]
    slices = (
        deltas.withColumn(
            "level", F.sum("delta").over(cumulative_window(slice_keys, order))
        )
        .groupBy(*slice_keys)
        .agg(
            F.sum("delta").alias("delta"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )
    closing = F.sum("delta").over(cumulative_window(keys, "slice"))
    return slices.select(
        *slice_keys, (closing - col("delta")).alias("opening"), *aggregates
    )
