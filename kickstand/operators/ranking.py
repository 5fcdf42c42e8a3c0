"""Global rankings that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from kickstand.operators.lookup import Lookup
from kickstand.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, n: int, name: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in column ``name``. Each task emits only ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def with_row_number(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global row number starting at 1. The sort order must have no ties.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Only one count per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (max((stats["_range"] for stats in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, first_serial, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_serial
        next_row_number += n_rows
    row_number = col("_serial") + get(lit(offsets), "_range")
    return partitioned.select(*df.columns, row_number.alias(name))


def with_rank(df: DataFrame, score: Column | str, row_key: str, name: str) -> DataFrame:
    """Rank rows by a non-null score, descending: 1 plus the number of rows with a higher score.

    ``row_key`` uniquely identifies a row, which lets a skewed score span several partitions.
    """
    score = col(score) if isinstance(score, str) else score
    scores = df.select(score.alias("_score"), row_key)
    numbered = with_row_number(scores, [desc("_score"), row_key], name)
    ranks = numbered.groupBy("_score").agg(F.min(name).alias(name))
    return Lookup(ranks, "_score").attach(df, score)
