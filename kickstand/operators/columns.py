"""Small DataFrame transformations shared by several models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, try_divide

from kickstand.storage.scratch import materialize_with_metrics


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the expensive ``columns``.

    Spark pushes a filter below a projection by copying the projected expression into every
    comparison, which would parse the same text several times. It does not push a filter through
    the generator that produces its operands.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_labels(
    counts: DataFrame, key: str, labels: Sequence[str | int]
) -> DataFrame:
    """Return the ``counts`` for each of ``labels``, with a row of zeros for any missing label."""
    all_labels = counts.sparkSession.range(1).select(
        explode(lit(list(labels))).alias(key)
    )
    return all_labels.join(counts, key, "left").fillna(0)


def with_share(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the ``amount_col`` total; null if that total is zero."""
    materialized, metrics = materialize_with_metrics(df, total=F.sum(amount_col))
    return materialized.withColumn(
        output_col, try_divide(amount_col, lit(metrics["total"] or 0))
    )
