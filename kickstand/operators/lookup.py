"""Join a lookup table of unknown size to a DataFrame whose join keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from kickstand.operators.skew import SaltedRows, fits_broadcast, materialize_sized


class Lookup:
    """A lookup table with at most one row per ``key``.

    The table is materialized and measured once, unless the caller guarantees a ``size_bound`` in
    bytes within the broadcast threshold. Tables within the threshold are broadcast, which avoids
    shuffling the other side. Larger tables use a shuffle join with hot keys salted.
    """

    def __init__(
        self, table: DataFrame, key: str, size_bound: int | None = None
    ) -> None:
        spark = table.sparkSession
        if size_bound is None or not fits_broadcast(spark, size_bound):
            table, size_bound = materialize_sized(table)
        self.table = table
        self._key = key
        self._is_small = fits_broadcast(spark, size_bound)

    def attach(self, df: DataFrame, on: Column | str, prefix: str = "") -> DataFrame:
        """Left join the table's non-key columns to ``df``, with nulls where ``on`` has no match."""
        join_key = col(on) if isinstance(on, str) else on
        aliases = {name: prefix + name for name in self.table.columns} | {
            self._key: "_key"
        }
        table = self.table.toDF(*aliases.values())
        if self._is_small:
            return df.join(broadcast(table), join_key == col("_key"), "left").drop(
                "_key"
            )
        # Salting by input partition spreads even identical rows across tasks.
        return (
            SaltedRows(df, join_key, spark_partition_id())
            .join(table, "_key", "left")
            .drop("_key")
        )
