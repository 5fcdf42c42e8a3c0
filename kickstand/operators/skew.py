"""Broadcast and salted joins for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, xxhash64

from kickstand.storage.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.kickstand.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of this uncompressed size is within the broadcast limit."""
    return n_bytes <= _broadcast_limit(spark)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the limit, otherwise a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df.sparkSession, n_bytes) else "merge")


def materialize_sized(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its size in bytes as JSON, which tends to overestimate."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    df, metrics = materialize_with_metrics(df, size=expr(f"sum({row_bytes})"))
    return df, metrics["size"] or 0


@dataclass(frozen=True)
class Split:
    """``rows`` split by whether they match a ``small`` table, with ``hidden`` columns dropped.

    Unpacks into the matched and unmatched DataFrames, each of which scans all of ``rows``.
    If ``small`` is None, every row counts as a match.
    """

    rows: DataFrame
    small: DataFrame | None = None
    on: Column | list[str] | None = None
    hidden: tuple[str, ...] = ()

    def __iter__(self) -> Iterator[DataFrame]:
        if self.small is None:
            parts = self.rows, self.rows.limit(0)
        else:
            parts = self._joined("left_semi"), self._joined("left_anti")
        return (part.drop(*self.hidden) for part in parts)

    def marked(self, name: str) -> DataFrame:
        """Return all rows in one scan, flagging matches in column ``name``.

        The keys of ``small`` must be distinct.
        """
        if self.small is None:
            df, is_match = self.rows, lit(True)
        else:
            df = self._joined("left")
            is_match = self.small[0].isNotNull()
        return df.select(*self.rows.columns, is_match.alias(name)).drop(*self.hidden)

    def _joined(self, how: str) -> DataFrame:
        return self.rows.join(broadcast(self.small), self.on, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match none of ``keys`` before a shuffle. False positives may remain."""
    matched_df, _ = split_by_keys(df, keys)
    return matched_df


def split_duplicate_candidates(df: DataFrame, key: str) -> Split:
    """Split rows into possible duplicates by ``key`` and rows that are definitely unique.

    Only key hashes are shuffled. Rows with the same key are on the same side of the split.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    return replace(
        split_by_keys(hashed, duplicate_hashes.select("_hash")), hidden=("_hash",)
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> Split:
    """Split rows into possible matches of ``keys`` and definite non-matches, without a shuffle.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead.
    """
    keys, n_bytes = materialize_sized(keys)
    if fits_broadcast(keys.sparkSession, n_bytes):
        return Split(df, keys, keys.columns)
    n_words = _broadcast_limit(keys.sparkSession) // (2 * _ROW_OVERHEAD_BYTES)
    if n_words < 1:
        return Split(df)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word = f"pmod({key_hash} >> 18, {n_words})"
    bits = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({bits}) AS _bits")
    )
    return Split(df, bloom_filter, expr(f"{word} = _word AND ({bits}) & ~_bits = 0"))


class SaltedRows:
    """Rows salted so that each hot key is spread over tasks in proportion to its frequency.

    ``salt_source`` is an integer that varies among the rows of a key and is deterministic across
    retries. The ``rows`` attribute includes a ``_salt`` column, which is 0 except for hot keys.
    """

    def __init__(self, df: DataFrame, key: Column, salt_source: Column) -> None:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = df.groupBy(key.alias("_hot_key")).count()
        share = col("count") / counts.agg(F.sum("count")).scalar()
        salts = counts.select(
            "_hot_key", ceil(share * n_partitions).cast("int").alias("_n_salts")
        )
        # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
        self._hot_keys = broadcast(materialize(salts.filter("_n_salts > 1")))
        self._key = key
        self.rows = (
            df.withColumn("_spread", salt_source)
            .join(self._hot_keys, key.eqNullSafe(col("_hot_key")), "left")
            .select(*df.columns, expr("pmod(_spread, ifnull(_n_salts, 1)) AS _salt"))
        )

    def join(self, table: DataFrame, table_key: str, how: str) -> DataFrame:
        """Join with a table that has one row per key, replicating each row once per salt."""
        replicated = table.join(
            self._hot_keys, col(table_key) == col("_hot_key"), "left"
        ).select(
            *table.columns,
            expr("explode(sequence(0, ifnull(_n_salts, 1) - 1)) AS _copy"),
        )
        join_condition = (self._key == col(table_key)) & expr("_salt = _copy")
        return self.rows.join(replicated.hint("merge"), join_condition, how).drop(
            "_salt", "_copy"
        )
