"""Pack tokenized documents into training sequences with as little padding as possible.

A document is split only if it exceeds the sequence length, or if keeping documents whole would
leave too much padding. The packing plan is built from a histogram of piece lengths, which has at
most ``capacity`` entries. Each piece is assigned a slot by its rank among pieces of equal length.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    ifnull,
    lit,
    posexplode_outer,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from kickstand.llm.arrays import pack_binary_column
from kickstand.llm.bin_slack import PackingPattern, plan_windows
from kickstand.llm.texts import columns_except, map_slices, text_bytes
from kickstand.llm.tokenizer import TOKEN_ID_DTYPE, broadcast_encoder
from kickstand.operators.running import preceding_window
from kickstand.operators.skew import SaltedRows
from kickstand.storage.scratch import materialize

DEFAULT_CAPACITY = 2048

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
_SALTS_PER_TASK = 8
_SLOTS_SCHEMA = """
    slot_length long, first_rank long, end_rank long, copies long,
    first_sequence long, first_offset long
"""


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, token_ids)`` per piece, with the ids as binary
    little-endian 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.value.encode(texts, end_id)
        starts = [
            pos
            for start, end in pairwise(offsets)
            for pos in range(start, end, capacity)
        ]
        pieces = pack_binary_column(ids, [*starts, len(ids)])
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), pieces)

    last_length = f"length(element_at(pieces, -1)) DIV {_ID_BYTES}"
    return (
        docs.select(
            "doc_id",
            map_slices(tokenize_and_split, "array<binary>", text_bytes()).alias(
                "pieces"
            ),
        )
        .withColumn(
            "doc_tokens", expr(f"(size(pieces) - 1L) * {capacity} + {last_length}")
        )
        .select(
            "doc_id",
            "doc_tokens",
            posexplode_outer("pieces").alias("number", "token_ids"),
        )
        .selectExpr(
            "doc_id",
            f"number * {capacity}L AS start",
            f"length(token_ids) DIV {_ID_BYTES} AS length",
            "doc_tokens",
            "token_ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_padding: float = 0.01,
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to ``(doc_id, start, length, token_ids)`` pieces.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The padding
    fraction is at most ``max_padding``, excluding one sequence's worth. Pieces are split further
    if needed to meet that limit; a value of 1 disables splitting. ``columns`` selects the output
    columns for each final piece (default: all). Other columns are pruned before the shuffle.

    Pieces of equal length are interchangeable, so duplicate rows and rows with null ids each get
    their own slot. A null or out-of-range length raises an error.
    """
    spark = pieces.sparkSession
    salt_col = f"ticket_{uuid.uuid4().hex}"
    output_struct = struct(
        *(columns or columns_except(pieces, ["sequence_id", "offset"]))
    )
    salt_keys = expr(
        "(xxhash64(doc_id, start, token_ids) AS draw, spark_partition_id() AS origin)"
    )
    staged_df = materialize(
        pieces.withColumn(salt_col, salt_keys), {"compression": "zstd"}
    )
    # Group all invalid lengths under 0 so that the histogram size stays bounded by the capacity.
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    plan = plan_windows(
        dict(staged_df.groupBy(length).count().collect()), capacity, max_padding
    )
    split_df = _split_pieces(staged_df, plan.parts).select(
        output_struct.alias("piece"), "start", "length", f"{salt_col}.*"
    )
    slots_df = spark.createDataFrame(
        list(_generate_slots(plan.fillings)), _SLOTS_SCHEMA
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(split_df, plan.histogram)
        .join(broadcast(slots_df), join_condition)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, doc_ids, offsets, n_tokens, token_ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two, since those
    can be batched with others of the same length without padding.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_pad_tokens = expr(f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))")
    pad_buffer = lit(pad_id.to_bytes(_ID_BYTES, "little") * capacity)
    padding = substring(pad_buffer, 1, n_pad_tokens * _ID_BYTES)
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        concat(token_ids, padding).alias("token_ids"),
    )


def _split_pieces(
    pieces: DataFrame, split_sizes: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Split pieces whose length is in ``split_sizes``. The capacity bounds the broadcast size."""
    if not split_sizes:
        return pieces
    rows = [
        (length, offset, size)
        for length, sizes in split_sizes.items()
        for offset, size in zip(accumulate(sizes, initial=0), sizes)
    ]
    splits_df = pieces.sparkSession.createDataFrame(
        rows, "whole int, skipped int, size int"
    )
    piece = col("piece")
    offset = zeroifnull("skipped")
    size = ifnull("size", "piece.length")
    ids = substring(
        piece["token_ids"], offset * _ID_BYTES + 1, size.cast("int") * _ID_BYTES
    )
    part = piece.withField("start", piece["start"] + offset).withField("length", size)
    return (
        pieces.select(struct("*").alias("piece"))
        .join(broadcast(splits_df), piece["length"] == col("whole"), "left")
        .select(part.withField("token_ids", ids).alias("piece"))
        .select("piece.*")
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each packing pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            end_rank = next_rank[length] + copies * pattern.n_windows
            yield length, next_rank[length], end_rank, copies, first_sequence, offset
            next_rank[length] = end_rank
            offset += copies * length
        first_sequence += pattern.n_windows


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return ``(piece, length, rank)``, with a zero-based rank among pieces of equal length.

    Each length gets salt buckets (``lane``) in proportion to its frequency, and each bucket is
    ranked independently. The broadcast bucket table has at most one row per length plus a few per
    shuffle partition. The ``draw`` hash includes the tokens, so pieces that share an id are also
    distributed and ranks are stable across task retries. Heavily duplicated pieces are salted by
    their source partition (``origin``).
    """
    spark = pieces.sparkSession
    n_buckets = _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_pieces = sum(histogram.values())
    bucket_counts = [
        (length, math.ceil(n_buckets * n / n_pieces)) for length, n in histogram.items()
    ]
    bucket_counts_df = broadcast(
        spark.createDataFrame(bucket_counts, "length long, n_lanes long")
    )
    salted_df = SaltedRows(pieces, col("draw"), col("origin")).rows
    bucket = expr("(pmod(draw, n_lanes) + _salt) % n_lanes")
    bucketed_df = salted_df.join(bucket_counts_df, "length").withColumn("lane", bucket)
    offset = F.sum(count("*")).over(preceding_window(["length"], "lane"))
    offsets_df = bucketed_df.groupBy("length", "lane").agg(
        zeroifnull(offset).alias("n_ahead")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw", "start")
    )
    return bucketed_df.join(broadcast(offsets_df), ["length", "lane"]).select(
        "piece", "length", (col("n_ahead") + local_rank - 1).alias("rank")
    )
