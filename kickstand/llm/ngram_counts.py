"""Compute corpus-wide counts of the n-grams ending at each token.

Joining one row per token to count tables would shuffle many times the corpus size, and hot keys
such as "the" would cause skew. Instead, documents are batched into blocks of a few megabytes. Each
block sends its distinct n-grams, with their local counts, to the shards that own their hash ranges.
Each shard sums the counts and responds in request order, so responses contain only counts and no
keys.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from kickstand.llm.arrays import (
    pack_binary_column,
    lengths_to_offsets,
    unpack_binary_column,
    mix64,
)
from kickstand.llm.texts import text_bytes, text_slices
from kickstand.operators.columns import union_all
from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize_with_metrics, shuffles_released


class DocumentRole(IntEnum):
    """A document's dataset split. Both retained and tuning documents are training data."""

    RETAINED = 0
    TUNING = 1
    UNSEEN = 2


# Words never contain whitespace, so these sentinels cannot be mistaken for one.
_START_TOKEN_HASH = np.uint64(xxh64_intdigest(b" start"))
_END_TOKEN_HASH = np.uint64(xxh64_intdigest(b" end"))

_BLOCK_BYTES = 8 << 20
# Larger shards would strain worker memory, and smaller ones would only add shuffle records.
_MIN_SHARD_TOKENS = 500_000
_MAX_SHARD_TOKENS = 2_000_000
_SHARDS_PER_TASK = 4
_OVERFLOW_COUNT = 255
# Rows can be megabytes each, so Parquet must run its size checks after every row.
_WIDE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size": str(16 << 20),
}

# A block ID has the partition ID in its upper 32 bits and a sequence number in its lower 32 bits.
_BLOCK_SERIAL_SQL = f"(block & {2**32 - 1})"
_BLOCKS_SCHEMA = """
    block long, role long, n_tokens long,
    doc_ids array<long>, lengths binary, words binary, codes binary
"""
_REQUESTS_SCHEMA = (
    "shard long, block long, role long, keys binary, small binary, large binary"
)
_RESPONSES_SCHEMA = """
    n long, shard long, block long, retained_only boolean, n_types long, small binary, large binary
"""


class TokenBlock:
    """A batch of tokenized documents, each stored as lower-cased words followed by an end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["block"][0].as_py()
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = unpack_binary_column(row["lengths"], np.int64)[0]
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        word_hashes = unpack_binary_column(row["words"], np.uint64)
        codes = unpack_binary_column(row["codes"], np.int32)
        self._tokens = word_hashes[0][codes[0]]

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, and so on."""
        keys = self._tokens
        while True:
            yield keys
            keys = mix64(self.before(keys, _START_TOKEN_HASH)) + self._tokens


class NgramCounts:
    """Training-set n-gram counts, up to ``order``, for the tokens of all ``docs``."""

    def __init__(self, docs: DataFrame, role: Column, order: int) -> None:
        spark = docs.sparkSession
        ship_package(spark)
        texts = docs.select(
            col("doc_id").cast("long"), role.alias("role"), text_bytes().alias("text")
        )
        role_metrics = {
            f"{name}_{role.name}": expr(
                f"zeroifnull(sum(if(role = {role:d}, {count_sql}, 0)))"
            )
            for name, count_sql in (("docs", "size(doc_ids)"), ("tokens", "n_tokens"))
            for role in DocumentRole
        }
        self._blocks, totals = materialize_with_metrics(
            texts.mapInArrow(_build_blocks, _BLOCKS_SCHEMA),
            _WIDE_ROW_PARQUET_OPTIONS,
            blocks_per_task=expr(f"zeroifnull(max({_BLOCK_SERIAL_SQL})) + 1"),
            **role_metrics,
        )
        self.n_docs = {role: totals[f"docs_{role.name}"] for role in DocumentRole}
        self.n_tokens = {role: totals[f"tokens_{role.name}"] for role in DocumentRole}

        self._n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._turn = expr(
            f"(block >> 32) * {totals['blocks_per_task']} + {_BLOCK_SERIAL_SQL}"
        )

        n_tokens = max(1, sum(self.n_tokens.values()))
        tokens_per_shard = n_tokens / (_SHARDS_PER_TASK * self._n_tasks)
        n_shards = math.ceil(
            n_tokens / np.clip(tokens_per_shard, _MIN_SHARD_TOKENS, _MAX_SHARD_TOKENS)
        )
        # Process one n-gram order at a time, so only one order's requests are on disk at once.
        with shuffles_released(spark):
            responses, metrics = zip(
                *(self._answers_for(n + 1, n_shards) for n in range(order))
            )
        self._answers = union_all(responses)
        self.vocabulary_size = metrics[0]["n_types"] or 0

    def map_blocks(
        self,
        func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
        schema: str,
        tuning: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-token counts, one array per n-gram order.

        With ``tuning``, process only tuning documents, using counts from retained documents only.
        """

        def process_block(rows: pa.Table) -> pa.Table:
            is_response = rows["shard"].is_valid()
            block = TokenBlock(rows.filter(pc.invert(is_response)))
            return func(block, _counts_by_token(block, rows.filter(is_response)))

        blocks = (
            self._blocks.filter(f"role = {DocumentRole.TUNING:d}")
            if tuning
            else self._blocks
        )
        responses = self._answers.filter(col("retained_only") == tuning)
        # Blocks are few and large, so assign them round-robin: hash partitioning would cause skew.
        return (
            blocks.unionByName(responses, allowMissingColumns=True)
            .withColumn("task", (self._turn % self._n_tasks).cast("int"))
            .repartitionById(self._n_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(process_block, schema)
        )

    def _answers_for(self, n: int, n_shards: int) -> tuple[DataFrame, dict]:
        def resolve_requests(requests: pa.Table) -> pa.Table:
            return _resolve_count_requests(n, requests)

        requests = self._blocks.mapInArrow(
            partial(_build_count_requests, n, n_shards), _REQUESTS_SCHEMA
        )
        responses = requests.groupBy("shard").applyInArrow(
            resolve_requests, _RESPONSES_SCHEMA
        )
        return materialize_with_metrics(
            responses, _WIDE_ROW_PARQUET_OPTIONS, n_types=F.sum("n_types")
        )


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers: dict[DocumentRole, list[pa.RecordBatch]] = {}
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            for role in DocumentRole:
                docs = batch[row_slice].filter(
                    pc.equal(batch["role"][row_slice], int(role))
                )
                if not len(docs):
                    continue
                buffered_bytes = sum(part.nbytes for part in buffers.get(role, ()))
                if buffered_bytes and buffered_bytes + docs.nbytes > _BLOCK_BYTES:
                    yield _build_block_row(
                        next(block_ids), role, pa.concat_batches(buffers.pop(role))
                    )
                buffers.setdefault(role, []).append(docs)
    for role, parts in buffers.items():
        yield _build_block_row(next(block_ids), role, pa.concat_batches(parts))


def _build_block_row(
    block_id: int, role: DocumentRole, docs: pa.RecordBatch
) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.binary()).view(pa.string())
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    encoded = parts.values.filter(is_word).view(pa.binary()).dictionary_encode()
    doc_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    n_words = np.bincount(doc_indices, minlength=len(docs))
    word_hashes = np.array(
        [*map(xxh64_intdigest, encoded.dictionary.to_pylist()), _END_TOKEN_HASH],
        np.uint64,
    )
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), len(word_hashes) - 1
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "role": [int(role)],
            "n_tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [(n_words + 1).tobytes()],
            "words": [word_hashes.tobytes()],
            "codes": [codes.tobytes()],
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, storing the few that overflow separately as int64."""
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    return {
        "small": pack_binary_column(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), offsets
        ),
        "large": pack_binary_column(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_binary_column(rows["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = unpack_binary_column(rows["large"], np.int64)[0]
    return counts


def _build_count_requests(
    n: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = TokenBlock(batch.slice(i, 1))
            keys = next(islice(block.ngram_keys(), n - 1, None))
            keys, counts = np.unique(keys, return_counts=True)
            key_shards = (((keys >> 32) * np.uint64(n_shards)) >> 32).astype(np.int64)
            offsets = np.flatnonzero(np.diff(key_shards, prepend=-1, append=n_shards))
            shards = key_shards[offsets[:-1]]
            yield pa.record_batch(
                {
                    "shard": shards,
                    "block": np.full_like(shards, block.number),
                    "role": np.full_like(shards, block.role),
                    "keys": pack_binary_column(keys, offsets),
                    **_pack_counts(counts, offsets),
                }
            )


def _resolve_count_requests(n: int, requests: pa.Table) -> pa.Table:
    """Return training counts for every block, plus retained-only counts for tuning blocks."""
    keys, offsets = unpack_binary_column(requests["keys"], np.uint64)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = _unpack_counts(requests)
    request_roles = requests["role"].to_numpy()
    key_roles = np.repeat(request_roles.astype(np.int8), np.diff(offsets))

    def build_responses(
        totals: np.ndarray, retained_only: bool, n_types: int
    ) -> pa.Table:
        return pa.table(
            {
                "n": np.full(len(requests), n),
                "shard": requests["shard"],
                "block": requests["block"],
                "retained_only": np.full(len(requests), retained_only),
                "n_types": np.where(np.arange(len(requests)) == 0, n_types, 0),
                **_pack_counts(totals[key_indices], offsets),
            }
        )

    training_counts = np.bincount(
        key_indices, counts * (key_roles != DocumentRole.UNSEEN)
    )
    retained_counts = np.bincount(
        key_indices, counts * (key_roles == DocumentRole.RETAINED)
    )
    return pa.concat_tables(
        [
            build_responses(training_counts, False, np.count_nonzero(training_counts)),
            build_responses(retained_counts, True, 0).filter(
                request_roles == DocumentRole.TUNING
            ),
        ]
    )


def _counts_by_token(block: TokenBlock, responses: pa.Table) -> list[np.ndarray]:
    counts = []
    for n, keys in zip(
        range(1, pc.max(responses["n"]).as_py() + 1), block.ngram_keys()
    ):
        counts_by_key = _unpack_counts(
            responses.filter(pc.equal(responses["n"], n)).sort_by("shard")
        )
        counts.append(counts_by_key[np.unique(keys, return_inverse=True)[1]])
    return counts
