"""Order MinHash: a locality-sensitive hash for edit distance (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it cannot detect reordered or repeated paragraphs.
Order MinHash tags each k-mer with its occurrence number so that duplicates count separately, and
each hash function keeps its few smallest k-mers in their original text order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    length,
    lit,
    regexp_extract_all,
    zip_with,
)

from kickstand.llm.arrays import mix64, slice_ranges
from kickstand.llm.texts import text_bytes, with_struct_fields
from kickstand.shipping import ship_package

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_HEX_DIGITS_PER_HASH = 8
# Batch size chosen so that the k-mer hashes fit in the CPU cache.
_KMERS_PER_STEP = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches a text as ``n_hashes`` tuples of ``tuple_length`` k-mers of ``k`` characters."""

    k: int = 8
    tuple_length: int = 2
    n_hashes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.tuple_length <= self.k or self.n_hashes < 1:
            raise ValueError(
                "tuple_length must be between 1 and k, and n_hashes positive"
            )

    def fingerprint(self, text: str) -> str:
        """Return the fingerprint of ``text`` as a hex string with eight digits per tuple."""
        kmers = self.kmers(text)
        positions = np.sort(self._smallest(*self.numbered(kmers)), axis=1)
        digests = self.multipliers.astype(np.uint64)
        for column in positions.T:
            digests = mix64(digests * _RADIX + kmers[column])
        return (digests >> 32).astype(">u4").tobytes().hex()

    def kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer. Both ends are padded, so even an empty text yields a full tuple."""
        padded = np.zeros(len(text) + 2 * self.k, np.uint64)
        padded[self.k : -self.k] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        n_kmers = len(padded) - self.k + 1
        hashes = padded[:n_kmers].copy()
        for shift in range(1, self.k):
            hashes *= _RADIX
            hashes += padded[shift : shift + n_kmers]
        return mix64(hashes)

    @staticmethod
    def numbered(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an odd 32-bit key and the position for each (k-mer, occurrence number) pair."""
        indices = np.arange(len(kmers), dtype=np.uint64)
        sorted_kmers = np.sort((kmers & ~_LOW_32_BITS_MASK) | indices)
        prefixes = sorted_kmers & ~_LOW_32_BITS_MASK
        is_first = np.append(True, prefixes[1:] != prefixes[:-1])
        occurrences = indices - np.maximum.accumulate(indices * is_first)
        return (mix64(prefixes | occurrences) >> 32).astype(
            np.uint32
        ) | 1, sorted_kmers & _LOW_32_BITS_MASK

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One multiplier per hash function. Each is odd, so it permutes the 32-bit keys."""
        return (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    def _smallest(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_length`` smallest hashes for each hash function."""
        hash_indices = np.arange(self.n_hashes)
        candidates = []
        for start in range(0, len(keys), _KMERS_PER_STEP):
            hashes = self.multipliers[:, None] * keys[start : start + _KMERS_PER_STEP]
            for _ in range(min(self.tuple_length, hashes.shape[1])):
                min_indices = hashes.argmin(axis=1)
                min_hashes = hashes[hash_indices, min_indices].astype(np.uint64)
                candidates.append(min_hashes << 32 | positions[start + min_indices])
                hashes[hash_indices, min_indices] = 0xFFFFFFFF
        return (
            np.sort(np.stack(candidates, axis=1))[:, : self.tuple_length]
            & _LOW_32_BITS_MASK
        )


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    hasher: OrderMinHash | None = None,
) -> DataFrame:
    """Add fingerprints. ``columns`` maps inputs to outputs, by default ``text`` to ``fingerprint``.

    Identical texts get identical fingerprints, and null is treated as an empty string. Texts are
    deduplicated across all input columns within each batch slice, so each is hashed only once.
    """
    columns, hasher = columns or {"text": "fingerprint"}, hasher or OrderMinHash()
    output_cols = list(columns.values())

    @arrow_udf(", ".join(f"`{name}` string" for name in output_cols))
    def compute_fingerprints(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_ranges(
                sum(pc.binary_length(column).to_numpy() for column in texts)
            ):
                encoded = pa.concat_arrays(
                    [column[rows] for column in texts]
                ).dictionary_encode()
                distinct = (
                    text.decode(errors="replace")
                    for text in encoded.dictionary.to_pylist()
                )
                fingerprints = pa.array([hasher.fingerprint(text) for text in distinct])
                indices = np.split(encoded.indices.to_numpy(), len(output_cols))
                yield pa.StructArray.from_arrays(
                    [fingerprints.take(idx) for idx in indices], output_cols
                )

    ship_package(docs.sparkSession)
    return with_struct_fields(docs, compute_fingerprints(*map(text_bytes, columns)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of tuples that match between two fingerprints, from 0 to 1."""
    hash_pattern = lit(f".{{{_HEX_DIGITS_PER_HASH}}}")
    hashes = (regexp_extract_all(side, hash_pattern, 0) for side in (left, right))
    matches = F.filter(
        zip_with(*hashes, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) * _HEX_DIGITS_PER_HASH / length(left)
