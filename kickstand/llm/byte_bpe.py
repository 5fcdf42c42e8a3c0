"""Linear-time byte-level BPE using longest-match search with backtracking.

Rank-based merging is quadratic on long runs of letters. However, a token sequence is a valid BPE
encoding if and only if every adjacent pair is compatible, meaning that re-encoding the pair's bytes
yields the same two tokens. The encoder therefore scans left to right, takes the longest token
compatible with the previous one, and backtracks when there is none. Each prefix has only one valid
encoding, so no position is entered twice.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from kickstand.llm.arrays import (
    SLICE_BYTES,
    pack_binary_column,
    lengths_to_offsets,
    unpack_binary_column,
    slice_ranges,
)
from kickstand.llm.segments import (
    BYTE_LEVEL_PATTERN,
    ID_LIST_TYPE,
    SEPARABLE_PATTERNS,
    SegmentCache,
)
from kickstand.llm.texts import map_slices, text_bytes, with_struct_fields
from kickstand.llm.unicode_tables import NONCHARACTER, unknown_to_tiktoken
from kickstand.shipping import ship_package

_PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class BacktrackingEncoder:
    """Encoder for a single pre-tokenized piece, with bytes represented as Latin-1 characters."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), ""
            )
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the token ids that rank-based merging would produce for ``piece``."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_matches = [""] * (len(piece) + 1)
        # Matches are ordered by end index, so the last match for each start index is the longest.
        for end_index, token in self._automaton.iter(piece):
            longest_matches[end_index + 1 - len(token)] = token

        tokens = []
        position = 0
        candidate = longest_matches[0]
        while position < len(piece):
            if not candidate:
                rejected_token = tokens.pop()
                position -= len(rejected_token)
                candidate = self._next_shorter[rejected_token]
            elif not tokens or self._are_compatible(tokens[-1], candidate):
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_matches[position]
            else:
                candidate = self._next_shorter[candidate]
        return [self._ranks[token] for token in tokens]

    def _stay_apart(self, left: str, right: str) -> bool:
        get_rank = self._ranks.get
        parts = list(left + right)
        ranks = [
            get_rank(first + second, math.inf) for first, second in pairwise(parts)
        ]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == [left, right]


class ByteBpe:
    """Byte-level BPE tokenizer defined by token ranks and a pre-tokenization pattern.

    The pattern treats characters in ``unassigned`` as neither letters nor digits. These default to
    characters newer than tiktoken's Unicode tables, so that pre-tokenization matches tiktoken.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
        unassigned: str | None = None,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._unassigned = unknown_to_tiktoken() if unassigned is None else unassigned

    def __reduce__(self) -> tuple:
        return ByteBpe, (self._ranks, self._pattern.pattern, self._unassigned)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each value in the binary array ``texts`` as a list of token ids."""
        if self._pattern.pattern in SEPARABLE_PATTERNS:
            return self._memo.encode(texts)
        return self._encode_each(texts.to_pylist())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_range = (ids >= 0) & (ids < len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, mask=~in_range))
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} token ids are not in the vocabulary")
        data, token_offsets = unpack_binary_column(tokens)
        return pack_binary_column(
            data, token_offsets[lengths_to_offsets(_list_lengths(id_lists))]
        )

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._ranks)

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(self._encode_each)

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    @cached_property
    def _stand_ins(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self._unassigned), NONCHARACTER)

    def _split(self, text: str) -> Iterator[str]:
        masked_text = text if text.isascii() else text.translate(self._stand_ins)
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        )

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        ids, offsets = [], [0]
        for text in texts:
            for match in self._split(text.decode(errors="surrogateescape")):
                piece = match.encode(errors="surrogateescape").decode("latin-1")
                ids += self._backtracker.encode(piece)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, ID_LIST_TYPE.value_type))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``ids`` column of token ids, without special tokens.

    Null or empty text yields an empty array. Invalid UTF-8 bytes are encoded like punctuation, so
    encoding is lossless.
    """
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer)
    ids = map_slices(
        lambda texts: tokenizer_bc.value.encode(texts), "array<int>", text_bytes()
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column. A null array yields empty bytes.

    A null or out-of-vocabulary id fails the job.
    """
    tokenizer_bc = _broadcast_vocabulary(df, tokenizer)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_ranges(_list_lengths(id_lists), SLICE_BYTES // 4):
                yield tokenizer_bc.value.decode(id_lists[row_slice])

    return with_struct_fields(df, struct(decode_ids("ids").alias("decoded")))


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run ``decode(encode(docs))`` in the same worker to verify that a tokenizer is lossless."""
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_slices(
        encode_and_decode, "ids array<int>, decoded binary", text_bytes()
    )
    return with_struct_fields(docs, result)


def _broadcast_vocabulary(df: DataFrame, tokenizer: ByteBpe) -> Broadcast[ByteBpe]:
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(tokenizer)


def _list_lengths(id_lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()
