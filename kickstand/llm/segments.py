"""Cache tokenization so each distinct word is encoded once per worker, not once per occurrence.

A tokenizer that pre-tokenizes with one of ``SEPARABLE_PATTERNS`` never merges or looks across two
kinds of boundary: before a space followed by a visible character, and between an ASCII letter and
the punctuation or newline after it. Segments between these boundaries can therefore be encoded
independently and their token ids concatenated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kickstand.llm.arrays import pack_binary_column, unpack_binary_column

# The published pre-tokenization patterns for byte-level BPE and BPE with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SEPARABLE_PATTERNS = (BYTE_LEVEL_PATTERN, WORD_END_PATTERN)

ID_LIST_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 32 << 20
# Lead bytes of multi-byte UTF-8 sequences that may encode whitespace.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_VISIBLE = bytes(
    byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_DELIMITER = bytes(byte in b",.!?;:\n" for byte in range(256))


def split_segments(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened segments of ``texts`` and the offset of each text's first segment."""
    data, offsets = unpack_binary_column(texts)
    raw_bytes = data.tobytes()
    is_visible, is_letter, is_delimiter = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_IS_VISIBLE, _IS_LETTER, _IS_DELIMITER)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_column(data, boundaries), np.searchsorted(boundaries, offsets)


class SegmentCache:
    """Encodes texts segment by segment, using ``encode_segments`` only for cache misses."""

    def __init__(
        self,
        encode_segments: Callable[[list[bytes]], pa.ListArray],
        max_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in the binary array ``texts``."""
        segments, segment_offsets = split_segments(texts)
        encoded = segments.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)

    def _ids_of(self, distinct: pa.BinaryArray) -> pa.ListArray:
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            len(self._ids)
            and self._segments.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]

        input_indices = (
            pc.index_in(self._segments, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        new_segments = distinct.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_segments(new_segments.to_pylist())]
        )
        self._segments = pa.concat_arrays([self._segments, new_segments])
        return self._ids.take(cache_indices)
