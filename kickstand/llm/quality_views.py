"""Extract two disjoint feature views of a document: text content and page metadata."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    split,
    transform,
    xxhash64,
)

from kickstand.llm.arrays import unpack_binary_column
from kickstand.llm.texts import text_or_empty

_WORD_BUCKETS = 256
_METADATA_BUCKETS = 256
_STORAGE_DTYPE = np.dtype("<f2")

# Character classes. Two more classes cover the remaining ASCII characters and non-ASCII bytes.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:'\"-()")
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + (byte > 0x7F),
    )
    for byte in range(256)
)
_N_CONTENT_FEATURES = _WORD_BUCKETS + _N_CHAR_CLASSES**2 + 3


def content_features(text: bytes) -> bytes:
    """Compute hashed word, character-class bigram and repetition features over the full text.

    Each feature is the square root of a relative frequency, so its scale is independent of length.
    """
    words = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_bigrams = char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:]
    word_counts = np.unique(words, return_counts=True)[1]
    repeat_counts = [
        len(words) - len(word_counts),
        word_counts.max(initial=1) - 1,
        np.count_nonzero(np.diff(np.sort(words[:-1] << 31 ^ words[1:])) == 0),
    ]
    n_words = max(1, len(words))
    frequencies = [
        np.bincount(words % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / n_words,
        np.bincount(class_bigrams, minlength=_N_CHAR_CLASSES**2)
        / max(1, len(class_bigrams)),
        np.array(repeat_counts) / n_words,
    ]
    return np.sqrt(np.concatenate(frequencies)).astype(_STORAGE_DTYPE).tobytes()


def metadata_features(columns: Sequence[str]) -> Column:
    """Hash the values of ``columns`` and the page's size and layout as categorical features.

    Size and layout are binned on a log scale, two bins per doubling. Null is its own category.
    """

    def hash_features(line_lengths: Column) -> Column:
        size = octet_length(text_or_empty())
        n_lines = F.size(line_lengths)
        layout = {
            "size": size,
            "lines": n_lines,
            "mean line": size / n_lines,
            "longest line": array_max(line_lengths),
            "lines per length": 4 * n_lines / F.size(array_distinct(line_lengths)),
        }
        values = [
            (name, floor(2 * log2(metric + 1))) for name, metric in layout.items()
        ]
        values += [(name, col(name)) for name in columns]
        hashes = (xxhash64(lit(name), value) for name, value in values)
        return array(
            *(pmod(hashed, lit(_METADATA_BUCKETS)).cast("int") for hashed in hashes)
        )

    # Bind the line lengths to a lambda argument so they are evaluated once for all features.
    line_lengths = transform(split(text_or_empty(), "\n"), octet_length)
    return transform(array(line_lengths), hash_features)[0]


def content_matrix(features: pa.Array) -> np.ndarray:
    """Convert a ``content_features`` column to a matrix with one row per document."""
    return (
        unpack_binary_column(features, _STORAGE_DTYPE)[0]
        .reshape(-1, _N_CONTENT_FEATURES)
        .astype(float)
    )


def metadata_matrix(features: pa.Array) -> np.ndarray:
    """Convert a ``metadata_features`` column to a multi-hot matrix with one row per document."""
    matrix = np.zeros((len(features), _METADATA_BUCKETS))
    matrix[
        pc.list_parent_indices(features).to_numpy(),
        pc.list_flatten(features).to_numpy(),
    ] = 1
    return matrix
