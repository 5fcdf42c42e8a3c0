"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kickstand.llm.segments import (
    ID_LIST_TYPE,
    SEPARABLE_PATTERNS,
    WORD_END_PATTERN,
    SegmentCache,
)
from kickstand.shipping import ship_package

# A binary ``token_ids`` column stores each id as a little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The character that represents a space in byte-level vocabularies.
_SPACE_MARKER = "Ġ"
_ENCODE_BATCH_SIZE = 256
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class TextEncoder:
    """A tokenizer that is serialized as its JSON definition and initialized once per worker.

    Special-token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._is_separable = _is_separable(json.loads(definition))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary ``texts``, appending ``end_id`` to each; return flat ids and offsets."""
        id_lists = (
            self._memo.encode(texts)
            if self._is_separable
            else self._each(texts.to_pylist())
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], end_id
        )
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    @cached_property
    def _word_marks(self) -> tuple[np.ndarray, bool]:
        """Return a mask of word-boundary token ids, and whether they mark the end of a word."""
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(_SPACE_MARKER)
            )
        return is_boundary, bool(suffix)

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        is_word = np.array(
            [_is_space_prefixed_word(segment) for segment in segments], bool
        )
        order = np.argsort(~is_word, kind="stable")
        n_words = int(is_word.sum())
        ordered = [segments[index] for index in order]
        chunks = [
            *map(self._together, _batch_texts(ordered[:n_words])),
            self._each(ordered[n_words:]),
        ]
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _together(self, words: list[bytes]) -> pa.ListArray:
        """Encode words as one text, which is twice as fast, then split ids at word boundaries."""
        ids = self._each([b"".join(words)]).values
        is_boundary, marks_word_end = self._word_marks
        boundaries = np.flatnonzero(is_boundary[ids.to_numpy()])
        if len(boundaries) != len(words):
            return self._each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if marks_word_end
            else np.append(boundaries, len(ids))
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _each(self, texts: list[bytes]) -> pa.ListArray:
        chunks = [pa.array([], ID_LIST_TYPE)]
        for batch in _batch_texts(texts):
            strings = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[TextEncoder]:
    """Broadcast an encoder for a tokenizer file. The broadcast size scales with the vocabulary."""
    ship_package(spark)
    return spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )


def _batch_texts(texts: list[bytes]) -> list[list[bytes]]:
    return [
        texts[i : i + _ENCODE_BATCH_SIZE]
        for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
    ]


def _is_space_prefixed_word(segment: bytes) -> bool:
    return segment.startswith(b" ") and segment[1:].decode(errors="replace").isalpha()


def _is_separable(definition: dict) -> bool:
    """Return whether segments are known to encode independently. If not, encode whole texts."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    normalizers = get_steps("normalizer", "normalizers")
    has_added_words = not all(token["special"] for token in definition["added_tokens"])
    if definition["model"].get("type") != "BPE" or has_added_words:
        return False
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern in SEPARABLE_PATTERNS
        ):
            allowed_normalizers = (
                _WORDWISE_NORMALIZERS if pattern == WORD_END_PATTERN else ()
            )
            return all(step in allowed_normalizers for step in normalizers)
    return False
