"""Tests that cached per-segment encoding produces the same token IDs as whole-text encoding."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kickstand.llm.inputs import vocabulary_path
from kickstand.llm.queries import PACKING_VOCABULARY, RECORD_VOCABULARY
from kickstand.llm.segments import ID_LIST_TYPE, SegmentCache
from kickstand.llm.tokenizer import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text or "" for text in texts], pa.binary()), end_id=9
    )
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, RECORD_VOCABULARY])
def test_segment_boundary_edge_cases_match_reference(vocabulary):
    rng = random.Random(1)
    alphabet = [*"aesT'  12.,:\n\t\u00a0\u0085\u2003\u0301İΣé漢😀\x1c", "'ll", " the"]
    encoder = TextEncoder(Path(vocabulary_path(vocabulary)).read_text())
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(6000)
    ]
    for texts in (EDGE_CASE_TEXTS, [""], random_texts, random_texts[:50]):
        assert encode_to_lists(encoder, texts) == reference_token_ids(
            vocabulary, texts, 9
        )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(Path(vocabulary_path(RECORD_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = Tokenizer.from_str(json.dumps(config)).encode("One, two.").ids
    assert encode_to_lists(TextEncoder(json.dumps(config)), ["One, two."]) == [
        [*expected_ids, 9]
    ]


def test_full_cache_evicts_segments_without_changing_token_ids():
    cache_misses = []

    def encode_as_bytes(segments):
        cache_misses.extend(segments)
        return pa.array(map(list, segments), ID_LIST_TYPE)

    texts = [prose(seed).encode() for seed in (1, 2, 1, 2)]
    for max_bytes, expect_eviction in ((10**6, False), (300, True)):
        cache_misses.clear()
        cache = SegmentCache(encode_as_bytes, max_bytes)
        assert [
            bytes(cache.encode(pa.array([text]))[0].as_py()) for text in texts
        ] == texts
        assert (len(cache_misses) > len(set(cache_misses))) == expect_eviction
