"""Test that backtracking BPE matches rank-based merging and that decoding round-trips."""

from __future__ import annotations

import hashlib
import pickle
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstand.llm import byte_bpe, queries
from kickstand.llm.inputs import vocabulary_path
from kickstand.llm.segments import BYTE_LEVEL_PATTERN
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_bpe_encoder(ranks, pattern=BYTE_LEVEL_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def production():
    ranks = byte_bpe.read_ranks(vocabulary_path(queries.BYTE_BPE_RANKS))
    return byte_bpe.ByteBpe(ranks), make_bpe_encoder(ranks)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text("aehst'LL 12.,!\n\t\u00a0\u2003é漢😀\x1c", max_size=40), min_size=1
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    tokenizer, reference_encode = production()
    utf8_texts = [text.encode() for text in texts]
    ids = tokenizer.encode(pa.array(utf8_texts))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == utf8_texts


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_across_assigned_unicode_planes(plane):
    tokenizer, reference_encode = production()
    code_points = range(plane << 16, (plane + 1) << 16)
    # The 's suffix is one token after a letter or digit; otherwise its apostrophe is split off.
    texts = [f"{chr(cp)}'s" for cp in code_points if not 0xD800 <= cp < 0xE000]
    ids = tokenizer.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text for text, actual in zip(texts, ids) if actual != reference_encode(text)
    ] == []


def test_pickling_preserves_unassigned_characters():
    tokenizer = byte_bpe.ByteBpe(SINGLE_BYTE_RANKS | {b"'s": 256}, unassigned="é")
    unpickled = pickle.loads(pickle.dumps(tokenizer))
    ids = unpickled.encode(pa.array(["é's", "è's"], pa.binary()))
    assert ids.to_pylist() == [[*"é's".encode()], [*"è".encode(), 256]]


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(18)
    )
    ranks = SINGLE_BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    ids = byte_bpe.ByteBpe(ranks, r"\w+").encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(make_bpe_encoder(ranks, r"\w+"), texts))


def test_backtracking_scales_linearly_with_word_length():
    encoder = byte_bpe.BacktrackingEncoder(
        SINGLE_BYTE_RANKS | {b"ab": 256, b"aa": 257, b"aaaa": 258}
    )
    for length in (1_000, 100_000):
        encoder._are_compatible.cache_clear()
        assert encoder.encode("a" * length + "b")[-3:] == [257, ord("a"), 256]
        cache_info = encoder._are_compatible.cache_info()
        assert cache_info.hits < length and cache_info.misses < 20


def test_invalid_utf8_round_trips_and_invalid_ids_or_ranks_raise():
    tokenizer, _ = production()
    # Intentionally invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xe9 \xff\xfe ok"])
    assert tokenizer.decode(tokenizer.encode(invalid_utf8)) == invalid_utf8
    with pytest.raises(ValueError, match="3 token ids"):
        tokenizer.decode(pa.array([[5, -1, None, 10**6]]))
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.ByteBpe({b"a": 0})


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encodes_and_decodes_edge_case_rows(spark, rows):
    tokenizer, reference_encode = production()
    docs_df = with_conflicting_columns(documents(spark, rows), "IDS decoded")
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, tokenizer), tokenizer)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded", "`a.b`"), expected)


def test_digests_match_reference_token_ids_and_text(spark, sample_dir):
    _, reference_encode = production()
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference_encode(doc["text"])
        texts = (",".join(map(str, ids)), doc["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.byte_bpe_digests(spark, sample_dir), expected)
