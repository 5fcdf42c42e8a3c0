"""Test corpus builders. All prose, junk text, hosts and corrupted text are synthetic."""

from __future__ import annotations

import base64
import random
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kickstand.llm.inputs import vocabulary_path

Document = tuple[int | None, str | None]

_SYLLABLES = (
    "ba ce di fo gu han jel kim lor mun ne po qua ris sto tel um ver wy zé".split()
)
_rng = random.Random(0)
_WORDS = [
    "".join(_rng.choices(_SYLLABLES, k=1 + n.bit_length() // 4)) for n in range(3000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(_WORDS))))

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}


def words(seed: int, n_words: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1], k=n_words)
    return "".join(map(str.__add__, words(seed + 1, n_words), separators)).strip()


def symbol_junk(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(word + 3 * rng.choice("#*$%&") for word in words(seed, n_words))


def make_noise_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two Words",
    "It's 2,048 o'clock:  they'll\n\nstay.\n   Indented!\ttabbed \n",
    "ÉCOLE İstanbul straße ΟΔΟΣ e\u0301 \u0301 漢字かな 😀👍🏽 ½ ١٢٣",
    "no\u00a0break \u00a0 em \u2003space \u3000 next\u0085line \u2028 \x00 \x1c\x1f \x7f",
    "a <|endoftext|> b<|startoftext|>",
    "x" * 3000,
    "same line\nsame line\n\n\nsame line\r\n",
    prose(7, 30_000),
]

# The documents have unique IDs, as the tables guarantee. The rows add null IDs and duplicates.
EDGE_CASE_DOCUMENTS = [(-5 + 3 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (None, prose(1)),
    (None, None),
    *[(2**40, prose(2))] * 2,
    (2**40, "z"),
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    schema = _SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("documents", rows)).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    conflicting_columns = [*column_names.split(), "row", "_key", "_salt", "a.b"]
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))


def write_corpus(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables as Parquet files. Omitted tables are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
