"""Read corpus tables and locate vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.tables import table_path


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(table_path(source_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
