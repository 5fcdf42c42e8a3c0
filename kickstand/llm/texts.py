"""Helpers for text columns and for applying Python functions to them in size-bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kickstand.llm.arrays import slice_ranges
from kickstand.shipping import ship_package


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as the empty string."""
    return text_or_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, so results do not depend on the locale or Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts by byte length into slices small enough to process at once."""
    return slice_ranges(pc.binary_length(texts).to_numpy())


def map_slices(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply a vectorized function returning SQL type ``return_type`` to non-null binary texts."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch):
                yield func(batch[row_slice])

    ship_package(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(texts)


def map_texts(func: Callable[[bytes], Any], return_type: str, texts: Column) -> Column:
    """Apply a scalar function to non-null binary ``texts``, in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_slices(
        lambda batch: pa.array([func(text) for text in batch.to_pylist()], arrow_type),
        return_type,
        texts,
    )


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, backtick-quoted so any name can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.drop(*excluded).columns]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name.

    Uses a generator expression so that a downstream filter does not re-evaluate ``struct``.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def filter_documents(
    annotate: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Return the rows ``annotate`` flags as ``kept``, unchanged even if it overwrites a column."""
    original_row_column = f"row_{uuid.uuid4().hex}"
    return (
        annotate(docs.withColumn(original_row_column, F.struct("*")))
        .where("kept")
        .select(f"{original_row_column}.*")
    )
