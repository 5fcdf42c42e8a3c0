"""Helpers for end-to-end query tests. See the ``outcome`` fixture."""

from __future__ import annotations

import inspect
from collections.abc import Iterable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter, Row, SparkSession

from kickstand.catalog import discover_queries
from kickstand.storage.store import Store
from tests.compare import ExpectedResults, physical_plan

MESSY = "messy_dir"
SAMPLE = "sample_dir"
EMPTY = "empty_dir"

get_expected = cache(ExpectedResults)

_captured_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)
_original_write_parquet = DataFrameWriter.parquet


def parametrize_queries(
    queries: str | Iterable[str], *sources: str
) -> pytest.MarkDecorator:
    """Parametrize the ``outcome`` fixture with every combination of query and source directory."""
    names = [queries] if isinstance(queries, str) else queries
    cases = list(product(names, sources))
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids="-".join)


@dataclass(frozen=True)
class QueryOutcome:
    """A query's result and stored tables, with the physical plans of the result and all writes."""

    name: str
    folder: str
    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str
    store: Store

    @property
    def expected(self) -> ExpectedResults:
        return get_expected(self.folder)


def write_and_note_plan(writer: DataFrameWriter, path: str) -> None:
    """Wrap ``DataFrameWriter.parquet`` to capture the physical plans of intermediate writes."""
    if (plans := _captured_plans.get()) is not None:
        plans.append(physical_plan(writer._df))
    _original_write_parquet(writer, path)


def run_query(
    spark: SparkSession, name: str, folder: str, output_dir: str
) -> QueryOutcome:
    query, plans = discover_queries()[name], []
    _captured_plans.set(plans)
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result_df = query(spark, folder, *([output_dir] if writes_tables else []))
    rows = result_df.collect()
    plan = "\n".join([*plans, physical_plan(result_df)])
    return QueryOutcome(
        name, folder, result_df.dtypes, rows, plan, Store(spark, output_dir)
    )
