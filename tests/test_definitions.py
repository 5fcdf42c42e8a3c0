"""Tests that each query with a SQL definition returns the same schema and rows as that SQL."""

from __future__ import annotations

import pytest

from kickstand import definitions
from kickstand.catalog import discover_queries
from tests.compare import ExpectedResults, assert_same_rows
from tests.outcomes import EMPTY, MESSY, SAMPLE, get_expected, parametrize_queries

QUERIES_WITH_SQL = [
    name for name in discover_queries() if name in definitions.statements()
]


@parametrize_queries(QUERIES_WITH_SQL, MESSY, SAMPLE, EMPTY)
def test_query_matches_sql_definition(outcome):
    assert outcome.dtypes == outcome.expected.dtypes(outcome.name)
    assert_same_rows(outcome.rows, outcome.expected.rows(outcome.name))
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in outcome.plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_definition_runs_as_standalone_sql(messy_dir, name):
    standalone_rows = ExpectedResults(messy_dir).query(
        definitions.build_standalone_sql(name)
    )
    assert (
        standalone_rows
    ), "the messy network should give every query something to return"
    assert_same_rows(standalone_rows, get_expected(messy_dir).rows(name))
