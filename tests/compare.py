"""Compare Spark results with their SQL definitions, or with one another."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kickstand import definitions
from kickstand.sources.tables import RAW_TABLES, table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class ExpectedResults:
    """Run the SQL definitions in DuckDB over a directory of raw tables, caching each result."""

    def __init__(self, source_dir: str) -> None:
        self._database = duckdb.connect()
        self._computed: set[str] = set()
        for name in RAW_TABLES:
            path = Path(table_path(source_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                self._database.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'"
                )

    def query(self, sql: str, *dependencies: str) -> list[tuple]:
        for name in dependencies:
            for table in [*definitions.resolve_dependencies(name), name]:
                if table not in self._computed:
                    self._database.execute(
                        f"CREATE TABLE {table} AS {definitions.statements()[table]}"
                    )
                    self._computed.add(table)
        return self._database.sql(sql).fetchall()

    def rows(self, name: str, columns: str = "*") -> list[tuple]:
        return self.query(f"SELECT {columns} FROM {name}", name)

    def dtypes(self, name: str) -> list[tuple[str, str]]:
        column_types = (
            (row[0], row[1].lower()) for row in self.query(f"DESCRIBE {name}", name)
        )
        return [
            (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in column_types
        ]

    def assert_matches(self, name: str, actual_df: DataFrame) -> None:
        assert actual_df.dtypes == self.dtypes(name)
        assert_same_rows(actual_df, self.rows(name))


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Avoids ``explain``, which prints to stdout shared across threads."""
    return df._jdf.queryExecution().executedPlan().toString()
