"""Data quality check types and their evaluation, batched to minimize table scans.

A check references its model by name and runs on any DataFrame provided under that name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    struct,
    to_json,
    when,
)

from kickstand.concurrency import map_concurrently
from kickstand.operators.columns import union_all
from kickstand.operators.lookup import Lookup
from kickstand.storage.scratch import materialize

SUMMARY_COLUMNS = (
    "kind",
    "name",
    "model",
    "subject",
    "n_checked",
    "n_violations",
    "n_bad_rows",
)


class Tables(Protocol):
    """DataFrames accessible by name, such as a dict or ``Models``."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """A check of a given ``kind`` on a ``model``. ``subject`` is a column name or rule name."""

    kind: str
    model: str
    subject: str

    @property
    def name(self) -> str:
        """The check's name in reports."""
        return (
            self.subject if self.kind == "assertion" else f"{self.model}.{self.subject}"
        )

    def outcome(self, n_checked: str, n_violations: str, n_bad_rows: str) -> str:
        """Build the SQL struct for this check's summary row from aggregates over its model."""
        labels = map(repr, (self.kind, self.name, self.model, self.subject))
        return f"struct({', '.join([*labels, n_checked, n_violations, n_bad_rows])})"


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails for each row that satisfies the SQL predicate ``fails_when``."""

    fails_when: str

    def counts(self) -> tuple[str, str, str]:
        """Return the SQL aggregate expressions to pass to ``outcome``."""
        failure_count = f"count_if({self.fails_when})"
        return "count(*)", failure_count, failure_count


@dataclass(frozen=True)
class ColumnCheck(RowCheck):
    """Checks rows where ``subject`` is not null. Each distinct failing value is one violation."""

    def counts(self) -> tuple[str, str, str]:
        failing_value = f"if({self.fails_when}, {self.subject}, NULL)"
        return (
            f"count({self.subject})",
            f"count(DISTINCT {failing_value})",
            f"count({failing_value})",
        )


@dataclass(frozen=True)
class ValueCheckResult:
    """The result of a value check: SQL for its summary row and a lookup of the failing values."""

    outcome: str
    failing: Lookup


@dataclass(frozen=True)
class ValueCheck(Check):
    """Evaluates each distinct value of ``columns`` once, regardless of how many rows contain it.

    ``fails_when`` may reference the columns and ``n_rows``. If ``parent`` is a (model, key) pair,
    it may also reference ``parent_key``, which is null for values missing from the parent. Each
    failing value counts as one violation, or as one per row if ``per_row`` is set.
    """

    columns: tuple[str, ...]
    fails_when: str
    skips_nulls: bool = True
    per_row: bool = False
    parent: tuple[str, str] | None = None

    def judged_values(self, tables: Tables) -> DataFrame:
        """Return the distinct values, each with its ``n_rows`` count and a ``fails`` flag."""
        df = tables[self.model].select(*self.columns)
        if self.skips_nulls:
            df = df.dropna()
        values = df.groupBy(*self.columns).agg(count("*").alias("n_rows"))
        if self.parent:
            model, key = self.parent
            parent_keys = tables[model].select(col(key).alias("parent_key")).distinct()
            values = values.join(
                parent_keys, col(self.columns[0]) == col("parent_key"), "left"
            )
        return values.withColumn("fails", expr(self.fails_when))

    def judge(self, values: DataFrame) -> ValueCheckResult:
        """Count violations and extract the failing values in one pass over ``judged_values``."""
        n_bad_rows = "zeroifnull(sum(if(fails, n_rows, 0)))"
        metrics = {
            "n_checked": "zeroifnull(sum(n_rows))",
            "n_violations": n_bad_rows if self.per_row else "count_if(fails)",
            "n_bad_rows": n_bad_rows,
        }
        observation = Observation()
        values = values.observe(
            observation, *(expr(sql).alias(name) for name, sql in metrics.items())
        )
        value = struct(*self.columns).alias("value")
        failing_values = Lookup(values.filter("fails").select(value, "fails"), "value")
        return ValueCheckResult(
            self.outcome(*(f"{observation.get[name]}L" for name in metrics)),
            failing_values,
        )


def not_null(model: str, column: str) -> RowCheck:
    """Create a check that the column contains no nulls."""
    return RowCheck("not_null", model, column, f"{column} IS NULL")


def unique(model: str, column: str) -> ValueCheck:
    """Create a check that the column contains no duplicate non-null values."""
    return ValueCheck("unique", model, column, (column,), "n_rows > 1")


def accepted_values(model: str, column: str, values: Sequence[str]) -> ColumnCheck:
    """Create a check that the column contains only the given values or null."""
    values_sql = ", ".join(map(repr, values))
    return ColumnCheck(
        "accepted_values", model, column, f"{column} NOT IN ({values_sql})"
    )


def relationship(
    model: str, column: str, parent_model: str, parent_key: str
) -> ValueCheck:
    """Create a referential integrity check: every non-null value must be a key of the parent."""
    parent = (parent_model, parent_key)
    return ValueCheck(
        "relationships",
        model,
        column,
        (column,),
        "parent_key IS NULL",
        per_row=True,
        parent=parent,
    )


def run_value_checks(
    tables: Tables, checks: Iterable[Check]
) -> dict[Check, ValueCheckResult]:
    """Run the value checks in ``checks`` eagerly and concurrently."""
    value_checks = [check for check in checks if isinstance(check, ValueCheck)]
    if not value_checks:
        return {}
    # Resolve models up front: defining one may trigger Spark jobs that each thread would repeat.
    values = {check: check.judged_values(tables) for check in value_checks}
    spark = values[value_checks[0]].sparkSession
    return dict(
        zip(
            value_checks,
            map_concurrently(
                spark, lambda check: check.judge(values[check]), value_checks
            ),
        )
    )


def summarize(
    tables: Tables,
    checks: Iterable[Check],
    value_results: Mapping[Check, ValueCheckResult] | None = None,
) -> DataFrame:
    """Return one summary row per check, passed or failed. A model's row checks share one scan.

    Value checks run eagerly unless their results are provided in ``value_results``.
    """
    row_checks, value_checks = defaultdict(list), []
    for check in checks:
        (
            row_checks[check.model] if isinstance(check, RowCheck) else value_checks
        ).append(check)
    summaries = []
    for model, model_checks in row_checks.items():
        outcomes = ", ".join(check.outcome(*check.counts()) for check in model_checks)
        summaries.append(tables[model].selectExpr(f"array({outcomes}) AS outcomes"))
    if value_checks:
        value_results = value_results or run_value_checks(tables, value_checks)
        outcomes = ", ".join(value_results[check].outcome for check in value_checks)
        spark = tables[value_checks[0].model].sparkSession
        summaries.append(spark.sql(f"SELECT array({outcomes}) AS outcomes"))
    return union_all(summaries).select(inline("outcomes")).toDF(*SUMMARY_COLUMNS)


def _flag_rows(
    tables: Tables,
    checks: Sequence[Check],
    value_results: Mapping[Check, ValueCheckResult],
) -> tuple[DataFrame, list[Column]]:
    """Return the model's rows and one violation flag per check. All checks must share a model."""
    df, flags = tables[checks[0].model], []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            flags.append(expr(check.fails_when))
            continue
        df = value_results[check].failing.attach(
            df, struct(*check.columns), prefix=f"_{index}_"
        )
        flags.append(col(f"_{index}_fails"))
    return df, flags


def get_violating_rows(tables: Tables, check: Check) -> DataFrame:
    """Return the rows that violate the check, with all of the model's columns."""
    df, (is_violation,) = _flag_rows(tables, [check], run_value_checks(tables, [check]))
    return df.filter(is_violation).select(tables[check.model].columns)


def get_all_violations(
    tables: Tables,
    checks: Sequence[Check],
    value_results: Mapping[Check, ValueCheckResult],
) -> DataFrame:
    """Return the violating rows of one or more checks as JSON, using one full scan per model."""

    def get_model_violations(model: str) -> DataFrame:
        model_checks = [check for check in checks if check.model == model]
        df, flags = _flag_rows(tables, model_checks, value_results)
        labels = (
            expr(f"({c.kind!r} AS test_kind, {c.name!r} AS test_name)")
            for c in model_checks
        )
        row_json = to_json(
            struct(*tables[model].columns), {"ignoreNullFields": "false"}
        )
        return (
            df.filter(reduce(or_, flags))
            .withColumn("_check", explode(array(*map(when, flags, labels))))
            .filter("_check IS NOT NULL")
            .select("_check.*", row_json.alias("violating_row"))
        )

    models = list(dict.fromkeys(check.model for check in checks))
    return union_all(
        map_concurrently(tables[models[0]].sparkSession, get_model_violations, models)
    )


def evaluate(
    tables: Tables, checks: Sequence[Check]
) -> tuple[DataFrame, list[Check], DataFrame]:
    """Run the checks eagerly and return the summary, the failed checks and the violating rows."""
    value_results = run_value_checks(tables, checks)
    summary = materialize(summarize(tables, checks, value_results))
    failed_keys = {
        (row.kind, row.name) for row in summary.filter("n_violations > 0").collect()
    }
    failed = [check for check in checks if (check.kind, check.name) in failed_keys]
    if failed:
        return summary, failed, get_all_violations(tables, failed, value_results)
    violations_template = summary.selectExpr(
        "kind AS test_kind", "name AS test_name", "'' AS violating_row"
    )
    return summary, failed, violations_template.limit(0)
