"""Run data quality checks on a built warehouse and store the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kickstand.quality.checks import Check, Tables, evaluate
from kickstand.quality.suite import ALL_CHECKS
from kickstand.storage.store import Store, replace

log = logging.getLogger(__name__)

REPORT_TABLE = "test_report"
VIOLATIONS_TABLE = "test_violations"
VERDICT_TABLE = "test_verdict"


@dataclass(frozen=True)
class ValidationResult:
    """The stored report, with one row per check, and the checks that failed."""

    report: DataFrame
    failed: list[Check]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed


def validate(
    store: Store, models: Tables, checks: Sequence[Check] = ALL_CHECKS
) -> ValidationResult:
    """Run all checks, then store the report, the violating rows and the overall status."""
    summary, failed, violations = evaluate(models, checks)
    report = summary.selectExpr(
        "kind AS test_kind",
        "name AS test_name",
        "n_violations",
        "n_violations = 0 AS passed",
    )
    totals = report.selectExpr(
        "count(*) AS n_tests", "count_if(NOT passed) AS n_failed"
    )
    store.commit(
        replace(REPORT_TABLE, report),
        replace(VIOLATIONS_TABLE, violations),
        replace(VERDICT_TABLE, totals.selectExpr("*", "n_failed = 0 AS passed")),
    )
    level = logging.WARNING if failed else logging.INFO
    log.log(
        level,
        "%d of %d data tests failed; see %s",
        len(failed),
        len(checks),
        store.root,
    )
    return ValidationResult(store.read(REPORT_TABLE), failed)
