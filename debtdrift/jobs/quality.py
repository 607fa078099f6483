"""Run data quality checks on built models and report the results."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from debtdrift.jobs.runs import run_concurrently
from debtdrift.operators.quality import BLOCKING, MODEL_CHECKS, count_violations
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    model: str
    check_name: str
    severity: str
    violations: int

    @property
    def status(self) -> str:
        if not self.violations:
            return "pass"
        return "fail" if self.severity == BLOCKING else "warn"


def check_model(
    model: str, rows: DataFrame, companies: DataFrame
) -> tuple[int, list[CheckResult]]:
    """Run all checks for a model, and return its row count and the check results."""
    counts = dict(count_violations(model, rows, companies).collect())
    results = [
        CheckResult(model, check.name, check.severity, counts.get(check.name, 0))
        for check in MODEL_CHECKS[model]
    ]
    return counts.get("row_count", 0), results


def check_models(models: Mapping[str, DataFrame]) -> list[CheckResult]:
    """Run the checks for every model, continuing past failed checks."""
    companies = models["stage_companies"]
    steps = [
        partial(check_model, name, df, companies)
        for name, df in models.items()
        if MODEL_CHECKS[name]
    ]
    return [
        r
        for _, results in run_concurrently(companies.sparkSession, *steps)
        for r in results
    ]


def verdict(results: Iterable[CheckResult]) -> str:
    """Return ``failed`` if any blocking check fails, otherwise ``passed``. Warnings are ignored."""
    return "failed" if any(result.status == "fail" for result in results) else "passed"


def store_quality_report(warehouse: Warehouse, results: list[CheckResult]) -> DataFrame:
    """Log the overall status and any violations, and write all results to ``quality_report``."""
    findings = [
        f"{r.model} {r.check_name} ({r.violations})" for r in results if r.violations
    ]
    level = logging.WARNING if findings else logging.INFO
    log.log(level, "quality checks %s; findings: %s", verdict(results), findings)
    schema = "model string, check_name string, severity string, violations bigint, status string"
    report = create_literal_df(
        warehouse.spark, [(*r, r.status) for r in results], schema
    )
    return warehouse.replace("quality_report", report.coalesce(1))
