"""End-to-end pipeline entry points for an external scheduler.

Every task is idempotent and commits tables atomically, so an interrupted run can simply be
restarted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from debtdrift.jobs import build, load, publish
from debtdrift.jobs.runs import RETRY_DELAY_SECONDS, single_run, run_with_retries
from debtdrift.sources.documents import Documents
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.warehouse import Warehouse


def run_daily_refresh(
    warehouse: Warehouse,
    documents: Documents,
    basket: DataFrame,
    rules: ConceptRules,
    *,
    strict: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load the documents, rebuild and validate all models, and report stale companies.

    Returns the stored ranking. A failed blocking check raises `BuildFailedError`; warnings do not.
    """
    _run_tasks(
        warehouse,
        retry_delay_seconds,
        load=lambda: load.run_load(warehouse, documents, basket, rules, strict=strict),
        build=lambda: build.build_from_valid_rows(warehouse, rules).raise_if_failed(),
        report=lambda: publish.report_freshness(warehouse),
    )
    return warehouse.read("stress_ranking")


def first_run(
    warehouse: Warehouse,
    documents: Documents,
    basket: DataFrame,
    rules: ConceptRules,
    *,
    strict: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Bootstrap an empty warehouse from documents, then publish a snapshot and dashboard data.

    Returns the dashboard's labelled companies.
    """
    _run_tasks(
        warehouse,
        retry_delay_seconds,
        load=lambda: load.run_load(warehouse, documents, basket, rules, strict=strict),
        build=lambda: build.build_from_valid_rows(warehouse, rules).raise_if_failed(),
        publish=lambda: publish.publish_dashboard(warehouse, basket),
    )
    return publish.get_dashboard_warehouse(warehouse).read("companies")


def _run_tasks(
    warehouse: Warehouse, retry_delay_seconds: float, **tasks: Callable[[], object]
) -> None:
    with single_run(warehouse):
        for name, task in tasks.items():
            run_with_retries(name, task, retry_delay_seconds)
