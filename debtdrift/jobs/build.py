"""Build the eight models from the raw tables, with or without quality gates."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from debtdrift.errors import BuildFailedError
from debtdrift.jobs.quality import CheckResult, check_model, store_quality_report
from debtdrift.jobs.runs import run_concurrently
from debtdrift.operators import panel, periods, ranking, ratios, staging
from debtdrift.operators.models import Models
from debtdrift.operators.quality import BLOCKING
from debtdrift.operators.quarantine import split_raw_tables
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.scratch import (
    materialize_parquet_auto_partitioned,
    materialize_parquet,
)
from debtdrift.sources.sizing import scale_shuffle_partitions
from debtdrift.sources.tables import RawTables
from debtdrift.sources.warehouse import PendingWrite, Warehouse

log = logging.getLogger(__name__)


class Model(NamedTuple):
    name: str
    layer: str
    stored_as: str
    parents: Sequence[str] = ()


# Models in topological order: each is listed after its parents.
MODELS = (
    Model("stage_companies", "staging", "view"),
    Model("stage_facts", "staging", "view"),
    Model("stage_filings", "staging", "view"),
    Model("quarterly_balances", "intermediate", "view", ["stage_facts"]),
    Model("quarterly_flows", "intermediate", "table", ["stage_facts"]),
    Model(
        "quarterly_panel",
        "intermediate",
        "view",
        ["quarterly_balances", "quarterly_flows"],
    ),
    Model("credit_ratios", "marts", "table", ["quarterly_panel", "stage_companies"]),
    Model(
        "stress_ranking",
        "marts",
        "table",
        ["credit_ratios", "quarterly_panel", "stage_filings"],
    ),
)


class ModelOutcome(NamedTuple):
    """The result of one model in a gated build. Counts are None if the model was skipped."""

    model: str
    status: str
    violations: int | None = None
    row_count: int | None = None
    checks: tuple[CheckResult, ...] = ()


class BuildOutcome(NamedTuple):
    models: list[ModelOutcome]

    @property
    def passed(self) -> bool:
        return all(model.status == "passed" for model in self.models)

    @property
    def checks(self) -> list[CheckResult]:
        return [check for model in self.models for check in model.checks]

    def raise_if_failed(self) -> None:
        if not self.passed:
            failed = [
                f"{m.model} ({m.violations})"
                for m in self.models
                if m.status == "failed"
            ]
            raise BuildFailedError(f"blocking violations in {', '.join(failed)}")


def build_models(
    warehouse: Warehouse, raw: RawTables, rules: ConceptRules
) -> dict[str, DataFrame]:
    """Build all models without quality checks, writing three tables and registering five views."""
    built: dict[str, DataFrame] = {}
    with warehouse.transaction():
        for model in MODELS:
            built[model.name], publish = _compute_model(
                model, warehouse, raw, rules, built
            )
            publish()
    return built


def gated_build(
    warehouse: Warehouse, raw: RawTables, rules: ConceptRules
) -> BuildOutcome:
    """Build and validate each model, publishing it only if no blocking check fails.

    Models downstream of a failure are skipped. Failed and skipped models keep their existing
    tables. Raw rows rejected in staging count as violations of the staging model.
    """
    rejected = {
        "stage_facts": staging.find_rejected_facts(raw.facts),
        "stage_filings": staging.find_rejected_filings(raw.filings),
    }
    return _build_with_quality_gates(warehouse, raw, rules, rejected)


def _build_with_quality_gates(
    warehouse: Warehouse,
    raw: RawTables,
    rules: ConceptRules,
    rejected: Mapping[str, DataFrame],
) -> BuildOutcome:
    built: dict[str, DataFrame] = {}

    def run_model(model: Model) -> ModelOutcome:
        if not all(parent in built for parent in model.parents):
            return ModelOutcome(model.name, "skipped")
        df, publish = _compute_model(model, warehouse, raw, rules, built)
        row_count, checks = check_model(model.name, df, raw.companies)
        violations = sum(
            check.violations for check in checks if check.severity == BLOCKING
        )
        if model.name in rejected:
            violations += rejected[model.name].count()
        if violations:
            log.error("%s failed with %d blocking violations", model.name, violations)
        else:
            publish()
            built[model.name] = df
        status = "failed" if violations else "passed"
        return ModelOutcome(model.name, status, violations, row_count, tuple(checks))

    outcomes = []
    for _, siblings in groupby(MODELS, key=lambda model: model.parents):
        outcomes += run_concurrently(
            warehouse.spark, *(partial(run_model, model) for model in siblings)
        )
    return BuildOutcome(outcomes)


def store_raw_tables(
    warehouse: Warehouse, tables: RawTables, prefix: str = ""
) -> RawTables:
    """Write the three raw tables in one transaction, prepending ``prefix`` to their names."""
    writes = [
        partial(warehouse.replace, prefix + name, df)
        for name, df in tables.by_name().items()
    ]
    with warehouse.transaction():
        return RawTables(*run_concurrently(warehouse.spark, *writes))


def quarantine_invalid_rows(
    warehouse: Warehouse, *, store_sound: bool = False
) -> tuple[RawTables, RawTables]:
    """Split the stored raw tables into valid and invalid rows, and return both.

    Invalid rows are written in full, with their rejection reasons, to ``quarantined_raw_*``. The
    raw tables are not modified, so a row is restored automatically once its company is back on
    the watch list. If ``store_sound`` is set, valid rows are also written to ``sound_raw_*``.
    """
    valid, invalid = split_raw_tables(RawTables.of(warehouse))
    steps: list[Callable[[], RawTables]] = [
        lambda: store_raw_tables(warehouse, valid, "sound_") if store_sound else valid,
        lambda: store_raw_tables(warehouse, invalid, "quarantined_"),
    ]
    with warehouse.transaction():
        return tuple(run_concurrently(warehouse.spark, *steps))


def build_from_valid_rows(warehouse: Warehouse, rules: ConceptRules) -> BuildOutcome:
    """Quarantine invalid rows, run a gated build on the rest, and store the check results."""
    valid, _ = quarantine_invalid_rows(warehouse)
    # Rows that staging would reject are already quarantined, so skip the scan that counts them.
    outcome = _build_with_quality_gates(warehouse, valid, rules, rejected={})
    store_quality_report(warehouse, outcome.checks)
    return outcome


def build_marts(warehouse: Warehouse, models: Models) -> None:
    """Write only the ratios and the ranking, skipping intermediate tables and quality checks."""
    with warehouse.transaction():
        warehouse.replace(
            "credit_ratios", scale_shuffle_partitions(models.credit_ratios)
        )
        rebuild_ranking(warehouse, models.stage_filings)


def rebuild_ranking(warehouse: Warehouse, filings: DataFrame) -> DataFrame:
    """Rebuild the full ranking from the stored ratios, since one company can affect every rank."""
    ranked = ranking.stress_ranking(warehouse.read("credit_ratios"), filings)
    return warehouse.replace("stress_ranking", ranked)


def register_model_views(
    warehouse: Warehouse, raw: RawTables, rules: ConceptRules
) -> None:
    """Register all eight models of a built warehouse as temporary views for Spark SQL."""
    views: dict[str, DataFrame] = {}
    for name, _, stored_as, _ in MODELS:
        is_table = stored_as == "table"
        views[name] = (
            warehouse.read(name) if is_table else _define_model(name, raw, rules, views)
        )
        views[name].createOrReplaceTempView(name)


def _compute_model(
    model: Model,
    warehouse: Warehouse,
    raw: RawTables,
    rules: ConceptRules,
    built: Mapping[str, DataFrame],
) -> PendingWrite:
    """Compute a model. The two expensive views are materialized because several steps read them."""
    df = _define_model(model.name, raw, rules, built)
    if model.stored_as == "table":
        return warehouse.draft(model.name, df)
    if model.name == "stage_facts":
        df = staging.with_fact_id(
            materialize_parquet_auto_partitioned(df.drop("fact_id"))
        )
    elif model.name == "quarterly_panel":
        df = materialize_parquet(df)
    return PendingWrite(df, partial(df.createOrReplaceTempView, model.name))


def _define_model(
    name: str, raw: RawTables, rules: ConceptRules, built: Mapping[str, DataFrame]
) -> DataFrame:
    match name:
        case "stage_companies":
            return staging.stage_companies(raw.companies)
        case "stage_facts":
            return staging.stage_facts(raw.facts)
        case "stage_filings":
            return staging.stage_filings(raw.filings)
        case "quarterly_balances":
            return periods.quarterly_balances(built["stage_facts"], rules)
        case "quarterly_flows":
            return periods.quarterly_flows(built["stage_facts"], rules)
        case "quarterly_panel":
            balances = built["quarterly_balances"]
            flows = built["quarterly_flows"]
            return panel.build_panel_from_models(balances, flows, rules)
        case "credit_ratios":
            return ratios.credit_ratios(
                built["quarterly_panel"], built["stage_companies"]
            )
        case "stress_ranking":
            return ranking.stress_ranking(
                built["credit_ratios"], built["stage_filings"]
            )
    raise KeyError(name)
