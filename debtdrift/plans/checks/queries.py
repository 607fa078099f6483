"""Failing rows and values for the violation counts in the data quality report."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from debtdrift.operators import checks, staging
from debtdrift.operators.extract import REPORT_FORMS
from debtdrift.operators.labels import SECTOR_LABELS
from debtdrift.operators.lookup import build_cik_lookup
from debtdrift.operators.models import Models
from debtdrift.operators.periods import DERIVATIONS
from debtdrift.sources.scratch import materialize
from debtdrift.sources.tables import RawTables, TableFolder

# Valid fiscal periods for a filing. Q4 is reported as the full year (FY).
FISCAL_PERIODS = ("FY", "Q1", "Q2", "Q3")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the staging models and pending loads."""
    inputs = TableFolder(spark, data_dir)
    raw = RawTables.of(inputs)
    companies = staging.stage_companies(raw.companies)
    check_specs = [
        ("stage_companies", companies, "cik"),
        ("stage_companies", companies, "ticker"),
        ("stage_facts", staging.stage_facts(raw.facts), "fact_id"),
        ("stage_filings", staging.stage_filings(raw.filings), "filing_key"),
        ("fact_loads", inputs.read("fact_loads"), "fact_key"),
        ("filing_loads", inputs.read("filing_loads"), "filing_key"),
    ]
    return _union_all(
        _with_tags(checks.check_unique(df, column), model=model, column_name=column)
        for model, df, column in check_specs
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with nulls in required columns, before and after staging."""
    inputs = TableFolder(spark, data_dir)
    facts = inputs.read("raw_facts")
    # Staging adds no nulls to these columns, so only companies with raw nulls need checking.
    cik_lookup = build_cik_lookup(
        materialize(facts.where("cik is null or val is null").select("cik"))
    )
    staged = staging.with_fact_id(staging.fact_values(cik_lookup.narrow(facts)))
    check_specs = [
        ("raw_facts", facts, ("period_end", "val", "filed"), "fact_key"),
        ("raw_filings", inputs.read("raw_filings"), ("filing_date",), "filing_key"),
        ("stage_facts", staged, ("cik", "period_end", "val"), "fact_id"),
    ]
    return _union_all(
        _with_tags(checks.check_not_null(df, columns, row_key), model=model)
        for model, df, columns, row_key in check_specs
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that appear in a model but are missing from the company table."""
    models = Models.open(spark, data_dir).staged_once()
    models_to_check = {
        "stage_facts": models.fact_values,
        "stage_filings": models.stage_filings,
        "quarterly_panel": models.quarterly_panel,
        "credit_ratios": models.credit_ratios,
    }
    orphan_dfs = (
        _with_tags(checks.check_relationship(df, models.stage_companies), model=model)
        for model, df in models_to_check.items()
    )
    # Co-partitioned union inputs share tasks, so one task would build and check all four models.
    # Repartitioning the few orphan rows gives each model its own tasks.
    return _union_all(orphans.repartition("model", "cik") for orphans in orphan_dfs)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derivations, forms, fiscal periods and subsectors outside their accepted values."""
    models = Models.open(spark, data_dir)
    raw = RawTables.of(models.source)
    check_specs = [
        ("quarterly_flows", models.quarterly_flows, "derivation", DERIVATIONS),
        ("raw_facts", raw.facts, "form", REPORT_FORMS),
        ("raw_facts", raw.facts, "fp", FISCAL_PERIODS),
        ("raw_filings", raw.filings, "form", REPORT_FORMS),
        ("raw_companies", raw.companies, "subsector", tuple(SECTOR_LABELS)),
    ]
    return _union_all(
        _with_tags(
            checks.check_accepted_values(df, column, values),
            model=model,
            column_name=column,
        )
        for model, df, column, values in check_specs
    )


def check_flow_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters with multiple values, before and after candidate selection."""
    models = Models.open(spark, data_dir).staged_once()
    models_to_check = {
        "quarter_candidates": models.quarter_candidates,
        "quarterly_flows": models.quarterly_flows,
    }
    return _union_all(
        _with_tags(checks.check_flow_grain(df), model=model)
        for model, df in models_to_check.items()
    )


def check_negative_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative reported debt values alongside the values the models use instead."""
    inputs = TableFolder(spark, data_dir)
    return checks.check_negative_debt(inputs.read("raw_facts"), inputs.rules)


def check_ratio_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters with implausible leverage or coverage."""
    return checks.check_ratio_bounds(Models.open(spark, data_dir).credit_ratios)


def check_debt_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose latest debt is missing or implausibly large."""
    return checks.check_debt_plausible(Models.open(spark, data_dir).credit_ratios)


def check_debt_method_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose debt formula changes within the trend window."""
    return checks.check_debt_method_stable(Models.open(spark, data_dir).credit_ratios)


def _with_tags(violations: DataFrame, **tags: str) -> DataFrame:
    return violations.selectExpr(
        *(f"'{value}' as {name}" for name, value in tags.items()), "*"
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
