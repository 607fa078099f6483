"""Queries that compute each model directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from debtdrift.jobs.runs import report_rejects
from debtdrift.operators import debt, staging
from debtdrift.operators.models import Models
from debtdrift.sources.scratch import compute_in_bounded_tasks
from debtdrift.sources.tables import TableFolder


def stage_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company table with columns renamed for downstream models."""
    return staging.stage_companies(TableFolder(spark, data_dir).read("raw_companies"))


def stage_filings(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return filings with parsed dates. Report rows with invalid dates, or raise if ``strict``."""
    raw = TableFolder(spark, data_dir).read("raw_filings")
    report_rejects(
        staging.find_rejected_filings(raw),
        "filings without a valid date",
        strict=strict,
    )
    return staging.stage_filings(raw)


def stage_facts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each fact's latest version. Report rows with invalid dates, or raise if ``strict``."""
    raw = TableFolder(spark, data_dir).read("raw_facts")
    report_rejects(
        staging.find_rejected_facts(raw), "facts without valid dates", strict=strict
    )
    # Recomputing fact_id is cheaper than materializing it.
    return staging.with_fact_id(
        compute_in_bounded_tasks(staging.stage_facts(raw).drop("fact_id"))
    )


def quarterly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable balance sheet values per company and date."""
    return Models.open(spark, data_dir).quarterly_balances


def quarter_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate quarterly values, reported or derived by differencing two totals."""
    return Models.open(spark, data_dir).quarter_candidates


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per company, flow concept and quarter, preferring reported over derived."""
    return Models.open(spark, data_dir).quarterly_flows


def balance_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot balances to one row per company and date, forward-filling senior notes."""
    return Models.open(spark, data_dir).balance_sheet_wide


def debt_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ten debt formulas at each balance sheet date."""
    return debt.compute_debt_candidates(Models.open(spark, data_dir).balance_sheet_wide)


def selected_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select total debt per reporting date: the largest candidate, unless implausibly small."""
    return Models.open(spark, data_dir).selected_debt


def flow_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine income measures per company and quarter."""
    return Models.open(spark, data_dir).flow_measures


def quarterly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances, debt, income and EBITDA per company and reporting date."""
    return Models.open(spark, data_dir).quarterly_panel


def credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing leverage and interest coverage per watch list company and reporting date."""
    return Models.open(spark, data_dir).credit_ratios


def company_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leverage and coverage slopes over each company's last eight usable quarters."""
    return Models.open(spark, data_dir).company_trends


def freshness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each company's ratios lag its filings, and why."""
    return Models.open(spark, data_dir).freshness_flags


def rank_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which companies have enough recent history to be ranked."""
    return Models.open(spark, data_dir).rank_eligibility.select(
        "cik",
        "anchor",
        "age_days",
        "span_days",
        "is_current",
        "has_enough_history",
        "rank_status",
    )


def stress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank companies by how quickly leverage is rising and coverage is falling."""
    return Models.open(spark, data_dir).stress_ranking
