"""Analytical queries computed directly from the input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from debtdrift.analysis import (
    alerts,
    backfill,
    chains,
    concepts,
    covenants,
    diagnostics,
    early_signs,
    families,
    history,
    lineage,
    market_index,
    peers,
    quantiles,
)
from debtdrift.operators import staging
from debtdrift.operators.models import Models
from debtdrift.sources.documents import read_documents
from debtdrift.sources.scratch import compute_in_bounded_tasks
from debtdrift.sources.tables import RawTables, TableFolder

BACKFILL_DATES = (
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
    date(2026, 3, 31),
    date(2026, 6, 30),
    date(2026, 9, 30),
)


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of each fact with its effective date ranges."""
    raw_facts = TableFolder(spark, data_dir).read("raw_facts")
    return history.restatement_history(staging.fact_versions(raw_facts))


def debt_method_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a company's debt formula and the accompanying change in debt."""
    return history.detect_debt_method_changes(
        Models.open(spark, data_dir).selected_debt
    )


def ranking_backfill(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Compute point-in-time rankings using only the data filed as of each date."""
    inputs = TableFolder(spark, data_dir)
    return backfill.ranking_backfill(RawTables.of(inputs), inputs.rules, dates)


def drift_backtest(
    spark: SparkSession, data_dir: str, *, start: date = BACKFILL_DATES[0]
) -> DataFrame:
    """Backtest whether companies flagged as drifting at ``start`` reached high risk more often."""
    inputs = TableFolder(spark, data_dir)
    return backfill.drift_backtest(RawTables.of(inputs), inputs.rules, start)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter transitions between risk levels, by year."""
    return peers.compute_risk_migration(Models.open(spark, data_dir).credit_ratios)


def sector_leverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly pooled and median leverage and coverage, by subsector and market-wide."""
    return peers.sector_leverage_trend(Models.open(spark, data_dir).credit_ratios)


def sector_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ranked company within its subsector and overall."""
    return peers.rank_sector_peers(Models.open(spark, data_dir).ranked_companies)


def filings_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that have no matching facts."""
    inputs = TableFolder(spark, data_dir)
    filings = staging.stage_filings(inputs.read("raw_filings"))
    return diagnostics.find_filings_without_facts(filings, inputs.read("raw_facts"))


def metric_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the input responsible for each quarter with a missing ratio."""
    return diagnostics.diagnose_missing_ratios(
        Models.open(spark, data_dir).credit_ratios
    )


def annual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of quarterly values against each reported annual total."""
    models = Models.open(spark, data_dir).staged_once()
    return compute_in_bounded_tasks(
        diagnostics.annual_reconciliation(
            models.fact_values, models.quarterly_flows, models.rules
        )
    )


def ebitda_adjustment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where leaving impairments and gains on sales in EBITDA would distort leverage."""
    models = Models.open(spark, data_dir)
    return diagnostics.compute_ebitda_adjustment_impact(
        models.quarterly_panel, models.stage_companies
    )


def concept_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every concept and unit in the fact documents and whether it is extracted."""
    inputs = TableFolder(spark, data_dir)
    return concepts.concept_census(read_documents(inputs, "fact_docs"), inputs.rules)


def approx_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and filing counts per concept, by year and overall."""
    return concepts.approx_tag_usage(TableFolder(spark, data_dir).read("raw_facts"))


def approx_stress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranked company's stress score to within half a point, without sorting."""
    return quantiles.approx_stress_score(Models.open(spark, data_dir).ranked_companies)


def approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate benchmark quantiles of leverage and coverage per subsector and year."""
    return quantiles.approx_peer_quantiles(Models.open(spark, data_dir).credit_ratios)


def filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into corporate families linked by shared filings or reassigned tickers."""
    inputs = TableFolder(spark, data_dir)
    return families.filer_groups(
        inputs.read("raw_filings"), inputs.read("raw_companies")
    )


def chained_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing quarters by chaining multiple reported periods."""
    models = Models.open(spark, data_dir)
    return chains.recover_missing_quarters(models.fact_values, models.rules)


def market_leverage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market leverage index that controls for company entries and exits."""
    return market_index.compute_market_leverage_index(
        Models.open(spark, data_dir).credit_ratios
    )


def covenant_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's covenant headroom and projected time to breach."""
    models = Models.open(spark, data_dir)
    return covenants.compute_covenant_headroom(
        models.company_trends, models.source.read("covenants")
    )


def covenant_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covenant breach episodes with duration, severity, end and any prior drift warning."""
    models = Models.open(spark, data_dir)
    return covenants.covenant_breaches(
        models.credit_ratios, models.source.read("covenants")
    )


def ratio_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace debt, trailing EBITDA and trailing interest to their source facts, with signs."""
    models = Models.open(spark, data_dir)
    return lineage.ratio_lineage(
        models.stage_facts, models.stage_companies, models.rules
    )


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods first reported after the filing deadline, with each late streak's length."""
    filings = staging.stage_filings(TableFolder(spark, data_dir).read("raw_filings"))
    return early_signs.find_late_filings(filings)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters whose risk level differs between current and originally filed values."""
    inputs = TableFolder(spark, data_dir)
    return early_signs.restatement_impact(RawTables.of(inputs), inputs.rules)


def new_freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that become stale or up to date once the pending loads are applied."""
    inputs = TableFolder(spark, data_dir)
    return alerts.detect_freshness_changes(
        RawTables.of(inputs),
        inputs.read("fact_loads"),
        inputs.read("filing_loads"),
        inputs.rules,
    )
