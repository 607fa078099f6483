"""Dashboard queries computed directly from the raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from debtdrift.operators import labels, reports, selections, trends
from debtdrift.operators.models import Models
from debtdrift.sources.scratch import materialize_parquet
from debtdrift.sources.tables import TableFolder

# A fixed timestamp keeps the snapshot metadata deterministic; None uses the current time.
EXPORT_TIME = datetime(2026, 12, 5, 6, tzinfo=UTC)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's display name, sector label and EBITDA basis description."""
    basket = TableFolder(spark, data_dir).read("basket")
    labelled = labels.with_display_labels(
        Models.open(spark, data_dir).company_trends, basket
    )
    return labelled.select("cik", "ticker", "company_name", "sector", "ebitda_basis")


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's risk level, trend, data status and status reason."""
    labelled = labels.with_status_labels(Models.open(spark, data_dir).company_statuses)
    return labelled.select(
        "cik", "risk_level", "trend", "data_status", "reason_code", "reason"
    )


def freshness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale companies, in total and by cause."""
    return reports.freshness_summary(Models.open(spark, data_dir).freshness_flags)


def snapshot_meta(
    spark: SparkSession, data_dir: str, *, exported_at: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return snapshot metadata: export time, latest period and row counts."""
    ratios = materialize_parquet(Models.open(spark, data_dir).credit_ratios)
    companies = trends.company_trends(trends.summarize_companies(ratios))
    return reports.snapshot_meta(
        companies, reports.filter_recent_ratios(ratios), exported_at
    )


def filtered_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered ranking table for each saved dashboard selection."""
    return selections.build_ranking_table(_apply_saved_selections(spark, data_dir)[0])


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for each saved dashboard selection."""
    return selections.selection_summary(*_apply_saved_selections(spark, data_dir))


def change_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of leverage change vs. coverage change for each saved selection."""
    return selections.build_change_scatter(_apply_saved_selections(spark, data_dir)[0])


def picker_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's sector and company pickers."""
    return reports.build_picker_lists(display_labels(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down leverage and coverage time series for each company in the picker."""
    return reports.get_company_history(Models.open(spark, data_dir).credit_ratios)


def data_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that are unranked or awaiting data, with the reason."""
    return reports.build_data_status_report(_load_dashboard_companies(spark, data_dir))


def _load_dashboard_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    basket = TableFolder(spark, data_dir).read("basket")
    return labels.build_dashboard_companies(
        Models.open(spark, data_dir).stress_ranking, basket
    )


def _apply_saved_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[selections.Selection]]:
    filters = selections.read_selections(
        TableFolder(spark, data_dir).read("report_filters")
    )
    return (
        selections.filter_ranking(_load_dashboard_companies(spark, data_dir), filters),
        filters,
    )
