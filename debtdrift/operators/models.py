"""The pipeline from raw tables to the ranking, as lazily composed DataFrames."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from debtdrift.operators import (
    debt,
    income,
    panel,
    periods,
    ranking,
    ratios,
    staging,
    trends,
)
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.scratch import materialize_parquet_auto_partitioned
from debtdrift.sources.tables import TableFolder, TableSource


class Models:
    """All models derived from one set of raw tables, with no intermediate materialization.

    Up to the company trends, each model needs one scan of the facts and two shuffles: one to
    resolve restatements, and one to partition the narrow, deduplicated rows by company.
    """

    def __init__(self, source: TableSource, rules: ConceptRules):
        self.source = source
        self.rules = rules
        self.stored_rows = 0

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the models from the raw tables and concept rules in ``data_dir``."""
        source = TableFolder(spark, data_dir)
        return cls(source, source.rules)

    def staged_once(self) -> Self:
        """Return a copy backed by materialized fact values, for plans that use several models.

        The materialized table is narrow and sorted, so its file size is a poor estimate of task
        memory. Shuffles by company are sized from its row count instead.
        """
        models = type(self)(self.source, self.rules)
        models.fact_values = materialize_parquet_auto_partitioned(self.fact_values)
        models.stored_rows = models.fact_values.count()
        return models

    @cached_property
    def stage_companies(self) -> DataFrame:
        return staging.stage_companies(self.source.read("raw_companies"))

    @cached_property
    def stage_filings(self) -> DataFrame:
        return staging.stage_filings(self.source.read("raw_filings"))

    @cached_property
    def stage_facts(self) -> DataFrame:
        return staging.stage_facts(self.source.read("raw_facts"))

    @cached_property
    def fact_values(self) -> DataFrame:
        return staging.fact_values(self.source.read("raw_facts"))

    @cached_property
    def quarterly_balances(self) -> DataFrame:
        return periods.quarterly_balances(self.fact_values, self.rules)

    @cached_property
    def quarter_candidates(self) -> DataFrame:
        return periods.quarter_candidates(
            self.fact_values, self.rules, row_count=self.stored_rows
        )

    @cached_property
    def quarterly_flows(self) -> DataFrame:
        return periods.quarterly_flows(
            self.fact_values, self.rules, row_count=self.stored_rows
        )

    @cached_property
    def balance_sheet_wide(self) -> DataFrame:
        return debt.balance_sheet_wide(self.quarterly_balances, self.rules)

    @cached_property
    def selected_debt(self) -> DataFrame:
        return debt.resolve_total_debt(self.balance_sheet_wide).select(
            "cik", "period_end", "total_assets", "debt_raw", "total_debt", "debt_method"
        )

    @cached_property
    def flow_measures(self) -> DataFrame:
        return income.flow_measures(self.quarterly_flows, self.rules)

    @cached_property
    def quarterly_panel(self) -> DataFrame:
        values = periods.compute_quarterly_values(
            self.fact_values, self.rules, row_count=self.stored_rows
        )
        return panel.quarterly_panel(values, self.rules)

    @cached_property
    def credit_ratios(self) -> DataFrame:
        return ratios.compute_ratios_from_facts(
            self.fact_values,
            self.stage_companies,
            self.rules,
            row_count=self.stored_rows,
        )

    @cached_property
    def company_summaries(self) -> DataFrame:
        return trends.summarize_companies(self.credit_ratios)

    @cached_property
    def company_trends(self) -> DataFrame:
        return trends.company_trends(self.company_summaries)

    @cached_property
    def freshness_flags(self) -> DataFrame:
        return trends.freshness_flags(self.company_summaries, self.stage_filings)

    @cached_property
    def rank_eligibility(self) -> DataFrame:
        return trends.rank_eligibility(self.company_summaries)

    @cached_property
    def ranked_companies(self) -> DataFrame:
        return self.rank_eligibility.where(trends.IS_RANKED)

    @cached_property
    def company_statuses(self) -> DataFrame:
        return trends.company_statuses(self.credit_ratios, self.stage_filings)

    @cached_property
    def stress_ranking(self) -> DataFrame:
        return ranking.stress_ranking(self.credit_ratios, self.stage_filings)
