"""Filter, order and count companies for each dashboard selection.

Selections are treated as configuration and compiled to literal predicates, so any number of them
can be evaluated in a single pass over the companies, without a join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import parse_decimal_or_zero
from debtdrift.functions.text import matches_pattern
from debtdrift.operators.labels import AWAITING_DATA, DRIFTING
from debtdrift.operators.ordering import with_position
from debtdrift.operators.trends import IS_RANKED
from debtdrift.sources.scratch import materialize
from debtdrift.sources.settings import create_literal_df, read_settings

# Values the dashboard sends when a filter is unset.
UNSET_PATTERNS = (None, "", "undefined", "null")
_PATTERN_COLUMNS = ("sector", "data_status", "trend")


class Selection(NamedTuple):
    """A set of dashboard filter values. Patterns support the ``%`` and ``_`` wildcards."""

    filter_id: int = 0
    sector: str | None = None
    data_status: str | None = None
    trend: str | None = None
    min_score: float = 0.0

    def admits(self) -> Column:
        """Return a predicate matching labelled company rows that pass all four filters."""
        predicate = F.col("stress_score") >= self.min_score
        for column in _PATTERN_COLUMNS:
            pattern = getattr(self, column)
            if pattern not in UNSET_PATTERNS:
                predicate &= matches_pattern(column, pattern)
        return predicate


def read_selections(report_filters: DataFrame) -> list[Selection]:
    """Parse raw dashboard filters into selections. The minimum score may be arbitrary text."""
    typed = report_filters.select(
        "filter_id", *_PATTERN_COLUMNS, parse_decimal_or_zero("min_score")
    )
    return [Selection(*row) for row in read_settings(typed, "dashboard selections")]


def filter_ranking(companies: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Return one row per company and matching selection (``filter_id``). Ranks are unchanged."""
    matching_ids = F.array(
        *(F.when(selection.admits(), selection.filter_id) for selection in selections)
    )
    # A plain explode would make Spark re-evaluate all predicates to check for an empty array.
    exploded = companies.withColumn(
        "filter_id", F.explode_outer(matching_ids.cast("array<bigint>"))
    )
    return exploded.where("filter_id is not null")


def build_ranking_table(filtered: DataFrame) -> DataFrame:
    """Build the ranking table for each selection, numbered by rank with unranked companies last."""
    display_cols = (
        "stress_rank",
        "company_name",
        "sector",
        "trend",
        "risk_level",
        "stress_score",
        "leverage_path",
        "coverage_path",
        "data_status",
    )
    order_by = [
        "isnull(stress_rank)",
        "stress_rank",
        "isnull(company_name)",
        "company_name",
        "cik",
    ]
    ranking = materialize(filtered.selectExpr("filter_id", "cik", *display_cols))
    numbered = with_position(ranking, order_by, row_id="cik", by=["filter_id"])
    return numbered.selectExpr("filter_id", "cik", "position", *display_cols)


def selection_summary(
    filtered: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Return summary counts for each selection, with zeros if it matches no companies."""
    conditions = {
        "shown": "true",
        "ranked": "isnotnull(stress_rank)",
        "drifting": f"trend = '{DRIFTING}'",
        "high_risk": "risk_level = 'High'",
        "awaiting": f"data_status = '{AWAITING_DATA}'",
    }
    filter_ids = [(selection.filter_id,) for selection in selections]
    filter_ids_df = create_literal_df(
        filtered.sparkSession, filter_ids, "filter_id bigint"
    )
    flags = filtered.selectExpr(
        "filter_id", *(f"{sql} as {name}" for name, sql in conditions.items())
    )
    return (
        flags.unionByName(filter_ids_df, allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def build_change_scatter(filtered: DataFrame) -> DataFrame:
    """Return leverage change vs. coverage change for the ranked companies in each selection."""
    return filtered.where(IS_RANKED).select(
        "filter_id", "cik", "company_name", "sector", "lev_change", "cov_change"
    )
