"""Compute stress scores and ranks by comparing each company's trend with its peers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import share_of_others, round_to_tenths
from debtdrift.operators import trends
from debtdrift.operators.ordering import count_smaller

RANKING_COLUMNS = (
    *trends.TREND_COLUMNS,
    *trends.FRESHNESS_COLUMNS,
    "is_current",
    "has_enough_history",
    "drifting_toward_stress",
    "rank_status",
    "stress_score",
    "stress_rank",
)
# The ranking columns that most consumers need.
RANKING_SUMMARY_COLUMNS = (
    "cik",
    "latest_period",
    "latest_debt_to_ebitda",
    "latest_interest_coverage",
    "is_stale",
    "drifting_toward_stress",
    "rank_status",
    "stress_score",
    "stress_rank",
)


def score_peers(
    companies: DataFrame, by: Sequence[str] = (), prefix: str = "stress"
) -> DataFrame:
    """Add ``<prefix>_score``, ``<prefix>_rank`` and ``peers`` for each group's eligible companies.

    The score (0 to 100) averages the share of peers with a lower leverage slope and the share
    with a higher coverage slope. Ranks use the unrounded score, and ties get the same rank.
    Ineligible companies get nulls and do not affect other scores or ranks.
    """
    slope_ranks = count_smaller(
        companies,
        {
            "_by_leverage": f"if({trends.IS_RANKED}, leverage_slope_per_yr, null)",
            "_by_coverage": f"if({trends.IS_RANKED}, -coverage_slope_per_yr, null)",
        },
        row_id="cik",
        by=by,
    )
    raw_score = share_of_others("_by_leverage", "peers") + share_of_others(
        "_by_coverage", "peers"
    )
    ranked = count_smaller(
        slope_ranks.withColumn("_stress", raw_score),
        {"_ahead": "-_stress"},
        row_id="cik",
        by=by,
    )
    return ranked.withColumns(
        {
            f"{prefix}_score": round_to_tenths(F.expr("100 * _stress / 2")),
            f"{prefix}_rank": F.expr("_ahead + 1"),
        }
    ).drop("_by_leverage", "_by_coverage", "_stress", "_ahead")


def stress_ranking(
    ratios: DataFrame,
    filings: DataFrame,
    scope: Sequence[str] = (),
    anchor_date: date | None = None,
) -> DataFrame:
    """Return trend, freshness, eligibility, score and rank per company with a usable quarter."""
    companies = trends.company_statuses(ratios, filings, scope, anchor_date)
    return score_peers(companies, scope).selectExpr(*scope, *RANKING_COLUMNS)
