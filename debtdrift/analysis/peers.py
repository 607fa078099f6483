"""Compare companies with their subsector peers and the overall market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.windows import lag_sql
from debtdrift.operators.ordering import count_smaller
from debtdrift.operators.periods import duration_matches_sql
from debtdrift.operators.ranking import score_peers
from debtdrift.operators.ratios import (
    HAS_BOTH_RATIOS,
    latest_per_calendar_quarter,
    risk_level,
)
from debtdrift.sources.scratch import materialize


def compute_risk_migration(ratios: DataFrame) -> DataFrame:
    """Compute yearly counts and rates of quarter-over-quarter risk level transitions."""
    risk_levels = ratios.withColumn(
        "to_level", risk_level("debt_to_ebitda", "interest_coverage")
    )
    transitions = (
        risk_levels.selectExpr(
            "bigint(year(period_end)) as move_year",
            f"{lag_sql('to_level')} as from_level",
            "to_level",
            f"datediff(period_end, {lag_sql('period_end')}) as days",
        )
        .where(duration_matches_sql("days", 3))
        .groupBy("move_year", "from_level", "to_level")
        .agg(F.expr("count(*) as moves"))
    )
    return transitions.selectExpr(
        "*",
        "moves / sum(moves) over (partition by move_year, from_level) as move_share",
    )


def sector_leverage_trend(ratios: DataFrame) -> DataFrame:
    """Compute pooled and exact median ratios per calendar quarter, by subsector and market-wide.

    Spark's exact median buffers a whole group in one task's memory, and the market is one group.
    Selecting the median from distributed ranks gives the same value at any scale.
    """
    group_keys = ["scope", "subsector", "calendar_quarter"]
    metrics = [
        "total_debt",
        "ttm_ebitda",
        "ttm_interest",
        "debt_to_ebitda",
        "interest_coverage",
    ]
    quarters = latest_per_calendar_quarter(ratios.where(HAS_BOTH_RATIOS))
    members = materialize(
        quarters.selectExpr("cik", *group_keys[1:], *metrics)
    ).selectExpr(
        "stack(2, 'subsector', subsector, 'all', '*') as (scope, subsector)",
        "calendar_quarter",
        "cik",
        *metrics,
    )
    rank_columns = {
        "below_leverage": "debt_to_ebitda",
        "below_coverage": "interest_coverage",
    }
    return (
        count_smaller(members, rank_columns, row_id="cik", by=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) as companies"),
            F.expr("sum(total_debt) / sum(ttm_ebitda) as pooled_leverage"),
            F.expr("sum(ttm_ebitda) / sum(ttm_interest) as pooled_coverage"),
            _median_from_ranks("debt_to_ebitda", "below_leverage").alias(
                "median_leverage"
            ),
            _median_from_ranks("interest_coverage", "below_coverage").alias(
                "median_coverage"
            ),
        )
    )


def rank_sector_peers(ranked_companies: DataFrame) -> DataFrame:
    """Return each ranked company's score and rank, both within its subsector and overall."""
    scored = score_peers(
        score_peers(ranked_companies), by=["subsector"], prefix="sector"
    )
    return scored.select(
        "cik",
        "subsector",
        "peers",
        "sector_score",
        "sector_rank",
        "stress_score",
        "stress_rank",
    )


def _median_from_ranks(value_column: str, rank_column: str) -> Column:
    """Compute the median. Even with ties, the zero-based k-th value is the max with rank <= k."""
    lower = f"max({value_column}) filter (where {rank_column} <= (peers - 1) div 2)"
    upper = f"max({value_column}) filter (where {rank_column} <= peers div 2)"
    return F.expr(f"({lower} + {upper}) / 2")
