"""Compute trailing-twelve-month (TTM) leverage, interest coverage and risk levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import ratio
from debtdrift.functions.windows import lag_sql
from debtdrift.operators.panel import quarterly_panel
from debtdrift.operators.periods import compute_quarterly_values
from debtdrift.operators.staging import select_primary_listings
from debtdrift.sources.rules import ConceptRules

# Maximum days between the first and last of four reporting dates for them to count as a year.
MAX_TRAILING_SPAN_DAYS = 290
# Risk levels, worst first: leverage at or above the first bound, or coverage below the second.
RISK_THRESHOLDS = {"High": (8, 2.5), "Elevated": (6, 4)}
LOWEST_RISK = "Moderate"
UNKNOWN_RISK = "n/a"

HAS_BOTH_RATIOS = "(isnotnull(debt_to_ebitda) and isnotnull(interest_coverage))"
RATIO_COLUMNS = (
    "quarter_id",
    "cik",
    "ticker",
    "company_name",
    "subsector",
    "period_end",
    "total_assets",
    "cash",
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
    "interest_expense",
    "ttm_ebitda",
    "ttm_interest",
    "debt_to_ebitda",
    "interest_coverage",
)


def trailing_span_sql(scope: Sequence[str] = ()) -> str:
    """Return SQL for the days spanned by a row and the three before it; null with fewer rows."""
    return f"datediff(period_end, {lag_sql('period_end', 3, scope)})"


def trailing_sum(column: str, scope: Sequence[str] = ()) -> Column:
    """Return the TTM sum of a column, or null if any quarter or value is missing."""
    sum_sql = " + ".join(
        [*(lag_sql(column, offset, scope) for offset in (3, 2, 1)), column]
    )
    return F.expr(
        f"if({trailing_span_sql(scope)} <= {MAX_TRAILING_SPAN_DAYS}, {sum_sql}, null)"
    )


def credit_ratios(
    panel: DataFrame, companies: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return panel rows for known companies, with TTM sums, leverage and coverage."""
    ratios = panel.withColumns(
        {
            "ttm_ebitda": trailing_sum("ebitda", scope),
            "ttm_interest": trailing_sum("interest_expense", scope),
        }
    ).withColumns(
        {
            "debt_to_ebitda": ratio("total_debt", "ttm_ebitda"),
            "interest_coverage": ratio("ttm_ebitda", "ttm_interest"),
        }
    )
    return ratios.join(select_primary_listings(companies), "cik").selectExpr(
        *scope, *RATIO_COLUMNS
    )


def compute_ratios_from_facts(
    facts: DataFrame,
    companies: DataFrame,
    rules: ConceptRules,
    scope: Sequence[str] = (),
    copies: int = 1,
    row_count: int = 0,
) -> DataFrame:
    """Compute `credit_ratios` directly from staged facts. Skips revenues, which no ratio uses."""
    ratio_rules = rules.without("revenues")
    values = compute_quarterly_values(facts, ratio_rules, scope, copies, row_count)
    return credit_ratios(quarterly_panel(values, ratio_rules, scope), companies, scope)


def risk_level(leverage: str, coverage: str) -> Column:
    """Classify risk from leverage and coverage, returning ``n/a`` if either is null."""
    level_cases = " ".join(
        f"when {leverage} >= {max_leverage} or {coverage} < {min_coverage} then '{level}'"
        for level, (max_leverage, min_coverage) in RISK_THRESHOLDS.items()
    )
    null_case = f"when isnull({leverage}) or isnull({coverage}) then '{UNKNOWN_RISK}'"
    return F.expr(f"case {null_case} {level_cases} else '{LOWEST_RISK}' end")


def latest_per_calendar_quarter(ratios: DataFrame) -> DataFrame:
    """Keep the latest row per company and quarter, adding its start date as ``calendar_quarter``."""
    next_quarter_sql = f"trunc({lag_sql('period_end', -1)}, 'quarter')"
    with_quarters = ratios.selectExpr(
        "*",
        "trunc(period_end, 'quarter') as calendar_quarter",
        f"{next_quarter_sql} as _following",
    )
    return with_quarters.where("_following is distinct from calendar_quarter").drop(
        "_following"
    )
