"""Per-company ratio trends, data freshness flags and ranking eligibility."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.dates import days_between
from debtdrift.functions.windows import company_window_sql
from debtdrift.operators.ratios import HAS_BOTH_RATIOS
from debtdrift.sources.scratch import compute_in_bounded_tasks, materialize

TREND_QUARTERS = 8
DAYS_PER_YEAR = 365.25
# Ranking eligibility thresholds: minimum usable quarters, maximum window span and maximum age.
MIN_QUARTERS = 6
MAX_SPAN_DAYS = 800
MAX_AGE_DAYS = 280
# Exclude amendments: they restate earlier periods and do not indicate the latest one.
ORIGINAL_FORMS = ("10-K", "10-Q")

HAS_TREND = "quarters_in_window > 0"
IS_RANKED = "rank_status = 'ranked'"
TREND_COLUMNS = (
    "cik",
    "ticker",
    "company_name",
    "subsector",
    "quarters_in_window",
    "latest_period",
    "window_start",
    "leverage_slope_per_yr",
    "coverage_slope_per_yr",
    "latest_debt_to_ebitda",
    "first_debt_to_ebitda",
    "latest_interest_coverage",
    "first_interest_coverage",
    "latest_ebitda_method",
)
FRESHNESS_COLUMNS = (
    "latest_filed_period",
    "latest_facts_period",
    "is_sec_lag",
    "has_metric_gap",
    "is_stale",
    "days_behind_filings",
)
_RATIOS = {"leverage": "debt_to_ebitda", "coverage": "interest_coverage"}
_YEARS = f"datediff(trend_date, date'2000-01-01') / {DAYS_PER_YEAR}D"


def with_trend_date(
    ratios: DataFrame, scope: Sequence[str] = (), quarters: int = TREND_QUARTERS
) -> DataFrame:
    """Add ``trend_date``: ``period_end`` for a company's latest rows with both ratios, else null.

    Quarters without positive EBITDA have no leverage ratio, so they are excluded from the trend.
    """
    newest_first = f"{company_window_sql(scope)} desc rows unbounded preceding"
    recency_rank = f"count_if({HAS_BOTH_RATIOS}) over ({newest_first})"
    in_trend_window = f"{HAS_BOTH_RATIOS} and {recency_rank} <= {quarters}"
    return ratios.selectExpr(
        "*", f"if({in_trend_window}, period_end, null) as trend_date"
    )


def trend_slopes() -> list[Column]:
    """Return aggregates for each ratio's least-squares slope per year over the trend window."""
    return [
        F.expr(f"regr_slope({ratio}, {_YEARS}) as {name}_slope_per_yr")
        for name, ratio in _RATIOS.items()
    ]


def trend_endpoints() -> list[Column]:
    """Return aggregates for the trend window's quarter count and its first and last values."""
    return [
        F.expr("count(trend_date) as quarters_in_window"),
        F.expr("min(trend_date) as window_start"),
        F.expr("max(trend_date) as latest_period"),
        *(
            F.expr(f"min_by({ratio}, trend_date) as first_{ratio}")
            for ratio in _RATIOS.values()
        ),
        *(
            F.expr(f"max_by({ratio}, trend_date) as latest_{ratio}")
            for ratio in _RATIOS.values()
        ),
        F.expr("max_by(ebitda_method, trend_date) as latest_ebitda_method"),
    ]


def summarize_companies(
    ratios: DataFrame, scope: Sequence[str] = (), quarters: int = TREND_QUARTERS
) -> DataFrame:
    """Aggregate the ratio table to one row per company in a single pass.

    Companies with no usable quarter are retained with ``quarters_in_window`` 0, because their
    ``latest_facts_period`` still contributes to the anchor date.
    """
    summaries = (
        with_trend_date(ratios, scope, quarters)
        .groupBy(*scope, "cik")
        .agg(
            *(
                F.expr(f"any_value({c}) as {c}")
                for c in ("ticker", "company_name", "subsector")
            ),
            *trend_slopes(),
            *trend_endpoints(),
            F.expr("max(period_end) as latest_facts_period"),
        )
    )
    is_drifting = "(leverage_slope_per_yr > 0 and coverage_slope_per_yr < 0) is true"
    return summaries.selectExpr("*", f"{is_drifting} as drifting_toward_stress")


def with_previous_drift_flag(ratios: DataFrame) -> DataFrame:
    """Add ``was_drifting``: the drift flag computed from the company's preceding rows."""
    window = f"{company_window_sql(['is_usable'])} desc"
    window += f" rows between current row and {TREND_QUARTERS - 1} following"
    leverage, coverage = (
        f"regr_slope({r}, {_YEARS}) over ({window})" for r in _RATIOS.values()
    )
    drift_flag = (
        f"if(is_usable, ({leverage} > 0 and {coverage} < 0) is true, null) as drifts"
    )
    previous_flag = f"lag(drifts) ignore nulls over ({company_window_sql()})"
    return (
        ratios.selectExpr(
            "*", f"{HAS_BOTH_RATIOS} as is_usable", "period_end as trend_date"
        )
        .selectExpr("*", drift_flag)
        .selectExpr(*ratios.columns, f"ifnull({previous_flag}, false) as was_drifting")
    )


def company_trends(summaries: DataFrame) -> DataFrame:
    """Return trend slopes and endpoints for companies with at least one usable quarter."""
    return summaries.where(HAS_TREND).selectExpr(
        *TREND_COLUMNS, "drifting_toward_stress"
    )


def with_freshness(
    summaries: DataFrame, filings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add freshness flags by comparing each company's latest filed, reported and usable periods.

    ``is_sec_lag``: a report is filed but its facts are not yet published. ``has_metric_gap``:
    facts exist but the ratios cannot be computed. ``is_stale``: the ratios lag the filings.
    """
    latest_filed = (
        filings.where(f"form in {ORIGINAL_FORMS}")
        .groupBy(*scope, "cik")
        .agg(F.max("report_date").alias("latest_filed_period"))
    )
    return summaries.join(latest_filed, [*scope, "cik"], "left").withColumns(
        {
            "is_sec_lag": F.expr("(latest_filed_period > latest_facts_period) is true"),
            "has_metric_gap": F.expr("(latest_facts_period > latest_period) is true"),
            "is_stale": F.expr("(latest_filed_period > latest_period) is true"),
            "days_behind_filings": days_between("latest_period", "latest_filed_period"),
        }
    )


def freshness_flags(summaries: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the latest periods and freshness flags for companies with a usable quarter."""
    flagged = with_freshness(summaries.where(HAS_TREND), filings)
    return flagged.selectExpr("cik", "ticker", "latest_period", *FRESHNESS_COLUMNS)


def with_anchor_date(summaries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``anchor``: the latest reporting date across all companies, with or without ratios."""
    anchors = summaries.groupBy(*scope).agg(
        F.expr("max(latest_facts_period) as anchor")
    )
    if not scope:
        return summaries.withColumn("anchor", anchors.scalar())
    # Safe to broadcast: there is one row per scope value, and the caller supplies only a few.
    return summaries.join(F.broadcast(anchors), list(scope))


def rank_eligibility(
    summaries: DataFrame, scope: Sequence[str] = (), anchor: date | None = None
) -> DataFrame:
    """Filter to companies with a usable quarter and assign their ``rank_status``.

    Age is measured from ``anchor``, which defaults to the latest reporting date of any company,
    not today. Pass it explicitly to stop one far-future date from making all other companies
    ineligible. The summaries are checkpointed here, so the result is cheap to reuse.
    """
    df = materialize(compute_in_bounded_tasks(summaries))
    anchored = (
        df.withColumn("anchor", F.lit(anchor))
        if anchor
        else with_anchor_date(df, scope)
    )
    is_current = f"age_days <= {MAX_AGE_DAYS}"
    has_history = (
        f"quarters_in_window >= {MIN_QUARTERS} and span_days <= {MAX_SPAN_DAYS}"
    )
    with_durations = anchored.where(HAS_TREND).withColumns(
        {
            "age_days": days_between("latest_period", "anchor"),
            "span_days": days_between("window_start", "latest_period"),
        }
    )
    return with_durations.selectExpr(
        "*",
        f"{is_current} as is_current",
        f"{is_current} and {has_history} as has_enough_history",
        f"if({is_current}, if({has_history}, 'ranked', 'insufficient_history'), 'not_current')"
        " as rank_status",
    )


def company_statuses(
    ratios: DataFrame,
    filings: DataFrame,
    scope: Sequence[str] = (),
    anchor: date | None = None,
) -> DataFrame:
    """Combine trend, freshness and eligibility: all ranking columns except score and rank."""
    summaries = with_freshness(summarize_companies(ratios, scope), filings, scope)
    return rank_eligibility(summaries, scope, anchor)
