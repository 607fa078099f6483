"""Data quality diagnostics that explain missing metrics and validate derived ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.dates import days_between
from debtdrift.functions.numbers import ratio
from debtdrift.functions.windows import company_window_sql
from debtdrift.operators import income, periods
from debtdrift.operators.audit import MONEY_TOLERANCE
from debtdrift.operators.debt import REJECTED_DEBT
from debtdrift.operators.ratios import (
    HAS_BOTH_RATIOS,
    MAX_TRAILING_SPAN_DAYS,
    trailing_span_sql,
    trailing_sum,
)
from debtdrift.operators.staging import FACT_GRAIN, with_fact_id
from debtdrift.operators.trends import ORIGINAL_FORMS
from debtdrift.sources.rules import ConceptRules

# Quarters reconcile if their sum is within $1 of the annual value. The extra $0.0001 prevents
# floating-point summation order from affecting the result when the difference is exactly $1.
RECONCILIATION_TOLERANCE = 1.0001


def find_filings_without_facts(filings: DataFrame, raw_facts: DataFrame) -> DataFrame:
    """Return original filings with no loaded facts, and their age relative to the latest filing."""
    with_facts = raw_facts.select("cik", "accn").distinct()
    latest_filing_date = filings.agg(F.max("filing_date")).scalar()
    return (
        filings.where(f"form in {ORIGINAL_FORMS}")
        .join(with_facts, ["cik", "accn"], "left_anti")
        .select("filing_key", "cik", "accn", "form", "filing_date", "report_date")
        .withColumn("days_waiting", days_between("filing_date", latest_filing_date))
    )


def diagnose_missing_ratios(ratios: DataFrame) -> DataFrame:
    """Return the first failing input check for each quarter with a missing ratio."""
    causes = {
        "short_history": "span_days is null",
        "broken_window": f"span_days > {MAX_TRAILING_SPAN_DAYS}",
        "missing_ebitda": "ttm_ebitda is null",
        "nonpositive_ebitda": "ttm_ebitda <= 0",
        "debt_rejected": f"debt_method = '{REJECTED_DEBT}'",
        "missing_debt": "total_debt is null",
        "missing_interest": "ttm_interest is null",
        "nonpositive_interest": "true",
    }
    cases = " ".join(
        f"when {condition} then '{cause}'" for cause, condition in causes.items()
    )
    running_window = f"{company_window_sql()} rows unbounded preceding"
    return (
        ratios.selectExpr(
            "*",
            f"{trailing_span_sql()} as span_days",
            f"max(if({HAS_BOTH_RATIOS}, period_end, null)) over ({running_window}) as last_usable_period",
        )
        .where(f"not {HAS_BOTH_RATIOS}")
        .withColumn("cause", F.expr(f"case {cases} end"))
        .select("quarter_id", "cik", "period_end", "cause", "last_usable_period")
    )


def annual_reconciliation(
    facts: DataFrame, flows: DataFrame, rules: ConceptRules
) -> DataFrame:
    """Reconcile each reported annual value with the sum of the quarters ending in its period.

    Each annual period is exploded into the calendar years it overlaps, which turns the range join
    into an equi-join with only a few quarters per join key.
    """
    annual_facts = (
        facts.where(periods.is_flow(rules))
        .where(
            f"{periods.duration_matches_sql('duration_days', 12)} and val is not null"
        )
        .selectExpr(
            *FACT_GRAIN,
            "val as annual_val",
            "explode_outer(sequence(year(period_start), year(period_end))) as calendar_year",
        )
    )
    quarters = flows.where("val is not null").selectExpr(
        "struct(cik, concept, period_end, val) as part"
    )
    join_condition = F.expr(
        "cik = part.cik and concept = part.concept and calendar_year = year(part.period_end)"
        " and part.period_end >= period_start and part.period_end <= period_end"
    )
    totals = (
        annual_facts.join(quarters, join_condition, "left")
        .groupBy(*FACT_GRAIN, "annual_val")
        .agg(
            F.expr("count(part.val) as n_quarters"),
            F.expr("sum(part.val) as quarter_sum"),
        )
    )
    status = f"""case when n_quarters < 4 then 'incomplete' when n_quarters > 4 then 'overlapping'
        when abs(quarter_sum - annual_val) <= {RECONCILIATION_TOLERANCE} then 'matches'
        else 'differs' end as status"""
    return with_fact_id(totals).drop("period_start").selectExpr("*", status)


def compute_ebitda_adjustment_impact(
    panel: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return quarters whose leverage would differ without the impairment and gain adjustments."""
    trailing = panel.withColumn(
        "plain_ebitda", income.ebitda(adjusted=False)
    ).withColumns(
        {
            "ttm_ebitda": trailing_sum("ebitda"),
            "plain_ttm_ebitda": trailing_sum("plain_ebitda"),
        }
    )
    return (
        trailing.where(f"abs(ttm_ebitda - plain_ttm_ebitda) > {MONEY_TOLERANCE}D")
        .join(companies.select("cik").distinct(), "cik")
        .select(
            "quarter_id",
            "cik",
            "period_end",
            "ttm_ebitda",
            "plain_ttm_ebitda",
            ratio("total_debt", "ttm_ebitda").alias("debt_to_ebitda"),
            ratio("total_debt", "plain_ttm_ebitda").alias("plain_debt_to_ebitda"),
        )
    )
