"""Early warning indicators not captured by the score: late filings and restated risk levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.windows import company_window_sql
from debtdrift.operators import ratios, staging
from debtdrift.operators.staging import FACT_GRAIN, VERSION_ORDER
from debtdrift.operators.trends import ORIGINAL_FORMS
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.sizing import spread
from debtdrift.sources.tables import RawTables

# Filing deadlines in days after period end for the smallest filers, who get the most time.
ANNUAL_DEADLINE_DAYS = 90
QUARTERLY_DEADLINE_DAYS = 45


def find_late_filings(filings: DataFrame) -> DataFrame:
    """Return periods whose first filing was late; ``streak`` counts consecutive late filings.

    Deadlines use calendar days, with no grace period for weekends or late filing notifications.
    """
    deadline = (
        f"if(first.form = '10-K', {ANNUAL_DEADLINE_DAYS}, {QUARTERLY_DEADLINE_DAYS})"
    )
    over_clause = f"over ({company_window_sql()} rows unbounded preceding)"
    return (
        filings.where(f"form in {ORIGINAL_FORMS} and report_date is not null")
        .groupBy("cik", F.expr("report_date as period_end"))
        .agg(F.expr("min(struct(filing_date, form)) as first"))
        .selectExpr(
            "cik",
            "period_end",
            "first.*",
            f"bigint(datediff(first.filing_date, period_end) - {deadline}) as days_late",
            f"count(*) {over_clause} as report_no",
        )
        .selectExpr(
            "*",
            f"report_no - max(if(days_late > 0, 0, report_no)) {over_clause} as streak",
        )
        .where("days_late > 0")
        .drop("report_no")
    )


def restatement_impact(raw: RawTables, rules: ConceptRules) -> DataFrame:
    """Return quarters whose risk level differs between originally filed and latest values.

    One aggregation selects the first and last version of each fact. Both sets of ratios are then
    computed in a single pass, scoped by ``is_restated``.
    """
    scope = ["is_restated"]
    version = f"struct({', '.join(VERSION_ORDER)}, val)"
    first_and_last_values = (
        staging.fact_versions(raw.facts)
        .groupBy(*FACT_GRAIN)
        .agg(
            F.expr(f"min({version}).val as first_val"),
            F.expr(f"max({version}).val as last_val"),
        )
    )
    facts = spread(first_and_last_values, "cik", copies=2).selectExpr(
        *FACT_GRAIN,
        staging.DURATION_DAYS,
        "stack(2, false, first_val, true, last_val) as (is_restated, val)",
    )
    companies = staging.stage_companies(raw.companies)
    quarters = ratios.compute_ratios_from_facts(
        facts, companies, rules, scope, copies=2
    )
    agg_exprs = [
        F.expr(f"{agg_func}({column}, is_restated) as {prefix}{column}")
        for agg_func, prefix in (("min_by", "original_"), ("max_by", ""))
        for column in ("debt_to_ebitda", "interest_coverage", "risk_level")
    ]
    return (
        quarters.withColumn(
            "risk_level", ratios.risk_level("debt_to_ebitda", "interest_coverage")
        )
        .groupBy("cik", "period_end")
        .agg(*agg_exprs)
        .where("original_risk_level != risk_level")
    )
