"""Data quality checks for a build (27 blocking, 4 warnings), run in few passes over each model."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators import checks
from debtdrift.operators.periods import DERIVATIONS

BLOCKING = "error"
WARNING = "warn"


class Check(NamedTuple):
    """A data quality check. ``offends`` is a SQL predicate or function that selects violations."""

    name: str
    offends: str | Callable[[DataFrame], DataFrame]
    severity: str = BLOCKING


def _not_null_checks(*columns: str) -> list[Check]:
    return [Check(f"not_null:{column}", f"{column} is null") for column in columns]


def _key(
    column: str, find_duplicates: Callable[..., DataFrame] = checks.check_unique
) -> list[Check]:
    unique_check = Check(f"unique:{column}", partial(find_duplicates, column=column))
    return [unique_check, *_not_null_checks(column)]


# Only counts rows whose cik is missing from the company table.
_COMPANY_FOREIGN_KEY_CHECK = Check("relationship:cik", "cik is not null")

MODEL_CHECKS = {
    "stage_companies": [*_key("cik"), *_key("ticker")],
    "stage_facts": [
        *_key("fact_id", checks.check_unique_long_key),
        *_not_null_checks("cik", "period_end", "val"),
        _COMPANY_FOREIGN_KEY_CHECK,
    ],
    "stage_filings": [*_key("filing_key"), _COMPANY_FOREIGN_KEY_CHECK],
    "quarterly_balances": [],
    "quarterly_flows": [
        Check(
            "accepted_values:derivation",
            partial(
                checks.check_accepted_values, column="derivation", accepted=DERIVATIONS
            ),
        ),
        Check(
            "grain", partial(checks.check_grain, key=("cik", "concept", "period_end"))
        ),
    ],
    "quarterly_panel": [
        *_key("quarter_id"),
        *_not_null_checks("cik", "period_end"),
        _COMPANY_FOREIGN_KEY_CHECK,
    ],
    "credit_ratios": [
        *_key("quarter_id"),
        *_not_null_checks("cik"),
        _COMPANY_FOREIGN_KEY_CHECK,
        Check("no_negative_debt", "total_debt < 0"),
        Check("check_ratio_bounds", checks.RATIOS_OUT_OF_BOUNDS, WARNING),
        Check("check_debt_plausible", checks.check_debt_plausible, WARNING),
        Check("check_debt_method_stable", checks.check_debt_method_stable, WARNING),
    ],
    "stress_ranking": [*_key("cik"), Check("freshness_report", "is_stale", WARNING)],
}


def count_violations(model: str, df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``(name, n)`` for the model's ``row_count`` and each check, omitting zero counts.

    All row-level checks share one aggregation by company, so only the aggregated counts need to
    be joined to the company table.
    """
    row_checks = [
        check for check in MODEL_CHECKS[model] if isinstance(check.offends, str)
    ]
    conditions = {
        "row_count": "true",
        **{check.name: check.offends for check in row_checks},
    }
    counts_sql = ", ".join(
        f"'{name}', count_if({sql})" for name, sql in conditions.items()
    )
    counts = df.groupBy("cik").agg(F.expr(f"map({counts_sql}) as tallies"))
    counts = counts.selectExpr("cik", "explode(tallies) as (name, n)").where("n > 0")
    if _COMPANY_FOREIGN_KEY_CHECK in row_checks:
        foreign_key_matches = F.expr(
            f"cik = known_cik and name = '{_COMPANY_FOREIGN_KEY_CHECK.name}'"
        )
        counts = counts.join(
            companies.selectExpr("cik as known_cik"), foreign_key_matches, "left_anti"
        )

    violation_dfs = [
        check.offends(df).selectExpr(f"'{check.name}' as name", "1L as n")
        for check in MODEL_CHECKS[model]
        if check not in row_checks
    ]
    combined = reduce(DataFrame.unionByName, violation_dfs, counts.drop("cik"))
    return combined.groupBy("name").agg(F.sum("n").alias("n"))
