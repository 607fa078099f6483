"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.windows import company_window_sql, lag_sql
from debtdrift.operators import debt, periods, staging
from debtdrift.operators.lookup import Lookup, build_cik_lookup
from debtdrift.operators.trends import TREND_QUARTERS
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.scratch import materialize

# Beyond these bounds, a mistagged input is more likely than a real ratio.
MAX_LEVERAGE = 60
MIN_COVERAGE = 0.5
MAX_COVERAGE = 100
# Companies at or below this leverage are exempt from MAX_COVERAGE.
LOW_LEVERAGE = 2
MAX_DEBT_TO_ASSETS = 0.8

RATIOS_OUT_OF_BOUNDS = (
    f"debt_to_ebitda > {MAX_LEVERAGE} or interest_coverage < {MIN_COVERAGE}"
    f" or (interest_coverage > {MAX_COVERAGE} and debt_to_ebitda > {LOW_LEVERAGE})"
)


def check_grain(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate ``key`` combinations with their row count ``n``."""
    return rows.groupBy(*key).agg(F.expr("count(*) as n")).where("n > 1")


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values as the string ``key_value``, with their count ``n``."""
    duplicates = check_grain(rows.where(f"{column} is not null"), [column])
    return duplicates.selectExpr(f"string({column}) as key_value", "n")


def check_unique_long_key(rows: DataFrame, column: str) -> DataFrame:
    """Run `check_unique` on long keys, prefiltering by duplicate hash to reduce the shuffle."""
    hashed = rows.select(column, F.xxhash64(column).alias("_hash"))
    duplicate_hashes = Lookup(materialize(check_grain(hashed, ["_hash"])), "_hash")
    return check_unique(duplicate_hashes.narrow(hashed), column)


def check_not_null(rows: DataFrame, columns: Sequence[str], row_key: str) -> DataFrame:
    """Return one ``(column_name, row_key)`` row per null in ``columns``, in a single pass."""
    null_column_exprs = ", ".join(
        f"if({column} is null, '{column}', null)" for column in columns
    )
    rows_with_nulls = rows.where(" or ".join(f"{column} is null" for column in columns))
    return rows_with_nulls.selectExpr(
        f"explode(array_compact(array({null_column_exprs}))) as column_name",
        f"{row_key} as row_key",
    )


def check_relationship(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Return CIKs missing from the company table, with their row count ``n``.

    Rows are aggregated before the join, so large companies do not skew it.
    """
    counts = rows.where("cik is not null").groupBy("cik").agg(F.expr("count(*) as n"))
    return counts.join(companies.select("cik"), "cik", "left_anti")


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each ``bad_value`` not in ``accepted``, with its row count ``n``. Nulls pass."""
    invalid = rows.where(~F.col(column).isin(*accepted)).selectExpr(
        f"{column} as bad_value"
    )
    return invalid.groupBy("bad_value").agg(F.expr("count(*) as n"))


def check_flow_grain(flows: DataFrame) -> DataFrame:
    """Return duplicate company, concept and quarter keys, with their counts and value range."""
    return (
        flows.groupBy("cik", "concept", "period_end")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count(distinct val) as n_values"),
            F.expr("min(val) as min_val"),
            F.expr("max(val) as max_val"),
        )
        .where("n > 1")
    )


def check_negative_debt(raw_facts: DataFrame, rules: ConceptRules) -> DataFrame:
    """Return negative debt balances alongside the total debt that the models use instead.

    Only the few companies that ever reported negative debt need to be staged.
    """
    is_negative_debt = F.col("concept").isin(rules.concepts(measure="debt")) & F.expr(
        "val < 0"
    )
    affected_ciks = build_cik_lookup(
        materialize(raw_facts.where(is_negative_debt).select("cik"))
    )
    versions = staging.fact_versions(affected_ciks.narrow(raw_facts)).where(
        periods.is_balance(rules)
    )
    balances = materialize(staging.select_latest_restatement(versions, "val", "accn"))
    negative_debt = balances.where(is_negative_debt)
    valid_balances = periods.quarterly_balances(balances, rules)
    resolved_debt = debt.resolve_total_debt(
        debt.balance_sheet_wide(valid_balances, rules)
    )
    return negative_debt.join(resolved_debt, ["cik", "period_end"], "left").select(
        "cik", "concept", "period_end", "val", "accn", "total_debt", "debt_method"
    )


def check_ratio_bounds(ratios: DataFrame) -> DataFrame:
    """Return quarters with implausible leverage or coverage."""
    return ratios.where(RATIOS_OUT_OF_BOUNDS).select(
        "quarter_id", "ticker", "debt_to_ebitda", "interest_coverage"
    )


def check_debt_plausible(ratios: DataFrame) -> DataFrame:
    """Return companies whose latest debt is missing, rejected or too high relative to assets."""
    is_plausible = f"total_debt <= {MAX_DEBT_TO_ASSETS}D * total_assets"
    return (
        ratios.selectExpr("*", f"{lag_sql('period_end', -1)} is null as is_latest")
        .where(f"is_latest and ({is_plausible}) is not true")
        .select("ticker", "period_end", "debt_method", "total_debt", "total_assets")
    )


def check_debt_method_stable(ratios: DataFrame) -> DataFrame:
    """Return companies whose debt formula changes in the trend window, risking a spurious trend."""
    recent = (
        ratios.where("isnotnull(debt_to_ebitda)")
        .selectExpr("*", f"row_number() over ({company_window_sql()} desc) as recency")
        .where(f"recency <= {TREND_QUARTERS}")
    )
    methods = recent.groupBy("cik", "ticker").agg(
        F.expr("collect_set(debt_method) as used")
    )
    return methods.where("size(used) > 1").selectExpr(
        "ticker",
        "bigint(size(used)) as n_methods",
        "array_join(sort_array(used), ', ') as methods",
    )
