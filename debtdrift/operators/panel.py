"""Build the quarterly panel: a wide table of balances, debt, income and EBITDA by reporting date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.keys import build_composite_key
from debtdrift.operators import debt, income
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.sizing import spread

PANEL_COLUMNS = (
    "quarter_id",
    "cik",
    "period_end",
    "total_assets",
    "cash",
    *income.MEASURES,
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
)


def quarterly_panel(
    values: DataFrame, rules: ConceptRules, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per company and date with total assets, from values keyed by concept number.

    A single aggregation pivots both balances and flows, avoiding a join. Senior notes are
    forward-filled across all balance dates before dates without total assets are dropped. Missing
    quarters are not filled in.
    """
    return build_panel_rows(balance_dates(values, rules, scope)).selectExpr(
        *scope, *PANEL_COLUMNS
    )


def balance_dates(
    values: DataFrame,
    rules: ConceptRules,
    scope: Sequence[str] = (),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute balances, income measures and the ``more`` aggregates for each date with a balance."""
    is_flow = rules.numbers(rules.concepts(kind="flow"))
    pivoted = values.groupBy(*scope, "cik", "period_end").agg(
        F.expr(f"not bool_and({is_flow}) as has_balances"),
        F.expr(f"bool_or({is_flow}) as has_flows"),
        *debt.balance_aggregates(rules),
        *income.measure_aggregates(rules),
        *more,
    )
    return debt.forward_fill_senior_notes(pivoted.where("has_balances"), scope)


def build_panel_rows(balance_sheets: DataFrame) -> DataFrame:
    """Filter `balance_dates` output to rows with total assets, and add debt and EBITDA."""
    return debt.resolve_total_debt(balance_sheets).withColumns(
        {
            "quarter_id": build_composite_key("cik", "period_end"),
            "impairment": F.expr("if(has_flows, impairment, null)"),
            "ebitda": income.ebitda(),
            "ebitda_method": income.ebitda_method(),
        }
    )


def build_panel_from_models(
    balances: DataFrame, flows: DataFrame, rules: ConceptRules
) -> DataFrame:
    """Build `quarterly_panel` from separate balance and flow models."""
    values = rules.numbered(balances.unionByName(flows.drop("derivation")))
    return quarterly_panel(spread(values, "cik"), rules)
