"""Resolve income measures from alternative concepts and compute EBITDA from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.sources.rules import ConceptRules

# Measures that use the highest-priority concept reported for each date.
FALLBACK_MEASURES = (
    "revenues",
    "operating_income",
    "pretax_income",
    "net_income",
    "income_tax",
    "interest_expense",
    "depreciation_amortization",
)
MEASURES = (*FALLBACK_MEASURES, "impairment", "gain_on_sale")

# EBITDA formulas in priority order, as label -> (measures that sum to earnings before interest,
# whether to subtract gains on property sales).
EBITDA_FORMULAS = {
    "operating_income+da": (["operating_income"], False),
    "pretax+interest+da": (["pretax_income", "interest_expense"], True),
    "net_income+tax+interest+da": (
        ["net_income", "income_tax", "interest_expense"],
        True,
    ),
    "net_income+interest+da (tax=0)": (["net_income", "interest_expense"], True),
}


def resolve_fallbacks(rules: ConceptRules, measure: str) -> Column:
    """Return the value of a measure's highest-priority reported concept, even if it is zero."""
    return F.expr(
        f"min_by(val, concept_no) {_reported_filter_clause(rules, measure)} as {measure}"
    )


def impairment(rules: ConceptRules) -> Column:
    """Return the largest charge, since the concepts overlap. Unreported concepts count as zero."""
    filter_clause = _reported_filter_clause(rules, "impairment")
    all_reported = (
        f"count(*) {filter_clause} >= {len(rules.concepts(measure='impairment')) or 1}"
    )
    return F.expr(
        f"greatest(max(val) {filter_clause}, if({all_reported}, null, 0D)) as impairment"
    )


def gain_on_sale(rules: ConceptRules) -> Column:
    """Return the gain or loss with the largest absolute value, preferring the gain on a tie."""
    gain, loss = (
        f"{agg}(val) {_reported_filter_clause(rules, 'gain_on_sale')}"
        for agg in ("max", "min")
    )
    return F.expr(f"if(-{loss} > {gain}, {loss}, {gain}) as gain_on_sale")


def measure_aggregates(rules: ConceptRules) -> list[Column]:
    """Return aggregates that pivot a date's values into the nine measures by concept number."""
    fallback_aggs = [resolve_fallbacks(rules, measure) for measure in FALLBACK_MEASURES]
    return [*fallback_aggs, impairment(rules), gain_on_sale(rules)]


def flow_measures(flows: DataFrame, rules: ConceptRules) -> DataFrame:
    """Compute the nine measures per company and quarter, resolving each quarter independently."""
    by_date = rules.numbered(flows).groupBy("cik", "period_end")
    return by_date.agg(*measure_aggregates(rules))


def ebitda(*, adjusted: bool = True) -> Column:
    """Compute EBITDA using the first formula whose inputs are all non-null.

    Adjusted EBITDA adds back impairments and subtracts gains on sales, since neither reflects
    the earnings available to service debt.
    """
    return F.expr(f"coalesce({', '.join(_ebitda_formula_exprs(adjusted).values())})")


def ebitda_method() -> Column:
    """Return the label of the formula that `ebitda` uses."""
    formula_exprs = _ebitda_formula_exprs(adjusted=True)
    when_clauses = " ".join(
        f"when isnotnull({expr}) then '{label}'"
        for label, expr in formula_exprs.items()
    )
    return F.expr(f"case {when_clauses} end")


def _reported_filter_clause(rules: ConceptRules, measure: str) -> str:
    return f"filter (where {rules.numbers(rules.concepts(measure=measure))} and isnotnull(val))"


def _ebitda_formula_exprs(adjusted: bool) -> dict[str, str]:
    non_cash = "depreciation_amortization" + (" + impairment" if adjusted else "")
    gain_adjustment = " - coalesce(gain_on_sale, 0D)" if adjusted else ""
    return {
        label: f"{' + '.join(earnings)} + ({non_cash}){gain_adjustment if subtract_gains else ''}"
        for label, (earnings, subtract_gains) in EBITDA_FORMULAS.items()
    }
