"""Data lineage that traces each ratio input metric back to a signed sum of filed facts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.keys import build_composite_key
from debtdrift.functions.windows import company_window_sql, lag_sql
from debtdrift.operators import debt, income, panel, periods, ratios
from debtdrift.operators.staging import FACT_GRAIN
from debtdrift.sources.rules import ConceptRules

LINEAGE_METRICS = ("total_debt", "ttm_ebitda", "ttm_interest")


def ratio_lineage(
    facts: DataFrame, companies: DataFrame, rules: ConceptRules
) -> DataFrame:
    """Return one row per quarter, metric and staged fact; ``weight * val`` sums to the metric.

    Totals added in one quarter and subtracted in the next cancel out and are omitted. Lineage is
    propagated through the regular transformations, so this needs no more shuffles than the ratios.
    """
    rules = rules.without("revenues")
    metric_terms = _build_metric_terms(
        periods.compute_values_with_lineage(facts, rules), rules
    )
    concept = F.element_at(F.lit(rules.concepts()), F.col("concept_no")).alias(
        "concept"
    )
    return (
        metric_terms.join(companies, "cik", "left_semi")
        .selectExpr("cik", "quarter_id", "figure", "inline(terms)")
        .groupBy("cik", "quarter_id", "figure", "fact")
        .agg(F.expr("sum(weight) as weight"))
        .where("weight != 0")
        .select("*", "fact.*")
        .select("*", concept)
        .select(
            "quarter_id",
            "figure",
            build_composite_key(*FACT_GRAIN).alias("fact_id"),
            *("weight", "cik", "concept", "val", "accn", "filed"),
        )
    )


def _build_metric_terms(values: DataFrame, rules: ConceptRules) -> DataFrame:
    """Return the ``terms`` of the three metrics per reporting date, or null for a null metric."""
    reported = (
        "collect_list(struct(concept_no, val, terms)) filter (where val is not null)"
    )
    balances = panel.balance_dates(
        values, rules, more=[F.expr(f"sort_array({reported}) as items")]
    )

    terms = {
        m: _concept_terms_sql(m, rules.concepts(measure=m), rules)
        for m in income.MEASURES
    }
    terms |= {
        c: _concept_terms_sql(c, [concept], rules)
        for c, concept in debt.BALANCE_COLUMNS.items()
    }
    terms["senior_notes_carried"] = "carried_terms"
    terms["less_gain"] = (
        f"transform({terms['gain_on_sale']}, t -> (t.fact, -t.weight as weight))"
    )
    fill_window = f"{company_window_sql()} rows {debt.MAX_FORWARD_FILL_ROWS} preceding"
    forward_fill = f"last({terms['senior_notes']}) ignore nulls over ({fill_window}) as carried_terms"

    debt_components = {
        label: required + optional
        for label, (required, optional) in debt.DEBT_FORMULAS.items()
    }
    ebitda_components = {
        label: [
            *earnings,
            "depreciation_amortization",
            "impairment",
            *["less_gain"] * less_gain,
        ]
        for label, (earnings, less_gain) in income.EBITDA_FORMULAS.items()
    }
    quarters = panel.build_panel_rows(
        balances.selectExpr("*", forward_fill)
    ).selectExpr(
        *("cik", "period_end", "quarter_id"),
        f"{_method_terms_sql('debt_method', debt_components, terms)} as total_debt",
        f"{_method_terms_sql('ebitda_method', ebitda_components, terms)} as ebitda",
        f"{terms['interest_expense']} as interest",
    )
    trailing = quarters.selectExpr(
        "*",
        f"{_trailing_terms_sql('ebitda')} as ttm_ebitda",
        f"{_trailing_terms_sql('interest')} as ttm_interest",
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in LINEAGE_METRICS)
    return trailing.selectExpr(
        "cik", "quarter_id", f"stack(3, {stack_args}) as (figure, terms)"
    )


def _concept_terms_sql(
    column: str, concepts: Sequence[str], rules: ConceptRules
) -> str:
    """Build SQL for the terms of the highest-priority concept with the column's value, or null."""
    is_source = f"{rules.numbers(concepts, 'item.concept_no')} and item.val = {column}"
    return f"get(filter(items, item -> {is_source}), 0).terms"


def _method_terms_sql(
    method: str, components: Mapping[str, list[str]], terms: Mapping[str, str]
) -> str:
    """Build SQL for the terms of the selected formula's reported components."""
    cases = " ".join(
        f"when '{label}' then array({', '.join(terms[name] for name in names)})"
        for label, names in components.items()
    )
    return f"flatten(array_compact(case {method} {cases} end))"


def _trailing_terms_sql(terms: str) -> str:
    """Build SQL for the trailing four quarters' terms; null whenever `ratios.trailing_sum` is."""
    ttm_terms = ", ".join([*(lag_sql(terms, offset) for offset in (3, 2, 1)), terms])
    return f"if({ratios.trailing_span_sql()} <= {ratios.MAX_TRAILING_SPAN_DAYS}, concat({ttm_terms}), null)"
