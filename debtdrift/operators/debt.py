"""Derive total debt from inconsistently tagged balances.

No single concept means "total debt", and some filers use a total's tag for one component. A
component never exceeds its total, so the largest of ten candidate amounts is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.windows import company_window_sql
from debtdrift.sources.rules import ConceptRules

# Maps each column of the wide balance sheet to its balance concept.
BALANCE_COLUMNS = {
    "total_assets": "Assets",
    "cash": "CashAndCashEquivalentsAtCarryingValue",
    "ltd": "LongTermDebt",
    "secured": "SecuredDebt",
    "unsecured": "UnsecuredDebt",
    "senior_notes": "SeniorNotes",
    "line_of_credit": "LineOfCredit",
    "ltd_cl_incl": "LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities",
    "notes_loans": "NotesAndLoansPayable",
    "debt_carrying": "DebtInstrumentCarryingAmount",
    "notes_payable": "NotesPayable",
    "debt_cap_lease": "DebtAndCapitalLeaseObligations",
    "ltd_cl": "LongTermDebtAndCapitalLeaseObligations",
    "ltd_noncurrent": "LongTermDebtNoncurrent",
    "ltd_current": "LongTermDebtCurrent",
}

# Debt formulas as label -> (required columns, optional columns). At least one required column must
# be reported; optional columns are added when present. Earlier formulas win ties.
DEBT_FORMULAS = {
    "LongTermDebt": (["ltd"], []),
    "LongTermDebtAndCapitalLeaseObligationsIncludingCurrent": (["ltd_cl_incl"], []),
    "DebtAndCapitalLeaseObligations": (["debt_cap_lease"], []),
    "SeniorNotes+LineOfCredit+Secured+Unsecured": (
        ["senior_notes_carried"],
        ["line_of_credit", "secured", "unsecured"],
    ),
    "Secured+Unsecured": (["secured", "unsecured"], []),
    "NotesAndLoansPayable": (["notes_loans"], []),
    "DebtInstrumentCarryingAmount": (["debt_carrying"], []),
    "NotesPayable": (["notes_payable"], []),
    "LongTermDebtAndCapitalLeaseObligations(noncurrent)": (["ltd_cl"], []),
    "LongTermDebtNoncurrent+Current": (["ltd_noncurrent"], ["ltd_current"]),
}

# Senior notes often appear only in the annual report, so forward-fill the next three dates.
MAX_FORWARD_FILL_ROWS = 3
# Below this share of assets, the largest candidate is treated as a component, not the total.
MIN_DEBT_TO_ASSETS = 0.03
REJECTED_DEBT = "rejected_under_3pct_of_assets"


def balance_aggregates(rules: ConceptRules) -> list[Column]:
    """Return aggregates that pivot a date's values into balance columns by concept number."""
    return [
        F.expr(f"max(val) filter (where {rules.numbers([concept])}) as {column}")
        for column, concept in BALANCE_COLUMNS.items()
    ]


def forward_fill_senior_notes(
    balance_sheets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``senior_notes_carried``, forward-filled for up to ``MAX_FORWARD_FILL_ROWS`` rows."""
    window_sql = f"{company_window_sql(scope)} rows {MAX_FORWARD_FILL_ROWS} preceding"
    return balance_sheets.selectExpr(
        "*",
        f"last(senior_notes) ignore nulls over ({window_sql}) as senior_notes_carried",
    )


def balance_sheet_wide(balances: DataFrame, rules: ConceptRules) -> DataFrame:
    """Pivot to one row per company and balance date, including dates without total assets."""
    by_date = rules.numbered(balances).repartition("cik").groupBy("cik", "period_end")
    return forward_fill_senior_notes(by_date.agg(*balance_aggregates(rules)))


def compute_debt_candidates(balance_sheets: DataFrame) -> DataFrame:
    """Return one row per balance sheet and debt formula with a non-null amount."""
    stack_args = ", ".join(
        f"{method_no}L, '{label}', {expr}"
        for method_no, (label, expr) in enumerate(
            _debt_formula_exprs().items(), start=1
        )
    )
    stack_expr = (
        f"stack({len(DEBT_FORMULAS)}, {stack_args}) as (method_no, debt_method, amount)"
    )
    return balance_sheets.selectExpr("cik", "period_end", stack_expr).where(
        "amount is not null"
    )


def select_debt(balance_sheets: DataFrame) -> DataFrame:
    """Add the largest positive candidate as ``debt_raw``, and its label as ``debt_method``."""
    formula_exprs = _debt_formula_exprs()
    max_debt_expr = (
        f"nullif(greatest({', '.join(formula_exprs.values())}), 0) as debt_raw"
    )
    when_clauses = " ".join(
        f"when {expr} then '{label}'" for label, expr in formula_exprs.items()
    )
    method_expr = f"case debt_raw {when_clauses} end as debt_method"
    return balance_sheets.selectExpr("*", max_debt_expr).selectExpr("*", method_expr)


def accept_debt(selected_debt: DataFrame) -> DataFrame:
    """Add ``total_debt``, rejecting amounts that are implausibly small relative to assets."""
    is_too_small = f"debt_raw < {MIN_DEBT_TO_ASSETS}D * total_assets"
    return selected_debt.withColumns(
        {
            "total_debt": F.expr(f"if({is_too_small}, null, debt_raw)"),
            "debt_method": F.expr(
                f"if({is_too_small}, '{REJECTED_DEBT}', debt_method)"
            ),
        }
    )


def resolve_total_debt(balance_sheets: DataFrame) -> DataFrame:
    """Resolve debt for balance sheets with total assets, which define the reporting calendar."""
    return (
        balance_sheets.where("total_assets is not null")
        .transform(select_debt)
        .transform(accept_debt)
    )


def _debt_formula_exprs() -> dict[str, str]:
    """Return each formula's SQL expression, which is null if all required inputs are missing."""
    return {label: _debt_formula_expr(*terms) for label, terms in DEBT_FORMULAS.items()}


def _debt_formula_expr(required: list[str], optional: list[str]) -> str:
    terms = required + optional
    if len(terms) == 1:
        return terms[0]
    sum_expr = " + ".join(f"coalesce({term}, 0D)" for term in terms)
    return f"if(coalesce({', '.join(required)}) is null, null, {sum_expr})"
