"""Change history for fact values and debt calculation methods."""

from pyspark.sql import DataFrame

from debtdrift.functions.windows import lag_sql
from debtdrift.operators.merge import latest_per_key
from debtdrift.operators.staging import FACT_GRAIN, VERSION_ORDER, with_fact_id
from debtdrift.sources.scratch import compute_in_bounded_tasks
from debtdrift.sources.sizing import spread, is_evenly_distributed

# Versions are sorted twice: to deduplicate within each filing date, then to order by that date.
_SORTS = 2


def restatement_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fact's value; ``valid_to`` is exclusive.

    Versions are first deduplicated to one per filing date, so each fact's window is bounded by the
    calendar however often it is amended. Deduplication uses a separate shuffle only if skew could
    give one task too many versions of a fact.
    """
    projected = versions.selectExpr(*FACT_GRAIN, *VERSION_ORDER, "val")
    if is_evenly_distributed(projected, *FACT_GRAIN):
        return _build_revision_history(spread(projected, *FACT_GRAIN, copies=_SORTS))
    return compute_in_bounded_tasks(_build_revision_history(projected), copies=_SORTS)


def _build_revision_history(versions: DataFrame) -> DataFrame:
    daily = latest_per_key(versions, [*FACT_GRAIN, "filed"], VERSION_ORDER[1:])
    over_clause = f"over (partition by {', '.join(FACT_GRAIN)} order by filed)"
    change_flag = f"row_number() {over_clause} = 1 or val is distinct from lag(val) {over_clause} as opens"
    return with_fact_id(
        daily.selectExpr("*", change_flag)
        .where("opens")
        .selectExpr(
            "*",
            f"bigint(row_number() {over_clause}) as revision",
            f"lag(val) {over_clause} as previous_val",
            "filed as valid_from",
            f"lead(filed) {over_clause} as valid_to",
        )
    ).select(
        "fact_id",
        "revision",
        "cik",
        "val",
        "previous_val",
        "accn",
        "valid_from",
        "valid_to",
    )


def detect_debt_method_changes(selected_debt: DataFrame) -> DataFrame:
    """Return each change in a company's debt formula, with the ratio of new to previous debt."""
    with_previous = selected_debt.where("total_debt is not null").selectExpr(
        "cik",
        "period_end",
        "debt_method",
        "total_debt",
        f"{lag_sql('period_end')} as previous_period",
        f"{lag_sql('debt_method')} as previous_method",
        f"{lag_sql('total_debt')} as previous_debt",
    )
    method_changes = with_previous.where("debt_method != previous_method")
    return method_changes.selectExpr("*", "total_debt / previous_debt as debt_factor")
