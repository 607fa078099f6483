"""Compare ratios with covenant thresholds to compute headroom and breach periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.dates import is_iso_date, parse_iso_date
from debtdrift.functions.windows import company_window_sql, lag_sql
from debtdrift.operators.lookup import Lookup
from debtdrift.operators.ratios import RISK_THRESHOLDS
from debtdrift.operators.trends import with_previous_drift_flag
from debtdrift.sources.scratch import materialize


def with_covenant_thresholds(quarters: DataFrame, covenants: DataFrame) -> DataFrame:
    """Add the strictest ``max_leverage`` and ``min_coverage`` in effect at each ``period_end``.

    An agreement applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, open-ended if
    null). Agreements with a missing start or an unparseable date are ignored, as are non-positive
    thresholds. No single task collects a company's agreements, however many there are: each is
    joined map-side to the company's list of dates and pre-aggregated before the shuffle.
    """
    quarters = materialize(quarters)
    agreements = covenants.where(
        F.isnull("valid_to") | is_iso_date("valid_to")
    ).withColumns(
        {column: parse_iso_date(column) for column in ("valid_from", "valid_to")}
    )
    dates_by_company = quarters.groupBy("cik").agg(
        F.expr("collect_list(period_end) as dates")
    )
    is_effective = "day -> valid_from <= day and (valid_to is null or day < valid_to)"
    thresholds = (
        Lookup(dates_by_company, "cik")
        .join(agreements, "inner", row_id="covenant_id")
        .selectExpr("*", f"explode(filter(dates, {is_effective})) as period_end")
        .groupBy("cik", "period_end")
        .agg(
            F.expr("min(max_leverage) filter (where max_leverage > 0) as max_leverage"),
            F.expr("max(min_coverage) filter (where min_coverage > 0) as min_coverage"),
        )
    )
    return quarters.join(thresholds, ["cik", "period_end"], "left")


def compute_covenant_headroom(
    trends: DataFrame,
    covenants: DataFrame,
    defaults: tuple[float, float] = RISK_THRESHOLDS["High"],
) -> DataFrame:
    """Compute each company's leverage and coverage headroom for its latest quarter.

    ``defaults`` apply where no agreement sets a threshold. ``ebitda_cushion`` is the fraction by
    which EBITDA can fall before ``binding_ratio`` hits its threshold, and is negative past it.
    ``years_to_breach`` extrapolates both trends linearly: it is 0 at or past a threshold, and null
    if neither ratio is trending toward one.
    """
    leverage_cushion = "1 - latest_debt_to_ebitda / max_leverage"
    coverage_cushion = "1 - min_coverage / latest_interest_coverage"
    years_to_breach = [
        f"if({slope} > 0, ({headroom}) / {slope}, null)"
        for headroom, slope in (
            ("max_leverage - latest_debt_to_ebitda", "leverage_slope_per_yr"),
            ("latest_interest_coverage - min_coverage", "-coverage_slope_per_yr"),
        )
    ]
    cushion = f"least({leverage_cushion}, {coverage_cushion})"
    default_thresholds = dict(
        zip(("max_leverage", "min_coverage"), defaults, strict=True)
    )
    with_thresholds = with_covenant_thresholds(
        trends.selectExpr("*", "latest_period as period_end"), covenants
    )
    return with_thresholds.fillna(default_thresholds).selectExpr(
        "cik",
        "ticker",
        "latest_period",
        *default_thresholds,
        f"if({leverage_cushion} <= {coverage_cushion}, 'leverage', 'coverage') as binding_ratio",
        f"{cushion} as ebitda_cushion",
        f"if({cushion} <= 0, 0D, least({', '.join(years_to_breach)})) as years_to_breach",
    )


def covenant_breaches(ratios: DataFrame, covenants: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed tests for each company and covenant.

    A quarter is tested if it has both the ratio and a threshold; others do not break a run.
    ``outcome`` is open if no test follows, relaxed if the next passes only because the threshold
    changed, and recovered otherwise. ``was_drifting`` is the drift flag just before the breach.
    """
    quarters = ratios.select("cik", "period_end", "debt_to_ebitda", "interest_coverage")
    stack_args = "'leverage', debt_to_ebitda, max_leverage, 'coverage', interest_coverage, min_coverage"
    running_window = f"{company_window_sql(['covenant'])} rows unbounded preceding"
    covenant_tests = (
        with_previous_drift_flag(
            with_covenant_thresholds(quarters, covenants).repartition("cik")
        )
        .selectExpr("*", f"stack(2, {stack_args}) as (covenant, ratio, bound)")
        .where("ratio is not null and bound is not null")
        .selectExpr(
            "*",
            f"count_if(not {_breach_condition_sql('ratio')}) over ({running_window}) as tests_passed",
            f"{lag_sql('struct(period_end, ratio)', -1, ['covenant'])} as next",
        )
    )
    breach_periods = (
        covenant_tests.where(_breach_condition_sql("ratio"))
        .groupBy("cik", "covenant", "tests_passed")
        .agg(
            F.expr("min(period_end) as first_period"),
            F.expr("max(period_end) as last_period"),
            F.expr("count(*) as quarters"),
            F.expr("if(covenant = 'leverage', max(ratio), min(ratio)) as worst_ratio"),
            F.expr("max_by(next.period_end, period_end) as cured_period"),
            F.expr("max_by(next.ratio, period_end) as cured_ratio"),
            F.expr("max_by(bound, period_end) as bound"),
            F.expr("min_by(was_drifting, period_end) as was_drifting"),
        )
    )
    cure_type_sql = (
        f"if({_breach_condition_sql('cured_ratio')}, 'relaxed', 'recovered')"
    )
    return breach_periods.selectExpr(
        "* except (tests_passed, cured_ratio, bound, was_drifting)",
        f"if(cured_period is null, 'open', {cure_type_sql}) as outcome",
        "was_drifting",
    )


def _breach_condition_sql(ratio: str) -> str:
    """Build the SQL breach predicate: leverage at or above its threshold, or coverage below it."""
    return f"if(covenant = 'leverage', {ratio} >= bound, {ratio} < bound)"
