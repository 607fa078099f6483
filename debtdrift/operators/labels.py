"""Company display labels for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import format_ratio_change
from debtdrift.functions.text import relabel
from debtdrift.operators.ratios import UNKNOWN_RISK, risk_level
from debtdrift.operators.trends import (
    IS_RANKED,
    MAX_AGE_DAYS,
    MAX_SPAN_DAYS,
    MIN_QUARTERS,
)

# Display labels for subsector codes.
SECTOR_LABELS = {
    "data_center": "Data Center",
    "gaming_netlease": "Gaming & Net Lease",
    "healthcare": "Healthcare",
    "hotel": "Hotels & Lodging",
    "industrial": "Industrial",
    "life_science": "Life Science",
    "office": "Office",
    "residential": "Residential",
    "retail": "Retail",
    "specialty": "Specialty",
    "storage": "Self-Storage",
    "tower": "Cell Towers",
}
# Display labels for EBITDA formulas.
EBITDA_BASIS_LABELS = {
    "operating_income+da": "Operating income + D&A",
    "pretax+interest+da": "Pre-tax income + interest + D&A",
    "net_income+tax+interest+da": "Net income + tax + interest + D&A",
    "net_income+interest+da (tax=0)": "Net income + interest + D&A (no tax line)",
}
# Display labels for trends and data statuses.
NOT_RANKED = "Not ranked"
DRIFTING = "Drifting toward stress"
STABLE = "Stable or improving"
AWAITING_DATA = "Ranked, awaiting SEC data"
UP_TO_DATE = "Ranked, up to date"

STATUS_REASONS = {
    "insufficient_history": (
        f"A trend needs {MIN_QUARTERS} usable quarters or more, spanning at most "
        f"{MAX_SPAN_DAYS} days."
    ),
    "not_current": f"The last usable quarter trails the market by more than {MAX_AGE_DAYS} days.",
    "sec_lag": "A later report has been filed, but its figures are not available as data yet.",
}
# Sort key for unranked companies in table widgets that cannot sort nulls last.
UNRANKED_SORT = 999

DASHBOARD_COLUMNS = (
    "cik",
    "ticker",
    "company_name",
    "sector",
    "rank_status",
    "stress_rank",
    "rank_sort",
    "stress_score",
    "leverage_path",
    "coverage_path",
    "lev_change",
    "cov_change",
    "trend",
    "risk_level",
    "data_status",
    "ebitda_basis",
    "latest_period",
    "latest_filed_period",
)


def with_display_labels(companies: DataFrame, basket: DataFrame) -> DataFrame:
    """Apply watch list display names where available, and add ``sector`` and ``ebitda_basis``."""
    names = basket.select("ticker", "display_name").where("display_name is not null")
    labels = {
        "company_name": F.coalesce("display_name", "company_name"),
        "sector": relabel("subsector", SECTOR_LABELS),
        "ebitda_basis": relabel("latest_ebitda_method", EBITDA_BASIS_LABELS),
    }
    return (
        companies.join(names, "ticker", "left").withColumns(labels).drop("display_name")
    )


def with_risk_level(companies: DataFrame) -> DataFrame:
    """Add ``risk_level`` from the latest ratios. It is absolute; the stress score is relative."""
    level = risk_level("latest_debt_to_ebitda", "latest_interest_coverage")
    return companies.withColumn(
        "risk_level", F.when(F.expr(IS_RANKED), level).otherwise(UNKNOWN_RISK)
    )


def with_status_labels(ranking: DataFrame) -> DataFrame:
    """Add ``risk_level``, ``trend``, ``data_status``, ``reason_code`` and ``reason``."""
    trend_expr = f"if(drifting_toward_stress, '{DRIFTING}', '{STABLE}')"
    status_expr = f"if(is_sec_lag, '{AWAITING_DATA}', '{UP_TO_DATE}')"
    labelled = with_risk_level(ranking).selectExpr(
        "*",
        f"if({IS_RANKED}, {trend_expr}, '{NOT_RANKED}') as trend",
        f"if({IS_RANKED}, {status_expr}, '{NOT_RANKED}') as data_status",
        f"if({IS_RANKED}, if(is_sec_lag, 'sec_lag', ''), rank_status) as reason_code",
    )
    return labelled.withColumn("reason", relabel("reason_code", STATUS_REASONS))


def with_ratio_changes(ranking: DataFrame) -> DataFrame:
    """Add each ratio's change from the start to the end of the window, as a number and as text.

    The trend label is based on slopes, so its direction can differ from these changes.
    """
    is_ranked = F.expr(IS_RANKED)
    leverage_columns = ("first_debt_to_ebitda", "latest_debt_to_ebitda")
    coverage_columns = ("first_interest_coverage", "latest_interest_coverage")
    return ranking.withColumns(
        {
            "leverage_path": F.when(is_ranked, format_ratio_change(*leverage_columns)),
            "coverage_path": F.when(is_ranked, format_ratio_change(*coverage_columns)),
            "lev_change": F.col(leverage_columns[1]) - F.col(leverage_columns[0]),
            "cov_change": F.col(coverage_columns[1]) - F.col(coverage_columns[0]),
        }
    )


def build_dashboard_companies(ranking: DataFrame, basket: DataFrame) -> DataFrame:
    """Build the company table used by every dashboard section, with labels and status reasons."""
    labelled = with_ratio_changes(
        with_status_labels(with_display_labels(ranking, basket))
    )
    filled = labelled.withColumns(
        {
            "rank_sort": F.ifnull("stress_rank", F.lit(UNRANKED_SORT)),
            "stress_score": F.zeroifnull("stress_score"),
        }
    )
    return filled.selectExpr(*DASHBOARD_COLUMNS, "reason_code", "reason")
