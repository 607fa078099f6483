"""Reports and dashboard sections that do not depend on filter selections."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.windows import company_window_sql
from debtdrift.operators.labels import UP_TO_DATE
from debtdrift.operators.ordering import with_position
from debtdrift.operators.ratios import HAS_BOTH_RATIOS
from debtdrift.sources.scratch import materialize

# The earliest period and the ratio columns included in a snapshot.
SNAPSHOT_SINCE = date(2022, 1, 1)
SNAPSHOT_METRIC_COLUMNS = (
    "quarter_id",
    "ticker",
    "company_name",
    "subsector",
    "period_end",
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
    "interest_expense",
    "debt_to_ebitda",
    "interest_coverage",
)


def filter_stale_companies(ranking: DataFrame) -> DataFrame:
    """Return companies whose latest filed period has no ratios, numbered in ticker order.

    ``ranking`` should be materialized.
    """
    return with_position(ranking.where("is_stale"), ["ticker"], row_id="cik").select(
        "cik",
        "position",
        "ticker",
        "latest_period",
        "latest_facts_period",
        "latest_filed_period",
        "is_sec_lag",
        "has_metric_gap",
    )


def freshness_summary(freshness_flags: DataFrame) -> DataFrame:
    """Return a single row counting stale companies, in total and by cause."""
    return freshness_flags.where("is_stale").selectExpr(
        "count(*) as stale",
        "count_if(is_sec_lag) as sec_lag",
        "count_if(has_metric_gap) as metric_gap",
    )


def filter_recent_ratios(ratios: DataFrame, since: date = SNAPSHOT_SINCE) -> DataFrame:
    """Return ratios on or after ``since``. Their trailing sums still include earlier quarters."""
    return ratios.where(f"period_end >= date'{since}'")


def snapshot_meta(
    ranking: DataFrame, metrics: DataFrame, exported_at: datetime | None = None
) -> DataFrame:
    """Return a snapshot's metadata row: export time (default now), latest period and row counts."""
    exported_at = exported_at or datetime.now(UTC)
    combined = ranking.selectExpr("latest_period", "true as in_ranking").unionByName(
        metrics.selectExpr("false as in_ranking"), allowMissingColumns=True
    )
    export_date = exported_at.astimezone(UTC).date()
    return combined.select(
        F.lit(exported_at).alias("exported_at"),
        F.expr(f"date_format(date'{export_date}', 'dd MMM yyyy') as exported"),
        F.expr("max(latest_period) as latest_period"),
        F.expr("count_if(in_ranking) as ranking_rows"),
        F.expr("count_if(not in_ranking) as metric_rows"),
    )


def build_picker_lists(labelled_companies: DataFrame) -> DataFrame:
    """Build the sector and company picker options, each list numbered in label order."""
    options = labelled_companies.selectExpr(
        "stack(2, 'sector', sector, sector, 'company', ticker, company_name)"
        " as (list_name, item_value, label)"
    )
    order_by = ["isnull(label)", "label", "item_value"]
    return with_position(
        materialize(options.distinct()), order_by, row_id="item_value", by=["list_name"]
    )


def get_company_history(ratios: DataFrame, since: date = SNAPSHOT_SINCE) -> DataFrame:
    """Return recent leverage and coverage history for every company that has a trend."""
    flagged = ratios.selectExpr(
        "*", f"bool_or({HAS_BOTH_RATIOS}) over (partition by cik) as listed"
    )
    history = filter_recent_ratios(flagged, since).where(
        "listed and isnotnull(debt_to_ebitda)"
    )
    return history.selectExpr(
        "ticker",
        "period_end",
        f"bigint(row_number() over ({company_window_sql()})) as position",
        "debt_to_ebitda",
        "interest_coverage",
    )


def get_ticker_history(metrics: DataFrame, ticker: str) -> DataFrame:
    """Return one company's chart data from a snapshot's quarterly metrics."""
    history = metrics.where(F.col("ticker") == ticker).where(
        "isnotnull(debt_to_ebitda)"
    )
    return history.select("period_end", "debt_to_ebitda", "interest_coverage").orderBy(
        "period_end"
    )


def build_data_status_report(companies: DataFrame) -> DataFrame:
    """Return labelled companies that are unranked or awaiting data, numbered by status and name."""
    display_cols = (
        "company_name",
        "sector",
        "data_status",
        "latest_period",
        "latest_filed_period",
        "reason_code",
        "reason",
        "ebitda_basis",
    )
    not_up_to_date = companies.where(f"data_status != '{UP_TO_DATE}'").selectExpr(
        "cik", *display_cols
    )
    order_by = ["data_status", "isnull(company_name)", "company_name", "cik"]
    numbered = with_position(materialize(not_up_to_date), order_by, row_id="cik")
    return numbered.selectExpr("cik", "position", *display_cols)
