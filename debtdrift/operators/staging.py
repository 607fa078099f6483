"""Stage the raw tables: cast types and deduplicate facts to their latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.dates import is_iso_date, parse_iso_date
from debtdrift.functions.keys import build_composite_key
from debtdrift.operators.merge import latest_per_key

FACT_GRAIN = ("cik", "concept", "period_start", "period_end")
# The version that sorts last by these columns is the current version of a fact.
VERSION_ORDER = ("filed", "accn", "fact_key")
DURATION_DAYS = "datediff(period_end, period_start) + 1L as duration_days"


def stage_companies(raw_companies: DataFrame) -> DataFrame:
    """Rename company columns to match the models. Duplicate ciks are kept."""
    return raw_companies.selectExpr(
        "cik", "ticker", "name as company_name", "subsector"
    )


def select_primary_listings(companies: DataFrame) -> DataFrame:
    """Deduplicate by cik, keeping the share class whose ticker sorts first."""
    other_cols = ", ".join(
        column for column in companies.columns if column not in ("cik", "ticker")
    )
    primary_listings = companies.groupBy("cik").agg(
        F.expr(f"min(struct(ticker, {other_cols})) as listing")
    )
    return primary_listings.selectExpr("cik", "listing.*")


def filing_has_required_date() -> Column:
    """Return whether a raw filing has the valid ``filing_date`` that staging requires."""
    return is_iso_date("filing_date")


def fact_has_required_dates() -> Column:
    """Return whether a raw fact has the valid ``period_end`` and ``filed`` that staging requires."""
    return is_iso_date("period_end") & is_iso_date("filed")


def find_rejected_filings(raw_filings: DataFrame) -> DataFrame:
    """Return the raw filings rejected by `stage_filings`."""
    return raw_filings.where(~filing_has_required_date())


def find_rejected_facts(raw_facts: DataFrame) -> DataFrame:
    """Return the raw facts rejected by `stage_facts`."""
    return raw_facts.where(~fact_has_required_dates())


def stage_filings(raw_filings: DataFrame) -> DataFrame:
    """Parse dates, dropping rows with an invalid filing date and nulling invalid report dates."""
    typed = raw_filings.where(filing_has_required_date()).withColumn(
        "report_date", parse_iso_date("report_date")
    )
    return typed.selectExpr(
        "filing_key",
        "cik",
        "ticker",
        "accn",
        "form",
        "try_cast(filing_date as date) as filing_date",
        "report_date",
    )


def fact_versions(raw_facts: DataFrame) -> DataFrame:
    """Return all accepted fact versions with parsed dates.

    An invalid start date becomes null, making the fact an instant. Dates are parsed in a generator
    to block predicate pushdown: with a projection, each downstream filter on a date or duration
    would be pushed below it and repeat the parsing.
    """
    date_cols = ("period_start", "period_end", "filed")
    parsed_dates = F.inline(
        F.array(F.struct(*(parse_iso_date(name).alias(name) for name in date_cols)))
    )
    typed = raw_facts.select(F.expr(f"* except ({', '.join(date_cols)})"), parsed_dates)
    return typed.where("period_end is not null and filed is not null")


def select_latest_restatement(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each fact, with the requested columns.

    This leaves one row per company, concept and period, regardless of the number of amendments.
    Downstream, a company's row count is bounded by the number of possible periods, so partitioning
    by company is safe from skew.
    """
    required_cols = dict.fromkeys([*FACT_GRAIN, *VERSION_ORDER, *columns])
    latest = latest_per_key(
        versions.selectExpr(*required_cols), FACT_GRAIN, VERSION_ORDER
    )
    return latest.selectExpr(*FACT_GRAIN, DURATION_DAYS, *columns)


def with_fact_id(facts: DataFrame) -> DataFrame:
    """Add the composite string key ``fact_id`` as the first column."""
    return facts.select(build_composite_key(*FACT_GRAIN).alias("fact_id"), "*")


def stage_facts(raw_facts: DataFrame) -> DataFrame:
    """Return the latest version of each fact, with its source filing."""
    latest = select_latest_restatement(
        fact_versions(raw_facts), "ticker", "val", "accn", "form", "filed"
    )
    return with_fact_id(
        latest.selectExpr(*dict.fromkeys(["cik", "ticker", *latest.columns]))
    )


def fact_values(raw_facts: DataFrame) -> DataFrame:
    """Return `stage_facts` rows with only the columns that metrics need, to reduce shuffle size."""
    return select_latest_restatement(fact_versions(raw_facts), "val")
