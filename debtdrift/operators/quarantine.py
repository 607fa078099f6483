"""Quarantine raw rows that would fail a build, separating them from the valid rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.lookup import Lookup
from debtdrift.operators.staging import (
    fact_has_required_dates,
    filing_has_required_date,
    select_primary_listings,
)
from debtdrift.sources.scratch import materialize
from debtdrift.sources.tables import RawTables

ROW_KEYS = {
    "raw_companies": "ticker",
    "raw_facts": "fact_key",
    "raw_filings": "filing_key",
}


def split_raw_tables(raw: RawTables) -> tuple[RawTables, RawTables]:
    """Split raw tables into valid rows and quarantined rows with the first matching ``reason``.

    Every input row appears in exactly one output. The valid rows pass all blocking checks.
    """
    primary_listings = materialize(
        select_primary_listings(raw.companies).select(*raw.companies.columns)
    )
    company_lookup = Lookup(
        primary_listings.selectExpr("cik", "ticker as _primary"), "cik"
    )

    def with_reason(df: DataFrame, row_key: str, reason: Column) -> DataFrame:
        joined = company_lookup.join(df, "left", row_id=row_key).withColumn(
            "reason", reason
        )
        return joined.selectExpr(*df.columns, "reason")

    unknown_company = F.when(F.isnull("_primary"), "unknown_company")
    fact_reason = unknown_company.when(~fact_has_required_dates(), "bad_date").when(
        F.isnull("val"), "null_value"
    )
    companies, *child_tables = (
        with_reason(
            raw.companies, "ticker", F.when(F.expr("ticker > _primary"), "repeated_cik")
        ),
        with_reason(raw.facts, "fact_key", fact_reason),
        with_reason(
            raw.filings,
            "filing_key",
            unknown_company.when(~filing_has_required_date(), "bad_date"),
        ),
    )
    valid = RawTables(
        primary_listings,
        *(df.where("reason is null").drop("reason") for df in child_tables),
    )
    quarantined = RawTables(
        *(df.where("reason is not null") for df in (companies, *child_tables))
    )
    return valid, quarantined


def build_quarantine_index(quarantined: RawTables) -> DataFrame:
    """Union the keys and rejection reasons of quarantined rows from all three tables."""
    index_dfs = [
        df.selectExpr(
            f"'{name}' as table_name", f"{ROW_KEYS[name]} as row_key", "cik", "reason"
        )
        for name, df in quarantined.by_name().items()
    ]
    return reduce(DataFrame.unionByName, index_dfs)
