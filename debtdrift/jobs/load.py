"""Load documents and extracted batches into the raw tables."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from debtdrift.jobs.runs import report_rejects, run_concurrently
from debtdrift.operators import audit, extract, merge
from debtdrift.operators.lookup import Lookup, build_cik_lookup
from debtdrift.sources.documents import Documents
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import TABLE_SCHEMAS
from debtdrift.sources.scratch import cached, compute_in_bounded_tasks, materialize
from debtdrift.sources.sizing import scale_shuffle_partitions
from debtdrift.sources.tables import RAW_TABLE_NAMES, RawTables, TableFolder
from debtdrift.sources.warehouse import Warehouse


class LoadResult(NamedTuple):
    """The raw tables before a load and the rows written: all companies, plus changed rows."""

    before: RawTables
    written: RawTables

    def audit(self) -> DataFrame:
        """Return before, inserted, changed, removed and after row counts per table and company."""
        before, written = self
        audits = {
            "companies": audit.audit_overwrite(
                before.companies, written.companies, "ticker"
            ),
            "facts": audit.audit_upsert(before.facts, written.facts, "fact_key"),
            "filings": audit.audit_upsert(
                before.filings, written.filings, "filing_key"
            ),
        }
        tagged = [
            df.selectExpr(f"'{name}' as table_name", "*") for name, df in audits.items()
        ]
        return compute_in_bounded_tasks(reduce(DataFrame.unionByName, tagged))


def adopt_raw_tables(
    warehouse: Warehouse, inputs: TableFolder, *names: str
) -> Warehouse:
    """Initialize the named raw tables (all three by default) from an input folder, if missing."""
    with warehouse.transaction():
        for name in names or RAW_TABLE_NAMES:
            if name not in warehouse:
                warehouse.adopt(name, inputs.path(name), TABLE_SCHEMAS[name])
    return warehouse


def load_companies(
    warehouse: Warehouse,
    ticker_docs: DataFrame,
    basket: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the company table with the resolved watch list, and return it.

    Tickers missing from the ticker map are written to ``unresolved_tickers`` and only log a
    warning, even in strict mode.
    """
    ticker_map = materialize(extract.read_ticker_map(ticker_docs))
    resolved = extract.resolve_basket(basket, ticker_map)
    unresolved = extract.unresolved_tickers(basket, ticker_map)
    unreadable = extract.find_unreadable_ticker_pages(ticker_docs)
    with warehouse.transaction():
        companies, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace("raw_companies", resolved),
            lambda: _store_rejected_rows(
                warehouse, "unresolved_tickers", unresolved, strict=False
            ),
            lambda: report_rejects(
                unreadable, "unreadable ticker pages", strict=strict
            ),
        )
    return companies


def load_facts(
    warehouse: Warehouse,
    fact_docs: DataFrame,
    watch_list: Lookup,
    rules: ConceptRules,
    *,
    strict: bool = False,
) -> DataFrame:
    """Upsert facts from the documents of watch list companies, and return the changed rows."""
    parsed = extract.parse_fact_documents(extract.attach_company(fact_docs, watch_list))
    with cached(parsed), warehouse.transaction():
        rejects = extract.find_fact_document_rejects(parsed, rules)
        _store_rejected_rows(warehouse, "fact_document_problems", rejects, strict)
        facts = extract.flatten_company_facts(parsed, rules).drop("fetch_id")
        fetched_ciks = build_cik_lookup(parsed)
        return _upsert_changes(
            warehouse, "raw_facts", facts, "fact_key", fetched_ciks, fact_docs
        )


def load_filings(
    warehouse: Warehouse,
    submission_docs: DataFrame,
    watch_list: Lookup,
    *,
    strict: bool = False,
) -> DataFrame:
    """Upsert filings from the submissions of watch list companies, and return the changed rows."""
    parsed = extract.parse_submission_documents(
        extract.attach_company(submission_docs, watch_list)
    )
    with cached(parsed), warehouse.transaction():
        rejects = extract.find_submission_document_rejects(parsed)
        _store_rejected_rows(warehouse, "submission_document_problems", rejects, strict)
        filings = extract.flatten_filings(parsed)
        return _upsert_changes(
            warehouse, "raw_filings", filings, "filing_key", watch_list, submission_docs
        )


def run_load(
    warehouse: Warehouse,
    documents: Documents,
    basket: DataFrame,
    rules: ConceptRules,
    *,
    strict: bool = False,
) -> LoadResult:
    """Update all three raw tables in one commit, creating any that are missing.

    Invalid documents are reported and skipped; with ``strict`` they fail the load instead.
    """
    with warehouse.transaction():
        for name in RAW_TABLE_NAMES:
            warehouse.create(name, TABLE_SCHEMAS[name])
        before = RawTables.of(warehouse)
        companies = load_companies(warehouse, documents.tickers, basket, strict=strict)
        watch_list = extract.build_watch_list_lookup(companies)
        facts, filings = run_concurrently(
            warehouse.spark,
            lambda: load_facts(
                warehouse, documents.facts, watch_list, rules, strict=strict
            ),
            lambda: load_filings(
                warehouse, documents.submissions, watch_list, strict=strict
            ),
        )
    return LoadResult(before, RawTables(companies, facts, filings))


def merge_fact_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Deduplicate and upsert fact loads, which may be out of order. Return the rows written."""
    return upsert_newer(
        warehouse, "raw_facts", merge.deduplicate_loads(loads, "fact_key"), "fact_key"
    )


def merge_filing_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Deduplicate and upsert filing loads, which may be out of order. Return the rows written."""
    deduplicated = merge.deduplicate_loads(loads, "filing_key")
    return upsert_newer(warehouse, "raw_filings", deduplicated, "filing_key")


def upsert_newer(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key: str,
    order_cols: Sequence[str] = merge.LOAD_ORDER,
) -> DataFrame:
    """Upsert the rows that are new or newer than their stored version, and return them.

    ``order_cols`` are stored with each row so that late-arriving data cannot overwrite newer data.
    """
    if name in warehouse:
        df = merge.filter_newer_rows(df, warehouse.read_unmerged(name), key, order_cols)
    return warehouse.upsert(name, df, [key])


def _store_rejected_rows(
    warehouse: Warehouse, name: str, rejects: DataFrame, strict: bool
) -> None:
    report_rejects(
        warehouse.replace(name, rejects), name.replace("_", " "), strict=strict
    )


def _upsert_changes(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key: str,
    companies: Lookup,
    documents: DataFrame,
) -> DataFrame:
    """Upsert only new or changed rows, since each document repeats a company's full history."""
    if name in warehouse:
        df = merge.filter_changed_rows(df, warehouse.read(name, companies.narrow), key)
    return warehouse.upsert(name, scale_shuffle_partitions(df, documents), [key])
