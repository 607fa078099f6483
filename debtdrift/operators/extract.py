"""Extract raw company, fact and filing rows from JSON documents.

Each document type is parsed in one step and flattened in another, so that a job can both
validate and flatten a document while parsing it once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.keys import extract_cik_from_filename, build_composite_key
from debtdrift.operators.lookup import Lookup
from debtdrift.operators.merge import latest_per_key
from debtdrift.sources import schemas
from debtdrift.sources.documents import parse_bodies
from debtdrift.sources.rules import ConceptRules

# Forms that contain financial statements: annual and quarterly reports and their amendments.
REPORT_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")

_FILING_ARRAYS = ("form", "accessionNumber", "filingDate", "reportDate")
_COMPLETE_RECORD = " and ".join(
    f"record.{f} is not null" for f in ("end", "val", "accn", "filed")
)
_COMPLETE_ENTRY = "entry.accessionNumber is not null and entry.filingDate is not null"


def read_ticker_map(ticker_docs: DataFrame) -> DataFrame:
    """Return one ``(ticker, cik, name)`` row per ticker, keeping the last entry across pages."""
    entries = (
        parse_bodies(
            ticker_docs.select("page_no", "body"), schemas.TICKER_PAGE_JSON_SCHEMA
        )
        .selectExpr("page_no", "posexplode(map_values(doc)) as (place, entry)")
        .selectExpr(
            "page_no",
            "place",
            "entry.ticker",
            "entry.cik_str as cik",
            "entry.title as name",
        )
        .where("ticker is not null and cik is not null")
    )
    return latest_per_key(entries, ["ticker"], ["page_no", "place"]).drop(
        "page_no", "place"
    )


def find_unreadable_ticker_pages(ticker_docs: DataFrame) -> DataFrame:
    """Return unparseable pages, whose companies `read_ticker_map` would omit."""
    parsed = parse_bodies(
        ticker_docs.select("page_no", "body"), schemas.TICKER_PAGE_JSON_SCHEMA
    )
    return parsed.where("doc is null").select("page_no")


def resolve_basket(basket: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Build the raw company table from watch list tickers with an exact match in the map."""
    return basket.join(ticker_map, "ticker").select(
        "ticker", "cik", "name", "subsector"
    )


def unresolved_tickers(basket: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Return watch list tickers missing from the ticker map."""
    return basket.join(ticker_map, "ticker", "left_anti").select("ticker", "subsector")


def build_watch_list_lookup(companies: DataFrame) -> Lookup:
    """Build a CIK-to-ticker lookup, using each company's alphabetically first ticker."""
    return Lookup(companies.groupBy("cik").agg(F.min("ticker").alias("ticker")), "cik")


def attach_company(documents: DataFrame, watch_list: Lookup) -> DataFrame:
    """Filter documents to watch list companies and add ``cik`` and ``ticker``.

    The CIK comes from the file name, so other companies' documents are dropped without parsing.
    """
    with_cik = documents.withColumn("cik", extract_cik_from_filename("file_name"))
    return watch_list.join(with_cik, "inner", row_id="fetch_id")


def parse_fact_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into ``readable``, ``has_section`` and the us-gaap ``concepts``."""
    parsed = parse_bodies(documents, schemas.FACTS_JSON_SCHEMA).selectExpr(
        "*",
        "doc is not null as readable",
        "doc.facts is not null as has_section",
        "doc.facts.`us-gaap` as concepts",
    )
    return parsed.drop("doc")


def parse_submission_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into ``readable``, ``has_section``, ``entries`` and ``ragged``.

    Parallel arrays are zipped and truncated to the shortest; ``ragged`` counts the dropped entries.
    """
    arrays = ", ".join(f"doc.filings.recent.{name}" for name in _FILING_ARRAYS)
    sizes = ", ".join(
        f"ifnull(array_size(doc.filings.recent.{n}), 0)" for n in _FILING_ARRAYS
    )
    parsed = parse_bodies(documents, schemas.SUBMISSIONS_JSON_SCHEMA).selectExpr(
        "*",
        "doc is not null as readable",
        "doc.filings.recent is not null as has_section",
        f"slice(arrays_zip({arrays}), 1, least({sizes})) as entries",
        f"greatest({sizes}) - least({sizes}) as ragged",
    )
    return parsed.drop("doc")


def explode_fact_records(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each complete USD report ``record`` with its ``concept`` and array index ``place``."""
    return (
        parsed.selectExpr(*keep_columns, "explode(concepts) as (concept, item)")
        .selectExpr(
            *keep_columns, "concept", "posexplode(item.units.USD) as (place, record)"
        )
        .where(f"record.form in {REPORT_FORMS} and {_COMPLETE_RECORD}")
    )


def flatten_company_facts(parsed: DataFrame, rules: ConceptRules) -> DataFrame:
    """Return raw facts plus ``fetch_id``, keeping the last record of each key's latest fetch."""
    facts = (
        explode_fact_records(parsed, "cik", "ticker", "fetch_id")
        .where(F.col("concept").isin(rules.concepts()))
        .selectExpr("cik", "ticker", "fetch_id", "concept", "place", "record.*")
        .withColumnsRenamed({"start": "period_start", "end": "period_end"})
        .withColumn(
            "fact_key",
            build_composite_key("cik", "concept", "period_start", "period_end", "accn"),
        )
    )
    latest = latest_per_key(facts, ["fact_key"], ["fetch_id", "place"])
    return latest.selectExpr(*schemas.FACT_COLUMNS, "fetch_id")


def flatten_filings(parsed: DataFrame) -> DataFrame:
    """Return raw filings, keeping the last entry of each key's latest fetch."""
    filings = (
        parsed.selectExpr(
            "cik", "ticker", "fetch_id", "posexplode(entries) as (place, entry)"
        )
        .where(f"entry.form in {REPORT_FORMS} and {_COMPLETE_ENTRY}")
        .selectExpr("cik", "ticker", "fetch_id", "place", "entry.*")
        .withColumnsRenamed(
            {
                "accessionNumber": "accn",
                "filingDate": "filing_date",
                "reportDate": "report_date",
            }
        )
        .withColumn("filing_key", build_composite_key("cik", "accn"))
    )
    latest = latest_per_key(filings, ["filing_key"], ["fetch_id", "place"])
    return latest.selectExpr(*schemas.FILING_COLUMNS)


def find_fact_document_rejects(parsed: DataFrame, rules: ConceptRules) -> DataFrame:
    """Report fact documents that are unparseable, lack facts or contain incomplete records."""
    is_incomplete = f"record.form is null or (record.form in {REPORT_FORMS} and not ({_COMPLETE_RECORD}))"
    tracked_concepts = F.map_filter(
        "concepts", lambda concept, _: concept.isin(rules.concepts())
    )
    incomplete_count = f"""aggregate(map_values(concepts), 0, (total, item) ->
        total + ifnull(array_size(filter(item.units.USD, record -> {is_incomplete})), 0))"""
    return _build_rejects(
        parsed.withColumn("concepts", tracked_concepts),
        "fact_docs",
        incomplete_record=incomplete_count,
    )


def find_submission_document_rejects(parsed: DataFrame) -> DataFrame:
    """Report submissions with parse errors, missing filings, ragged arrays or incomplete entries."""
    is_incomplete = f"entry.form in {REPORT_FORMS} and not ({_COMPLETE_ENTRY})"
    return _build_rejects(
        parsed,
        "submission_docs",
        ragged_arrays="ragged",
        incomplete_record=f"array_size(filter(entries, entry -> {is_incomplete}))",
    )


def _build_rejects(
    parsed: DataFrame, source_table: str, **content_checks: str
) -> DataFrame:
    checks = {
        "unreadable": "not readable",
        "missing_section": "readable and not has_section",
        **content_checks,
    }
    stack_args = ", ".join(
        f"'{problem}', bigint({expr})" for problem, expr in checks.items()
    )
    return (
        parsed.selectExpr(
            "fetch_id", "file_name", f"stack({len(checks)}, {stack_args}) (problem, n)"
        )
        .where("n > 0")
        .selectExpr(
            f"'{source_table}' as source_table", "fetch_id", "problem", "file_name", "n"
        )
    )
