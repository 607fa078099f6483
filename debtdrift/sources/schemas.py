"""Explicit schemas for all inputs. Without schema inference, opening a table reads no data."""

_FACT_SCHEMA = (
    "fact_key string, cik bigint, ticker string, concept string, period_start string, "
    "period_end string, val double, accn string, fy bigint, fp string, form string, "
    "filed string, frame string"
)
_FILING_SCHEMA = (
    "filing_key string, accn string, cik bigint, ticker string, form string, "
    "filing_date string, report_date string"
)
_LOAD_METADATA_SCHEMA = "row_id bigint, loaded_at timestamp"
_DOCUMENT_SCHEMA = (
    "fetch_id bigint, file_name string, fetched_at timestamp, body string"
)

TABLE_SCHEMAS = {
    "raw_companies": "ticker string, cik bigint, name string, subsector string",
    "raw_facts": _FACT_SCHEMA,
    "raw_filings": _FILING_SCHEMA,
    "fact_loads": f"{_LOAD_METADATA_SCHEMA}, {_FACT_SCHEMA}",
    "filing_loads": f"{_LOAD_METADATA_SCHEMA}, {_FILING_SCHEMA}",
    "ticker_docs": "page_no bigint, fetched_at timestamp, body string",
    "fact_docs": _DOCUMENT_SCHEMA,
    "submission_docs": _DOCUMENT_SCHEMA,
    "basket": "ticker string, subsector string, display_name string",
    "concept_rules": "concept string, kind string, measure_name string, tag_order int",
    "covenants": (
        "covenant_id bigint, cik bigint, valid_from string, valid_to string, "
        "max_leverage double, min_coverage double"
    ),
    "report_filters": (
        "filter_id bigint, sector string, data_status string, trend string, min_score string"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema of the form ``name type, name type``."""
    return [field.split()[0] for field in schema.split(",")]


FACT_COLUMNS = column_names(_FACT_SCHEMA)
FILING_COLUMNS = column_names(_FILING_SCHEMA)

# JSON document schemas. Only the fields in use are declared; the parser skips the rest.
TICKER_PAGE_JSON_SCHEMA = (
    "map<string, struct<cik_str: bigint, ticker: string, title: string>>"
)
FACTS_JSON_SCHEMA = """struct<facts: struct<`us-gaap`: map<string, struct<units: struct<USD: array<struct<
    start: string, end: string, val: double, accn: string, fy: bigint, fp: string,
    form: string, filed: string, frame: string>>>>>>>"""
FACTS_OUTLINE_JSON_SCHEMA = """struct<facts: map<string, map<string, struct<
    units: map<string, array<struct<form: string>>>>>>>"""
SUBMISSIONS_JSON_SCHEMA = """struct<filings: struct<recent: struct<
    form: array<string>, accessionNumber: array<string>,
    filingDate: array<string>, reportDate: array<string>>>>"""
