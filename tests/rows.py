"""Builders for input rows. All companies, figures and documents are synthetic test data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)


def quarter(index: int) -> tuple[date, date]:
    """Return the first and last day of a calendar quarter, where index 0 is Q1 2022."""
    start, next_start = (
        date(2022 + n // 4, n % 4 * 3 + 1, 1) for n in (index, index + 1)
    )
    return start, next_start - timedelta(days=1)


def company(
    cik: int, ticker: str | None = None, subsector: str = "retail", **other
) -> dict:
    ticker = ticker or f"T{cik}"
    return {
        "ticker": ticker,
        "cik": cik,
        "name": f"Trust {cik}",
        "subsector": subsector,
        **other,
    }


def fact(cik, concept, start, end, val, accn="a1", filed="2025-02-01", **other) -> dict:
    start, end, filed = (day and str(day) for day in (start, end, filed))
    return {
        "fact_key": f"{cik}|{concept}|{start or ''}|{end}|{accn}",
        "cik": cik,
        "ticker": f"T{cik}",
        "concept": concept,
        "period_start": start,
        "period_end": end,
        "val": val,
        "accn": accn,
        "form": "10-Q",
        "filed": filed,
        **other,
    }


def filing(
    cik, accn, report_date, form="10-Q", filing_date="2025-02-01", **other
) -> dict:
    return {
        "filing_key": f"{cik}|{accn}",
        "accn": accn,
        "cik": cik,
        "ticker": f"T{cik}",
        "form": form,
        "filing_date": filing_date and str(filing_date),
        "report_date": report_date and str(report_date),
        **other,
    }


def quarterly_facts(
    cik, quarter_idx, *, debt=400, income=70, interest=20, **other
) -> list[dict]:
    """Build the five facts needed to compute a quarter's ratios. EBITDA is ``income`` plus 30."""
    start, end = quarter(quarter_idx)
    other = {"accn": f"{cik}-{quarter_idx}", "filed": end + timedelta(days=40), **other}
    line_items = [
        ("Assets", None, 1000),
        ("LongTermDebt", None, debt),
        ("OperatingIncomeLoss", start, income),
        ("DepreciationDepletionAndAmortization", start, 30),
        ("InterestExpense", start, interest),
    ]
    return [
        fact(cik, c, period_start, end, val, **other)
        for c, period_start, val in line_items
        if val is not None
    ]


def with_load_metadata(row: dict, row_id: int, minutes: int = 0) -> dict:
    return {
        **row,
        "row_id": row_id,
        "loaded_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
    }


def document(cik: int, body: dict | str | None, fetch_id: int = 1) -> dict:
    text = (
        json.dumps(body, indent=fetch_id % 2 or None)
        if isinstance(body, dict)
        else body
    )
    name = f"CIK{cik:010d}.json"
    return {
        "fetch_id": fetch_id,
        "file_name": name,
        "fetched_at": BASE_TIMESTAMP,
        "body": text,
    }


def ticker_page(companies: list[dict], page_no: int = 1) -> dict:
    entries = [
        {"cik_str": c["cik"], "ticker": c["ticker"], "title": c["name"]}
        for c in companies
    ]
    # Use descending keys to verify that entries are ordered by position in the JSON, not by key.
    body = {
        str(len(entries) - position): entry for position, entry in enumerate(entries)
    }
    return {"page_no": page_no, "fetched_at": BASE_TIMESTAMP, "body": json.dumps(body)}


def facts_body(facts: list[dict]) -> dict:
    concepts = {}
    for row in facts:
        record = {"start": row["period_start"], "end": row["period_end"]}
        record |= {
            field: row.get(field)
            for field in ("val", "accn", "fy", "fp", "form", "filed")
        }
        records = concepts.setdefault(row["concept"], {"units": {"USD": []}})["units"][
            "USD"
        ]
        records.append(
            {field: value for field, value in record.items() if value is not None}
        )
    return {"facts": {"us-gaap": concepts}}


def submissions_body(filings: list[dict]) -> dict:
    field_mapping = {
        "form": "form",
        "accessionNumber": "accn",
        "filingDate": "filing_date",
        "reportDate": "report_date",
    }
    recent = {
        field: [row[column] for row in filings]
        for field, column in field_mapping.items()
    }
    return {"filings": {"recent": recent}}


def arrow_table(name: str, rows: list[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path.

    Omitted tables are empty, except ``concept_rules``, which defaults to the standard rules.
    """
    tables.setdefault(
        "concept_rules", [rule._asdict() for rule in ConceptRules.standard().rules]
    )
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        input_table = arrow_table(name, tables.get(name, []))
        pyarrow.parquet.write_table(input_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table directory to simulate an incremental load."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_idx = len(list(table_dir.iterdir()))
    pyarrow.parquet.write_table(
        arrow_table(name, rows), table_dir / f"part-{part_idx}.parquet"
    )


def collect_by_key(df: DataFrame, *key: str) -> dict[object, Row]:
    """Collect rows into a dict by key, asserting uniqueness. Single-column keys are scalars."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[c] for c in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
