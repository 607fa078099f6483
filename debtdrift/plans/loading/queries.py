"""Ingestion queries that convert source documents and extracted batches to raw rows."""

from pyspark.sql import DataFrame, SparkSession

from debtdrift.jobs import build, load
from debtdrift.operators import audit, extract, quarantine
from debtdrift.operators.lookup import Lookup
from debtdrift.plans.trial import create_raw_warehouse
from debtdrift.sources.documents import Documents, read_documents
from debtdrift.sources.scratch import materialize
from debtdrift.sources.tables import TableFolder, read_without_load_metadata


def read_ticker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIK and company name for each listed ticker."""
    return extract.read_ticker_map(TableFolder(spark, data_dir).read("ticker_docs"))


def unresolved_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch list tickers that a load would skip because they are not in the ticker map."""
    basket = TableFolder(spark, data_dir).read("basket")
    return extract.unresolved_tickers(basket, read_ticker_map(spark, data_dir))


def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fact documents of watch list companies into raw fact rows."""
    inputs = TableFolder(spark, data_dir)
    documents = extract.attach_company(
        read_documents(inputs, "fact_docs"), load_watch_list(inputs)
    )
    parsed = extract.parse_fact_documents(documents)
    return extract.flatten_company_facts(parsed, inputs.rules).drop("fetch_id")


def flatten_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the submission documents of watch list companies into raw filing rows."""
    inputs = TableFolder(spark, data_dir)
    documents = extract.attach_company(
        read_documents(inputs, "submission_docs"), load_watch_list(inputs)
    )
    return extract.flatten_filings(extract.parse_submission_documents(documents))


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that fail to parse or have dropped records, regardless of the watch list."""
    inputs = TableFolder(spark, data_dir)
    facts = extract.parse_fact_documents(read_documents(inputs, "fact_docs"))
    submissions = extract.parse_submission_documents(
        read_documents(inputs, "submission_docs")
    )
    return extract.find_fact_document_rejects(facts, inputs.rules).unionByName(
        extract.find_submission_document_rejects(submissions)
    )


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the company table with the current resolved watch list and return the table."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_companies")
    return load.load_companies(
        warehouse, inputs.read("ticker_docs"), inputs.read("basket")
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact documents into ``raw_facts`` and return the table."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_facts")
    load.load_facts(
        warehouse,
        read_documents(inputs, "fact_docs"),
        load_watch_list(inputs),
        inputs.rules,
    )
    return warehouse.read("raw_facts")


def load_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submission documents into ``raw_filings`` and return the table."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_filings")
    load.load_filings(
        warehouse, read_documents(inputs, "submission_docs"), load_watch_list(inputs)
    )
    return warehouse.read("raw_filings")


def source_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the load end to end and return an audit of the changes per table and company."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, location=warehouse_dir)
    documents = Documents.open(spark, data_dir)
    basket = inputs.read("basket")
    return load.run_load(warehouse, documents, basket, inputs.rules).audit()


def merge_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads into ``raw_facts`` and return each row with its merge action."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_facts")
    pre_merge = warehouse.read("raw_facts")
    batch = load.merge_fact_loads(warehouse, inputs.read("fact_loads"))
    return audit.label_merge_actions(
        read_without_load_metadata(warehouse, "raw_facts"), pre_merge, batch, "fact_key"
    )


def merge_filing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads into ``raw_filings`` and return each row with its merge action."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_filings")
    pre_merge = warehouse.read("raw_filings")
    batch = load.merge_filing_loads(warehouse, inputs.read("filing_loads"))
    return audit.label_merge_actions(
        read_without_load_metadata(warehouse, "raw_filings"),
        pre_merge,
        batch,
        "filing_key",
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid raw rows separately and list the invalid rows with their reasons."""
    warehouse = create_raw_warehouse(TableFolder(spark, data_dir))
    _, quarantined = build.quarantine_invalid_rows(warehouse, store_sound=True)
    return quarantine.build_quarantine_index(quarantined)


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and renames that overwriting the company table would cause."""
    inputs = TableFolder(spark, data_dir)
    return audit.diff_companies(
        inputs.read("raw_companies"), _resolve_companies(inputs)
    )


def load_watch_list(inputs: TableFolder) -> Lookup:
    """Build a lookup of the companies to ingest from the input basket and ticker map."""
    return extract.build_watch_list_lookup(materialize(_resolve_companies(inputs)))


def _resolve_companies(inputs: TableFolder) -> DataFrame:
    ticker_map = extract.read_ticker_map(inputs.read("ticker_docs"))
    return extract.resolve_basket(inputs.read("basket"), ticker_map)
