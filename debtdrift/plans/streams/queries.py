"""Streaming jobs that run until all files in the input directory have been processed."""

from pyspark.sql import DataFrame, SparkSession

from debtdrift.jobs.build import build_marts
from debtdrift.operators.models import Models
from debtdrift.operators.ranking import RANKING_SUMMARY_COLUMNS
from debtdrift.plans.loading.queries import load_watch_list
from debtdrift.plans.trial import open_warehouse, create_raw_warehouse
from debtdrift.sources.tables import TableFolder, read_without_load_metadata
from debtdrift.streaming import ingest, monitors


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of fact loads into ``raw_facts`` and return the table."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs, "raw_facts")
    ingest.start_fact_upsert(warehouse, inputs.stream("fact_loads")).awaitTermination()
    return read_without_load_metadata(warehouse, "raw_facts")


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fact documents into ``raw_facts`` and return each row with its source fetch."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    ingest.start_document_ingest(
        warehouse, inputs.stream("fact_docs"), load_watch_list(inputs), inputs.rules
    ).awaitTermination()
    return warehouse.read("raw_facts")


def stream_ranking_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh facts, ratios and ranking from the stream of fact loads and return the ranking."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs)
    fact_loads = inputs.stream("fact_loads")
    ingest.start_ranking_refresh(warehouse, fact_loads, inputs.rules).awaitTermination()
    if "stress_ranking" not in warehouse:
        build_marts(warehouse, Models(warehouse, inputs.rules))
    return warehouse.read("stress_ranking").select(*RANKING_SUMMARY_COLUMNS)


def stream_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fact versions and return the latest value of each fact."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    monitors.start_latest_facts(
        warehouse, inputs.stream("raw_facts")
    ).awaitTermination()
    return warehouse.read("latest_facts")


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fact load volume, redeliveries, companies and old filings per ten-minute window."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    monitors.start_load_activity(
        warehouse, inputs.stream("fact_loads")
    ).awaitTermination()
    return monitors.summarize_load_activity(warehouse.read("company_activity"))


def stream_filings_awaiting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the filing and fact streams to identify filings that are still awaiting facts."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    monitors.start_filing_arrivals(
        warehouse, inputs.stream("filing_loads"), inputs.stream("fact_loads")
    ).awaitTermination()
    arrivals = warehouse.read("filing_arrivals")
    return monitors.filings_awaiting_facts(arrivals, inputs.read("raw_facts"))
