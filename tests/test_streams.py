"""Test streaming queries with out-of-order batches and a restart after a mid-batch failure.

Each stream's final output must match its reference SQL statement run over the full input.
"""

import pytest
from pyspark.errors import StreamingQueryException

from debtdrift.jobs.load import adopt_raw_tables
from debtdrift.operators.ranking import RANKING_SUMMARY_COLUMNS
from debtdrift.plans.loading.queries import load_watch_list
from debtdrift.plans.statements import build_statement
from debtdrift.plans.streams import queries
from debtdrift.sources.tables import TableFolder, read_without_load_metadata
from debtdrift.sources.warehouse import Warehouse
from debtdrift.streaming import ingest, monitors
from tests.awkward import make_edge_case_tables
from tests.compare import assert_matches_sql
from tests.rows import append_file

TABLES = make_edge_case_tables()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Stream the input in two parts, failing once between the table commit and the checkpoint."""
    landing = TableFolder(spark, tmp_path / "landing")
    original_commit = Warehouse._commit

    def commit_then_fail(self, tables):
        original_commit(self, tables)
        if self.files.exists(f"{self.root}/streams"):
            raise OSError("stopped")

    def run_with_restart(start_query, *table_names: str) -> None:
        def write_batch(newer: bool) -> None:
            for name in table_names:
                table = TABLES[name]
                split = len(table) * 3 // 5
                append_file(
                    tmp_path / "landing",
                    name,
                    table[split:] if newer else table[:split],
                )

        write_batch(newer=True)
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(Warehouse, "_commit", commit_then_fail)
            start_query(*map(landing.stream, table_names)).awaitTermination()
        write_batch(newer=False)
        start_query(*map(landing.stream, table_names)).awaitTermination()

    return run_with_restart


def test_fact_upsert(warehouse, awkward, feed):
    adopt_raw_tables(warehouse, awkward)
    feed(lambda loads: ingest.start_fact_upsert(warehouse, loads), "fact_loads")
    actual_df = read_without_load_metadata(warehouse, "raw_facts")
    assert_matches_sql(actual_df, build_statement("stream_fact_upsert"), awkward.folder)


def test_document_ingest(warehouse, awkward, rules, feed):
    watch_list = load_watch_list(awkward)
    feed(
        lambda docs: ingest.start_document_ingest(warehouse, docs, watch_list, rules),
        "fact_docs",
    )
    actual_df = warehouse.read("raw_facts")
    assert_matches_sql(
        actual_df, build_statement("stream_document_ingest"), awkward.folder
    )
    assert (
        warehouse.read("fact_document_problems").where("problem = 'unreadable'").count()
        == 11
    )


def test_ranking_refresh(warehouse, awkward, rules, feed):
    adopt_raw_tables(warehouse, awkward)
    feed(
        lambda loads: ingest.start_ranking_refresh(warehouse, loads, rules),
        "fact_loads",
    )
    actual_df = warehouse.read("stress_ranking").select(*RANKING_SUMMARY_COLUMNS)
    assert_matches_sql(
        actual_df, build_statement("stream_ranking_refresh"), awkward.folder
    )


def test_latest_facts(warehouse, awkward, feed):
    feed(lambda facts: monitors.start_latest_facts(warehouse, facts), "raw_facts")
    actual_df = warehouse.read("latest_facts")
    assert_matches_sql(
        actual_df, build_statement("stream_latest_facts"), awkward.folder
    )


def test_load_activity(warehouse, awkward, feed):
    feed(lambda loads: monitors.start_load_activity(warehouse, loads), "fact_loads")
    activity_df = monitors.summarize_load_activity(warehouse.read("company_activity"))
    assert_matches_sql(
        activity_df, build_statement("stream_load_activity"), awkward.folder
    )


def test_filings_awaiting_facts(warehouse, awkward, feed):
    feed(
        lambda *loads: monitors.start_filing_arrivals(warehouse, *loads),
        "filing_loads",
        "fact_loads",
    )
    arrivals_df = warehouse.read("filing_arrivals")
    pending_df = monitors.filings_awaiting_facts(arrivals_df, awkward.read("raw_facts"))
    assert_matches_sql(
        pending_df, build_statement("stream_filings_awaiting_facts"), awkward.folder
    )


def test_empty_stream_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "raw_facts.parquet").mkdir()
    assert queries.stream_latest_facts(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
