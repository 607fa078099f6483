"""Tests for job behavior: quality gates, recovery, idempotency and the CLI."""

import logging

import pytest

from debtdrift import cli
from debtdrift.errors import BuildFailedError, RejectedInputError
from debtdrift.jobs import build, incremental, load, nightly, publish, quality
from debtdrift.operators.models import Models
from debtdrift.sources.documents import Documents
from debtdrift.sources.tables import RawTables, TableFolder
from debtdrift.sources.warehouse import Warehouse
from tests import rows
from tests.compare import assert_same_frames

COMPANIES = [rows.company(1), rows.company(2, subsector="hotel")]
FACTS = [
    row
    for quarter_index in range(11)
    for row in (
        *rows.quarterly_facts(
            1, quarter_index, debt=400 + 30 * quarter_index, interest=20 + quarter_index
        ),
        *rows.quarterly_facts(2, quarter_index),
    )
]
FILINGS = [rows.filing(cik, "last", rows.quarter(9 + cik)[1]) for cik in (1, 2)]
DOCUMENTS = {
    "ticker_docs": [rows.ticker_page(COMPANIES)],
    "fact_docs": [
        rows.document(
            cik, rows.facts_body([row for row in FACTS if row["cik"] == cik]), cik
        )
        for cik in (1, 2)
    ],
    "submission_docs": [
        rows.document(row["cik"], rows.submissions_body([row]), row["cik"])
        for row in FILINGS
    ],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> TableFolder:
    """Company 1 drifts toward stress. Company 2 is stable, but its latest filing has no facts."""
    raw_tables = {
        "raw_companies": COMPANIES,
        "raw_facts": FACTS,
        "raw_filings": FILINGS,
    }
    input_dir = tmp_path_factory.mktemp("market")
    return TableFolder(
        spark,
        rows.write_input_tables(input_dir, basket=COMPANIES, **raw_tables, **DOCUMENTS),
    )


def test_load_reports_invalid_input_and_is_idempotent(
    warehouse, awkward, rules, caplog
):
    documents = Documents.from_tables(awkward)
    sources = documents, awkward.read("basket"), rules
    load.adopt_raw_tables(warehouse, awkward)
    with pytest.raises(RejectedInputError, match="unreadable ticker pages: 2"):
        load.run_load(warehouse, *sources, strict=True)
    docs_with_valid_tickers = documents._replace(
        tickers=documents.tickers.where("page_no <= 10")
    )
    with pytest.raises(RejectedInputError, match="document problems"):
        load.run_load(warehouse, docs_with_valid_tickers, *sources[1:], strict=True)
    assert Warehouse(warehouse.spark, warehouse.root).version == 1

    load.run_load(warehouse, *sources)
    assert warehouse.version == 2
    assert "unresolved tickers: 2" in caplog.text
    assert (
        warehouse.read("fact_document_problems").where("problem = 'unreadable'").count()
        == 11
    )
    rerun_audit_df = load.run_load(warehouse, *sources).audit()
    assert rerun_audit_df.where("inserted + changed + removed > 0").isEmpty()


def test_union_of_valid_and_quarantined_rows_equals_input(warehouse, awkward):
    build.quarantine_invalid_rows(
        load.adopt_raw_tables(warehouse, awkward), store_sound=True
    )
    for name, raw_df in RawTables.of(awkward).by_name().items():
        quarantined_df = warehouse.read(f"quarantined_{name}").drop("reason")
        assert not quarantined_df.isEmpty()
        assert_same_frames(
            warehouse.read(f"sound_{name}").union(quarantined_df), raw_df
        )


def test_failed_quality_gate_preserves_existing_tables(spark, warehouse, market, rules):
    raw_tables = RawTables.of(market)
    build.build_marts(warehouse, Models(raw_tables, rules))
    original_files = warehouse.read("stress_ranking").inputFiles()
    orphan_filing_df = rows.table(spark, "raw_filings", [rows.filing(9, "x", None)])

    result = build.gated_build(
        warehouse, raw_tables._replace(filings=orphan_filing_df), rules
    )
    statuses = {
        model.model: model.status for model in result.models if model.status != "passed"
    }
    assert statuses == {"stage_filings": "failed", "stress_ranking": "skipped"}
    assert quality.verdict(result.checks) == "failed"
    assert warehouse.read("stress_ranking").inputFiles() == original_files
    with pytest.raises(BuildFailedError, match="stage_filings"):
        result.raise_if_failed()

    build.register_model_views(warehouse, raw_tables, rules)
    assert spark.sql("select count(*) from quarterly_panel").first()[0] == 22


def test_interrupted_nightly_run_recovers_on_restart(
    warehouse, market, rules, monkeypatch
):
    def run_refresh(target: Warehouse):
        sources = Documents.from_tables(market), market.read("basket"), rules
        return nightly.run_daily_refresh(target, *sources, retry_delay_seconds=0)

    original_write = Warehouse._write
    injected_errors = {
        "raw_filings": OSError("passing fault"),
        "credit_ratios": KeyboardInterrupt(),
    }

    def failing_write(self, name, df):
        output_dir = original_write(self, name, df)
        if name in injected_errors:
            raise injected_errors.pop(name)
        return output_dir

    monkeypatch.setattr(Warehouse, "_write", failing_write)
    with pytest.raises(KeyboardInterrupt):
        run_refresh(warehouse)
    restarted = Warehouse(warehouse.spark, warehouse.root)
    assert "raw_facts" in restarted and "credit_ratios" not in restarted

    assert_same_frames(run_refresh(restarted), Models(market, rules).stress_ranking)
    assert_same_frames(restarted.read("raw_facts"), market.read("raw_facts"))
    assert restarted.read("freshness_totals").collect() == [(1, 1, 0)]
    status_counts_df = restarted.read("quality_report").groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"pass": 30, "warn": 1}


def test_incremental_refresh_matches_full_rebuild(spark, warehouse, market, rules):
    load.adopt_raw_tables(warehouse, market)
    warehouse.replace("credit_ratios", Models(market, rules).credit_ratios)
    incoming_facts = [
        *rows.quarterly_facts(1, 11),
        rows.fact(1, "Assets", None, rows.quarter(0)[1], -1, "restated"),
        rows.fact(1, "InterestExpense", *rows.quarter(9), 50, "restated"),
    ]
    loads_df = rows.table(
        spark,
        "fact_loads",
        [rows.with_load_metadata(r, n) for n, r in enumerate(incoming_facts)],
    )

    def apply_and_count_changes() -> dict:
        changes_df = incremental.apply_fact_loads(warehouse, loads_df, rules)
        return dict(changes_df.groupBy("change_type").count().collect())

    assert apply_and_count_changes() == {
        "inserted": 1,
        "deleted": 1,
        "updated": 3,
        "unchanged": 18,
    }
    assert_same_frames(
        warehouse.read("credit_ratios"), Models(warehouse, rules).credit_ratios
    )
    version = warehouse.version
    assert apply_and_count_changes() == {"unchanged": 22}
    assert warehouse.version == version


def test_publish_overwrites_previous_snapshot(warehouse, market, rules, caplog):
    build.build_marts(warehouse, Models(market, rules))
    snapshot = publish.get_snapshot_warehouse(warehouse)
    publish.publish_snapshot(warehouse, snapshot)
    with caplog.at_level(logging.INFO, "debtdrift"):
        publish.publish_snapshot(warehouse, snapshot, since=rows.quarter(10)[0])
    assert "published 2 companies and 2 quarters" in caplog.text
    metrics_df = snapshot.read("metrics_quarterly").select("ticker", "debt_to_ebitda")
    assert sorted(metrics_df.collect()) == [("T1", 1.75), ("T2", 1.0)]
    assert (warehouse.version, snapshot.version) == (1, 2)


def test_cli_runs_end_to_end_from_landed_files_to_dashboard(spark, tmp_path, capsys):
    # Simulate a later fetch of company 2 in which its latest debt balance has doubled.
    refetched_doc = rows.document(
        2, rows.facts_body(rows.quarterly_facts(2, 10, debt=800)), fetch_id=9
    )
    files = {
        "tickers/company_tickers.json": DOCUMENTS["ticker_docs"][0]["body"],
        "basket.csv": "ticker,subsector,display_name\nT1,retail,First\nT2,hotel,\nGONE,office,\n",
    }
    for doc_type, documents in (
        ("facts", [refetched_doc, *DOCUMENTS["fact_docs"]]),
        ("submissions", DOCUMENTS["submission_docs"]),
    ):
        files |= {
            f"{doc_type}/{d['fetch_id']}/{d['file_name']}": d["body"] for d in documents
        }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert (
            cli.main([*args, "--warehouse", f"{tmp_path}/warehouse"], spark)
            == exit_code
        )
        return capsys.readouterr().out

    source_args = ("--documents", str(tmp_path), "--basket", f"{tmp_path}/basket.csv")
    run_cli("first-run", *source_args, "--strict")
    ranking_output = run_cli("ranking", "--trend", "drift%")
    assert (
        "First" in ranking_output
        and "1.2x to 1.8x" in ranking_output
        and "Trust 2" not in ranking_output
    )
    assert "2.0" in run_cli("history", "T2")
    assert "T2" in run_cli("freshness")

    missing_facts = [
        rows.with_load_metadata(row, n)
        for n, row in enumerate(rows.quarterly_facts(2, 11))
    ]
    rows.append_file(tmp_path, "fact_loads", missing_facts)
    rows.append_file(tmp_path, "filing_loads", [])
    assert "inserted" in run_cli("merge", "--inputs", str(tmp_path))
    assert "T2" not in run_cli("freshness")

    # Simulate a truncated download.
    (tmp_path / "facts/9/CIK0000000001.json").write_text('{"facts": {')
    run_cli("load", *source_args, "--strict", exit_code=1)


def test_cli_runs_individual_pipeline_steps(spark, warehouse, market, tmp_path):
    input_args = ("--inputs", market.folder)
    for command in (
        ("adopt", *input_args),
        ("load", "--documents", market.folder, "--basket", market.path("basket")),
        ("build", "--rules", market.path("concept_rules")),
        ("subset", "T2", "--copy", f"{tmp_path}/copy"),
        *(("stream", job, *input_args) for job in cli.STREAM_NAMES),
    ):
        assert cli.main([*command, "--warehouse", warehouse.root], spark) == 0
    warehouse.refresh()
    assert_same_frames(RawTables.of(warehouse).facts, market.read("raw_facts"))
    ranks_df = warehouse.read("stress_ranking").select("ticker", "stress_rank")
    assert dict(ranks_df.collect()) == {"T1": 1, "T2": 2}
    assert Warehouse(spark, tmp_path / "copy").read("stress_ranking").count() == 1
    assert cli.main(["history", "T1", "--warehouse", warehouse.root], spark) == 1
