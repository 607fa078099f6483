"""Compare each query that can be expressed in SQL with its reference statement in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from debtdrift.plans.statements import build_statement
from tests.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.rows import settings, write_input_tables


def rows_matching_statement(spark, name: str, data_dir) -> int:
    return assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), build_statement(name), data_dir
    )


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since each barely uses one core."""
    selected = [
        item for item in request.session.items if "awkward_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(rows_matching_statement, spark, name, awkward.folder)
            for name in (item.callspec.params["name"] for item in selected)
        }


@pytest.mark.parametrize(
    "name",
    [
        "source_load",
        "stage_facts",
        "quarterly_panel",
        "stress_ranking",
        "filtered_ranking",
        "covenant_breaches",
        "ratio_lineage",
    ],
)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert rows_matching_statement(spark, name, data_root / "sf0.01") > 0


@pytest.mark.parametrize(
    "name",
    [
        "covenant_breaches",
        "filtered_ranking",
        "incremental_ratio_refresh",
        "load_facts",
        "merge_fact_loads",
        "raw_quarantine",
        "sector_leverage_trend",
    ],
)
def test_query_matches_sql_with_large_input_plans(spark, awkward, split_up, name):
    assert rows_matching_statement(spark, name, awkward.folder) > 0


@pytest.mark.parametrize(
    "name", ["document_rejects", "snapshot_meta", "stage_facts", "stream_load_activity"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, awkward, name):
    overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides):
        rows_matching_statement(spark, name, awkward.folder)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("company_subset", 0),
        ("covenant_breaches", 0),
        ("filer_groups", 0),
        ("freshness_summary", 1),
        ("quality_report", 31),
        ("selection_summary", 0),
        ("snapshot_meta", 1),
        ("stream_document_ingest", 0),
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name, row_count):
    assert (
        rows_matching_statement(spark, name, write_input_tables(tmp_path)) == row_count
    )
