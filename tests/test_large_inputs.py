"""Scalability tests for shuffle volume and partition size on large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from debtdrift import limits
from debtdrift.operators import checks, merge, panel, periods, quality, staging
from debtdrift.plans.statements import build_statement
from debtdrift.sources.schemas import TABLE_SCHEMAS
from debtdrift.sources.tables import TableFolder
from debtdrift.streaming.sinks import start_stream
from tests import rows
from tests.catalog import QUERIES
from tests.compare import assert_matches_sql, assert_same_frames

COMPANIES = [rows.company(cik) for cik in range(1, 61)]
FACTS = [
    fact
    for cik in range(1, 61)
    for n in range(12)
    for fact in rows.quarterly_facts(
        cik, n, debt=400 + cik * n, interest=20 + cik * n / 8
    )
]


@pytest.fixture(scope="module")
def market(spark, rules, tmp_path_factory):
    """Write synthetic facts in several files per core, plus loads and a document updating a few."""
    amended = [
        f
        for n in range(4)
        for f in rows.quarterly_facts(1, n, debt=790, income=9, interest=90)
    ]
    restated = rows.quarterly_facts(2, 11, debt=4000, accn="late", filed="2025-08-01")
    annual_fact = rows.fact(3, "InterestExpense", "2022-01-01", "2022-12-31", 80)
    half_year_fact = rows.fact(3, "InterestExpense", "2022-01-01", "2022-06-30", 45)
    facts = [
        *FACTS,
        *restated,
        annual_fact,
        half_year_fact,
        *rows.quarterly_facts(99, 0),
    ]
    tables = {
        "raw_companies": COMPANIES,
        "raw_filings": [rows.filing(1, "1-11", "2024-12-31")],
        "basket": COMPANIES,
        "ticker_docs": [rows.ticker_page(COMPANIES)],
        "fact_docs": [rows.document(1, rows.facts_body(amended))],
        "fact_loads": [
            rows.with_load_metadata(f, n)
            for n, f in enumerate(amended + rows.quarterly_facts(1, 12))
        ],
        "concept_rules": [rule._asdict() for rule in rules.rules],
    }
    input_dir = tmp_path_factory.mktemp("market")
    for name in TABLE_SCHEMAS.keys() - {"raw_facts"}:
        rows.append_file(input_dir, name, tables.get(name, []))
    num_files = 3 * spark.sparkContext.defaultParallelism
    for n in range(num_files):
        rows.append_file(input_dir, "raw_facts", facts[n::num_files])
    return input_dir


@pytest.fixture
def small_tasks(spark, market):
    """Limit each task to one fact file's size and yield the expected task count (three per core)."""
    min_file_size = min(
        file.stat().st_size for file in (market / "raw_facts.parquet").iterdir()
    )
    with rows.settings(
        spark, {limits.STORED_BYTES_PER_TASK.setting: str(min_file_size)}
    ):
        yield 3 * spark.sparkContext.defaultParallelism


def capture_inputs(monkeypatch, module, step: str) -> list:
    """Patch `step` and return a list that records the input DataFrame of each subsequent call."""
    captured_dfs, original = [], getattr(module, step)

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, step, spy)
    return captured_dfs


def collect_shuffle_metrics(df) -> list[tuple[float, float]]:
    """Execute the DataFrame and return the size in bytes and row count of each shuffle."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stage_pattern = (
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
    )
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    matches = re.findall(stage_pattern, plan.getvalue())
    return [(float(size) * units[unit], float(count)) for size, unit, count in matches]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_batch_join_is_exact_with_saturated_prefilter(
    spark, split_up, how, key_type
):
    target_df = spark.range(3000).selectExpr(
        "id", "nullif(id % 2000, 7) as a", "string(id % 2) as b"
    )
    batch_df = spark.range(0, 2800, 7).selectExpr(
        f"cast(nullif(id, 7) as {key_type}) as a", "string(id % 2) as b", "id as mark"
    )
    joined_df = merge.join_batch(target_df, batch_df, ["a", "b"], how, 400)
    assert_same_frames(joined_df, target_df.join(batch_df, ["a", "b"], how))


UPSERT_QUERIES = [
    "merge_fact_loads",
    "stream_fact_upsert",
    "load_facts",
    "source_load",
]


@pytest.mark.parametrize("name", UPSERT_QUERIES)
def test_large_upsert_does_not_shuffle_target_table(spark, market, name):
    with rows.settings(spark, {limits.BROADCAST_ROWS.setting: "10"}):
        result_df = QUERIES[name](spark, str(market))
        assert (
            max(count for _, count in collect_shuffle_metrics(result_df))
            < len(FACTS) / 2
        )
        assert assert_matches_sql(result_df, build_statement(name), market) > 0


COMPANY_PARTITIONED_JOBS = [
    ("ranking_backfill", 8),
    ("ratio_lineage", 4),
    ("drift_backtest", 2),
    ("restatement_impact", 2),
]


@pytest.mark.parametrize(("name", "copies"), COMPANY_PARTITIONED_JOBS)
def test_company_partitions_scale_with_input_size(
    spark, market, small_tasks, monkeypatch, name, copies
):
    input_dfs = capture_inputs(monkeypatch, panel, "balance_dates")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, str(market)), build_statement(name), market
        )
        > 0
    )
    assert len(collect_shuffle_metrics(input_dfs[0])) == 2
    assert input_dfs[0].rdd.getNumPartitions() >= copies * small_tasks


def test_flow_check_partitions_scale_with_input_size(spark, market, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    input_dfs = capture_inputs(monkeypatch, checks, "check_flow_grain")
    with rows.settings(
        spark, {limits.STORED_BYTES_PER_TASK.setting: str(2000 // num_cores)}
    ):
        result_df = QUERIES["check_flow_grain"](spark, str(market))
    assert (
        assert_matches_sql(result_df, build_statement("check_flow_grain"), market) > 0
    )
    assert [
        flows_df.rdd.getNumPartitions() > 2 * num_cores for flows_df in input_dfs
    ] == [True, True]


def test_change_detection_avoids_shuffling_target_payload_or_reshuffling_batch(spark):
    target_df = spark.range(1000).selectExpr(
        "string(id) as key", "repeat('x', 1000) as a", "'' as b"
    )
    batch_df = spark.range(997, 1001).selectExpr(
        "string(id) as key", "repeat('x', 1000) as a", "if(id = 998, null, '') as b"
    )
    changed_df = merge.filter_changed_rows(
        merge.latest_per_key(batch_df, ["key"], ["a"]), target_df, "key"
    )
    assert sorted(row.key for row in changed_df.collect()) == ["1000", "998"]
    shuffle_sizes = [size for size, _ in collect_shuffle_metrics(changed_df)]
    assert len(shuffle_sizes) == 2
    assert sum(shuffle_sizes) < 100_000


def test_streaming_ranking_stages_merged_facts_without_shuffling_them(
    spark, market, monkeypatch
):
    input_dfs = capture_inputs(monkeypatch, staging, "fact_versions")
    with rows.settings(spark, {limits.BROADCAST_ROWS.setting: "10"}):
        ranking_df = QUERIES["stream_ranking_refresh"](spark, str(market))
    assert (
        assert_matches_sql(
            ranking_df, build_statement("stream_ranking_refresh"), market
        )
        > 0
    )
    assert (
        max(count for _, count in collect_shuffle_metrics(input_dfs[0]))
        < len(FACTS) / 2
    )


STAGING_JOBS = [
    "annual_reconciliation",
    "gated_build",
    "stage_facts",
    "restatement_history",
    "check_orphans",
    "quality_report",
    "warehouse_build",
]


@pytest.mark.parametrize("name", STAGING_JOBS)
def test_staging_partitions_scale_with_input_size(
    spark, market, small_tasks, monkeypatch, name
):
    input_dfs = capture_inputs(monkeypatch, staging, "fact_versions")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, str(market)), build_statement(name), market
        )
        > 0
    )
    assert min(facts_df.rdd.getNumPartitions() for facts_df in input_dfs) >= small_tasks


def test_stream_backlog_uses_small_partitions(spark, market, small_tasks, warehouse):
    original_conf = spark.conf.getAll
    partition_counts = []
    facts_df = TableFolder(spark, market).stream("raw_facts")
    start_stream(
        warehouse,
        "facts",
        facts_df,
        lambda batch_df: partition_counts.append(batch_df.rdd.getNumPartitions()),
        None,
    ).awaitTermination()
    assert min(partition_counts) >= small_tasks
    assert spark.conf.getAll == original_conf


def test_anti_join_drops_replaced_rows_without_shuffling_payload(spark):
    target_df = spark.range(3000).selectExpr(
        "string(id) as key", "repeat(string(id), 500) as content"
    )
    batch_df = spark.range(1000, 2000).selectExpr("string(id) as key")
    with rows.settings(spark, {limits.BROADCAST_ROWS.setting: "100"}):
        unmatched_df = merge.anti_join_batch(target_df, batch_df, ["key"], 1000)
    assert sum(size for size, _ in collect_shuffle_metrics(unmatched_df)) < 500_000
    assert_same_frames(unmatched_df, target_df.join(batch_df, "key", "left_anti"))


@pytest.fixture
def fewest_partitions(spark, market, small_tasks, monkeypatch):
    """Return a function giving the minimum partition count of a query's shuffles on a key.

    The query runs with `spark.sql.shuffle.partitions` set to 2.
    """
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def get_min_partitions(query_name: str, shuffle_key: str) -> int:
        with rows.settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            original_conf = spark.conf.getAll
            result_df = QUERIES[query_name](spark, str(market))
            assert (
                assert_matches_sql(result_df, build_statement(query_name), market) > 0
            )
            assert result_df.sparkSession is spark
            assert spark.conf.getAll == original_conf
            with redirect_stdout(io.StringIO()) as plans:
                for df in (*written_dfs, result_df):
                    df.explain()
        normalized_plans = re.sub(r"#\d+L?", "", plans.getvalue())
        return min(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\({shuffle_key}[\w, ]*, (\d+)\)",
                    normalized_plans,
                ),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", spy)
    return get_min_partitions


def test_fact_change_detection_uses_small_partitions(fewest_partitions, small_tasks):
    assert fewest_partitions("load_facts", "fact_key") >= small_tasks


GROUPING_JOBS = [
    "drift_backtest",
    "stream_ranking_refresh",
    "restatement_history",
    "check_orphans",
    "stage_facts",
    "warehouse_build",
    "gated_build",
]


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_fact_grouping_uses_small_partitions(fewest_partitions, small_tasks, name):
    assert fewest_partitions(name, ", ".join(staging.FACT_GRAIN)) >= small_tasks


def test_load_audit_uses_small_partitions(fewest_partitions, small_tasks):
    assert fewest_partitions("source_load", "cik, fact_key") >= small_tasks


def test_annual_reconciliation_uses_small_partitions(spark, fewest_partitions):
    with rows.settings(spark, {limits.STORED_BYTES_PER_TASK.setting: "2000"}):
        assert fewest_partitions("annual_reconciliation", "cik, concept") > 2


def test_restatement_history_shuffles_once_without_skew(spark, market):
    assert (
        len(collect_shuffle_metrics(QUERIES["restatement_history"](spark, str(market))))
        == 1
    )


def test_skewed_fact_versions_are_preaggregated_by_filing_date(
    spark, fewest_partitions, small_tasks
):
    shuffle_key = ", ".join([*staging.FACT_GRAIN, "filed"])
    with rows.settings(spark, {limits.SORT_ROWS_PER_TASK.setting: "1"}):
        assert fewest_partitions("restatement_history", shuffle_key) >= small_tasks


def test_uniqueness_check_shuffles_only_candidate_duplicates(spark):
    facts_df = spark.range(1004).selectExpr(
        "if(id < 1002, string(id % 1000), null) as fact_id"
    )
    unique_check = next(
        c for c in quality.MODEL_CHECKS["stage_facts"] if c.name == "unique:fact_id"
    )
    duplicates_df = unique_check.offends(facts_df)
    assert sorted(map(tuple, duplicates_df.collect())) == [("0", 2), ("1", 2)]
    assert max(count for _, count in collect_shuffle_metrics(duplicates_df)) <= 4


@pytest.mark.parametrize(
    "name", ["check_orphans", "check_flow_grain", "annual_reconciliation"]
)
def test_fact_partitions_scale_with_row_count_regardless_of_byte_size(
    spark, market, monkeypatch, name
):
    rows_per_task = len(FACTS) // (3 * spark.sparkContext.defaultParallelism)
    repartitioned_dfs = []
    original_spread = periods.spread

    def spy(*args, **kwargs):
        repartitioned_dfs.append(original_spread(*args, **kwargs))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(periods, "spread", spy)
    with rows.settings(spark, {limits.SORT_ROWS_PER_TASK.setting: str(rows_per_task)}):
        result_df = QUERIES[name](spark, str(market))
    assert assert_matches_sql(result_df, build_statement(name), market) > 0
    assert (
        max(df.count() / df.rdd.getNumPartitions() for df in repartitioned_dfs)
        <= rows_per_task
    )


def test_orphan_checks_run_in_separate_tasks_per_model(spark, market, monkeypatch):
    # A Python UDF would hide the partitioning from Spark, which would itself force separate tasks.
    task_context = F.expr("reflect('org.apache.spark.TaskContext', 'get')")
    original_check = checks.check_relationship
    monkeypatch.setattr(
        checks,
        "check_relationship",
        lambda *dfs: original_check(*dfs).withColumn("task", task_context),
    )
    copartitioned_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with rows.settings(spark, copartitioned_conf):
        orphans = sorted(QUERIES["check_orphans"](spark, str(market)).collect())
    assert [row[:3] for row in orphans] == [
        ("quarterly_panel", 99, 1),
        ("stage_facts", 99, 5),
    ]
    assert orphans[0].task != orphans[1].task
