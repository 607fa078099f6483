"""End-to-end jobs, each run on a trial warehouse initialized from the input directory.

Passing ``warehouse_dir``, where supported, uses the persistent warehouse at that path instead.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from debtdrift.jobs import build, incremental, nightly, publish, quality, subset
from debtdrift.operators.labels import DASHBOARD_COLUMNS
from debtdrift.operators.models import Models
from debtdrift.plans.trial import (
    create_mart_warehouse,
    open_warehouse,
    create_raw_warehouse,
)
from debtdrift.sources.documents import Documents
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.tables import RawTables, TableFolder

TRIAL_RETRY_DELAY_SECONDS = 1
SUBSET_TICKERS = 6


def daily_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly job (load, quarantine, build with checks, report) and return the ranking."""
    inputs = TableFolder(spark, data_dir)
    ranking = nightly.run_daily_refresh(
        create_raw_warehouse(inputs, location=warehouse_dir),
        Documents.open(spark, data_dir),
        inputs.read("basket"),
        inputs.rules,
        retry_delay_seconds=TRIAL_RETRY_DELAY_SECONDS,
    )
    return ranking.select(
        "cik",
        "ticker",
        "company_name",
        "subsector",
        "latest_period",
        "latest_filed_period",
        "latest_debt_to_ebitda",
        "latest_interest_coverage",
        "is_sec_lag",
        "has_metric_gap",
        "is_stale",
        "drifting_toward_stress",
        "rank_status",
        "stress_score",
        "stress_rank",
    )


def first_run(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap an empty warehouse from source documents and return the dashboard companies."""
    inputs = TableFolder(spark, data_dir)
    companies = nightly.first_run(
        open_warehouse(inputs, warehouse_dir),
        Documents.open(spark, data_dir),
        inputs.read("basket"),
        inputs.rules,
        retry_delay_seconds=TRIAL_RETRY_DELAY_SECONDS,
    )
    return companies.select(*DASHBOARD_COLUMNS).drop(
        "rank_sort", "lev_change", "cov_change"
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models without checks and return row and company counts for each."""
    inputs = TableFolder(spark, data_dir)
    model_dfs = build.build_models(
        open_warehouse(inputs), RawTables.of(inputs), inputs.rules
    )
    model_counts = [
        model_dfs[model.name].selectExpr(
            f"'{model.name}' as model",
            f"'{model.layer}' as layer",
            f"'{model.stored_as}' as stored_as",
            "count(*) as row_count",
            "count(distinct cik) as companies",
        )
        for model in build.MODELS
    ]
    return reduce(DataFrame.unionByName, model_counts)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's build result before and after quarantining invalid raw rows."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs)
    build_results = [
        build.gated_build(warehouse, RawTables.of(warehouse), inputs.rules),
        build.build_from_valid_rows(warehouse, inputs.rules),
    ]
    rows = [
        (attempt, model.model, model.status, model.violations, model.row_count)
        for attempt, result in enumerate(build_results, start=1)
        for model in result.models
    ]
    schema = "attempt bigint, model string, status string, violations bigint, row_count bigint"
    return create_literal_df(spark, rows, schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report violations of all 27 blocking checks and 4 warning checks."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    model_dfs = build.build_models(warehouse, RawTables.of(inputs), inputs.rules)
    return quality.store_quality_report(warehouse, quality.check_models(model_dfs))


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose latest filed period has no ratios yet, with the cause."""
    inputs = TableFolder(spark, data_dir)
    warehouse = open_warehouse(inputs)
    warehouse.replace("stress_ranking", Models(inputs, inputs.rules).stress_ranking)
    return publish.report_freshness(warehouse)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the marts and return its quarterly metrics."""
    warehouse = create_mart_warehouse(TableFolder(spark, data_dir))
    snapshot = publish.get_snapshot_warehouse(warehouse)
    publish.publish_snapshot(warehouse, snapshot)
    return snapshot.read("metrics_quarterly")


def dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot, write the dashboard extracts and return the labelled companies."""
    inputs = TableFolder(spark, data_dir)
    companies = publish.publish_dashboard(
        create_mart_warehouse(inputs), inputs.read("basket")
    )
    return companies.select(*DASHBOARD_COLUMNS)


def company_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a subset with the first six tickers and return row counts for each."""
    inputs = TableFolder(spark, data_dir)
    raw = RawTables.of(inputs)
    ticker_rows = raw.companies.select("ticker").orderBy("ticker").take(SUBSET_TICKERS)
    tickers = [row.ticker for row in ticker_rows]
    return subset.build_subset(raw, open_warehouse(inputs), tickers, inputs.rules)


def incremental_ratio_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored ratios for companies affected by the fact loads and return the changes."""
    inputs = TableFolder(spark, data_dir)
    warehouse = create_raw_warehouse(inputs)
    warehouse.replace("credit_ratios", Models(inputs, inputs.rules).credit_ratios)
    return incremental.apply_fact_loads(
        warehouse, inputs.read("fact_loads"), inputs.rules
    )
