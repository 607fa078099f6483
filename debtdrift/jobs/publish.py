"""Publish the freshness report, snapshot and dashboard data from the marts."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame

from debtdrift.jobs.runs import run_concurrently
from debtdrift.operators import labels, reports
from debtdrift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_freshness(warehouse: Warehouse) -> DataFrame:
    """Write and return the ranking's stale companies, and write and log their totals."""
    ranking = warehouse.read("stress_ranking")
    summary = reports.freshness_summary(ranking)
    with warehouse.transaction():
        report, totals = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                "freshness_report", reports.filter_stale_companies(ranking)
            ),
            lambda: warehouse.replace("freshness_totals", summary).first(),
        )
    level = logging.WARNING if totals.stale else logging.INFO
    log.log(
        level, "stale: %d, of which awaiting figures: %d, lacking ratios: %d", *totals
    )
    return report


def publish_snapshot(
    warehouse: Warehouse,
    snapshot: Warehouse,
    exported_at: datetime | None = None,
    since: date = reports.SNAPSHOT_SINCE,
) -> None:
    """Atomically overwrite the snapshot with the ranking, recent ratios and a metadata row."""
    ranking = warehouse.read("stress_ranking")
    recent_ratios = reports.filter_recent_ratios(warehouse.read("credit_ratios"), since)
    metrics = recent_ratios.selectExpr(*reports.SNAPSHOT_METRIC_COLUMNS)
    meta = reports.snapshot_meta(ranking, metrics, exported_at)
    with snapshot.transaction():
        *_, counts = run_concurrently(
            snapshot.spark,
            lambda: snapshot.replace("stress_ranking", ranking),
            lambda: snapshot.replace("metrics_quarterly", metrics),
            lambda: snapshot.replace("snapshot_meta", meta).first(),
        )
    log.info(
        "published %d companies and %d quarters",
        counts.ranking_rows,
        counts.metric_rows,
    )


def build_dashboard(
    snapshot: Warehouse, extracts: Warehouse, basket: DataFrame
) -> DataFrame:
    """Write the dashboard's three extracts from a snapshot, and return the labelled companies."""
    companies = labels.build_dashboard_companies(
        snapshot.read("stress_ranking"), basket
    )
    export_time = snapshot.read("snapshot_meta").select("exported_at", "exported")
    with extracts.transaction():
        run_concurrently(
            extracts.spark,
            lambda: extracts.replace("companies", companies),
            lambda: extracts.replace(
                "metrics_quarterly", snapshot.read("metrics_quarterly")
            ),
            lambda: extracts.replace("export_time", export_time),
        )
    return extracts.read("companies")


def publish_dashboard(warehouse: Warehouse, basket: DataFrame) -> DataFrame:
    """Publish a snapshot under the warehouse root, then build the dashboard data from it."""
    snapshot = get_snapshot_warehouse(warehouse)
    publish_snapshot(warehouse, snapshot)
    return build_dashboard(snapshot, get_dashboard_warehouse(warehouse), basket)


def get_snapshot_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse at the default snapshot location."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/snapshot")


def get_dashboard_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse at the default location for dashboard extracts."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/dashboard")
