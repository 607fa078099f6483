"""Stateful streaming aggregations over facts and loads.

No watermarks are used, because restatements, late data and the other side of a match must count
however late they arrive. Each query keeps a few fixed-size values per key in Spark's state store,
and upserts the keys updated by each micro-batch into a warehouse table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from debtdrift.functions.dates import days_between, parse_iso_date, to_utc_date
from debtdrift.operators.staging import (
    FACT_GRAIN,
    VERSION_ORDER,
    fact_versions,
    with_fact_id,
)
from debtdrift.operators.trends import ORIGINAL_FORMS
from debtdrift.sources.warehouse import Warehouse
from debtdrift.streaming.sinks import start_state_table

ACTIVITY_WINDOW = "10 minutes"
# Rows loaded more than this many days after their filing date are counted as old.
OLD_FILING_THRESHOLD_DAYS = 7


def start_latest_facts(
    warehouse: Warehouse, raw_facts_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_facts``: each fact's latest value and whether it was ever restated."""
    aggregated_df = (
        fact_versions(raw_facts_df)
        .groupBy(*FACT_GRAIN)
        .agg(
            F.expr(f"max(struct({', '.join(VERSION_ORDER)}, val)) as latest"),
            F.expr("min(filed) as first_filed"),
            F.expr("count(*) as versions"),
            F.expr("(min(val) < max(val)) is true as was_restated"),
        )
    )
    latest_df = with_fact_id(aggregated_df).select(
        "fact_id",
        "cik",
        "latest.val",
        "latest.accn",
        "latest.filed",
        "first_filed",
        "versions",
        "was_restated",
    )
    return start_state_table(
        warehouse, "latest_facts", latest_df, ["fact_id"], interval
    )


def start_load_activity(
    warehouse: Warehouse, loads_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``company_activity``: total, distinct and old row counts per window, form and cik.

    Grouping by company keeps state entries small; `summarize_load_activity` rolls them up.
    """
    key = ["window_start", "form", "cik"]
    age_days = days_between(parse_iso_date("filed"), to_utc_date("loaded_at"))
    deliveries_df = loads_df.select(
        F.window("loaded_at", ACTIVITY_WINDOW).start.alias("window_start"),
        "form",
        "cik",
        "row_id",
        (age_days > OLD_FILING_THRESHOLD_DAYS).alias("is_old"),
    )
    deduplicated_df = deliveries_df.dropDuplicates(["row_id"]).withColumn(
        "is_first", F.lit(True)
    )
    counts_df = (
        deliveries_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.expr("count_if(is_first is null) as deliveries"),
            F.expr("count_if(is_first) as n_rows"),
            F.expr("count_if(is_first and is_old) as old_rows"),
        )
    )
    return start_state_table(warehouse, "company_activity", counts_df, key, interval)


def summarize_load_activity(company_activity_df: DataFrame) -> DataFrame:
    """Count deliveries, distinct rows, companies and old rows per window and form."""
    return company_activity_df.groupBy("window_start", "form").agg(
        F.expr("sum(deliveries) as deliveries"),
        F.expr("sum(n_rows) as n_rows"),
        F.expr("count(*) as companies"),
        F.expr("sum(old_rows) as old_rows"),
    )


def start_filing_arrivals(
    warehouse: Warehouse,
    filing_loads_df: DataFrame,
    fact_loads_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``filing_arrivals``: the first load dates of each filing and of its facts.

    A stream-stream join would keep every row of both sides in state indefinitely. Aggregating their
    union stores only two dates per filing, and matches them regardless of arrival order.
    """
    load_date = to_utc_date("loaded_at")
    listed_df = filing_loads_df.where(f"form in {ORIGINAL_FORMS}").withColumn(
        "listed_on", load_date
    )
    arrivals_df = (
        listed_df.unionByName(
            fact_loads_df.withColumn("facts_on", load_date), allowMissingColumns=True
        )
        .groupBy("cik", "accn")
        .agg(F.expr("min(listed_on) as listed_on"), F.expr("min(facts_on) as facts_on"))
    )
    return start_state_table(
        warehouse, "filing_arrivals", arrivals_df, ["cik", "accn"], interval
    )


def filings_awaiting_facts(
    arrivals_df: DataFrame, raw_facts_df: DataFrame
) -> DataFrame:
    """Label each listed filing's facts as already ``stored``, newly ``arrived`` or ``awaiting``."""
    stored_df = raw_facts_df.selectExpr("cik", "accn", "true as is_stored").distinct()
    status_expr = (
        "if(is_stored, 'stored', if(facts_on is null, 'awaiting', 'arrived')) as status"
    )
    wait_days = F.when(
        F.expr("status = 'arrived'"), days_between("listed_on", "facts_on")
    )
    return (
        arrivals_df.where("listed_on is not null")
        .join(stored_df, ["cik", "accn"], "left")
        .selectExpr("cik", "accn", "listed_on", "facts_on", status_expr)
        .withColumn("wait_days", wait_days)
    )
