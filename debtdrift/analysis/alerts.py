"""Preview how pending loads would change each company's data freshness before merging them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators import merge, ratios, staging, trends
from debtdrift.operators.lookup import build_cik_lookup
from debtdrift.operators.staging import FACT_GRAIN, VERSION_ORDER
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.tables import RawTables

_SCOPE_COLUMNS = ("is_after",)


def detect_freshness_changes(
    raw: RawTables, fact_loads: DataFrame, filing_loads: DataFrame, rules: ConceptRules
) -> DataFrame:
    """Return alerts for companies that become stale or catch up, but not those that stay stale.

    Freshness depends only on a company's own rows, so facts are filtered to companies with a
    pending load. The pre-merge and post-merge states run through the models in a single pass.
    """
    affected_ciks = build_cik_lookup(
        fact_loads.select("cik").union(filing_loads.select("cik"))
    )
    existing_facts = affected_ciks.join(raw.facts, "left_semi", row_id="fact_key")
    quarters = ratios.compute_ratios_from_facts(
        _get_facts_before_and_after(existing_facts, fact_loads),
        staging.stage_companies(raw.companies),
        rules,
        _SCOPE_COLUMNS,
        copies=2,
    )
    merged_filings = merge.merge_loads(raw.filings, filing_loads, "filing_key")
    before, after = (
        staging.stage_filings(filings).withColumn("is_after", F.lit(is_after))
        for filings, is_after in ((raw.filings, False), (merged_filings, True))
    )
    summaries = trends.summarize_companies(quarters, _SCOPE_COLUMNS).where(
        trends.HAS_TREND
    )
    return _find_staleness_transitions(
        trends.with_freshness(summaries, before.union(after), _SCOPE_COLUMNS)
    )


def _get_facts_before_and_after(existing: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each fact's latest value before and after the loads, scanning existing rows once."""
    loaded_keys = loads.selectExpr("fact_key", "true as is_replaced").distinct()
    flagged = merge.join_batch(
        existing, loaded_keys, ["fact_key"], "left", loads.count()
    )
    incoming = merge.deduplicate_loads(loads, "fact_key").withColumn(
        "is_new", F.lit(True)
    )
    combined = flagged.unionByName(incoming, allowMissingColumns=True)
    latest_sql = f"max(struct({', '.join(VERSION_ORDER)}, val))"
    return (
        staging.fact_versions(combined)
        .groupBy(*FACT_GRAIN)
        .agg(
            F.expr(f"{latest_sql} filter (where is_new is null) as old"),
            F.expr(f"{latest_sql} filter (where is_replaced is null) as new"),
        )
        .selectExpr(
            *FACT_GRAIN, "stack(2, false, old, true, new) as (is_after, version)"
        )
        .where("version is not null")
        .selectExpr(*_SCOPE_COLUMNS, *FACT_GRAIN, staging.DURATION_DAYS, "version.val")
    )


def _find_staleness_transitions(freshness: DataFrame) -> DataFrame:
    post_merge_columns = ("latest_filed_period", "is_sec_lag", "has_metric_gap")
    return (
        freshness.groupBy("cik", "ticker")
        .agg(
            F.expr("count_if(is_stale) as stale_sides"),
            F.expr(
                "if(bool_or(is_stale and is_after), 'became_stale', 'caught_up') as alert"
            ),
            F.expr("max(latest_period) filter (where not is_after) as period_before"),
            F.expr("max(latest_period) filter (where is_after) as period_after"),
            *(
                F.expr(f"max({c}) filter (where is_after) as {c}")
                for c in post_merge_columns
            ),
        )
        .where("stale_sides = 1")
        .drop("stale_sides")
    )
