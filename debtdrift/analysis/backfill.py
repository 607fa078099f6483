"""Point-in-time ranking backfill and a backtest of the drift signal.

All dates run through the models in a single pass, scoped by ``as_of``. Facts are read once and
are replicated per date only after their last shuffle.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import ratio
from debtdrift.operators import ranking, ratios, staging, trends
from debtdrift.operators.labels import with_risk_level
from debtdrift.operators.merge import latest_per_key
from debtdrift.operators.staging import FACT_GRAIN, VERSION_ORDER
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.sizing import spread
from debtdrift.sources.tables import RawTables

_SCOPE_COLUMNS = ("as_of",)


def get_facts_as_of(raw_facts: DataFrame, as_of_dates: Iterable[date]) -> DataFrame:
    """Return each fact's value per ``as_of`` date, using the latest version filed by that date."""
    dates = sorted(set(as_of_dates))
    cases = " ".join(
        f"when filed <= date'{as_of}' then {i}" for i, as_of in enumerate(dates)
    )
    versions = (
        staging.fact_versions(raw_facts)
        .where(f"filed <= date'{dates[-1]}'")
        .selectExpr(
            *FACT_GRAIN, *VERSION_ORDER, "val", f"case {cases} end as first_date"
        )
    )
    latest = latest_per_key(versions, [*FACT_GRAIN, "first_date"], VERSION_ORDER)
    validity_intervals = spread(
        latest.drop(*VERSION_ORDER), "cik", copies=len(dates)
    ).selectExpr(
        "*",
        f"lead(first_date, 1, {len(dates)}) over"
        f" (partition by {', '.join(FACT_GRAIN)} order by first_date) - first_date as dates",
    )
    return validity_intervals.selectExpr(
        f"explode_outer(slice({_date_array_sql(dates)}, first_date + 1, dates)) as as_of",
        *FACT_GRAIN,
        staging.DURATION_DAYS,
        "val",
    )


def compute_ratios_as_of(
    raw: RawTables, rules: ConceptRules, as_of_dates: Iterable[date]
) -> DataFrame:
    """Compute the ratio table for each ``as_of`` date."""
    dates = set(as_of_dates)
    companies = staging.stage_companies(raw.companies)
    facts = get_facts_as_of(raw.facts, dates)
    return ratios.compute_ratios_from_facts(
        facts, companies, rules, _SCOPE_COLUMNS, len(dates)
    )


def ranking_backfill(
    raw: RawTables, rules: ConceptRules, as_of_dates: Iterable[date]
) -> DataFrame:
    """Rank companies per ``as_of`` date, using its own anchor and peers, without look-ahead."""
    dates = sorted(set(as_of_dates))
    filings = (
        staging.stage_filings(raw.filings)
        .selectExpr("*", f"explode({_date_array_sql(dates)}) as as_of")
        .where("filing_date <= as_of")
    )
    ranked = ranking.stress_ranking(
        compute_ratios_as_of(raw, rules, dates), filings, _SCOPE_COLUMNS
    )
    return ranked.selectExpr(*_SCOPE_COLUMNS, *ranking.RANKING_SUMMARY_COLUMNS)


def drift_backtest(raw: RawTables, rules: ConceptRules, start: date) -> DataFrame:
    """Group companies ranked at ``start`` by initial drift and risk; count those now high risk."""
    summaries = trends.summarize_companies(
        compute_ratios_as_of(raw, rules, [start, date.max]), _SCOPE_COLUMNS
    )
    ranked = with_risk_level(
        trends.rank_eligibility(summaries, _SCOPE_COLUMNS).where(trends.IS_RANKED)
    )
    is_baseline = f"as_of = date'{start}'"
    transitions = ranked.groupBy("cik").agg(
        F.expr(
            f"max(drifting_toward_stress) filter (where {is_baseline}) as was_drifting"
        ),
        F.expr(f"max(risk_level) filter (where {is_baseline}) as level_then"),
        F.expr(f"max(risk_level) filter (where not {is_baseline}) as level_now"),
    )
    cohorts = (
        transitions.where("level_then is not null")
        .groupBy("was_drifting", "level_then")
        .agg(
            F.expr("count(*) as companies"),
            F.expr("count(level_now) as still_ranked"),
            F.expr("count_if(level_now = 'High') as high_now"),
        )
    )
    return cohorts.withColumn("high_share", ratio("high_now", "still_ranked"))


def _date_array_sql(dates: list[date]) -> str:
    literals = ", ".join(f"date'{day}'" for day in dates)
    return f"array({literals})"
