"""Hand-calculated test cases for trends, rankings and dashboard labels."""

from datetime import date, timedelta

import pytest

from debtdrift.operators import ranking, selections, trends
from debtdrift.operators.ratios import risk_level
from debtdrift.sources.settings import create_literal_df
from tests.rows import collect_by_key

ANCHOR_DATE = date(2026, 9, 30)


def days_ago(days: int) -> date:
    return ANCHOR_DATE - timedelta(days=days)


def test_trend_window_covers_last_eight_valid_quarters(spark):
    quarters = [(1, days_ago(91 * n), 9 - 0.004 * 91 * n, 2.0 + n) for n in range(1, 9)]
    quarters += [(1, days_ago(900), 99.0, 99.0), (1, ANCHOR_DATE, 5.0, None)]
    quarters += [(2, ANCHOR_DATE, 3.0, 4.0), (3, ANCHOR_DATE, None, -1.0)]
    quarters += [(4, days_ago(91 * n), 10 / 3, 0.7) for n in range(8)]
    schema = (
        "cik bigint, period_end date, debt_to_ebitda double, interest_coverage double"
    )
    placeholder_exprs = (
        f"'x' as {c}" for c in ("ticker", "company_name", "subsector", "ebitda_method")
    )
    ratios_df = create_literal_df(spark, quarters, schema).selectExpr(
        "*", *placeholder_exprs
    )
    actual = collect_by_key(
        trends.company_trends(trends.summarize_companies(ratios_df)), "cik"
    )

    assert set(actual) == {1, 2, 4}
    assert actual[1].leverage_slope_per_yr == pytest.approx(1.461)
    assert (actual[1].window_start, actual[1].latest_period) == (
        days_ago(728),
        days_ago(91),
    )
    assert (actual[1].first_interest_coverage, actual[1].latest_interest_coverage) == (
        10,
        3,
    )
    assert [actual[cik].coverage_slope_per_yr for cik in (2, 4)] == [None, 0]
    assert [actual[cik].drifting_toward_stress for cik in (1, 2, 4)] == [
        True,
        False,
        False,
    ]


def test_rank_eligibility_boundary_values(spark):
    cases = {
        (6, 800, 280): "ranked",
        (5, 800, 280): "insufficient_history",
        (6, 801, 280): "insufficient_history",
        (2, 91, 281): "not_current",
    }
    rows = [
        (n, days_ago(age + span), days_ago(age), days_ago(age))
        for n, span, age in cases
    ]
    schema = "quarters_in_window int, window_start date, latest_period date, latest_facts_period date"
    summaries_df = create_literal_df(
        spark, [*rows, (0, None, None, ANCHOR_DATE)], schema
    )
    actual = collect_by_key(
        trends.rank_eligibility(summaries_df),
        "quarters_in_window",
        "span_days",
        "age_days",
    )
    assert {case: row.rank_status for case, row in actual.items()} == cases
    anchored_df = trends.rank_eligibility(summaries_df, anchor=days_ago(1))
    assert all(row.is_current for row in anchored_df.collect())


def test_freshness_flags(spark):
    march = date(2023, 3, 31)
    june = date(2023, 6, 30)
    september = date(2023, 9, 30)
    cases = [
        ((june, june), ("10-Q", june), (False, False, False, 0)),
        ((june, june), ("10-Q", september), (True, False, True, 92)),
        ((june, september), ("10-K", september), (False, True, True, 92)),
        ((march, june), ("10-Q", september), (True, True, True, 183)),
        ((june, september), ("10-Q/A", september), (False, True, False, None)),
        ((june, june), ("10-Q", march), (False, False, False, -91)),
    ]
    summaries_df, filings_df = (
        create_literal_df(
            spark, [(cik, *case[index]) for cik, case in enumerate(cases)], schema
        )
        for index, schema in enumerate(
            (
                "cik int, latest_period date, latest_facts_period date",
                "cik int, form string, report_date date",
            )
        )
    )
    flags_df = trends.with_freshness(summaries_df, filings_df).orderBy("cik")
    assert flags_df.select(*trends.FRESHNESS_COLUMNS[2:]).collect() == [
        case[2] for case in cases
    ]


def test_peer_scoring_handles_ties_and_single_company_groups(spark):
    cases = [
        (("a", "ranked", 2.0, -2.0), (100.0, 1)),
        (("a", "ranked", 1.0, 0.0), (62.5, 2)),
        (("a", "ranked", 0.0, -1.0), (62.5, 2)),
        (("a", "ranked", -1.0, 1.0), (25.0, 4)),
        (("a", "ranked", -2.0, 2.0), (0.0, 5)),
        (("a", "not_current", 9.0, -9.0), (None, None)),
        (("alone", "ranked", 9.0, -9.0), (0.0, 1)),
    ]
    schema = (
        "cik int, subsector string, rank_status string,"
        " leverage_slope_per_yr double, coverage_slope_per_yr double"
    )
    companies_df = create_literal_df(
        spark, [(cik, *case[0]) for cik, case in enumerate(cases)], schema
    )
    scored_df = ranking.score_peers(companies_df, by=["subsector"]).orderBy("cik")
    assert scored_df.select("stress_score", "stress_rank").collect() == [
        case[1] for case in cases
    ]


def test_risk_level_boundary_values(spark):
    cases = {
        (8.0, 5.0): "High",
        (3.0, 2.49): "High",
        (6.0, 5.0): "Elevated",
        (3.0, 2.5): "Elevated",
        (5.99, 4.0): "Moderate",
        (None, 0.1): "n/a",
    }
    ratios_df = create_literal_df(spark, cases, "leverage double, coverage double")
    actual = [
        row[0] for row in ratios_df.select(risk_level("leverage", "coverage")).collect()
    ]
    assert actual == list(cases.values())


def test_selection_summary_returns_zero_counts_when_no_rows_match(spark):
    schema = (
        "sector string, data_status string, trend string, risk_level string,"
        " stress_score double, stress_rank int"
    )
    companies = [
        (
            "Retail",
            "Ranked, awaiting SEC data",
            "Drifting toward stress",
            "High",
            50.0,
            1,
        ),
        ("Retail", "Not ranked", "Not ranked", "n/a", 0.0, None),
    ]
    filters = [
        selections.Selection(1, sector="ret%", trend="undefined"),
        selections.Selection(2, min_score=50),
        selections.Selection(3, sector="Retail "),
    ]
    filtered_df = selections.filter_ranking(
        create_literal_df(spark, companies, schema), filters
    )
    counts = sorted(selections.selection_summary(filtered_df, filters).collect())
    assert counts == [(1, 2, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1), (3, 0, 0, 0, 0, 0)]
