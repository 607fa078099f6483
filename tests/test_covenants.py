"""Hand-computed test cases for covenant breach periods and ratio lineage."""

from debtdrift.analysis.covenants import covenant_breaches
from debtdrift.operators.models import Models
from debtdrift.plans.analysis.queries import ratio_lineage
from debtdrift.sources.settings import create_literal_df
from tests.compare import assert_same_frames
from tests.rows import quarter, table


def end(quarter_idx: int):
    return quarter(quarter_idx)[1]


def make_covenant(valid_from, valid_to, max_leverage, min_coverage=None) -> dict:
    dates = {
        "valid_from": valid_from and str(valid_from),
        "valid_to": valid_to and str(valid_to),
    }
    return {
        "cik": 1,
        **dates,
        "max_leverage": max_leverage,
        "min_coverage": min_coverage,
    }


def test_breach_periods_are_classified_as_recovered_relaxed_or_open(spark):
    leverage = [3.0, 4.0, 5.0, None, 6.0, 4.0, 5.5, 5.5, 9.0]
    coverage = [9.0, 8.0, 7.0, -1.0, 2.0, 30.0, 30.0, 30.0, 30.0]
    ratios_df = create_literal_df(
        spark,
        [(1, end(n), *pair) for n, pair in enumerate(zip(leverage, coverage))],
        "cik long, period_end date, debt_to_ebitda double, interest_coverage double",
    )
    covenants = [
        make_covenant(end(0), end(7), 5.0),
        make_covenant(end(0), None, 7.0, 2.0),
        make_covenant(end(0), None, 0.0),
        make_covenant(None, None, 1.0),
        make_covenant(end(0), "2030-02", 1.0),
        make_covenant(end(5), end(1), 1.0),
    ]
    assert sorted(
        covenant_breaches(ratios_df, table(spark, "covenants", covenants)).collect()
    ) == [
        (1, "coverage", end(3), end(3), 1, -1.0, end(4), "recovered", True),
        (1, "leverage", end(2), end(4), 2, 6.0, end(5), "recovered", True),
        (1, "leverage", end(6), end(6), 1, 5.5, end(7), "relaxed", False),
        (1, "leverage", end(8), end(8), 1, 9.0, None, "open", False),
    ]


def test_weighted_lineage_facts_reconcile_with_ratio_inputs(spark, awkward):
    lineage_df = ratio_lineage(spark, awkward.folder).selectExpr(
        "*", "weight * val as amount"
    )
    expected_df = Models.open(spark, awkward.folder).credit_ratios.unpivot(
        "quarter_id", ["total_debt", "ttm_ebitda", "ttm_interest"], "figure", "amount"
    )
    totals_df = (
        lineage_df.groupBy("quarter_id", "figure")
        .sum("amount")
        .toDF(*expected_df.columns)
    )
    assert_same_frames(totals_df, expected_df.dropna())
