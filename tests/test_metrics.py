"""Hand-calculated test cases from staging through credit ratios, with one company per case."""

from datetime import date, timedelta

import pytest

from debtdrift.errors import RejectedInputError
from debtdrift.operators import periods, staging
from debtdrift.operators.models import Models
from debtdrift.plans.models import queries
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.tables import RawTables
from tests.compare import assert_same_frames
from tests.rows import company, fact, collect_by_key, quarter, quarterly_facts, table

START, END = quarter(4)


@pytest.fixture
def models_of(spark, rules):
    def build_models(facts: list[dict]) -> Models:
        companies = [company(cik) for cik in {row["cik"] for row in facts}]
        rows_by_table = {
            "raw_companies": companies,
            "raw_facts": facts,
            "raw_filings": [],
        }
        return Models(
            RawTables(*(table(spark, *item) for item in rows_by_table.items())), rules
        )

    return build_models


def build_financials(cases: list[dict], start: date | None) -> list[dict]:
    """Build facts for one company per case: total assets of 1000 plus the case's concept values."""
    facts = [fact(cik, "Assets", None, END, 1000) for cik in range(len(cases))]
    for cik, values in enumerate(cases):
        facts += [
            fact(cik, concept, start, END, val) for concept, val in values.items()
        ]
    return facts


def test_keeps_latest_fact_version_even_if_it_invalidates_a_balance(models_of):
    facts = [
        fact(cik, "Assets", None, END, val, accn, filed)
        for cik, latest_val in ((1, 120), (2, -5), (3, None), (4, 0))
        for val, accn, filed in (
            (100, "a9", "2023-05-01"),
            (110, "a2", "2023-08-01"),
            (latest_val, "a3", "2023-08-01"),
            (999, "a4", "2023-09-31"),
        )
    ]
    models = models_of(facts)
    latest_values = dict(models.stage_facts.select("cik", "val").collect())
    assert latest_values == {1: 120, 2: -5, 3: None, 4: 0}
    assert dict(models.quarterly_balances.select("cik", "val").collect()) == {
        1: 120,
        4: 0,
    }


def test_invalid_start_date_is_deduplicated_as_instant_with_key_tiebreaker(spark):
    facts = [fact(1, "Assets", None, END, 1), fact(1, "Assets", "~", END, 2)]
    (staged,) = staging.stage_facts(table(spark, "raw_facts", facts)).collect()
    assert (staged.fact_id, staged.val, staged.duration_days) == (
        "1|Assets||2023-03-31",
        2,
        None,
    )


@pytest.mark.parametrize("query", [queries.stage_facts, queries.stage_filings])
def test_invalid_dates_warn_by_default_and_raise_in_strict_mode(
    spark, awkward, caplog, query
):
    query(spark, awkward.folder)
    assert "valid date" in caplog.text
    with pytest.raises(RejectedInputError):
        query(spark, awkward.folder, strict=True)


def test_duration_bounds_are_inclusive(spark):
    expected_months = {80: 3, 100: 3, 170: 6, 195: 6, 260: 9, 290: 9, 350: 12, 380: 12}
    expected_months |= dict.fromkeys(
        (79, 101, 169, 196, 259, 291, 349, 381, 0, -90, None)
    )
    durations_df = create_literal_df(
        spark, [(days,) for days in expected_months], "duration_days bigint"
    )
    assert dict(periods.classify_durations(durations_df).collect()) == expected_months


def test_derives_quarterly_flows_from_ytd_totals(models_of):
    ytd_totals = dict(zip((4, 5, 6, 7), (100, 210, 330, 460), strict=True))
    facts = [
        fact(cik, "Revenues", START, quarter(quarter_index)[1], val)
        for cik in (1, 2, 3, 4, 5)
        for quarter_index, val in ytd_totals.items()
        if (cik, quarter_index) != (3, 6)
    ]
    facts += [
        fact(2, "Revenues", *quarter(5), 115),
        fact(4, "Revenues", *quarter(5), None),
        fact(5, "Revenues", START, END + timedelta(days=1), 101),
    ]
    flows = models_of(facts).quarterly_flows.orderBy("period_end").collect()
    values = {
        cik: [row.val for row in flows if row.cik == cik] for cik in (1, 2, 3, 4, 5)
    }
    assert values == {
        1: [100, 110, 120, 130],
        2: [100, 115, 120, 130],
        3: [100, 110],
        4: [100, None, 120, 130],
        5: [100, 101, 109, 120, 130],
    }
    assert [row.derivation for row in flows if row.cik == 2] == ["direct"] * 2 + [
        "ytd_diff"
    ] * 2


def test_selects_largest_plausible_debt(models_of):
    cases = [
        (
            {"LongTermDebt": 40, "SecuredDebt": 200, "UnsecuredDebt": 300},
            500,
            "Secured+Unsecured",
        ),
        ({"LongTermDebt": 30}, 30, "LongTermDebt"),
        ({"LongTermDebt": 29}, None, "rejected_under_3pct_of_assets"),
        ({"LongTermDebt": 0}, None, None),
        ({"LineOfCredit": 500, "LongTermDebtCurrent": 500}, None, None),
        ({"NotesPayable": 400, "LongTermDebt": 400}, 400, "LongTermDebt"),
    ]
    debt_df = models_of(
        build_financials([case[0] for case in cases], None)
    ).selected_debt.orderBy("cik")
    assert debt_df.select("total_debt", "debt_method").collect() == [
        case[1:] for case in cases
    ]


def test_senior_notes_are_forward_filled_up_to_three_balance_dates(models_of):
    period_ends = [quarter(quarter_index)[1] for quarter_index in range(5)]
    facts = [fact(cik, "SeniorNotes", None, period_ends[0], 300) for cik in (1, 2, 3)]
    facts += [
        fact(cik, "LineOfCredit", None, end, 50)
        for cik in (1, 2, 3)
        for end in period_ends
    ]
    facts += [
        fact(cik, "Assets", None, end, 900) for cik in (1, 2, 3) for end in period_ends
    ]
    facts.remove(fact(2, "Assets", None, period_ends[1], 900))
    facts += [fact(3, "SeniorNotes", None, period_ends[2], 0)]
    facts += [fact(1, "Revenues", "2022-02-01", "2022-04-30", 1)]
    panel = models_of(facts).quarterly_panel.orderBy("period_end").collect()
    debts = {
        cik: [row.total_debt for row in panel if row.cik == cik] for cik in (1, 2, 3)
    }
    assert debts == {
        1: [350] * 4 + [None],
        2: [350] * 3 + [None],
        3: [350, 350, 50, 50, 50],
    }


def test_resolves_conflicting_concepts_per_measure(models_of, rules):
    cases = [
        ("interest_expense", (0, 9), 0),
        ("interest_expense", (None, 9, 4), 9),
        ("impairment", (5, 8), 8),
        ("impairment", (-5, -8, None), 0),
        ("impairment", (-5, -8, -2), -2),
        ("gain_on_sale", (10, -25), -25),
        ("gain_on_sale", (-25, 25), 25),
        ("gain_on_sale", (None,), None),
    ]
    inputs = [
        dict(zip(rules.concepts(measure=measure), values))
        for measure, values, _ in cases
    ]
    actual = collect_by_key(
        models_of(build_financials(inputs, START)).flow_measures, "cik"
    )
    assert [actual[cik][case[0]] for cik, case in enumerate(cases)] == [
        case[2] for case in cases
    ]


def test_ebitda_uses_first_formula_with_complete_inputs(models_of, rules):
    (pretax,) = rules.concepts(measure="pretax_income")
    base_values = {
        "Depreciation": 30,
        "InterestExpense": 20,
        "AssetImpairmentCharges": 5,
        "GainLossOnSaleOfProperties": 8,
    }
    cases = [
        ({"OperatingIncomeLoss": 100, pretax: 70}, 135, "operating_income+da"),
        ({pretax: 70, "ProfitLoss": 60}, 117, "pretax+interest+da"),
        (
            {"ProfitLoss": 60, "IncomeTaxExpenseBenefit": 4},
            111,
            "net_income+tax+interest+da",
        ),
        ({"ProfitLoss": 60}, 107, "net_income+interest+da (tax=0)"),
        ({"OperatingIncomeLoss": 100, "Depreciation": None}, None, None),
        ({"ProfitLoss": 60, "InterestExpense": None}, None, None),
    ]
    panel_df = models_of(
        build_financials([base_values | case[0] for case in cases], START)
    ).quarterly_panel
    actual = panel_df.orderBy("cik").select("ebitda", "ebitda_method").collect()
    assert actual == [case[1:] for case in cases]


def test_trailing_ratios(models_of):
    def build_year_facts(
        cik,
        quarter_indices=(4, 5, 6, 7),
        incomes=(70, 80, 90, 100),
        interests=(23,) * 4,
    ):
        quarters = zip(quarter_indices, incomes, interests, strict=True)
        return [
            f
            for n, i, x in quarters
            for f in quarterly_facts(cik, n, debt=2300, income=i, interest=x)
        ]

    facts = (
        build_year_facts(1)
        + build_year_facts(2, quarter_indices=(4, 5, 6, 8))
        + build_year_facts(3, interests=(23, None, 23, 23))
    )
    facts += build_year_facts(4, incomes=(-30, -30, -30, -76)) + build_year_facts(
        5, interests=(0,) * 4
    )
    columns = ("ttm_ebitda", "ttm_interest", "debt_to_ebitda", "interest_coverage")
    ratios = (
        models_of(facts)
        .credit_ratios.orderBy("cik", "period_end")
        .select(*columns)
        .collect()
    )
    assert ratios[:3] == [(None,) * 4] * 3
    assert ratios[3::4] == [
        (460, 92, 5, 5),
        (None, None, None, None),
        (460, None, 5, None),
        (-46, 92, None, -0.5),
        (460, 0, 5, None),
    ]


def test_ratios_are_invariant_to_scaling_and_repartitioning(awkward, rules):
    raw_tables = RawTables.of(awkward)
    scaled_tables = raw_tables._replace(
        facts=raw_tables.facts.withColumn("val", raw_tables.facts.val * 2).repartition(
            5
        )
    )
    columns = ("quarter_id", "debt_to_ebitda", "interest_coverage")
    assert_same_frames(
        *(
            Models(t, rules).credit_ratios.select(*columns)
            for t in (scaled_tables, raw_tables)
        )
    )


def test_default_rules_match_sample_data_rules(spark, data_root, rules):
    assert set(Models.open(spark, data_root / "sf0.001").rules.rules) == set(
        rules.rules
    )
