"""Check approximation error bounds, graph traversals and the market index against brute force."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy
import pytest

from debtdrift.analysis import chains, concepts, families, market_index, quantiles
from debtdrift.operators.components import connected_components
from debtdrift.operators.staging import fact_values
from debtdrift.sources.settings import create_literal_df
from tests.rows import company, fact, filing, collect_by_key, quarter, table


@pytest.mark.parametrize("peers", [0, 1, 2, 3, 101, 499, 1001, 30_000])
def test_approx_stress_scores_are_within_tolerance_and_monotonic(spark, peers):
    rng = numpy.random.default_rng(peers)
    slopes = rng.standard_cauchy((peers, 2)) * (rng.random((peers, 2)) > 1 / 3)
    schema = "cik bigint, leverage_slope_per_yr double, coverage_slope_per_yr double"
    companies_df = create_literal_df(
        spark, [(cik, *pair) for cik, pair in enumerate(slopes)], schema
    )
    scored = sorted(
        quantiles.approx_stress_score(companies_df.repartition(5)).collect()
    )
    estimates = numpy.array([row.approx_score for row in scored])

    stress_slopes = slopes * [1, -1]
    rank_sums = sum(
        numpy.searchsorted(numpy.sort(column), column) for column in stress_slopes.T
    )
    assert estimates == pytest.approx(50 * rank_sums / max(peers - 1, 1), abs=0.45)
    assert ((estimates >= 0) & (estimates <= 100)).all()
    for company_slopes, estimate in zip(
        stress_slopes[:300], estimates[:300], strict=True
    ):
        assert (
            estimates[(stress_slopes >= company_slopes).all(axis=1)] >= estimate
        ).all()


def test_peer_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(2)
    rows = [
        ("big", date(2024, 3, 31), rng.paretovariate(1), None) for _ in range(30_000)
    ]
    rows += [
        ("tiny", date(2023 + n % 2, 6, 30), float(n // 2), -float(n)) for n in range(5)
    ]
    schema = "subsector string, period_end date, debt_to_ebitda double, interest_coverage double"
    groups = defaultdict(list)
    for subsector, period_end, *ratios in rows:
        for metric, value in zip(
            ("debt_to_ebitda", "interest_coverage"), ratios, strict=True
        ):
            if value is not None:
                groups[subsector, period_end.year, metric].append(value)

    quantiles_df = quantiles.approx_peer_quantiles(
        create_literal_df(spark, rows, schema)
    )
    actual = collect_by_key(quantiles_df, "subsector", "period_year", "metric")
    assert {key: row.n for key, row in actual.items()} == {
        k: len(v) for k, v in groups.items()
    }
    for key, row in actual.items():
        values = sorted(groups[key])
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            low = math.floor((quantile - 0.01) * row.n)
            high = math.ceil((quantile + 0.01) * row.n)
            assert values[max(low, 1) - 1] <= estimate <= values[min(high, row.n - 1)]


def test_tag_usage_is_within_five_percent(spark):
    facts_df = spark.range(200_000).selectExpr(
        "if(id < 3, 'rare', 'C' || int(log2(id))) as concept",
        "nullif(2020 + id % 3, 2020) as fy",
        "if(id % 3 = 0, 7, id div 5) as cik",
        "if(id < 3, '', string(id div 2)) as accn",
    )
    exact = spark.sql(
        """select concept, if(grouping(fy) = 1, 'all', ifnull(string(fy), 'unknown')),
        count(*), count(distinct cik), count(distinct accn)
        from {facts} group by concept, rollup (fy)""",
        facts=facts_df,
    ).collect()
    actual = collect_by_key(
        concepts.approx_tag_usage(facts_df), "concept", "fiscal_year"
    )
    assert len(actual) == len(exact)
    for concept, year, n_rows, *distinct_counts in exact:
        row = actual[concept, year]
        assert row.n_rows == n_rows
        assert [row.companies, row.filings] == pytest.approx(distinct_counts, rel=0.05)


def test_chain_and_star_graphs_each_form_one_filer_group(spark):
    chain = [
        filing(cik, f"link{cik + offset}", None)
        for cik in range(100, 400)
        for offset in (0, 1)
    ]
    star = [
        filing(cik, f"own{cik}", None, ticker="SHARED") for cik in range(1000, 1300)
    ]
    unrelated = [filing(5, "SHARED", None), filing(6, "other", None, ticker="shared")]
    groups_df = families.filer_groups(
        table(spark, "raw_filings", chain + star + unrelated),
        table(spark, "raw_companies", [company(999, "SHARED"), company(7)]),
    )
    expected = [(cik, cik, 1) for cik in (5, 6, 7)]
    expected += [(cik, 100, 300) for cik in range(100, 400)]
    expected += [(cik, 999, 301) for cik in range(999, 1300)]
    assert sorted(groups_df.collect()) == expected


def test_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(50_000).selectExpr("id as a", "id + 1 as b")
    sizes_df = connected_components(edges_df).groupBy("component", "members").count()
    assert sizes_df.collect() == [(0, 50_001, 50_001)]


def test_filer_groups_without_broadcast_joins(spark, split_up):
    filings = [
        filing(cik, accn, None)
        for cik in range(30)
        for accn in (f"{cik // 10}", f"x{cik}")
    ]
    groups_df = families.filer_groups(
        table(spark, "raw_filings", filings),
        table(spark, "raw_companies", [company(19, "T9")]),
    )
    assert sorted(groups_df.collect()) == [
        (c, 0, 20) if c < 20 else (c, 20, 10) for c in range(30)
    ]


def test_quarter_recovery_prefers_shortest_path_then_lowest_total(spark, rules):
    year = quarter(0)[0], quarter(3)[1]
    facts = [fact(cik, "Revenues", *year, 460) for cik in (1, 2, 3)]
    facts += [
        fact(c, "Revenues", *quarter(n), 100 + 10 * n) for c in (1, 2) for n in range(3)
    ]
    facts += [
        fact(2, "Revenues", year[0], quarter(1)[1], 212),
        fact(2, "Revenues", quarter(1)[0], quarter(2)[1], 235),
        fact(3, "Revenues", *quarter(2), 120),
        fact(3, "Revenues", year[0], quarter(1)[1], None),
        fact(3, "Revenues", quarter(2)[1], year[0], 5),
    ]
    recovered_df = chains.recover_missing_quarters(
        fact_values(table(spark, "raw_facts", facts)), rules
    )
    assert sorted(recovered_df.drop("concept").collect()) == [
        (1, *quarter(3), 4, 130),
        (2, *quarter(3), 3, 125),
    ]


def test_recovers_all_quarters_in_series_with_many_gaps(spark, rules):
    # Each daily period has its index as its value, so every 80-100 day span is a missing quarter.
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(330)]
    facts = [fact(1, "Revenues", day, day, n) for n, day in enumerate(days)]
    recovered_df = chains.recover_missing_quarters(
        fact_values(table(spark, "raw_facts", facts)), rules
    )
    assert sorted(recovered_df.drop("cik", "concept").collect()) == [
        (
            days[start],
            days[start + length - 1],
            length,
            sum(range(start, start + length)),
        )
        for start in range(len(days))
        for length in range(80, 101)
        if start + length <= len(days)
    ]


RATIOS_SCHEMA = "cik bigint, period_end date, debt_to_ebitda double"


def test_market_index_matches_fixed_effects_regression(spark):
    rng = random.Random(4)
    observations = {
        (cik, quarter_idx): rng.lognormvariate(cik / 20 + quarter_idx / 30, 0.2)
        for cik in range(60)
        for quarter_idx in range(cik % 7, 6 + cik % 9)
        if rng.random() < 0.8
    }
    rows = [
        (cik, quarter(quarter_idx)[1], value)
        for (cik, quarter_idx), value in observations.items()
    ]
    rows += [
        (cik, period_end - timedelta(days=20), 1e6) for cik, period_end, _ in rows[::9]
    ]
    rows += [
        (900, quarter(20)[1], 2.0),
        (900, quarter(21)[1], 3.0),
        (1, quarter(22)[1], None),
    ]
    index_df = market_index.compute_market_leverage_index(
        create_literal_df(spark, rows, RATIOS_SCHEMA).repartition(3)
    )
    actual = collect_by_key(index_df, "calendar_quarter")

    counts = {
        n: sum(quarter_idx == n for _, quarter_idx in observations)
        for _, n in observations
    }
    base_quarter = max(counts, key=lambda n: (counts[n], n))
    design_matrix = numpy.zeros((len(observations), 80))
    for row, (cik, quarter_idx) in enumerate(observations):
        design_matrix[row, [cik, 60 + quarter_idx]] = 1, quarter_idx != base_quarter
    effects = numpy.linalg.lstsq(design_matrix, numpy.log(list(observations.values())))[
        0
    ][60:]
    expected = {
        n: (counts[n], pytest.approx(100 * math.exp(effects[n]))) for n in counts
    }
    expected |= {20: (1, None), 21: (1, None)}
    assert {quarter_start: row[1:] for quarter_start, row in actual.items()} == {
        quarter(quarter_idx)[0]: values for quarter_idx, values in expected.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, date(2024, 3, 31), 5.0)]])
def test_market_index_handles_empty_and_single_row_input(spark, rows):
    index_df = market_index.compute_market_leverage_index(
        create_literal_df(spark, rows, RATIOS_SCHEMA)
    )
    assert index_df.collect() == [(date(2024, 1, 1), 1, 100.0)] * len(rows)
