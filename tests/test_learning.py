"""Tests for fitted models using held-out data and injected anomalies."""

import random
from datetime import date

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from debtdrift.learning import clusters, forecasts, suggestions
from debtdrift.operators import trends
from debtdrift.operators.models import Models
from debtdrift.operators.staging import stage_facts
from debtdrift.sources.scratch import materialize_parquet
from debtdrift.sources.settings import create_literal_df
from tests.compare import assert_same_frames
from tests.rows import document, fact, facts_body, collect_by_key, quarter, table

CUTOFF_DATE = date(2024, 12, 31)
FORECAST_OUTPUT_COLUMNS = {
    forecasts.high_risk_forecast: "probability",
    forecasts.ebitda_forecast: "predicted",
}


@pytest.fixture(scope="module")
def ratios(spark, data_root):
    return materialize_parquet(Models.open(spark, data_root / "sf0.1").credit_ratios)


def pair_with_future_rows(ratios_df, condition: str = "true"):
    """Filter by `condition`, then yield each row with the same company's subsequent rows."""
    for _, company_pdf in ratios_df.where(condition).toPandas().groupby("cik"):
        rows = list(company_pdf.sort_values("period_end").itertuples())
        yield from ((row, rows[index + 1 :]) for index, row in enumerate(rows))


def test_high_risk_forecast_beats_baseline_on_held_out_quarters(ratios):
    predictions = collect_by_key(
        forecasts.high_risk_forecast(ratios, CUTOFF_DATE), "quarter_id"
    )
    expected = {}
    for row, future_rows in pair_with_future_rows(
        ratios, "debt_to_ebitda + interest_coverage is not null"
    ):
        expected[row.quarter_id] = ("score", None)
        for target in [
            r for r in future_rows if 350 <= (r.period_end - row.period_end).days <= 380
        ][:1]:
            split = "test" if row.period_end >= CUTOFF_DATE else "score"
            label = int(target.debt_to_ebitda >= 8 or target.interest_coverage < 2.5)
            expected[row.quarter_id] = (
                "train" if target.period_end <= CUTOFF_DATE else split,
                label,
            )
    assert {key: (row.split, row.label) for key, row in predictions.items()} == expected

    scored_pdf = pandas.DataFrame([row.asDict() for row in predictions.values()])
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("train", "test")
    )
    positive_scores, negative_scores = (
        test_pdf.probability[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.9
    baseline_brier_score = ((train_pdf.label.mean() - test_pdf.label) ** 2).mean()
    assert (
        (test_pdf.probability - test_pdf.label) ** 2
    ).mean() < 0.6 * baseline_brier_score


def test_ebitda_forecast_beats_naive_baseline(ratios):
    predictions = collect_by_key(
        forecasts.ebitda_forecast(ratios, CUTOFF_DATE), "quarter_id"
    )
    expected, errors = {}, []
    for row, future_rows in pair_with_future_rows(ratios):
        if not row.ttm_ebitda > 0:
            continue
        expected[row.quarter_id] = ("score", None)
        for target in future_rows[:1]:
            if 80 <= (target.period_end - row.period_end).days <= 100 and pandas.notna(
                target.ebitda
            ):
                split = "train" if target.period_end <= CUTOFF_DATE else "test"
                expected[row.quarter_id] = (split, target.ebitda)
                estimates = numpy.array(
                    [predictions[row.quarter_id].predicted, row.ebitda]
                )
                errors += [abs(estimates - target.ebitda) / row.ttm_ebitda] * (
                    split == "test"
                )
    assert {
        key: (row.split, row.actual) for key, row in predictions.items()
    } == expected
    assert numpy.isfinite([row.predicted for row in predictions.values()]).all()
    model_error, baseline_error = numpy.median(errors, axis=0)
    assert model_error < 0.95 * baseline_error


@pytest.mark.parametrize(("forecast", "column"), FORECAST_OUTPUT_COLUMNS.items())
def test_future_data_does_not_leak_into_forecasts(ratios, forecast, column):
    factor = F.when(F.col("period_end") > CUTOFF_DATE, 3).otherwise(1)
    perturbed_df = ratios.withColumns(
        {c: F.col(c) * factor for c in ("ebitda", "debt_to_ebitda")}
    )
    assert_same_frames(
        *(
            forecast(df, CUTOFF_DATE)
            .where(F.col("period_end") <= CUTOFF_DATE)
            .select("quarter_id", column)
            for df in (perturbed_df, ratios)
        )
    )


@pytest.mark.parametrize(("forecast", "column"), FORECAST_OUTPUT_COLUMNS.items())
@pytest.mark.parametrize("cut_off", [date(2000, 1, 1), CUTOFF_DATE])
def test_forecasts_handle_empty_or_constant_training_data(
    spark, forecast, column, cut_off
):
    rows = [(str(n), 1, quarter(n)[1], 25.0, 100.0, 4.0, 5.0) for n in range(16)]
    schema = (
        "quarter_id string, cik bigint, period_end date, ebitda double, ttm_ebitda double,"
        " debt_to_ebitda double, interest_coverage double"
    )
    constant_df = create_literal_df(spark, rows, schema)
    predictions = [row[column] for row in forecast(constant_df, cut_off).collect()]
    assert len(predictions) == 16
    assert all(
        value == 25 if column == "predicted" else 0 < value < 1 for value in predictions
    )


def test_clusters_converge_with_lower_inertia_than_median_split(ratios):
    ranked_df = trends.rank_eligibility(trends.summarize_companies(ratios)).where(
        trends.IS_RANKED
    )
    clustered_pdf = (
        clusters.assign_peer_clusters(ranked_df)
        .toPandas()
        .set_index("cik")
        .sort_index()
    )
    features_pdf = (
        ranked_df.toPandas()
        .set_index("cik")
        .sort_index()[list(clusters.PROFILE_FEATURES.values())]
    )
    points = clustered_pdf[list(clusters.PROFILE_FEATURES)]
    percent_ranks = (features_pdf.rank(method="min") - 1) / (len(features_pdf) - 1)
    assert points.to_numpy() == pytest.approx(percent_ranks.to_numpy())

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clustered_pdf.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.98
    median_split = [points.leverage_pct >= 0.5, points.leverage_slope_pct >= 0.5]
    assert compute_inertia(clustered_pdf.cluster_id) < compute_inertia(median_split)


@pytest.mark.parametrize("count", [0, 1, 6])
def test_companies_with_identical_features_share_a_cluster(spark, count):
    identical_df = spark.range(count).selectExpr(
        "id as cik",
        *(f"1D as {feature}" for feature in clusters.PROFILE_FEATURES.values()),
    )
    assert (
        clusters.assign_peer_clusters(identical_df).drop("cik").collect()
        == [(0, 0, 0, 0, 0)] * count
    )


def test_suggests_substitute_tags_but_not_components_or_spurious_matches(spark, rules):
    # Synthetic documents with fictitious concepts, plus one deliberately truncated document.
    rng = random.Random(6)
    documents = [document(99, '{"facts": {"us-gaap": {', 99)]
    for cik in range(20):
        scale, equity_factor = 10 ** rng.uniform(4, 8), rng.uniform(0.5, 1.5)
        balances = {
            "Assets": 100,
            "LongTermDebt": 40,
            "SecuredDebt": 9,
            "DebtAtFairValue": 39,
        }
        balances |= {"Land": 25, "Equity": 40 * equity_factor, "Zeros": 0}
        flows = {"InterestExpense": 1, "InterestPaid": 0.96} | (
            {"OneOff": 1} if cik == 0 else {}
        )
        facts = [
            fact(cik, concept, start, end, scale * base_value * rng.uniform(0.99, 1.01))
            for quarter_start, end in map(quarter, range(4))
            for start, base_values in ((None, balances), (quarter_start, flows))
            for concept, base_value in base_values.items()
        ]
        documents.append(document(cik, facts_body(facts), cik))

    scored_df = suggestions.suggest_tags(table(spark, "fact_docs", documents), rules)
    candidates = collect_by_key(scored_df, "concept")
    assert set(candidates) == {
        "DebtAtFairValue",
        "Equity",
        "InterestPaid",
        "Land",
        "OneOff",
        "Zeros",
    }
    suggested = {
        concept: row.measure_name
        for concept, row in candidates.items()
        if row.suggested
    }
    assert suggested == {"DebtAtFairValue": "debt", "InterestPaid": "interest_expense"}
