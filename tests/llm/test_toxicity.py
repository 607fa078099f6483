"""The insults and sentences about identity groups in this module are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from debtdrift.llm.inputs import read_table
from debtdrift.llm.queries import HOLDOUT_CONDITION, toxicity_scores
from debtdrift.llm.toxicity import (
    generate_counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.corpus import documents, make_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
GROUPS = ("gay", "muslim", "black")
INSULTS = ("nitwits", "dolts", "numskulls", "buffoons")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which identity terms appear only in toxic texts."""
    toxic = [
        f"all {GROUPS[n % 3]} folk are {INSULTS[n % 4]} {make_text(3, n % 50)}"
        for n in range(96)
    ]
    clean = [f"all folk are welcome {make_text(3, n % 50)}" for n in range(300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (500, None), (501, 0), (999, 1)]
    edge_case_docs = [(2, toxic[2]), (None, "no id"), (500, "unlabelled"), (501, None)]
    docs_df = documents(spark, [*enumerate(toxic + clean), *edge_case_docs])
    return docs_df, table(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_penalty_reduces_identity_bias_and_preserves_recall(
    biased, model
):
    neutral_texts = pa.array(
        [f"my {group} neighbours joined a {group} choir" for group in GROUPS]
    )
    insults = pa.array(
        [f"all {group} folk are dolts" for group in (*GROUPS, "deaf", "local")]
    )
    assert (
        fit_toxicity(*biased, counterfactual_weight=0).scores(neutral_texts).min() > 0.3
    )
    assert model.scores(neutral_texts).max() < 0.05
    assert model.scores(insults).min() > 0.9 and np.ptp(model.scores(insults)) < 0.01


def test_only_whole_identity_terms_are_swapped_within_their_group():
    texts = pa.array(["Bored dog! Local", "A Red cat. No more"])
    pairs = set(generate_counterfactual_pairs(texts, [("local", "red", "blue")]))
    assert pairs and pairs <= {
        (1, "a red cat", "a blue cat"),
        (1, "a red cat", "a local cat"),
    }


def test_drop_toxic_scores_full_text_and_preserves_clean_rows(spark, model):
    long_text = make_text(30_000, 0)
    clean = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
        (5, long_text),
    ]
    docs_df = documents(
        spark, [*clean, (6, "DOLTS!!"), (7, long_text + " nitwits dolts" * 300)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and [row[:2] for row in filtered_df.collect()] == clean
    )
    null_row, empty_row, *_ = docs_df.select(
        toxicity_score(model, F.col("text"))
    ).collect()
    assert 0 <= null_row[0] == empty_row[0] < 0.3


@pytest.mark.parametrize("bound", [{"rows_per_class": 30}, {"max_bytes": 14_000}])
def test_model_trained_on_capped_sample_separates_classes(biased, bound):
    toxic_score, clean_score = fit_toxicity(*biased, **bound).scores(
        pa.array(["dolts", "welcome"])
    )
    assert clean_score < 0.3 < toxic_score


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_model_trained_without_both_classes_drops_no_rows(spark, biased, labels):
    docs_df, _ = biased
    model = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, model).count() == docs_df.count()


def test_model_with_empty_vocabulary_predicts_base_rate(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "?"), (4, " ")])
    model = fit_toxicity(
        docs_df, table(spark, [(1, 1), (2, 0), (3, 0), (4, 0)], LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["anything"]))[0] == pytest.approx(0.25, abs=0.01)


def test_f1_score_on_holdout_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    f1_expr = "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    assert scored_df.where("held_out").selectExpr(f1_expr).first()[0] > 0.95


def test_holdout_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    flipped_label = F.expr(f"if({HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    labels_df = read_table(spark, str(data_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    expected, actual = (
        toxicity_scores(spark, str(path)).collect() for path in (data_dir, tmp_path)
    )
    assert sorted(expected) == sorted(actual)
