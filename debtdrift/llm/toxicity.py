"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abusive text often mentions identity groups, so a naive classifier learns to flag the mention
itself. Each labelled sentence containing an identity term is therefore paired with counterfactuals
that name other groups, and the loss penalises any difference in their logits (Garg et al.,
"Counterfactual fairness in text classification through robustness", 2019).

The model is a logistic regression on words and their prefixes (stems). Terms more strongly
associated with the toxic class are regularized less, so they can be learned from a few examples.
"""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.inputs import select_id_and_text, readable
from debtdrift.llm.optimize import minimize
from debtdrift.llm.words import tokenize, rebatch_by_text_size
from debtdrift.sources.scratch import materialize_parquet

# Groups of interchangeable single words. The first word of each group is identity-neutral.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "local gay lesbian bisexual queer straight heterosexual homosexual transgender trans",
        "local black white asian latino hispanic arab african european indigenous",
        "local american chinese indian mexican nigerian polish turkish",
        "local muslim jewish christian catholic hindu buddhist sikh atheist",
        "local blind deaf disabled autistic elderly",
        "people muslims jews christians hindus atheists immigrants refugees gays lesbians",
        "people women men girls boys",
        "person woman man girl boy",
        "they she he",
    )
)
STEM_LENGTHS = (4, 5, 6)
MAX_TERMS = 100_000
DEFAULT_THRESHOLD = 0.3

_LENGTH_DAMPING = 50
_TERM_ASSOCIATION_PRIOR = 10
_MIN_TERM_ASSOCIATION = 0.25
_SWAPS_PER_SENTENCE = 3
_MAX_ITERATIONS = 200
# ``pair`` is 0 for the document itself; 1 and up index its sentence-minus-counterfactual rows.
_DESIGN_MATRIX_SCHEMA = "doc_id long, pair long, term int, value double"


class ToxicityModel(NamedTuple):
    """Logistic regression on up to `MAX_TERMS` terms. Stems have a length suffix (``idio:4``)."""

    terms: pa.Array
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, term_ids, values = _build_term_matrix(texts, self.terms)
        logits = (
            np.bincount(rows, values * self.weights[term_ids], len(texts))
            + self.intercept
        )
        return _sigmoid(logits)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 5000,
    max_bytes: int = 48 << 20,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = 1.0,
    ridge: float = 0.003,
) -> ToxicityModel:
    """Fit a model on ``labels(doc_id, toxic)`` and the full text of the matching ``docs``.

    Training uses at most ``rows_per_class`` documents per label, sampled by id hash. The longest
    are dropped if the sample exceeds ``max_bytes``. Classes are then reweighted to their original
    proportions. Terms are counted and extracted on executors; no text is collected to the driver.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Documents are
    deduplicated by id, keeping the text that sorts first. If either class is missing, all scores
    are 0.
    """
    doc_labels = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) as is_toxic"))
    )
    sample = _sample_training_docs(docs, doc_labels, rows_per_class, max_bytes)
    sample_labels = sample.select("doc_id", "is_toxic").toArrow().sort_by("doc_id")
    if len(sample_labels["is_toxic"].unique()) < 2:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)

    terms = _select_discriminative_terms(sample)
    vocabulary = terms["term"].combine_chunks()
    scales = terms["leaning"].to_numpy() ** 2
    featurize = partial(
        _iter_design_matrix_batches, terms=vocabulary, identity_terms=identity_terms
    )
    design = sample.mapInArrow(featurize, _DESIGN_MATRIX_SCHEMA).toArrow()
    toxic_rate = doc_labels.selectExpr("avg(int(is_toxic))").first()[0]
    weights, intercept = _fit_logistic_regression(
        design, sample_labels, scales, toxic_rate, counterfactual_weight, ridge
    )
    return ToxicityModel(vocabulary, weights, intercept)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return score(readable(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Scores depend only on ``text``."""
    return docs.where(toxicity_score(model, F.col("text")) < threshold)


def generate_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[int, str, str]]:
    """Yield (row index, sentence, counterfactual) tuples by swapping identity terms."""
    replacements = {}
    for group in identity_terms:
        for term in group[1:]:
            replacements.setdefault(term, []).extend(
                other for other in group if other != term
            )
    if not replacements:
        return
    identity_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, replacements))})\b")
    sentences_by_text = pc.split_pattern_regex(pc.utf8_lower(texts), r"[.!?\n]+")
    rows = pc.list_parent_indices(sentences_by_text)
    sentences = sentences_by_text.flatten()
    for i in np.flatnonzero(
        pc.match_substring_regex(sentences, identity_regex.pattern)
    ):
        sentence = sentences[i].as_py()
        rng = random.Random(sentence)
        for _ in range(_SWAPS_PER_SENTENCE):
            swapped = identity_regex.sub(
                lambda match: rng.choice(replacements[match[0]]), sentence
            )
            yield rows[i].as_py(), sentence, swapped


def _build_word_matrix(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return a sparse bag-of-words matrix as (rows, word ids, values, vocabulary).

    Values are square roots of length-normalized counts, so long and short texts score comparably.
    """
    words, vocabulary = tokenize(texts, keep_signs=False)
    packed_keys, counts = np.unique(
        words.owners() << 32 | words.values, return_counts=True
    )
    rows = packed_keys >> 32
    values = np.sqrt(counts / (words.sizes[rows] + _LENGTH_DAMPING))
    return rows, packed_keys & 0xFFFFFFFF, values, vocabulary


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary followed by its stems for each length in `STEM_LENGTHS`."""
    words = vocabulary.cast(pa.string())
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), str(length), ":"
        )
        for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _build_term_matrix(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of the words and stems in ``terms``, as (rows, term ids, values)."""
    rows, word_ids, values, vocabulary = _build_word_matrix(texts)
    term_ids = (
        pc.index_in(_expand_with_stems(vocabulary), terms).fill_null(-1).to_numpy()
    )
    term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, -1)[:, word_ids]
    word_forms, entries = np.nonzero(term_ids >= 0)
    return rows[entries], term_ids[word_forms, entries], values[entries]


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, max_bytes: int
) -> DataFrame:
    clean, toxic = (
        labels.where(class_filter)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for class_filter in ("not is_toxic", "is_toxic")
    )
    sample = materialize_parquet(
        select_id_and_text(docs)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.expr("min(text) as text"))
        .withColumn("bytes", F.octet_length("text"))
    )
    sizes = np.sort(sample.select("bytes").toArrow()["bytes"].to_numpy())
    sizes_over_budget = sizes[np.cumsum(sizes) > max_bytes]
    return (
        sample.where(f"bytes < {sizes_over_budget[0]}")
        if len(sizes_over_budget)
        else sample
    )


def _select_discriminative_terms(sample: DataFrame) -> pa.Table:
    """Select the top terms by ``leaning``, the smoothed log ratio of toxic to clean frequency."""
    counts = materialize_parquet(
        sample.mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.expr("sum(toxic) as toxic"), F.expr("sum(clean) as clean"))
    )
    toxic_share = counts.selectExpr(
        "nvl((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)"
    ).first()[0]
    toxic = F.col("toxic") / toxic_share
    clean = F.col("clean") / (1 - toxic_share)
    log_ratio = F.log(
        (toxic + _TERM_ASSOCIATION_PRIOR) / (clean + _TERM_ASSOCIATION_PRIOR)
    )
    toxic_terms = counts.where(log_ratio > _MIN_TERM_ASSOCIATION).select(
        "term", log_ratio.alias("leaning")
    )
    return toxic_terms.orderBy(F.desc("leaning"), "term").limit(MAX_TERMS).toArrow()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        rows, word_ids, _, vocabulary = _build_word_matrix(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        terms = _expand_with_stems(vocabulary).dictionary_encode()
        counts = {"term": terms.dictionary}
        for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic)):
            doc_freq = np.resize(
                np.bincount(word_ids[mask], minlength=len(vocabulary)), len(terms)
            )
            counts[label] = np.bincount(terms.indices, doc_freq).astype(float)
        yield pa.record_batch(counts)


def _iter_design_matrix_batches(
    batches: Iterable[pa.RecordBatch],
    terms: pa.Array,
    identity_terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        pairs = list(generate_counterfactual_pairs(batch["text"], identity_terms))
        doc_indices = np.array([pair[0] for pair in pairs], np.int64)
        pair_numbers = (
            np.arange(len(pairs)) - np.searchsorted(doc_indices, doc_indices) + 1
        )
        sentences, swapped = (
            pa.array([pair[n] for pair in pairs], pa.string()) for n in (1, 2)
        )
        ids = batch["doc_id"].to_numpy()
        for texts, doc_ids, pair, sign in (
            (batch["text"], ids, np.zeros_like(ids), 1),
            (sentences, ids[doc_indices], pair_numbers, 1),
            (swapped, ids[doc_indices], pair_numbers, -1),
        ):
            rows, term_ids, values = _build_term_matrix(texts, terms)
            columns = [doc_ids[rows], pair[rows], term_ids, sign * values]
            yield pa.record_batch(columns, names=["doc_id", "pair", "term", "value"])


def _fit_logistic_regression(
    design: pa.Table,
    labels: pa.Table,
    scales: np.ndarray,
    toxic_rate: float,
    counterfactual_weight: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit term weights and an intercept. Entries are sorted so partitioning cannot affect sums."""
    design = design.sort_by([(name, "ascending") for name in design.column_names])
    doc_ids, pair_numbers, term_ids, values = (
        column.to_numpy() for column in design.columns
    )
    is_toxic = labels["is_toxic"].to_numpy()
    doc_count = len(labels)
    keys = pair_numbers * doc_count + np.searchsorted(
        labels["doc_id"].to_numpy(), doc_ids
    )
    all_keys = np.union1d(np.arange(doc_count), keys)
    rows = np.searchsorted(all_keys, keys)
    sample_weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        row_sums = np.bincount(
            rows, values * (weights * scales)[term_ids], len(all_keys)
        )
        logits = row_sums[:doc_count] + intercept
        logit_diffs = row_sums[doc_count:]
        loss = sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        loss += (
            counterfactual_weight * logit_diffs @ logit_diffs
            + ridge * weights @ weights
        ) / 2
        errors = sample_weights * (_sigmoid(logits) - is_toxic)
        row_gradients = np.append(errors, counterfactual_weight * logit_diffs)
        term_gradients = np.bincount(
            term_ids, values * row_gradients[rows], len(scales)
        )
        return loss, np.append(term_gradients * scales + ridge * weights, errors.sum())

    params = minimize(loss_and_gradient, len(scales) + 1, _MAX_ITERATIONS)
    return params[:-1] * scales, float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
