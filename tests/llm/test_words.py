import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debtdrift.llm.optimize import minimize
from debtdrift.llm.words import (
    SLICE_BYTES,
    compute_minhash_signatures,
    compute_shingle_hashes,
    tokenize,
    rebatch_by_text_size,
)
from tests.llm.corpus import words

TEXTS = st.lists(st.none() | st.text("abÉ7 \n\u00a0,_“", max_size=24), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_tokenize_matches_python_regex(texts, keep_punctuation):
    token_ids, vocabulary = tokenize(
        pa.array(["cut off", *texts])[1:], keep_signs=keep_punctuation
    )
    for i, text in enumerate(texts):
        expected = re.findall(
            r"\S+" if keep_punctuation else r"[^\W_]+", (text or "").lower()
        )
        assert vocabulary.take(token_ids.row(i)).to_pylist() == expected


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_tokens_match(texts):
    hashes = compute_shingle_hashes(
        pa.array(texts, pa.string()), 3, keep_signs=True
    ).values.tolist()
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        tuple(tokens[n : n + 3])
        for tokens in tokenized
        for n in range(max(len(tokens) - 2, 1))
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_minhash_matches_are_binomial_with_jaccard_probability():
    texts = [
        " ".join(words(100, n)[span])
        for n in range(400)
        for span in (np.s_[10:], np.s_[:90])
    ]
    signatures = compute_minhash_signatures(
        compute_shingle_hashes(pa.array(texts), 1, keep_signs=True), 256
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(256 * 0.8, abs=1)
    assert matches.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.2)


def test_rebatching_preserves_all_rows():
    texts = [None, "a" * 3 * SLICE_BYTES, "", *["b" * (SLICE_BYTES // 3)] * 7]
    batches = list(rebatch_by_text_size([pa.record_batch({"text": texts})]))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    design_matrix = rng.normal(size=(40, 6)) * np.arange(1, 7)
    target = rng.normal(size=40)

    def compute_loss_and_gradient(weights):
        residuals = design_matrix @ weights - target
        return residuals @ residuals, 2 * residuals @ design_matrix

    assert minimize(compute_loss_and_gradient, 6, 100) == pytest.approx(
        np.linalg.lstsq(design_matrix, target)[0], abs=1e-3
    )
