import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from debtdrift.llm.inputs import read_table
from debtdrift.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from debtdrift.llm.jaccard_tiles import (
    SimilarityConfig,
    least_matches,
    prune_candidate_pairs,
)
from debtdrift.llm.queries import near_duplicate_classes
from tests.llm.corpus import documents, make_text, words


def brute_force_clusters(
    texts: dict, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    tokens_by_doc = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for doc_id, tokens in tokens_by_doc.items()
    }
    degrees, clusters = dict.fromkeys(texts, 0), {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


def make_edge_case_texts() -> dict:
    original = words(150, "original")
    long_doc = words(30_000, "long")
    edited = [
        " ".join([*original[:n], "changed", *original[n + 1 + n % 9 :]])
        for n in range(45)
    ]
    chain = [" ".join(words(400, "chain")[n : n + 100]) for n in range(0, 300, 10)]
    shared_prefix = [
        f"{make_text(60, 'passage')} {make_text(25, n)}" for n in range(25)
    ]
    near_threshold = [make_text(count, "edge") for count in (104, 84, 83)]
    short = [
        None,
        "",
        " \n",
        "one",
        "One ",
        "one two",
        "two one",
        "a b c d e",
        "a b c d e f",
    ]
    repetitive = ["la " * 9, "la " * 90]
    texts = [
        *edited,
        *[edited[0]] * 60,
        *chain,
        *shared_prefix,
        *near_threshold,
        *short,
        *repetitive,
    ]
    texts += [
        " ".join(long_doc),
        " ".join([*long_doc[:-900], "end"]),
        " ".join(long_doc[:9000]),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-5))


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_edge_case_texts()
    rows = [*texts.items(), *list(texts.items())[:20], (None, texts[0])]
    assert sorted(
        cluster_by_jaccard(documents(spark, rows)).collect()
    ) == brute_force_clusters(texts)


def test_small_blocks_and_salted_joins_match_brute_force(spark, split_up):
    texts = dict(list(make_edge_case_texts().items())[:70])
    clusters_df = cluster_by_jaccard(
        documents(spark, texts.items()), SimilarityConfig(0.85, 4), block_rows=3
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, 0.85, 4)


def test_large_clusters_with_varying_edit_distances_match_brute_force(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(240):
        edited = words(200, f"crowd {doc_id % 2}")
        for position in rng.sample(range(200), doc_id // 2 % 8):
            edited[position] = f"edit{doc_id}"
        texts[doc_id] = " ".join(edited)
    texts |= {
        1000 + doc_id: f"{texts[doc_id]} {make_text(doc_id % 3 * 15, doc_id)}"
        for doc_id in range(60)
    }
    docs = documents(spark, texts.items())
    expected = brute_force_clusters(texts)
    assert sorted(cluster_by_jaccard(docs, block_rows=32).collect()) == expected
    deduped_rows = drop_near_duplicates(docs, block_rows=32).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {cluster_id for _, cluster_id, _ in expected}
    )


def test_sample_document_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        near_duplicate_classes(spark, data_dir).collect()
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = make_text(80, 1)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, "x"),
        (9, "y"),
        (None, text),
    ]
    docs = documents(spark, [*rows, (11, None), (12, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "11",
        "3",
        "9",
        "None",
    ]


def test_deduplication_keeps_same_rows_above_broadcast_limit(spark, split_up):
    rows = [(doc_id, make_text(30, doc_id % 6)) for doc_id in range(18)]
    docs = documents(spark, [*rows, *rows[:5] * 9, *[(None, "no id")] * 7])
    deduped_rows = drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(
        [*rows[:6], *[(None, "no id")] * 7]
    )


@pytest.mark.parametrize("compared", [32, 128])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior_above_threshold(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = least_matches(compared, 0.8, 1e-5)
    assert (
        posterior_above_threshold(min_matches - 1)
        < 1e-5
        <= posterior_above_threshold(min_matches)
    )


@pytest.mark.parametrize(("jaccard", "survivors"), [(0.8, 5000), (0.5, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    jaccard, survivors
):
    signatures = (np.random.default_rng(0).random((5001, 288)) > jaccard).astype(
        np.uint8
    )
    signatures[0] = 0
    left, _ = prune_candidate_pairs(
        signatures, np.zeros(5000, int), np.arange(1, 5001), SimilarityConfig()
    )
    assert len(left) == survivors
