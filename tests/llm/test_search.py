import math

import duckdb
import numpy as np
import pytest

from debtdrift.llm.inputs import read_table
from debtdrift.llm.neighbours import (
    CollisionIndex,
    compute_collision_threshold,
    nearest_neighbours,
)
from debtdrift.llm.queries import (
    TOP_INNER_PRODUCTS_SQL,
    nearest_embeddings,
    top_inner_products,
)
from debtdrift.llm.top_k import exact_top_k
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def dot(left, right):
    return sum(x * y for x, y in zip(left, right))


def cosine(left, right):
    return dot(left, right) / (math.hypot(*left) * math.hypot(*right))


def brute_force_knn(
    vectors: dict, query_stride: int, k: int, similarity
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scored = sorted(
            (-similarity(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return neighbours


def make_edge_case_vectors() -> dict:
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(200, 6)).tolist(), start=-10)
    )
    return (
        vectors
        | dict.fromkeys(range(300, 400), vectors[3])
        | {400: [2.0], 401: [1.0] * 9}
    )


@pytest.mark.parametrize(
    ("k", "scale", "options"),
    [
        (7, 2, {}),
        (20, 4, {"bins": 8, "block_rows": 25}),
        (500, 1, {}),
        (3, 5e7, {"bins": 30_000}),
    ],
)
def test_top_k_is_exact(spark, k, scale, options):
    vectors = make_edge_case_vectors() | {405: [], 410: [0.0] * 6}
    df = table(
        spark,
        [*vectors.items(), (5, vectors[5]), (6, [99.0]), *INVALID_VECTORS],
        SCHEMA,
    )
    result_df = exact_top_k(df.where("vec_id % 5 = 0"), df, k, scale=scale, **options)
    quantized = {
        n: [math.floor(scale * x) for x in vector] for n, vector in vectors.items()
    }
    assert sorted(result_df.collect()) == brute_force_knn(quantized, 5, k, dot)


def test_top_k_raises_when_scores_could_overflow(spark):
    df = table(spark, [(1, [3e9]), (2, [3e9])], SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        exact_top_k(df, df, 1)


def test_top_inner_products_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        path = data_root / "sf0.01" / "embeddings.parquet"
        connection.read_parquet(str(path)).create_view("embeddings")
        expected = connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(top_inner_products(spark, str(path.parent)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(1, [1.0]), *INVALID_VECTORS]])
def test_search_without_candidates_returns_no_rows(spark, search, rows):
    df = table(spark, rows, SCHEMA)
    assert search(df, df, 3).collect() == []


def assert_near_brute_force(actual, vectors: dict, query_stride: int, k: int) -> None:
    actual, exact = sorted(actual), brute_force_knn(vectors, query_stride, k, cosine)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


@pytest.mark.parametrize(("k", "block_rows"), [(5, 8192), (5, 25), (500, 100)])
def test_nearest_neighbours_handles_edge_case_vectors(spark, k, block_rows):
    vectors = make_edge_case_vectors() | {403: [1e200, -1e200], 404: [1e-200, 1e-200]}
    ignored_rows = [(5, vectors[5]), (405, []), (410, [0.0, -0.0]), *INVALID_VECTORS]
    df = table(spark, [*vectors.items(), *ignored_rows], SCHEMA)
    result_df = nearest_neighbours(
        df.where("vec_id % 5 = 0"), df, k, block_rows=block_rows
    )
    assert_near_brute_force(result_df.collect(), vectors, 5, k)


def test_search_handles_empty_blocks(spark):
    df = table(spark, [(n, [1.0, float(n)]) for n in range(6)], SCHEMA)
    for search in (exact_top_k, nearest_neighbours):
        assert search(df, df, 9, block_rows=1).count() == 30


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_near_brute_force(
        nearest_embeddings(spark, data_dir).collect(), vectors, 50, 5
    )


def test_collision_threshold_prunes_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    threshold = compute_collision_threshold(64, 0.05)
    index = CollisionIndex(
        np.arange(4000), vectors, rng.normal(size=(32, 64)), threshold
    )
    assert [vec_id // 40 for vec_id, _ in index.search(vectors[85], 5, 85)] == [2] * 5
    assert index.verified < 100
