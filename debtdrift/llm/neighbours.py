"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Unit vectors are projected onto random lines, with one sorted array of projections per line. A
vector collides with a query on a line if it falls in a window centred on the query. Similar vectors
collide on many lines, and only those that reach the collision threshold are compared exactly. The
search radius grows by widening the windows in place, without rehashing, until it covers the k
nearest found (Huang et al., "Query-aware locality-sensitive hashing for approximate nearest
neighbor search", 2015).

Each block of candidates has its own index, so all rows are indexed and no training is needed.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debtdrift.llm.vectors import (
    Tiling,
    top_k_per_query,
    select_finite_vectors,
    to_padded_matrices,
)
from debtdrift.sources.scratch import materialize_parquet

# Window half-width in search radii. This value best separates near vectors from distant ones.
WINDOW_RADIUS_FACTOR = 1.4
INITIAL_RADIUS = 0.125
RADIUS_GROWTH = 1.5


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    lines: int = 64,
    miss_rate: float = 0.05,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity, with
    ties broken by the smaller id. A query never matches its own id, and gets all candidates if
    there are fewer than ``k``. A true neighbour is missed with probability at most ``miss_rate``,
    regardless of the data. More ``lines`` (random projections) mean fewer exact comparisons.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. For
    duplicate ids, the smallest vector is kept. Shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _select_nonzero_vectors(queries, "query_id", "query")
    candidates = _select_nonzero_vectors(candidates, "vec_id", "vector")
    threshold = compute_collision_threshold(lines, miss_rate)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_vectors, vectors = map(
            _rescale_vectors,
            to_padded_matrices(query_block["query"], candidate_block["vector"]),
        )
        directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], lines)
        )
        index = CollisionIndex(
            candidate_block["vec_id"].to_numpy(), vectors, directions, threshold
        )
        neighbours = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, query in zip(
                query_block["query_id"].to_pylist(), query_vectors, strict=True
            )
            for vec_id, score in index.search(query, k, query_id)
        ]
        columns = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_pylist(neighbours, pa.schema(columns))

    tiling = Tiling.of(queries.count(), candidates.count(), block_rows)
    neighbours_df = tiling.apply(
        queries, candidates, search_block, "query_id long, vec_id long, score double"
    )
    return top_k_per_query(neighbours_df, k)


def compute_collision_threshold(lines: int, miss_rate: float) -> int:
    """Return the highest threshold whose miss probability at the radius is <= ``miss_rate``."""
    p = math.erf(WINDOW_RADIUS_FACTOR / math.sqrt(2))
    pmf = (math.comb(lines, n) * p**n * (1 - p) ** (lines - n) for n in range(lines))
    return sum(cdf <= miss_rate for cdf in accumulate(pmf))


class CollisionIndex:
    """The sorted projections of one block of vectors. ``verified`` counts exact comparisons."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        directions: np.ndarray,
        threshold: int,
    ):
        self.ids = ids
        self.vectors = vectors
        self.directions = directions
        self.threshold = threshold
        self.verified = 0
        self.lengths = np.sqrt(_sequential_row_sums(vectors * vectors))
        projections = (vectors @ directions / self.lengths[:, None]).T
        order = np.argsort(projections, axis=1)
        # Offset and concatenate the lines into one sorted array, so one search covers them all.
        self.extent = np.linalg.norm(directions, axis=0).max() + 1
        self.origins = np.arange(len(order)) * 3 * self.extent
        self.places = (
            np.take_along_axis(projections, order, 1) + self.origins[:, None]
        ).ravel()
        self.rows = order.ravel()

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> list[tuple[int, float]]:
        """Return the ids and cosine similarities of the ``k`` nearest found, nearest first."""
        query_norm = np.sqrt(_sequential_row_sums(query * query))
        centres = query @ self.directions / query_norm
        starts = ends = self._locate(centres)
        collisions = np.zeros(len(self.ids), np.int64)
        unverified = self.ids != exclude_id
        top_ids = np.zeros(0, np.int64)
        cosines = np.zeros(0)
        radius = INITIAL_RADIUS
        while unverified.any():
            new_starts = self._locate(centres - WINDOW_RADIUS_FACTOR * radius)
            new_ends = self._locate(centres + WINDOW_RADIUS_FACTOR * radius)
            new_spans = map(slice, new_starts + ends, starts + new_ends)
            colliding_rows = np.concatenate([self.rows[span] for span in new_spans])
            collisions += np.bincount(colliding_rows, minlength=len(collisions))
            starts, ends = new_starts, new_ends

            candidates = np.flatnonzero(unverified & (collisions >= self.threshold))
            unverified[candidates] = False
            self.verified += len(candidates)
            dot_products = _sequential_row_sums(self.vectors[candidates] * query)
            top_ids = np.append(top_ids, self.ids[candidates])
            cosines = np.append(
                cosines, dot_products / (self.lengths[candidates] * query_norm)
            )
            top_idx = np.lexsort((top_ids, -cosines))[:k]
            top_ids = top_ids[top_idx]
            cosines = cosines[top_idx]

            kth_distance = (
                math.sqrt(max(2 - 2 * cosines[-1], 0))
                if len(top_ids) == k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * RADIUS_GROWTH, kth_distance)
        return list(zip(top_ids.tolist(), cosines.tolist(), strict=True))

    def _locate(self, projections: np.ndarray) -> list[int]:
        clipped = np.clip(projections, -self.extent, self.extent)
        return np.searchsorted(self.places, clipped + self.origins).tolist()


def _select_nonzero_vectors(
    df: DataFrame, id_alias: str, vector_alias: str
) -> DataFrame:
    finite_df = select_finite_vectors(df, id_alias, vector_alias)
    return materialize_parquet(finite_df.where(f"exists({vector_alias}, x -> x != 0)"))


def _sequential_row_sums(terms: np.ndarray) -> np.ndarray:
    """Sum each row left to right, so equal vectors tie exactly regardless of zero padding."""
    return terms.cumsum(axis=-1)[..., -1]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow when squaring. Cosines are unaffected."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponents)
