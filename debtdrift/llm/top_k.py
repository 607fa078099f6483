"""Exact top-k search by integer inner product, using distributed histogram selection.

Each query starts with a range covering all of its scores. Each pass scores every candidate and
aggregates a histogram of that range across tasks. The bin containing the k-th highest score
becomes the next range, until it narrows to a single value. A final pass selects the candidates at
or above that threshold. The full score matrix is recomputed on every pass and is never stored,
sorted or shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.vectors import (
    Tiling,
    top_k_per_query,
    select_finite_vectors,
    to_padded_matrices,
)
from debtdrift.sources.scratch import materialize_parquet

_QUERIES_PER_MATMUL = 64
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**61
_NO_CANDIDATE_SCORE = -(2**62)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 1.0,
    bins: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(scale * x), and the score is the inner product of the quantized vectors. Ties are broken
    by the smaller id. Self-matches are excluded, and all candidates are returned if there are
    fewer than ``k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is. Raises
    ``ValueError`` if the norms are so large that a score might not fit in 62 bits. ``bins`` and
    ``block_rows`` do not affect the result.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    queries, query_count, max_query_norm = _quantize_vectors(
        queries, "query_id", "query", scale
    )
    candidates, candidate_count, max_candidate_norm = _quantize_vectors(
        candidates, "vec_id", "vector", scale
    )
    if not max_query_norm * max_candidate_norm < _MAX_SCORE:
        raise ValueError("scores might overflow; lower the scale")
    bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
    tiling = Tiling.of(query_count, candidate_count, block_rows)

    # Invariant: [low, low + span) contains ``wanted`` of the top k scores, including the k-th.
    span = 2 * bound + 1
    ranges = queries.selectExpr("*", f"{-bound}L as low", f"{k}L as wanted")
    while span > 1:
        step = -(-span // bins)
        count_fn = partial(_compute_score_histograms, bound=bound, span=span, step=step)
        counts = tiling.apply(
            ranges, candidates, count_fn, "query_id long, bin long, scores long"
        )
        ranges = materialize_parquet(_narrow_score_ranges(ranges, counts, step))
        span = step

    select_fn = partial(_select_top_candidates, bound=bound)
    matches = tiling.apply(
        ranges, candidates, select_fn, "query_id long, vec_id long, score long"
    )
    return top_k_per_query(matches, k)


def _quantize_vectors(
    df: DataFrame, id_alias: str, vector_alias: str, scale: float
) -> tuple[DataFrame, int, float]:
    """Quantize and materialize the vectors, returning them with their count and maximum L2 norm."""
    quantized = F.transform(
        vector_alias, lambda x: F.floor(x * float(scale)).cast("double")
    )
    vectors = materialize_parquet(
        select_finite_vectors(df, id_alias, vector_alias).withColumn(
            vector_alias, quantized
        )
    )
    norm_expr = f"sqrt(aggregate({vector_alias}, 0D, (total, x) -> total + x * x))"
    return (
        vectors,
        *vectors.selectExpr("count(*)", f"ifnull(max({norm_expr}), 0D)").first(),
    )


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, step: int) -> DataFrame:
    """Narrow each query's range to the lowest bin that still contains a top-k score."""
    count_above = (
        "sum(scores) over (partition by query_id order by bin desc) - scores as above"
    )
    histograms = (
        counts.groupBy("query_id", "bin")
        .agg(F.expr("sum(scores) as scores"))
        .selectExpr("query_id", "bin", count_above)
        .groupBy("query_id")
        .agg(F.expr("collect_list(struct(bin, above)) as bins"))
    )
    return (
        ranges.join(histograms, "query_id")
        .withColumn(
            "last", F.expr("array_min(filter(bins, each -> each.above < wanted))")
        )
        .selectExpr(
            "query_id",
            "query",
            f"low + last.bin * {step}L as low",
            "wanted - last.above as wanted",
        )
    )


def _iter_score_chunks(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, ``low``, ``wanted`` and score matrix for each chunk of queries."""
    left, right = to_padded_matrices(queries["query"], candidates["vector"])
    if bound >= _MAX_EXACT_DOUBLE_INT:
        left = left.astype(np.int64)
        right = right.astype(np.int64)
    ids, low, wanted = (
        queries[name].to_numpy() for name in ("query_id", "low", "wanted")
    )
    candidate_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(ids), _QUERIES_PER_MATMUL):
        chunk = slice(start, start + _QUERIES_PER_MATMUL)
        scores = (left[chunk] @ right.T).astype(np.int64)
        scores[ids[chunk, None] == candidate_ids] = _NO_CANDIDATE_SCORE
        yield ids[chunk], low[chunk, None], wanted[chunk, None], scores


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, bound: int, span: int, step: int
) -> pa.Table:
    """Count a tile's scores per query and bin, pruning bins too low to hold a top-k score."""
    bins = -(-span // step)
    parts = [np.zeros((3, 0), np.int64)]
    for ids, low, wanted, scores in _iter_score_chunks(queries, candidates, bound):
        scores -= low
        flat_bins = scores // step + np.arange(len(ids))[:, None] * bins
        counts = np.bincount(
            flat_bins[(scores >= 0) & (scores < span)], minlength=len(ids) * bins
        )
        counts = counts.reshape(len(ids), bins)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, columns = np.nonzero((counts > 0) & (count_above < wanted))
        parts.append(np.stack([ids[rows], columns, counts[rows, columns]]))
    return pa.table(
        list(np.concatenate(parts, axis=1)), names=["query_id", "bin", "scores"]
    )


def _select_top_candidates(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> pa.Table:
    """Select candidates above the k-th score, plus up to ``wanted`` ties in ascending id order."""
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    parts = [np.zeros((3, 0), np.int64)]
    for ids, low, wanted, scores in _iter_score_chunks(queries, candidates, bound):
        rows, columns = np.nonzero(scores >= low)
        top_scores = scores[rows, columns]
        is_tie = top_scores == low[rows, 0]
        ties_before = np.cumsum(is_tie) - is_tie
        keep = ~is_tie | (
            ties_before - ties_before[np.searchsorted(rows, rows)] < wanted[rows, 0]
        )
        parts.append(np.stack([ids[rows], candidate_ids[columns], top_scores])[:, keep])
    return pa.table(
        list(np.concatenate(parts, axis=1)), names=["query_id", "vec_id", "score"]
    )
