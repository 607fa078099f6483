"""Executor-side steps of the Jaccard join: sketching, Bayesian pruning and verification.

A *tile* holds two blocks of documents, ``low`` and ``high``, and covers all pairs with one
document from each. If both are the same block, it covers the pairs within that block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from debtdrift.llm.words import (
    Ragged,
    sizes_to_offsets,
    compute_minhash_signatures,
    build_ranges,
    compute_shingle_hashes,
    rebatch_by_text_size,
)

HASHES_PER_ROUND = 32

_ROWS_PER_CHUNK = 64
_SHINGLES_PER_MATMUL = 2048


class SimilarityConfig:
    """Similarity threshold and false-negative bounds for the Jaccard join.

    A pair exactly at ``threshold`` shares no band with probability at most ``miss_rate``. A pair
    is pruned once its posterior probability of reaching the threshold is below ``tolerance``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_rate: float = 1e-6,
        tolerance: float = 1e-7,
    ):
        if not 0 < threshold < 1:
            raise ValueError("threshold must lie strictly between 0 and 1")
        self.threshold = threshold
        self.shingle_words = shingle_words
        # Use the widest band in which a pair at the threshold collides at least 25% of the time.
        self.band_rows = min(max(int(math.log(0.25, threshold)), 1), 16)
        self.bands = math.ceil(math.log(miss_rate, 1 - threshold**self.band_rows))
        num_rounds = math.ceil(self.bands * self.band_rows / HASHES_PER_ROUND)
        self.least_matches = [
            least_matches((round_idx + 1) * HASHES_PER_ROUND, threshold, tolerance)
            for round_idx in range(num_rounds)
        ]


def least_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the minimum MinHash matches out of ``num_hashes`` for a pair to survive pruning.

    With a uniform prior, m matches give the similarity a Beta(m + 1, num_hashes - m + 1) posterior.
    Its mass above the threshold is the probability of at most m successes in num_hashes + 1 trials.
    """
    trials = num_hashes + 1
    probabilities = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(threshold)
            + (trials - m) * math.log1p(-threshold)
        )
        for m in range(trials)
    )
    return next(
        (m for m, mass in enumerate(accumulate(probabilities)) if mass >= tolerance),
        num_hashes,
    )


def sketch(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Add each text's set of ``shingles``, and its ``size``, ``fingerprint`` and ``signature``."""
    for batch in rebatch_by_text_size(batches):
        shingle_hashes = compute_shingle_hashes(
            batch["text"], similarity.shingle_words, keep_signs=True
        )
        shingle_sets = [
            _sorted_unique(shingle_hashes.row(row)) for row in range(len(batch))
        ]
        shingles = Ragged(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets(list(map(len, shingle_sets))),
        )
        minhashes = compute_minhash_signatures(
            shingles, len(similarity.least_matches) * HASHES_PER_ROUND
        )
        # One well-mixed byte per MinHash value is enough: a collision only delays pruning.
        signatures = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
        sketch_columns = {
            "shingles": shingles.to_arrow(),
            "size": shingles.sizes,
            "fingerprint": [
                xxh3_128_digest(shingle_set.tobytes()) for shingle_set in shingle_sets
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }
        yield pa.record_batch(
            {c: sketch_columns[c] if c in sketch_columns else batch[c] for c in columns}
        )


def connect_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges ``(a, b)`` connecting all unpruned pairs, with fewer edges than tile rows."""
    tile = tile.sort_by("doc_id")
    signatures = _decode_signatures(tile)
    roots = np.arange(len(tile))
    for left, right in _iter_size_filtered_pairs(tile, similarity.threshold):
        disconnected = roots[left] != roots[right]
        roots = _merge_components(
            roots,
            *prune_candidate_pairs(
                signatures, left[disconnected], right[disconnected], similarity
            ),
        )
    ids = tile["doc_id"].to_numpy()
    is_non_root = ids != ids[roots]
    return pa.table({"a": ids[roots][is_non_root], "b": ids[is_non_root]})


def count_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count ``links`` per linked document in the tile; ``root`` is its component's smallest id."""
    tile = tile.sort_by("doc_id")
    signatures = _decode_signatures(tile)
    candidate_pairs = [
        np.stack(prune_candidate_pairs(signatures, left, right, similarity))
        for left, right in _iter_size_filtered_pairs(tile, similarity.threshold)
    ]
    left, right = similar_pairs(
        tile, np.concatenate(candidate_pairs, axis=1), similarity.threshold
    )

    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = _merge_components(np.arange(len(tile)), left, right)
    is_linked = link_counts > 0
    return pa.table(
        {
            "doc_id": ids[is_linked],
            "root": ids[roots][is_linked],
            "links": link_counts[is_linked],
        }
    )


def most_typical(block: pa.Table) -> pa.Table:
    """Return the row with the block's most frequent MinHash values, breaking ties by lowest id."""
    block = block.sort_by("doc_id")
    signatures = _decode_signatures(block)
    bins = signatures + 256 * np.arange(signatures.shape[1])
    return block.take([np.bincount(bins.ravel())[bins].sum(axis=1).argmax()])


def plausible_pairs(
    tile: pa.Table, pairs: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the row pairs that survive Bayesian pruning."""
    return np.stack(prune_candidate_pairs(_decode_signatures(tile), *pairs, similarity))


def similar_pairs(tile: pa.Table, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Return the row pairs whose exact Jaccard similarity is at least ``threshold``."""
    shingles = Ragged.of(tile["shingles"].combine_chunks())
    overlaps = _count_shared_shingles(shingles, pairs)
    return pairs[
        :, overlaps / (shingles.sizes[pairs].sum(axis=0) - overlaps) >= threshold
    ]


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in rounds, keeping the row pairs with enough matches after each round."""
    matches = np.zeros(len(left), np.int64)
    for round_idx, min_matches in enumerate(similarity.least_matches):
        if not len(left):
            break
        hashes = signatures[
            :, round_idx * HASHES_PER_ROUND : (round_idx + 1) * HASHES_PER_ROUND
        ]
        matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.uint8)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _decode_signatures(tile: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )


def _iter_size_filtered_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the tile's pairs in chunks, skipping those with a set size ratio below ``threshold``."""
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    rows = np.arange(len(tile))
    for start in range(0, len(tile), _ROWS_PER_CHUNK):
        chunk = rows[start : start + _ROWS_PER_CHUNK, None]
        is_similar_size = (
            np.minimum(sizes[chunk], sizes) / np.maximum(sizes[chunk], sizes)
            >= threshold
        )
        left, right = np.nonzero(
            is_similar_size
            & (chunk < rows)
            & (is_single_block | (blocks[chunk] != blocks))
        )
        yield left + start, right


def _count_shared_shingles(shingles: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact intersection size using document-by-shingle matrix products."""
    doc_indices, pair_indices = np.unique(pairs, return_inverse=True)
    shingle_positions = build_ranges(
        shingles.bounds[doc_indices], shingles.sizes[doc_indices]
    )
    _, shingle_ids, doc_frequencies = np.unique(
        shingles.values[shingle_positions.values],
        return_inverse=True,
        return_counts=True,
    )
    is_shared = doc_frequencies > 1
    rows = shingle_positions.owners()[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((len(doc_indices), len(doc_indices)))
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_MATMUL)
    entries_by_chunk = Ragged(
        np.argsort(chunk_ids, kind="stable"), sizes_to_offsets(np.bincount(chunk_ids))
    )
    for entries in map(entries_by_chunk.row, range(len(entries_by_chunk.sizes))):
        incidence_matrix = np.zeros(
            (len(doc_indices), _SHINGLES_PER_MATMUL), np.float32
        )
        incidence_matrix[rows[entries], columns[entries]] = 1
        overlaps += incidence_matrix @ incidence_matrix.T
    return overlaps[tuple(pair_indices.reshape(pairs.shape))]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge pairs with union-find and return the smallest row index in each row's component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
