"""Vectorized tokenization, shingling and MinHash for batches of text on executors."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Text is processed in slices of this size to bound task memory and stay CPU cache-friendly.
SLICE_BYTES = 1 << 20

_VALUES_PER_COPY = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


class Ragged(NamedTuple):
    """A ragged array in which row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        """Gather the given rows in order, copying in chunks to keep the index array small."""
        starts = self.bounds[rows]
        sizes = self.sizes[rows]
        offsets = sizes_to_offsets(sizes)
        values = np.empty(offsets[-1], self.values.dtype)
        chunk_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _VALUES_PER_COPY)
        )
        for start, end in pairwise([*chunk_starts, len(rows)]):
            indices = build_ranges(starts[start:end], sizes[start:end])
            values[offsets[start] : offsets[end]] = self.values[indices.values]
        return Ragged(values, offsets)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return one row of ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            sizes_to_offsets(sizes)[:-1] // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators back to the OS.

    Neither allocator reuses the other's free memory, and Python workers are reused across stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def tokenize(texts: pa.Array, *, keep_signs: bool) -> tuple[Ragged, pa.Array]:
    """Split texts into lowercase words and return each text's word indices and the vocabulary.

    Splits on whitespace and, unless ``keep_signs`` is set, on all non-alphanumeric characters.
    """
    texts = pc.utf8_lower(texts.fill_null(""))
    if keep_signs:
        texts = pc.replace_substring_regex(texts, r"\x85|[^\PZ ]", " ")
    else:
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        validity, offsets, data = texts.buffers()
        normalized = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACES))
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalized]
        )
    # Arrow's Unicode whitespace splitter sometimes misses a space at the very end of an array.
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    blanks = np.flatnonzero(word_ids == encoded.dictionary.index("").as_py())
    row_offsets = parts.offsets.to_numpy()
    words = Ragged(
        np.delete(word_ids, blanks), row_offsets - np.searchsorted(blanks, row_offsets)
    )
    return words, encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int, *, keep_signs: bool
) -> Ragged:
    """Compute a 64-bit hash for each shingle of ``shingle_size`` words, in text order.

    A shorter text, even an empty one, produces a single shingle covering all of its words.
    """
    words, vocabulary = tokenize(texts, keep_signs=keep_signs)
    padded_sizes = np.maximum(words.sizes, shingle_size)
    starts = sizes_to_offsets(padded_sizes)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[build_ranges(starts[:-1], words.sizes).values] = hash_strings(vocabulary)[
        words.values
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    indices = build_ranges(starts[:-1], padded_sizes - shingle_size + 1)
    return Ragged(hashes[indices.values], indices.bounds)


def compute_minhash_signatures(shingles: Ragged, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` 32-bit MinHash values per row. Every row must be non-empty."""
    values = shingles.values.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((num_hashes, len(shingles.bounds) - 1), np.uint32)
    for seed in range(num_hashes):
        multiplier = np.uint32(xxh3_64_intdigest(b"permutation", seed) >> 32 | 1)
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, shingles.bounds[:-1], out=signatures[seed])
    return np.ascontiguousarray(signatures.T)
