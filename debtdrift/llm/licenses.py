"""Detect license notices anywhere in a text, including partially reworded ones.

Templates are grouped by length. Each group scans the text with a sliding window of twice its
length and a stride of a quarter window. Any notice with up to 50% extra words inserted therefore
fits entirely in a window that is not much longer. This gives a lower bound on their Jaccard
similarity, which determines the number of MinHash bands needed to retrieve the template with high
probability. Candidates are then verified by an exact count of template shingles in the window.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debtdrift.llm.inputs import select_id_and_text
from debtdrift.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate
from debtdrift.llm.words import (
    Ragged,
    sizes_to_offsets,
    compute_minhash_signatures,
    build_ranges,
    compute_shingle_hashes,
    tokenize,
    rebatch_by_text_size,
)

SHINGLE_WORDS = 3
BAND_ROWS = 2
# The index is shipped to every task, so the number of templates is capped.
MAX_TEMPLATES = 5000

_WINDOWS_PER_BATCH = 2048
_FILTER_SHIFT = np.uint64(64 - 22)
_MATCH_SCHEMA = (
    "struct<license: string, first_word: long, end_word: long, containment: double>"
)


class LicenseMatch(NamedTuple):
    license: str
    first_word: int
    end_word: int
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and their ``matches`` for each row.

    A match is a zero-based, end-exclusive word span that contains at least the fraction
    ``containment`` of a template's shingles, ignoring case and punctuation. Each match is missed
    with probability at most ``miss_rate``. When matches mostly overlap, the one that matches more
    words is kept, with ties broken by license name.

    Null and empty texts have no matches. Null ids and duplicate rows pass through unchanged,
    other columns are ignored, and empty input yields empty output. No shuffle is required.
    """
    index = TemplateIndex(templates, containment, miss_rate)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field_types = (pa.string(), pa.int64(), pa.int64(), pa.float64())
        match_type = pa.struct(
            list(zip(LicenseMatch._fields, field_types, strict=True))
        )
        for batch in rebatch_by_text_size(batches):
            matches = pa.array(index.matches(batch["text"]), pa.list_(match_type))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    return (
        select_id_and_text(docs)
        .mapInArrow(scan_batches, f"doc_id long, matches array<{_MATCH_SCHEMA}>")
        .selectExpr(
            "doc_id",
            "sort_array(array_distinct(matches.license)) as licenses",
            "matches",
        )
    )


class WindowBandIndex:
    """MinHash LSH index of the templates that share a window size, measured in shingles."""

    def __init__(
        self,
        window: int,
        shingle_sets: dict[int, set[int]],
        containment: float,
        miss_rate: float,
    ):
        self.window, self.stride = window, window // 4
        min_size = min(map(len, shingle_sets.values()))
        self.least_shared = next(
            n for n in range(1, min_size + 1) if n / min_size >= containment
        )
        self.least_jaccard = (
            containment * min_size / (window + (1 - containment) * min_size)
        )
        self.bands = math.ceil(math.log(miss_rate, 1 - self.least_jaccard**BAND_ROWS))

        hashes = np.array(
            [h for shingles in shingle_sets.values() for h in shingles], np.uint64
        )
        offsets = sizes_to_offsets(list(map(len, shingle_sets.values())))
        self.shingles = np.unique(hashes)
        keys = self._band_keys(Ragged(hashes, offsets))
        order = np.argsort(keys)
        self.keys, self.templates = (
            keys[order],
            np.repeat(list(shingle_sets), self.bands)[order],
        )

    def retrieve(
        self, shingles: Ragged, known_idx: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start, end, template index) per window and template sharing a band.

        ``known_idx`` holds the indices of all shingles that may occur in a template. Windows with
        too few shingles from this index's templates cannot match, so their MinHash is skipped.
        """
        known_idx = known_idx[np.isin(shingles.values[known_idx], self.shingles)]
        known_per_text = np.diff(np.searchsorted(known_idx, shingles.bounds))
        candidate_idx = np.flatnonzero(known_per_text >= self.least_shared)
        grid = build_ranges(
            np.zeros_like(candidate_idx),
            -(-shingles.sizes[candidate_idx] // self.stride),
        )
        text_idx = candidate_idx[grid.owners()]
        starts = shingles.bounds[text_idx] + grid.values * self.stride
        ends = np.minimum(starts + self.window, shingles.bounds[text_idx + 1])
        shared_counts = np.searchsorted(known_idx, ends) - np.searchsorted(
            known_idx, starts
        )
        windows = np.stack([text_idx, starts, ends], axis=1)[
            shared_counts >= self.least_shared
        ]

        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            positions = build_ranges(batch[:, 1], batch[:, 2] - batch[:, 1])
            keys = self._band_keys(
                Ragged(shingles.values[positions.values], positions.bounds)
            )
            hit_starts = np.searchsorted(self.keys, keys)
            hits = build_ranges(
                hit_starts, np.searchsorted(self.keys, keys, "right") - hit_starts
            )
            pairs = np.unique(
                hits.owners() // self.bands << 32 | self.templates[hits.values]
            )
            yield from np.column_stack(
                [batch[pairs >> 32], pairs & 0xFFFFFFFF]
            ).tolist()

    def _band_keys(self, shingles: Ragged) -> np.ndarray:
        """Pack each band's two 32-bit hashes into one 64-bit key, in row-major order."""
        return (
            compute_minhash_signatures(shingles, self.bands * BAND_ROWS)
            .view(np.uint64)
            .ravel()
        )


class TemplateIndex:
    """Shingle index for matching license templates against texts."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], containment: float, miss_rate: float
    ):
        if not 0 < len(templates) <= MAX_TEMPLATES or not 0 < containment <= 1:
            raise ValueError(
                f"give 1 to {MAX_TEMPLATES} templates and a containment in (0, 1]"
            )
        texts = pa.array([template.text for template in templates], pa.string())
        if tokenize(texts, keep_signs=False)[0].sizes.min() < SHINGLE_WORDS:
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        shingles = compute_shingle_hashes(texts, SHINGLE_WORDS, keep_signs=False)
        self.containment = containment
        self.licenses = [template.license for template in templates]
        self.shingle_sets = [
            set(shingles.row(i).tolist()) for i in range(len(templates))
        ]
        self.filter_bits = np.unique(shingles.values >> _FILTER_SHIFT)

        by_window = {}
        for template_idx, size in enumerate(shingles.sizes.tolist()):
            window = 2 << max(size - 1, 1).bit_length()
            by_window.setdefault(window, {})[template_idx] = self.shingle_sets[
                template_idx
            ]
        self.scales = [
            WindowBandIndex(*item, containment, miss_rate) for item in by_window.items()
        ]

    def matches(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        shingles = compute_shingle_hashes(texts, SHINGLE_WORDS, keep_signs=False)
        is_known = np.isin(
            shingles.values >> _FILTER_SHIFT, self.filter_bits, kind="table"
        )
        known_idx = np.flatnonzero(is_known)
        verified = [set() for _ in range(len(texts))]
        for band_index in self.scales:
            for text_idx, start, end, template_idx in band_index.retrieve(
                shingles, known_idx
            ):
                window = shingles.values[start:end].tolist()
                expected = self.shingle_sets[template_idx]
                shared = expected.intersection(window)
                if (containment := len(shared) / len(expected)) >= self.containment:
                    first, last = _find_minimal_covering_span(window, shared)
                    offset = start - int(shingles.bounds[text_idx])
                    word_span = (offset + first, offset + last + SHINGLE_WORDS)
                    match = LicenseMatch(
                        self.licenses[template_idx], *word_span, containment
                    )
                    verified[text_idx].add((-len(shared) * containment, match))
        return [
            _drop_overlapping_matches(match for _, match in sorted(scored))
            for scored in verified
        ]


def _find_minimal_covering_span(window: list[int], shared: set[int]) -> tuple[int, int]:
    """Return the first and last index of the earliest minimal span with every shared shingle."""
    last_seen = {}
    for position, shingle in enumerate(window):
        if shingle in shared and len(last_seen) < len(shared):
            last_seen[shingle] = position
    return min(last_seen.values()), max(last_seen.values())


def _drop_overlapping_matches(
    ranked_matches: Iterable[LicenseMatch],
) -> list[LicenseMatch]:
    selected, covered = [], set()
    for match in ranked_matches:
        word_span = range(match.first_word, match.end_word)
        if 2 * len(covered.intersection(word_span)) < len(word_span):
            selected.append(match)
            covered.update(word_span)
    return sorted(selected, key=lambda match: match.first_word)
