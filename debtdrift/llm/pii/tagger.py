"""PII tagging and redaction for full documents, using validated patterns and a semi-Markov CRF.

Pattern matches are treated as fixed segments. In the remaining text, the CRF predicts boundaries
and entity types for names, street addresses, spelled-out email addresses, local phone numbers,
account numbers, social security numbers and birth dates. Its cues target Latin-script text.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.inputs import readable
from debtdrift.llm.pii.crf import Lattice, SemiMarkovCrf
from debtdrift.llm.pii.examples import generate_labelled_sentences
from debtdrift.llm.pii.patterns import Span, find_pattern_spans
from debtdrift.llm.pii.segments import (
    MASK_CHAR,
    CUE_WORDS,
    build_candidate_segments,
    iter_segment_batches,
)
from debtdrift.llm.words import release_unused_memory

Example = tuple[str, Sequence[Span]]

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Every entity comes with one of these triggers, so text far from any trigger can be skipped.
_TRIGGER_PATTERN = re.compile(
    r"[0-9]+|@|[(\[](?:at|AT)[)\]]| (?:dot|DOT) |[a-zß-ÿ,:] [A-ZÀ-Þ][a-zß-ÿ.]"
    rf"|(?:{'|'.join(CUE_WORDS['title'].title().split())})\. "
)
# Text is decoded in overlapping windows. An entity belongs to the window whose core chunk contains its start.
_CORE, _LEAD, _TAIL = 384, 64, 160
_EXAMPLES_PER_BATCH = 100


class Tagger(NamedTuple):
    """A fitted, fixed-size semi-Markov CRF and the entity types its labels map to."""

    kinds: list[str]
    model: SemiMarkovCrf

    @classmethod
    def fit(cls, examples: Iterable[Example], epochs: int = 3) -> "Tagger":
        """Train on short texts with labelled spans, skipping spans that are not candidates."""
        examples = list(examples)
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        if not kinds:
            raise ValueError("the examples have no spans to learn from")
        batches = [
            _build_gold_paths(batch, kinds)
            for batch in _batched(examples, _EXAMPLES_PER_BATCH)
        ]
        return cls(kinds, SemiMarkovCrf.fit(batches, len(kinds), epochs))

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern spans, then its model spans, both ordered by kind and start."""
        has_trigger = pc.match_substring_regex(
            texts, _TRIGGER_PATTERN.pattern
        ).fill_null(False)
        pattern_spans = [[] for _ in range(len(texts))]
        model_spans = {}

        def iter_masked_texts() -> Iterator[tuple[int, str]]:
            for row in np.flatnonzero(has_trigger):
                text = texts[row].as_py()
                pattern_spans[row] = find_pattern_spans(text)
                yield row, replace_spans(
                    text, pattern_spans[row], lambda s: MASK_CHAR * (s.end - s.start)
                )

        for row, span in self._decode(iter_masked_texts()):
            row_spans = model_spans.setdefault(row, [])
            if not row_spans or row_spans[-1].end <= span.start:
                row_spans.append(span)
        release_unused_memory()
        return [
            spans + sorted(model_spans.get(row, ()))
            for row, spans in enumerate(pattern_spans)
        ]

    def _decode(self, texts: Iterable[tuple[int, str]]) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` per entity in text order, holding one text in memory at a time."""
        windows = []

        def iter_windows() -> Iterator[str]:
            for row, text in texts:
                for chunk_start in _find_chunks_near_triggers(text):
                    window_start = max(chunk_start - _LEAD, 0)
                    windows.append((row, window_start, chunk_start))
                    yield text[window_start : chunk_start + _CORE + _TAIL]

        for lattice, *locations in iter_segment_batches(iter_windows()):
            labels = self.model.decode(lattice)
            entities = np.stack([*locations, labels])[:, labels > 0]
            for window_index, start, end, label in sorted(entities.T.tolist()):
                row, window_start, chunk_start = windows[window_index]
                if chunk_start <= window_start + start < chunk_start + _CORE:
                    yield row, Span(
                        self.kinds[label - 1], window_start + start, window_start + end
                    )


@cache
def standard_tagger() -> Tagger:
    """Return the default tagger, trained in seconds on synthetic sentences with no manual labels."""
    return Tagger.fit(generate_labelled_sentences(4000))


def fit_tagger(
    labelled_df: DataFrame, *, max_rows: int = 20_000, epochs: int = 3
) -> Tagger:
    """Train a tagger on sentences in ``labelled_df(text, spans)``, with spans in `SPANS_SCHEMA`.

    At most ``max_rows`` rows are sampled by hash. Null spans are treated as an empty array.
    """
    valid_df = labelled_df.where("text is not null").selectExpr(
        "text", f"cast(spans as {SPANS_SCHEMA}) as spans"
    )
    sample = valid_df.orderBy(F.xxhash64("text", "spans")).take(max_rows)
    return Tagger.fit(
        ((text, [Span(*s) for s in spans or ()]) for text, spans in sample), epochs
    )


def find_pii_spans(tagger: Tagger, text: Column) -> Column:
    """Return all PII spans in `Tagger.find` order. Null or empty text yields an empty array.

    Pattern spans of different kinds may overlap. Model spans never overlap any other span.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(tagger.find(texts), pa.list_(span_type))

    return find_spans(readable(text))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Null texts and texts without spans are unchanged. If present, ``n_chars`` is updated to the
    length of the redacted text. All other columns and duplicate rows are preserved.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        """Redact texts, returning null for unchanged ones to avoid sending them back to the JVM."""
        redacted_texts = (
            (
                replace_spans(text.as_py(), spans, lambda s: f"[{s.kind.upper()}]")
                if spans
                else None
            )
            for text, spans in zip(texts, tagger.find(texts), strict=True)
        )
        return pa.array(redacted_texts, pa.string())

    new_text = redact_texts(readable(F.col("text")))
    updated_columns = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        new_length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.coalesce(new_length, "n_chars")
    return docs.withColumns(updated_columns)


def replace_spans(
    text: str, spans: Iterable[Span], replacement_fn: Callable[[Span], str]
) -> str:
    """Replace each span, trimming overlaps in favour of the earlier span, then the longer one."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            parts += [
                text[cursor:start],
                replacement_fn(Span(kind, max(start, cursor), end)),
            ]
            cursor = end
    return "".join([*parts, text[cursor:]])


def _batched(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _find_chunks_near_triggers(text: str) -> list[int]:
    """Return the start offsets of the chunks in which an entity could begin."""
    chunk_indices = set()
    for trigger in _TRIGGER_PATTERN.finditer(text):
        chunk_indices.update(
            range(max(trigger.start() - _LEAD, 0) // _CORE, trigger.end() // _CORE + 1)
        )
    return [index * _CORE for index in sorted(chunk_indices)]


def _build_gold_paths(
    examples: Sequence[Example], kinds: list[str]
) -> tuple[Lattice, np.ndarray]:
    lattice, text_indices, starts, ends = build_candidate_segments(
        [text for text, _ in examples]
    )
    gold_labels = np.where(lattice.is_entity, -1, 0)
    for text_index, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            in_span = (text_indices == text_index) & (starts >= start) & (ends <= end)
            is_exact_match = (
                in_span & lattice.is_entity & (starts == start) & (ends == end)
            )
            is_span_token = in_span & ~lattice.is_entity
            if is_exact_match.any() and (gold_labels[is_span_token] == 0).all():
                gold_labels[is_span_token], gold_labels[is_exact_match] = (
                    -1,
                    kinds.index(kind) + 1,
                )
    return lattice, gold_labels
