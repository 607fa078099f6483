"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debtdrift.llm.inputs import read_table
from debtdrift.llm.pii import segments
from debtdrift.llm.pii.crf import FEATURE_BITS, SemiMarkovCrf
from debtdrift.llm.pii.examples import generate_labelled_sentences
from debtdrift.llm.pii.patterns import find_pattern_spans
from debtdrift.llm.pii.segments import build_candidate_segments
from debtdrift.llm.pii.tagger import SPANS_SCHEMA, fit_tagger, redact, standard_tagger
from debtdrift.llm.queries import personal_data
from tests.llm.corpus import make_text, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = (
    "a _ @ . - + ( é 😀 ٣ 0 1 255 256 1.2 .3 0000 4111 1111 x@y.z +1".split()
    + [" ", "\n"]
)


def find_reference_spans(text: str) -> Iterator[tuple]:
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def detect_pii(text: str) -> list[tuple[str, str]]:
    (spans,) = standard_tagger().find(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=14).map(
        "".join
    )
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == list(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "7", "a@", "+1(", "1 ", "a."])
def test_patterns_handle_long_repetitive_input(unit):
    assert [span.kind for span in find_pattern_spans(unit * 300_000 + "; x@y.z")] == [
        "email"
    ]


def test_decoding_and_marginals_match_brute_force():
    lattice = build_candidate_segments(["Ab 12-3 x", "", "7 Cd"]).lattice
    rng = np.random.default_rng(0)
    model = SemiMarkovCrf(
        rng.normal(0, 0.3, (1 << FEATURE_BITS, 2)), rng.normal(size=(3, 3))
    )
    scores = model.scores(lattice)

    def enumerate_paths(position, last, label):
        if position == last:
            yield model.moves[label, 0], ()
        for segment, next_label in zip(
            *np.nonzero((lattice.starts == position)[:, None] & (scores > -np.inf))
        ):
            for score, rest in enumerate_paths(lattice.ends[segment], last, next_label):
                step_score = (
                    model.moves[label, next_label] + scores[segment, next_label]
                )
                yield step_score + score, ((segment, next_label), *rest)

    best_labels = np.full(len(scores), -1)
    marginals = np.zeros_like(scores)
    for first, last in zip(lattice.firsts, lattice.lasts):
        all_paths = list(enumerate_paths(first, last, 0))
        normalizer = sum(np.exp(score) for score, _ in all_paths)
        for segment, label in max(all_paths)[1]:
            best_labels[segment] = label
        for score, path in all_paths:
            for step in path:
                marginals[step] += np.exp(score) / normalizer
    assert model.decode(lattice).tolist() == best_labels.tolist()
    assert model.expected_counts(lattice, scores)[0] == pytest.approx(marginals)


def test_accuracy_on_unseen_generated_sentences():
    texts, true_spans = zip(*generate_labelled_sentences(1000, seed=1))
    predicted_spans = standard_tagger().find(pa.array(texts))
    no_pattern_indices = [
        n for n, text in enumerate(texts) if not find_pattern_spans(text)
    ]
    assert (
        np.mean(
            [predicted_spans[n] == sorted(true_spans[n]) for n in no_pattern_indices]
        )
        > 0.93
    )


@pytest.mark.parametrize(
    ("before", "kind", "value", "after"),
    [
        ("Yesterday we met Dr. ", "name", "Okonkwo", " in the lobby."),
        ("The report was written by ", "name", "Sarah Lindqvist", " last spring."),
        ("Hello, my name is ", "name", "Tendai Moyo", " and I need help."),
        ("They moved to ", "address", "1420 Alder Grove Avenue", " in the autumn."),
        ("Questions go to ", "mailbox", "pat dot lee at sample dot org", ", please."),
        ("You can reach the desk on ", "telephone", "(415) 555-0134", " until noon."),
        ("Pay to IBAN ", "account", "DE00 1234 5678 9012 3456 78", " this week."),
        ("The form lists ", "ssn", "900-12-3456", " twice."),
        ("The patient was born on ", "birthdate", "14 March 1961", " in a small town."),
    ],
)
def test_detects_entity_boundaries_and_types_in_handwritten_sentences(
    before, kind, value, after
):
    assert detect_pii(before + value + after) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Sales rose 12% to $4,300.50 between 2019 and 2021.",
        "Released on 2024-03-18 under the Apache License, Version 2.0.",
        "The United Nations met in New York. Nothing came of it.",
        "Your tracking number is in order 1234567890123456.",
    ],
)
def test_sentences_without_pii_have_no_spans(text):
    assert detect_pii(text) == []


def test_entity_is_detected_once_at_any_offset_in_long_text():
    text = " ".join(
        f"{make_text(60 + n, n)} call me at 415-555-0134" for n in range(200)
    )
    assert detect_pii(text) == [("telephone", "415-555-0134")] * 200


def test_lattice_size_is_bounded_for_numeric_text():
    lattices = [
        batch.lattice for batch in segments.iter_segment_batches(["1 " * 300] * 250)
    ]
    max_segments = (segments.TOKENS_PER_LATTICE + 300) * (
        segments.MAX_ENTITY_TOKENS + 1
    )
    assert sum(len(lattice.firsts) for lattice in lattices) == 250
    assert max(len(lattice.starts) for lattice in lattices) <= max_segments


def test_spans_are_independent_of_lattice_size(monkeypatch):
    sentences = [text for text, _ in generate_labelled_sentences(60)]
    texts = pa.array([*sentences, " ".join(sentences)])
    expected = standard_tagger().find(texts)
    monkeypatch.setattr(segments, "TOKENS_PER_LATTICE", 50)
    assert standard_tagger().find(texts) == expected and expected[-1]


def test_redaction_changes_only_pii_spans(spark):
    texts = {
        None: None,
        "": "",
        "clean \0 text": "clean \0 text",
        "😀 a@b.cd, 10.0.0.1 or Mrs. Quill": "😀 [EMAIL], [IP] or Mrs. [NAME]",
        "root@10.0.0.1 is 4111 1111 1111 1111": "[EMAIL] is [CARD]",
    }
    schema = "doc_id long, text string, n_chars long"
    docs = table(spark, [(None, text, len(text or "")) for text in texts] * 2, schema)
    expected_df = table(
        spark, [(None, text, len(text or "")) for text in texts.values()] * 2, schema
    )
    redacted_df = redact(docs, standard_tagger())
    assert (
        redacted_df.dtypes == docs.dtypes
        and redacted_df.collect() == expected_df.collect()
    )


def test_tagger_learns_new_entity_type_from_custom_labels(spark):
    rows = [
        (f"badge Z-{n} for {make_text(2, n)}", [("badge", 6, 11)])
        for n in range(100, 400)
    ]
    rows += [(f"room {n}", None) for n in range(100, 200)] + [
        (None, []),
        ("", [("badge", 3, 9)]),
    ]
    tagger = fit_tagger(
        table(spark, rows, f"text string, spans {SPANS_SCHEMA}"), max_rows=300
    )
    assert tagger.find(pa.array(["a badge Z-777 for me", "room 777"])) == [
        [("badge", 8, 13)],
        [],
    ]


def test_sample_document_digests_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = list(find_reference_spans(texts[doc_id]))
        expected = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(expected.encode()).hexdigest()
        assert serialized_spans.startswith(expected)
        assert not serialized_spans or re.search("[0-9]", texts[doc_id])
