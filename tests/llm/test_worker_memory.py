"""Tests for Python worker memory usage during and after a batch. All texts are synthetic."""

import mmap
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from debtdrift.llm import words
from debtdrift.llm.pii.tagger import standard_tagger
from debtdrift.llm.tokens import Tokenizer
from tests.llm.corpus import make_text


def measure_peak_memory(func, texts: pa.Array) -> tuple:
    func(texts[:1])
    tracemalloc.start()
    try:
        return func(texts), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_encoding_peak_memory_is_proportional_to_output_size():
    tokenizer = Tokenizer()
    text = "the cat sat on a mat " * 200
    tokens, peak_bytes = measure_peak_memory(tokenizer.encode, pa.array([text] * 3000))
    expected = [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
    assert (tokens.values.reshape(3000, -1) == expected).all()
    assert peak_bytes < 4 * tokens.values.nbytes


@pytest.mark.parametrize("slice_bytes", [1, 50, 1000])
def test_encoding_is_independent_of_slice_size_and_chunking(monkeypatch, slice_bytes):
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    chunks = [
        ["", ""],
        [],
        [make_text(n, n % 3) for n in range(30)],
        [" é😀  it's\n", "", "end ", ""],
    ]
    tokenizer = Tokenizer()
    texts = pa.chunked_array(chunks, pa.string())
    assert tokenizer.encode(texts).to_arrow().to_pylist() == [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts.to_pylist()
    ]


def test_tagger_does_not_copy_input_batch():
    texts = pa.array([f"{'onwards ' * 20_000}call me at 415-555-0134"] * 60)
    spans, peak_bytes = measure_peak_memory(standard_tagger().find, texts)
    assert spans == [[("telephone", 160_011, 160_023)]] * 60
    assert peak_bytes < texts.nbytes / 2


def test_freed_memory_is_released_to_os_after_batch():
    for _ in words.rebatch_by_text_size([pa.record_batch({"text": ["one text"]})]):
        blocks = [bytes([1]) * 50_000 for _ in range(2000)]
        rss_during_batch = resident_bytes()
        # Retain a few blocks to fragment the heap so it cannot shrink automatically.
        blocks = blocks[::-100]
    assert resident_bytes() < rss_during_batch - 80_000_000
