"""Byte-level BPE tokenization using a published vocabulary file."""

import base64
import os
import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from debtdrift.llm.words import (
    Ragged,
    sizes_to_offsets,
    release_unused_memory,
    rebatch_by_text_size,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies use to split text before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The lookahead above overflows the regex engine's stack on a million spaces, so long whitespace
# runs are split off first, at the same boundaries. Unlike Python, that engine does not treat the
# ASCII separator characters as whitespace.
_LONG_WHITESPACE_MIN_CHARS = 10_000
_SPACE = r"[^\S\x1c-\x1f]"
_NO_SPACE = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_MIN_CHARS},}})(?!{_NO_SPACE})"
)


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` rank file, by default from ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, path.read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(self.ranks.values()) + 1

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return self._cutting_by(SPLIT_PATTERN)

    @cached_property
    def _gap_encoding(self) -> tiktoken.Encoding:
        return self._cutting_by(r"\s+")

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.end_of_text, np.int32)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    def words(self) -> frozenset[str]:
        """Return lowercase words of four or more letters that are common enough to be one token."""
        whole_words = filter(re.compile(rb" [a-z]{4,}").fullmatch, self.ranks)
        return frozenset(word[1:].decode() for word in whole_words)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Tokenize each text and append `end_of_text`, encoding each distinct word only once.

        Word offsets use many times the memory of the text itself, so it is encoded in batches.
        """
        word_batches, vocabulary = _dictionary_encode_words(texts)
        release_unused_memory()
        word_tokens = self._encode_each(vocabulary)
        token_counts = word_tokens.sizes
        total_tokens = sum(
            token_counts[words.values].sum() for words in word_batches
        ) + len(texts)
        tokens = np.empty(total_tokens, word_tokens.values.dtype)
        offsets = [0]
        for words in word_batches:
            batch_tokens = word_tokens.take(words.values)
            start = offsets[-1]
            ends = batch_tokens.bounds[words.bounds[1:]]
            offsets += (start + ends + np.arange(len(ends)) + 1).tolist()
            tokens[start : offsets[-1]] = np.insert(
                batch_tokens.values, ends, self.end_of_text
            )
        return Ragged(tokens, np.array(offsets))

    def _encode_each(self, words: pa.Array) -> Ragged:
        """Return the tokens of each word.

        Adjacent words that the pattern would split anyway are encoded in one call, then separated
        by byte offset.
        """
        content = words.buffers()[2].to_pybytes()
        starts = sizes_to_offsets(pc.binary_length(words).to_numpy())
        chunk_offsets = starts[
            ~_find_safe_split_points(np.frombuffer(content, np.int8)[: starts[-1]])[
                starts
            ]
        ]
        has_long_words = (np.diff(starts) >= _LONG_WHITESPACE_MIN_CHARS).any()
        encode_fn = (
            self._encode_around_gaps
            if has_long_words
            else self.encoding.encode_ordinary
        )
        token_buffer = array("i")
        for start, end in pairwise(chunk_offsets.tolist()):
            token_buffer.fromlist(encode_fn(content[start:end].decode()))
        tokens = np.asarray(token_buffer)
        return Ragged(
            tokens, np.searchsorted(sizes_to_offsets(self._token_bytes[tokens]), starts)
        )

    def _encode_around_gaps(self, text: str) -> list[int]:
        tokens = []
        for i, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            tokens += (self._gap_encoding if i % 2 else self.encoding).encode_ordinary(
                part
            )
        return tokens

    def _cutting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _dictionary_encode_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[list[Ragged], pa.Array]:
    """Split texts into words and return per-batch word indices and their shared vocabulary."""
    word_batches = []
    vocabularies = [pa.array([], pa.large_string())]
    for batch in rebatch_by_text_size(pa.table({"text": texts}).to_batches()):
        words, text_offsets = _split_before_spaces(batch["text"])
        encoded = words.dictionary_encode()
        vocabulary_offset = sum(map(len, vocabularies))
        word_batches.append(
            Ragged(encoded.indices.to_numpy() + vocabulary_offset, text_offsets)
        )
        vocabularies.append(encoded.dictionary)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    for words in word_batches:
        words.values[:] = merged.indices.to_numpy()[words.values]
    return word_batches, merged.dictionary


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe split points and return the parts and each text's offset into them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    is_split_point = _find_safe_split_points(np.frombuffer(data, np.int8))
    is_split_point[starts] = True
    splits = np.flatnonzero(is_split_point)
    parts = pa.Array.from_buffers(
        texts.type, len(splits) - 1, [None, pa.py_buffer(splits), data]
    )
    return parts, np.searchsorted(splits, starts)


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Flag each space that follows a printable character, where `SPLIT_PATTERN` always splits."""
    is_split_point = np.zeros(len(content) + 1, bool)
    is_split_point[1:-1] = (content[1:] == ord(" ")) & (content[:-1] > ord(" "))
    return is_split_point
