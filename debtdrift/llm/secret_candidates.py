"""Regex detection of candidate secrets and feature extraction for classifying them."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise, product
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Deliberately permissive. The capture group is the candidate; earlier rules take priority on overlap.
DETECTION_RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([\w+/=\s]{39,}[\w+/=])",
    "vendor_token": (
        r"\b((?:A[KS]IA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|eyJ)[\w.-]{15,}\w)"
    ),
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,256})@",
    "assignment": r"""(?i:key|token|secret|passw(?:or)?d|pwd)["']? ?[:=] ?["']?([^\s"',;]{6,})""",
    "long_string": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
# Keywords near a candidate that suggest a credential, a digest or ID, or a placeholder, respectively.
CONTEXT_KEYWORDS = (
    "key apikey token secret password passwd pwd credential credentials auth bearer private",
    "commit sha md checksum hash digest integrity etag uuid guid id revision trace image public",
    "example sample dummy fake placeholder test mock todo replace",
)
# Path keywords for tests, documentation, configuration and generated files, respectively.
PATH_KEYWORDS = (
    "test tests spec fixture fixtures mock mocks",
    "doc docs readme md example examples sample template tutorial",
    "env config settings credentials secrets deploy prod production yml yaml ini pem",
    "lock sum min vendor dist log svg",
)

_PATTERNS = {
    name: re.compile(pattern, re.ASCII) for name, pattern in DETECTION_RULES.items()
}
_CONTEXT_KEYWORD_SETS = [frozenset(words.split()) for words in CONTEXT_KEYWORDS]
_PATH_KEYWORD_SETS = [frozenset(words.split()) for words in PATH_KEYWORDS]
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHARACTER_CLASSES = {
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "9": digits,
    "-": punctuation,
}
_CLASS_BY_CHARACTER = {
    character: name
    for name, members in _CHARACTER_CLASSES.items()
    for character in members
}
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 80, 4
_WORD_BUCKETS = 16
_DICTIONARY_WORD_LENGTHS = range(14, 3, -1)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, str, int, int]]:
    """Yield ``(row, text, rule, start, end)`` per candidate. Candidates in a text never overlap."""
    rule_matches = np.stack(
        [
            pc.match_substring_regex(texts, pattern)
            for pattern in DETECTION_RULES.values()
        ],
        1,
    )
    for row in np.flatnonzero(rule_matches.any(axis=1)):
        text = texts[row].as_py()
        is_covered = np.zeros(len(text), bool)
        for (rule, pattern), has_match in zip(
            _PATTERNS.items(), rule_matches[row], strict=True
        ):
            for match in pattern.finditer(text) if has_match else ():
                start, end = match.span(1)
                is_long_word = rule == "long_string" and _WORD_PATTERN.fullmatch(
                    match[1]
                )
                if not is_long_word and not is_covered[start:end].any():
                    is_covered[start:end] = True
                    yield row, text, rule, start, end


def describe(
    text: str, start: int, end: int, path: str, dictionary: Set[str]
) -> list[float]:
    """Extract character, path and context features for a non-empty candidate."""
    value = text[start:end]
    line_before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    line_after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    words_before = _split_words(line_before)[-_CONTEXT_WORDS:]
    words_after = _split_words(line_after)[:_CONTEXT_WORDS]
    features = [
        *_extract_character_features(value),
        dictionary_coverage(value, dictionary),
        bool(_PATTERNS["vendor_token"].match(value)),
        line_after.startswith("@"),
        *_count_keyword_matches(_split_words(path), _PATH_KEYWORD_SETS),
        *_hash_word_features(_split_words(path)),
        *(
            n
            for words in (words_before[-1:], words_before, words_after)
            for n in _count_keyword_matches(words, _CONTEXT_KEYWORD_SETS)
        ),
        *_hash_word_features(words_before[-2:]),
    ]
    return list(map(float, features))


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of characters in dictionary words, using greedy longest matching."""
    covered_chars = 0
    for letters in re.findall(r"[a-z]{4,}", value.lower()):
        offset = 0
        while offset < len(letters):
            prefixes = (letters[offset : offset + n] for n in _DICTIONARY_WORD_LENGTHS)
            word = next((prefix for prefix in prefixes if prefix in dictionary), "")
            covered_chars += len(word)
            offset += len(word) or 1
    return covered_chars / len(value)


def _extract_character_features(value: str) -> list[float]:
    """Return length, entropy, template character count, and class, transition, repeat and run rates."""
    length = len(value)
    classes = [_CLASS_BY_CHARACTER.get(character, "-") for character in value]
    transitions = Counter(pairwise(classes))
    code_point_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    return [
        length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        sum(character in "${}<>()[]" for character in value),
        *(classes.count(char_class) / length for char_class in _CHARACTER_CLASSES),
        *(transitions[pair] / length for pair in product(_CHARACTER_CLASSES, repeat=2)),
        code_point_deltas[0] / length,
        code_point_deltas[1] / length,
    ]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _count_keyword_matches(
    words: list[str], keyword_sets: list[frozenset[str]]
) -> list[int]:
    return [len(keywords.intersection(words)) for keywords in keyword_sets]


def _hash_word_features(words: list[str]) -> list[bool]:
    """Hash words into binary features so the model can learn words outside the keyword lists."""
    buckets = {crc32(word.encode()) % _WORD_BUCKETS for word in words}
    return [bucket in buckets for bucket in range(_WORD_BUCKETS)]
