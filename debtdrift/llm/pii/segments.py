"""Candidate segment generation and span-level feature extraction for short texts."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

from debtdrift.llm.pii.crf import FEATURE_BITS, Lattice
from debtdrift.llm.words import sizes_to_offsets, build_ranges

MAX_ENTITY_TOKENS = 16
# Each token starts at most one segment of each length, so this bounds lattice size for any text.
TOKENS_PER_LATTICE = 1 << 15
# Masks characters already matched by a pattern. Candidate entities never include it.
MASK_CHAR = "\0"

# Context words that indicate the type of the value that follows.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme madame monsieur señor señora",
    "naming": "name named dear regards sincerely signed contact author patient",
    "calling": "phone tel telephone mobile cell fax call telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren nacimiento naissance",
    "paying": "card visa mastercard amex iban account konto tarjeta carte",
    "insurance": "ssn social taxpayer",
    "reference": "order invoice tracking serial isbn version ticket item page part build",
}
# Words that occur inside entities.
GAZETTEERS = {
    "given": (
        "james john robert michael william david richard joseph thomas charles daniel matthew "
        "mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily laura "
        "klaus jürgen stefan ursula sabine pierre jacques françois sophie camille carlos josé "
        "miguel javier maría lucía mohammed ahmed fatima aisha priya rajesh olga dmitri yuki"
    ),
    "street": "street road avenue ave lane drive boulevard blvd court rue calle avenida straße",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
}

_ROLE_BY_WORD = {
    word: role
    for role, words in (CUE_WORDS | GAZETTEERS).items()
    for word in words.split()
}
_TOKEN_PATTERN = re.compile(rf"[^\S\n]*+(?:[^\W\d_]+|\d+|{MASK_CHAR}+|\S|\n)")
_CUE_WINDOW_SIZE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """A lattice with the text index and character offsets of each segment."""

    lattice: Lattice
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _TokenFeatures(NamedTuple):
    """Token features: scalars for one token or arrays for many. String features are hashed."""

    width: int
    gap: int
    word: int
    shape: int
    outline: int
    role: int
    cue: int
    digits: int
    is_wordlike: int
    is_opening: int
    is_plain: int
    is_telling: int
    is_mail_sign: int
    is_barrier: int


def build_candidate_segments(texts: Sequence[str]) -> Segments:
    """Build one non-entity segment per token and one segment per candidate entity span."""
    return _build_segments(list(map(_TOKEN_PATTERN.findall, texts)), 0)


def iter_segment_batches(texts: Iterable[str]) -> Iterator[Segments]:
    """Yield the segments of `build_candidate_segments` in batches of bounded lattice size."""
    first_text_index = 0
    tokenized_texts = []
    token_count = 0
    for text in texts:
        tokenized_texts.append(_TOKEN_PATTERN.findall(text))
        token_count += len(tokenized_texts[-1]) + 1
        if token_count >= TOKENS_PER_LATTICE:
            yield _build_segments(tokenized_texts, first_text_index)
            first_text_index = first_text_index + len(tokenized_texts)
            tokenized_texts = []
            token_count = 0
    if tokenized_texts:
        yield _build_segments(tokenized_texts, first_text_index)


def _build_segments(split: list[list[str]], first_text_index: int) -> Segments:
    token_counts = np.array(list(map(len, split)))
    # Append a newline to each text so entities and their context cannot cross text boundaries.
    tokens = _featurize_tokens(
        [token for text_tokens in split for token in (*text_tokens, "\n")]
    )
    text_starts = sizes_to_offsets(token_counts + 1)[:-1]
    token_indices = build_ranges(text_starts, token_counts).values
    entity_starts, entity_ends = _find_entity_candidates(tokens)
    starts = np.append(token_indices, entity_starts)
    ends = np.append(token_indices + 1, entity_ends)
    is_entity = np.arange(len(starts)) >= len(token_indices)
    features = _extract_span_features(tokens, entity_starts, entity_ends)
    lattice = Lattice(
        text_starts, text_starts + token_counts, starts, ends, is_entity, features
    )

    text_indices = lattice.sequence_of(starts)
    offsets = sizes_to_offsets(tokens.width)
    text_offsets = offsets[text_starts[text_indices]]
    char_bounds = (
        offsets[starts] + tokens.gap[starts] - text_offsets,
        offsets[ends] - text_offsets,
    )
    return Segments(lattice, first_text_index + text_indices, *char_bounds)


def _featurize_tokens(tokens: list[str]) -> _TokenFeatures:
    vocab = {token: index for index, token in enumerate(dict.fromkeys(tokens))}
    vocab_features = np.array(list(map(_featurize_token, vocab)), np.int64)
    return _TokenFeatures(*vocab_features.T[:, list(map(vocab.get, tokens))])


def _featurize_token(raw_token: str) -> _TokenFeatures:
    token = raw_token.lstrip() or "\n"
    role = _ROLE_BY_WORD.get(token.lower(), "")
    if token.isdecimal():
        coarse_shape, shape = "9", f"9x{min(len(token), 20)}"
    elif token.isalpha():
        coarse_shape = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        shape = coarse_shape + (role or "1" * (len(token) == 1))
    else:
        coarse_shape = shape = token[0]
    is_at_sign = token == "@" or role == "at"
    return _TokenFeatures(
        len(raw_token),
        len(raw_token) - len(token),
        *(
            crc32(feature.encode())
            for feature in (token.lower(), shape, coarse_shape, role)
        ),
        cue=crc32(role.encode()) if role in CUE_WORDS else 0,
        digits=len(token) * token.isdecimal(),
        is_wordlike=token.isalnum(),
        is_opening=token.isalnum() or token == "(",
        is_plain=coarse_shape == "a" and role not in GAZETTEERS,
        is_telling=coarse_shape in ("9", "Aa")
        or token == "@"
        or role in ("dot", "domain"),
        is_mail_sign=is_at_sign,
        is_barrier=coarse_shape in ("\n", MASK_CHAR),
    )


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[ends] - prefix_sums[starts]


def _find_entity_candidates(tokens: _TokenFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Find single-line, word-aligned spans with an entity indicator and few ordinary words."""
    continues_word = (
        tokens.is_wordlike & np.roll(tokens.is_wordlike, 1) & (tokens.gap == 0)
    ) > 0
    is_word_end = (tokens.is_wordlike > 0) & ~np.roll(continues_word, -1)
    valid_starts = np.flatnonzero((tokens.is_opening > 0) & ~continues_word)
    boundaries = np.flatnonzero(tokens.is_barrier)
    tokens_to_boundary = (
        boundaries[np.searchsorted(boundaries, valid_starts)] - valid_starts
    )
    last_token_ranges = build_ranges(
        valid_starts, np.minimum(tokens_to_boundary, MAX_ENTITY_TOKENS)
    )
    starts = valid_starts[last_token_ranges.owners()]
    ends = last_token_ranges.values + 1
    max_plain_words = np.where(_range_sums(tokens.is_mail_sign, starts, ends), 5, 2)
    is_candidate = is_word_end[ends - 1] & (
        _range_sums(tokens.is_telling, starts, ends) > 0
    )
    is_candidate &= _range_sums(tokens.is_plain, starts, ends) <= max_plain_words
    return starts[is_candidate], ends[is_candidate]


def _extract_span_features(
    tokens: _TokenFeatures, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    has_leading_space = tokens.gap > 0
    span_shape = tokens.shape[starts]
    span_coarse_shape = tokens.outline[starts]
    for offset in range(1, MAX_ENTITY_TOKENS):
        active = np.flatnonzero(starts + offset < ends)
        indices = starts[active] + offset
        for span_hash, token_hash in (
            (span_shape, tokens.shape),
            (span_coarse_shape, tokens.outline),
        ):
            span_hash[active] = (
                span_hash[active] * 1_000_003
                + 2 * token_hash[indices]
                + has_leading_space[indices]
            )

    positions = np.arange(len(has_leading_space))
    last_cues = np.maximum.accumulate(
        np.where(tokens.cue | tokens.is_barrier, positions, -1)
    )
    last_cue = np.append(-1, last_cues)[starts]
    cue = np.where(starts - last_cue <= _CUE_WINDOW_SIZE, tokens.cue[last_cue], 0)
    digit_counts = _range_sums(tokens.digits, starts, ends)
    prev_shape = tokens.shape[starts - 1]
    next_shape = tokens.shape[ends]
    prev2_shape = np.where(tokens.is_barrier[starts - 1], 0, tokens.shape[starts - 2])
    next2_shape = np.where(
        tokens.is_barrier[ends],
        0,
        np.roll(tokens.outline + has_leading_space, -1)[ends],
    )
    features = (
        (span_shape,),
        (span_coarse_shape,),
        (ends - starts,),
        (digit_counts,),
        (_range_sums(tokens.is_plain, starts, ends),),
        (_range_sums(tokens.role, starts, ends),),
        (tokens.shape[starts],),
        (tokens.shape[ends - 1],),
        (tokens.shape[starts], tokens.shape[ends - 1]),
        (tokens.word[starts],),
        (tokens.word[starts - 1],),
        (prev_shape, has_leading_space[starts]),
        (prev2_shape, prev_shape, has_leading_space[starts]),
        (next_shape, has_leading_space[ends]),
        (next_shape, has_leading_space[ends], next2_shape),
        (cue,),
        (cue, digit_counts),
        (cue, span_coarse_shape),
    )
    return np.stack(
        [_hash_features(i, components) for i, components in enumerate(features)], axis=1
    )


def _hash_features(template_index: int, components: Sequence[np.ndarray]) -> np.ndarray:
    hashes = (
        np.full(len(components[0]), template_index + 1, np.uint64) * _HASH_MULTIPLIER
    )
    for component in components:
        hashes = (
            hashes ^ hashes >> np.uint64(32) ^ component.astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
