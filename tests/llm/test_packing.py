from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debtdrift.llm.packing import pack_best_fit, pack_sequences
from debtdrift.llm.queries import packed_sequences
from debtdrift.llm.tokens import Tokenizer
from tests.llm.corpus import documents, make_text

COSTS = {16: 24, 64: 64, 256: 300}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def count_pieces(sequences) -> Counter:
    return Counter(
        (doc_id, start, tuple(row.tokens[end - length : end]))
        for row in sequences
        for doc_id, start, length, end in zip(
            row.doc_ids,
            row.piece_starts,
            row.piece_lengths,
            accumulate(row.piece_lengths),
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ths'é1. \n\t\u00a0😀", max_size=20), max_size=5))
def test_encoding_word_by_word_equals_encoding_whole_texts(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(["cut off", *texts, "this too"])[1:-1])
    expected = [
        [*tokenizer.encoding.encode_ordinary(t), tokenizer.end_of_text] for t in texts
    ]
    assert encoded.to_arrow().to_pylist() == expected


@pytest.mark.parametrize("space", [" ", "\n", " \n\n", "\u00a0", "\u3000\x85", "\x1c"])
def test_splitting_on_long_whitespace_runs_preserves_tokens(tokenizer, space):
    whitespace = space * 10_001
    affixes = ("", "é", "the", " the", "'s", "\x1f")
    texts = [
        prefix + whitespace + suffix for prefix in affixes for suffix in affixes
    ] + [f"{whitespace}a{whitespace}b"]
    expected = [
        [*tokenizer.encoding.encode_ordinary(t), tokenizer.end_of_text] for t in texts
    ]
    assert tokenizer.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("character", [" ", "\n", "\u00a0", "a"])
def test_over_a_million_repeated_characters_round_trip(tokenizer, character):
    text = f"before{character * 1_100_000}after"
    tokens = tokenizer.encode(pa.array([text])).values
    assert tokenizer.encoding.decode(tokens[:-1].tolist()) == text


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [(10, [0]), (10, [1, 2, 3])]


def test_bins_open_at_cheapest_capacity_per_token_and_shrink_to_fit():
    assert pack_best_fit([10] * 7, COSTS) == [(64, [0, 1, 2, 3, 4, 5]), (16, [6])]
    assert pack_best_fit([10, 65], COSTS) == [(256, [1, 0])]
    assert pack_best_fit([], COSTS) == []


def test_every_token_of_every_row_is_packed_once(spark, tokenizer):
    rows = [(n, make_text(n * 7 % 90, n)) for n in range(150)] + [
        (500, "the same row")
    ] * 200
    rows += [
        (None, "no id"),
        (200, None),
        (201, "<|endoftext|> é😀"),
        (202, make_text(20_000, 0)),
    ]
    docs = documents(spark, rows).repartition(5)
    sequences = pack_sequences(docs, tokenizer, COSTS, group_bytes=10_000).collect()

    expected = Counter()
    for doc_id, text in rows:
        tokens = (
            *tokenizer.encoding.encode_ordinary(text or ""),
            tokenizer.end_of_text,
        )
        expected.update(
            (doc_id, n, tokens[n : n + 256]) for n in range(0, len(tokens), 256)
        )
    assert count_pieces(sequences) == expected
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences if 500 in row.doc_ids}) > 1
    for row in sequences:
        assert len(row.tokens) == row.length
        assert row.capacity == min(
            capacity for capacity in COSTS if capacity >= row.length
        )


def test_packing_separates_duplicates_and_is_independent_of_partitioning(
    spark, tokenizer
):
    docs = documents(spark, [(n, make_text(n % 9, n)) for n in range(60)] * 3)
    first, second = (
        sorted(pack_sequences(df, tokenizer, COSTS, group_bytes=4000).collect())
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert first == second
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in first)


def test_sample_documents_leave_little_padding(spark, data_root):
    sequences = packed_sequences(spark, str(data_root / "sf0.01"))
    assert sequences.selectExpr("sum(length) / sum(capacity)").first()[0] > 0.99


def test_skewed_duplicates_in_one_partition_are_distributed_across_groups(spark):
    docs = documents(
        spark, [(1, make_text(20, 1))] * 1000 + [(None, None)] * 300 + [(2, "other")]
    )
    packed, packed_after_repartition = (
        sorted(pack_sequences(df, Tokenizer(), group_bytes=10_000).collect())
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert packed == packed_after_repartition
    assert Counter(doc_id for row in packed for doc_id in row.doc_ids) == {
        1: 1000,
        None: 300,
        2: 1,
    }
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in packed for _ in row.doc_ids
            ).values()
        )
        < 100
    )
