import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from debtdrift.llm.mixing import plan_mix, allocate_source_targets, split_quotas
from debtdrift.llm.queries import rotating_weights
from tests.llm.corpus import make_text, table

SCHEMA = "doc_id long, source string, text string"
ROWS = [
    *((n, "web", make_text(1 + n % 30, n)) for n in range(1200)),
    *((n, "Books", make_text(40, n)) for n in range(2000, 2100)),
    *((n, None, make_text(25, n)) for n in range(3000, 3100)),
    (4000, "émail", "one\ttwo\x0bthree\u00a0still three\r\n"),
    (4001, "empty", None),
    (4002, "web", " "),
    (None, "web", "no id"),
]


@pytest.fixture(scope="module")
def mix(spark):
    docs = table(spark, ROWS + ROWS[:50], SCHEMA)
    return plan_mix(docs, rotating_weights, block_words=50, shard_words=4000)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 12, "c": 87, "d": 5}
    weights = {"a": 1, "b": 1, "c": 1}
    assert allocate_source_targets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        "d": 0,
    }
    assert allocate_source_targets({"a": 1}, weights, Fraction(100), 3) == {"a": 3}


def test_split_quotas_assigns_each_slot_once_and_balances_shards():
    quotas = [1000, 0, 7, 333]
    shards, _, offsets, counts = map(
        np.array, zip(*split_quotas(0, 13, [0] * 4, quotas, 9, 0))
    )
    assert shards.tolist() == list(range(13))
    assert counts.sum(axis=0).tolist() == quotas
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_per_shard_counts_are_hypergeometric():
    counts = [
        leaf[3][0] for leaf in split_quotas(0, 2000, [0, 0], [30_000, 70_000], 20, 0)
    ]
    assert np.var(counts) == pytest.approx(50 * 0.3 * 0.7, rel=0.1)


def test_sources_meet_their_targets_within_half_a_document(mix):
    usage = mix.usage().collect()
    sizes = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text or "")) for doc_id, _, text in ROWS
    }
    assert len(usage) == len(ROWS) and {row.doc_id: row.size for row in usage} == sizes

    uncapped_budget = sum(sizes.values()) - 12 - 7500
    targets = {
        "Books": uncapped_budget / 4,
        "empty": 0,
        "web": uncapped_budget * 3 / 4,
        "émail": 12,
        None: 7500,
    }
    for source, target in targets.items():
        rows = [row for row in usage if row.source == source]
        assert {(r.target, r.source_size) for r in rows} == {
            (target, sum(r.size for r in rows))
        }
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 1
        )
        assert len({row.copies for row in rows if row.size}) <= 2
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_shards_are_balanced_and_interleave_full_rows_across_sources(mix):
    samples = mix.shards().collect()
    copies = {
        row.doc_id: row.copies for row in mix.usage().where("copies > 0").collect()
    }
    assert Counter(sample.row.doc_id for sample in samples) == copies
    assert {tuple(sample.row[:3]) for sample in samples} <= set(ROWS)
    for shard in range(7):
        rows = sorted(
            (sample.position, sample.row) for sample in samples if sample.shard == shard
        )
        assert [position for position, _ in rows] == list(range(len(rows)))
        assert sum(len(row.text.split()) for _, row in rows) == pytest.approx(
            3590, rel=0.1
        )
        assert {row.source for _, row in rows[: len(rows) // 2]} >= {
            "web",
            "Books",
            None,
        }


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs = table(spark, ROWS[::-1], SCHEMA).repartition(3)
    same_seed_df, other_seed_df = (
        plan_mix(
            docs, rotating_weights, block_words=50, shard_words=4000, seed=seed
        ).usage()
        for seed in (0, 1)
    )
    assert (
        set(mix.usage().collect())
        == set(same_seed_df.collect())
        != set(other_seed_df.collect())
    )


def test_multi_pass_quota_split_samples_same_word_counts(mix):
    multi_pass_mix = plan_mix(mix.docs, rotating_weights, block_words=5, shard_words=40)
    word_counts = [
        set(plan.usage().select("doc_id", "taken").collect())
        for plan in (mix, multi_pass_mix)
    ]
    assert word_counts[0] == word_counts[1]
    assert multi_pass_mix.draws.select("shard").distinct().count() > 256
