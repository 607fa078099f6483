"""Mix sources to target weights, producing shards that approximate a global shuffle.

Each source's documents are put in a seeded random order. That sequence is repeated and split into
blocks of equal word count until the target is met, which gives each source an exact block quota.
A binary tree over the shards then splits the quotas: every node samples its left half from a
multivariate hypergeometric distribution, which is equivalent to shuffling all blocks. Each shard
takes a disjoint range of each source's permuted blocks and shuffles their documents.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.sources.scratch import materialize_parquet
from debtdrift.sources.settings import create_literal_df, read_settings

Weights = Mapping[str | None, float]

_DOC_KEY_SQL = """struct(
    bigint(doc_id) as doc_id, string(source) as source, xxhash64(ifnull(string(text), '')) as digest
) as identity"""
_WORD_COUNT_SQL = (
    r"bigint(regexp_count(ifnull(string(text), ''), '[^\\x20\\x09-\\x0D]+'))"
)
_NODES_SCHEMA = "shard long, shards long, firsts array<long>, counts array<long>"
_SOURCES_SCHEMA = (
    "source string, source_no int, source_size long, target double, words long, cells long, "
    "quota long, stride long"
)
# The hypergeometric sampler needs fewer than a billion items, so block size grows to fit this cap.
_MAX_BLOCKS = 500_000_000
_LEVELS_PER_PASS = 8
_DOCUMENTS_PER_BUCKET = 500
_MAX_BUCKETS = 1 << 16


class MixPlan(NamedTuple):
    """A sampling plan. ``draws`` has one row per sampled copy and one per unsampled document."""

    docs: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and words ``taken``."""
        return (
            self.draws.groupBy("identity", "size", "source_size", "target")
            .agg(F.expr("count(shard) as copies"), F.expr("min(shard) as first_shard"))
            .selectExpr(
                "identity.doc_id",
                "size",
                "source_size",
                "target",
                "size * copies as taken",
                "identity.source",
                "copies",
                "first_shard",
            )
        )

    def shards(self) -> DataFrame:
        """Return the mixed corpus as ``shard``, zero-based ``position`` and full input ``row``."""
        deduped_df = self.docs.selectExpr(
            _DOC_KEY_SQL, "struct(*) as row"
        ).dropDuplicates(["identity"])
        sampled_df = self.draws.where("shard is not null").select(
            "identity", "shard", "lot"
        )
        return deduped_df.join(sampled_df, "identity").selectExpr(
            "shard",
            "row_number() over (partition by shard order by lot, identity) - 1L as position",
            "row",
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 4096,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``share`` of the total words in ``docs(doc_id, source, text)`` across sources.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    sorted by code point, null last. Sources without a weight are not sampled. Sources are
    collected as settings, so more than 10,000 are rejected. Documents are never split, so a source
    misses its target by at most half a document, and its documents' sample counts differ by at
    most one.

    Words are delimited by ASCII whitespace. Null texts and texts with no words are never sampled.
    Null is a valid source and id. Rows are deduplicated on id, source and text. Other columns only
    pass through `MixPlan.shards`, and empty input yields empty output. The result is deterministic
    for the same rows and ``seed``, regardless of input order and partitioning.
    """
    spark = docs.sparkSession
    doc_sizes_df = materialize_parquet(
        docs.selectExpr(_DOC_KEY_SQL, f"{_WORD_COUNT_SQL} as size").distinct()
    )
    totals_df = doc_sizes_df.groupBy("identity.source").agg(F.sum("size"), F.count("*"))
    source_stats = sorted(
        read_settings(totals_df, "sources"), key=lambda row: (row[0] is None, row[0])
    )
    sizes = {source: size for source, size, _ in source_stats}
    budget = Fraction(share) * sum(sizes.values())
    targets = allocate_source_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        budget,
        max_repeats,
    )

    block_words = max(block_words, math.ceil(budget / _MAX_BLOCKS))
    source_rows, quotas = [], []
    for source_no, (source, size, num_docs) in enumerate(source_stats):
        target_words = round(targets[source])
        quota = -(-target_words // block_words)
        num_buckets = min(math.ceil(num_docs / _DOCUMENTS_PER_BUCKET), _MAX_BUCKETS)
        target = float(targets[source])
        source_rows.append(
            (
                source,
                source_no,
                size,
                target,
                target_words,
                num_buckets,
                quota,
                _choose_coprime_stride(quota),
            )
        )
        quotas.append(quota)
    sources_df = F.broadcast(create_literal_df(spark, source_rows, _SOURCES_SCHEMA))

    num_shards = max(math.ceil(sum(targets.values()) / shard_words), 1)
    root_df = create_literal_df(
        spark, [(0, num_shards, [0] * len(quotas), quotas)], _NODES_SCHEMA
    )
    slots_df = _assign_slots_to_shards(root_df, num_shards, seed)
    offsets_df = _with_midpoint_offsets(
        doc_sizes_df.join(sources_df, F.expr("identity.source <=> source")), seed
    )
    return MixPlan(
        docs,
        _sample_with_repeats(offsets_df, block_words, seed).join(
            slots_df, ["source_no", "slot"], "left"
        ),
    )


def allocate_source_targets(
    sizes: Mapping[str | None, int],
    weights: Weights,
    budget: Fraction,
    max_repeats: int,
) -> dict[str | None, Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's repeat cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights may not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = budget * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_repeats * sizes[source]))
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def split_quotas(
    shard: int,
    shards: int,
    firsts: Sequence[int],
    counts: Sequence[int],
    levels: int,
    seed: int,
) -> Iterator[tuple]:
    """Recursively split a node's quotas and yield its descendants ``levels`` down, or its leaves.

    The node covers ``shards`` shards starting at ``shard``. For each source, it holds ``counts``
    slots starting at ``firsts``.
    """
    if shards == 1 or levels == 0:
        yield shard, shards, firsts, counts
        return
    firsts = np.asarray(firsts, np.int64)
    counts = np.asarray(counts, np.int64)
    half = shards // 2
    rng = np.random.default_rng([seed, shard, shards])
    left_counts = rng.multivariate_hypergeometric(
        counts, int(counts.sum()) * half // shards
    )
    yield from split_quotas(shard, half, firsts, left_counts, levels - 1, seed)
    yield from split_quotas(
        shard + half,
        shards - half,
        firsts + left_counts,
        counts - left_counts,
        levels - 1,
        seed,
    )


def _assign_slots_to_shards(
    nodes_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Expand the quota tree to its leaves and return the ``shard`` for each source and ``slot``."""

    def expand_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                descendants = split_quotas(**node, levels=_LEVELS_PER_PASS, seed=seed)
                yield pa.record_batch(
                    list(zip(*descendants, strict=True)), batch.schema
                )

    parallelism = nodes_df.sparkSession.sparkContext.defaultParallelism
    for level in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_PASS):
        nodes_df = nodes_df.mapInArrow(expand_nodes, _NODES_SCHEMA)
        nodes_df = nodes_df.repartition(
            min(parallelism, num_shards, 1 << level + _LEVELS_PER_PASS), "shard"
        )
    return (
        nodes_df.selectExpr(
            "shard", "posexplode(arrays_zip(firsts, counts)) as (source_no, run)"
        )
        .where("run.counts > 0")
        .selectExpr(
            "shard",
            "source_no",
            "explode(sequence(run.firsts, run.firsts + run.counts - 1)) slot",
        )
    )


def _with_midpoint_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``middle``, the offset of the document's middle word within its shuffled source.

    Documents are ordered by hash bucket first, so no single task has to sort an entire source.
    """
    bucketed_df = doc_sizes_df.withColumn(
        "place", F.expr(f"xxhash64(identity, {seed})")
    ).withColumn("cell", F.expr("pmod(place, cells)"))
    bucket_offset_sql = "sum(size) over (partition by source_no order by cell) - size"
    bucket_offsets_df = (
        bucketed_df.groupBy("source_no", "cell")
        .agg(F.expr("sum(size) as size"))
        .selectExpr("source_no", "cell", f"{bucket_offset_sql} as start")
    )
    local_offset_sql = (
        "sum(size) over (partition by source_no, cell order by place, identity) - size"
    )
    return bucketed_df.join(bucket_offsets_df, ["source_no", "cell"]).withColumn(
        "middle", F.expr(f"start + {local_offset_sql} + size div 2")
    )


def _sample_with_repeats(
    offsets_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Emit a row for each source repeat in which a document's midpoint is within the target."""
    midpoints_sql = "if(size > 0 and middle < words, sequence(middle, words - 1, source_size), null)"
    return offsets_df.selectExpr(
        "*", f"explode_outer({midpoints_sql}) as word_no"
    ).selectExpr(
        "identity",
        "size",
        "source_no",
        "source_size",
        "target",
        f"try_mod(word_no div {block_words} * stride, quota) as slot",
        f"xxhash64(identity, word_no, {seed}) as lot",
    )


def _choose_coprime_stride(quota: int) -> int:
    """Return a multiplier that permutes block indices modulo quota and scatters adjacent ones."""
    golden_section = max(round(quota * (math.sqrt(5) - 1) / 2), 1)
    return next(
        stride for stride in count(golden_section) if math.gcd(stride, quota) == 1
    )
