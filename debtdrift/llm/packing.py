"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are placed longest
first, each in the open sequence where it leaves the least free space. If none fits, a new sequence
is opened at the length with the lowest cost per token that can hold the piece. Finally, each
sequence shrinks to the cheapest length that holds its contents (Kang and Park, "Algorithms for the
variable sized bin packing problem", 2003).

One shuffle hash-partitions the documents into groups of a few megabytes, which are packed
independently. Thousands of pieces per group are enough to leave almost no padding.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.inputs import select_id_and_text
from debtdrift.llm.tokens import Tokenizer
from debtdrift.llm.words import (
    Ragged,
    sizes_to_offsets,
    build_ranges,
    release_unused_memory,
)
from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize_parquet

# Training cost per sequence of each length: fixed overhead, per-token cost and quadratic attention.
DEFAULT_COSTS = {n: 128 + n + n * n / 32768 for n in (512, 1024, 2048, 4096, 8192)}
# Up to this many copies of a row are guaranteed to be packed into different sequences.
SEPARATED_COPIES = 4

_SEQUENCES_SCHEMA = (
    "sequence_id long, capacity long, length long, doc_ids array<long>, "
    "piece_starts array<long>, piece_lengths array<long>, tokens array<int>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed sequence. ``costs`` maps each allowed length to its cost.

    ``tokens`` holds ``length`` token ids, and the rest of ``capacity`` is left for padding. The
    tokens come from the documents in ``doc_ids``, in order, each contributing ``piece_lengths``
    tokens starting at ``piece_starts``.

    Every token of every row is packed exactly once. Each text ends with the end-of-text token,
    and a null or empty text produces only that token. Duplicate rows are packed once per
    occurrence. Null ids are preserved, other columns are ignored, and empty input yields no
    sequences. The result is independent of input order and partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    costs = dict(costs)
    groups = _with_pack_groups(select_id_and_text(docs), group_bytes).groupBy(
        "pack_group"
    )
    return groups.applyInArrow(
        lambda group: _pack_group(group, tokenizer, costs), _SEQUENCES_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items by best-fit decreasing and return each bin's capacity and item indices."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, open_bins = [], []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit_idx = bisect_left(open_bins, (sizes[item], 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space = _first_fitting_capacity(by_unit_cost, sizes[item])
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_idx))
    return [
        (_first_fitting_capacity(by_cost, sum(sizes[item] for item in items)), items)
        for items in bins
    ]


def _first_fitting_capacity(capacities: Sequence[int], size: int) -> int:
    return next(capacity for capacity in capacities if capacity >= size)


def _with_pack_groups(texts_df: DataFrame, group_bytes: int) -> DataFrame:
    """Add ``pack_group`` by row hash, salting heavily duplicated rows to avoid skew."""
    hashed_df = texts_df.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    # Add a fixed overhead per row, otherwise empty texts would produce unbounded groups.
    hash_stats_df = materialize_parquet(
        hashed_df.groupBy("row_hash").agg(
            F.expr("count(*) as copies"),
            F.expr("sum(octet_length(text) + 64) as bytes"),
        )
    )
    num_groups = math.ceil(
        (hash_stats_df.agg(F.sum("bytes")).first()[0] or 1) / group_bytes
    )
    hot_keys = Lookup(
        hash_stats_df.where(f"copies > 1 and bytes > {group_bytes}"), "row_hash"
    )
    regular_df, skewed_df = (
        hot_keys.join(hashed_df, how, row_id="spark_partition_id()")
        for how in ("left_anti", "left_semi")
    )
    salted_df = regular_df.withColumn("copy", F.lit(0)).unionByName(
        _number_duplicate_rows(skewed_df)
    )
    return salted_df.selectExpr(
        "doc_id",
        "text",
        "row_hash",
        f"pmod(xxhash64(row_hash, copy), {num_groups}) as pack_group",
    )


def _number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Give duplicate rows distinct ``copy`` indices by counting, then exploding across tasks."""
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) - 1 as last"), F.expr("ceil(sqrt(count(*))) as run"))
        .selectExpr("*", "explode(sequence(0L, last, run)) as first")
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "row_hash", "first"
        )
        .selectExpr(
            *df.columns,
            "explode(sequence(first, least(first + run - 1, last))) as copy",
        )
    )


def _pack_group(
    group: pa.Table, tokenizer: Tokenizer, costs: Mapping[int, float]
) -> pa.Table:
    group = group.sort_by([("row_hash", "ascending"), ("doc_id", "ascending")])
    tokens = tokenizer.encode(group["text"])
    release_unused_memory()
    max_length = max(costs)
    piece_ranges = build_ranges(
        np.zeros(len(group), np.int64), -(-tokens.sizes // max_length)
    )
    row_idx = piece_ranges.owners()
    starts = piece_ranges.values * max_length
    sizes = np.minimum(tokens.sizes[row_idx] - starts, max_length)

    hashes = group["row_hash"].to_numpy()
    copy_numbers = np.arange(len(group)) - np.searchsorted(hashes, hashes)
    capacities, bins = [], []
    for pass_idx in range(SEPARATED_COPIES):
        piece_idx = np.flatnonzero(copy_numbers[row_idx] % SEPARATED_COPIES == pass_idx)
        for capacity, items in pack_best_fit(sizes[piece_idx].tolist(), costs):
            capacities.append(capacity)
            bins.append(piece_idx[items])

    order = np.concatenate(bins)
    offsets = sizes_to_offsets(list(map(len, bins)))
    ordered_pieces = Ragged(tokens.values, sizes_to_offsets(sizes)).take(order)
    packed = Ragged(ordered_pieces.values, ordered_pieces.bounds[offsets])
    doc_ids = group["doc_id"].combine_chunks().take(row_idx[order])
    return pa.table(
        {
            "sequence_id": (group["pack_group"][0].as_py() << 32)
            + np.arange(len(bins)),
            "capacity": capacities,
            "length": packed.sizes,
            "doc_ids": pa.ListArray.from_arrays(offsets.astype(np.int32), doc_ids),
            "piece_starts": Ragged(starts[order], offsets).to_arrow(),
            "piece_lengths": Ragged(sizes[order], offsets).to_arrow(),
            "tokens": packed.to_arrow(),
        }
    )
