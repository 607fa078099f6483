"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.limits import BROADCAST_ROWS

# When a key is loaded more than once, keep the row that sorts last by these columns.
LOAD_ORDER = ("loaded_at", "row_id")
# This many keys per block gives a Bloom filter false positive rate of about 1 in 300.
_KEYS_PER_BLOCK = 16
_WORDS_PER_BLOCK = 4
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Using an aggregate allows map-side partial aggregation, so each task shuffles one row per key
    regardless of how many versions the key has.
    """
    sort_columns = [
        *order_by,
        *(c for c in df.columns if c not in key and c not in order_by),
    ]
    latest = df.groupBy(*key).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) as _winner")
    )
    return latest.selectExpr(*(c if c in key else f"_winner.{c}" for c in df.columns))


def deduplicate_loads(loads: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row for each key."""
    return latest_per_key(loads, [key], LOAD_ORDER)


def join_batch(
    df: DataFrame, batch: DataFrame, key: Sequence[str], how: str, max_batch_rows: int
) -> DataFrame:
    """Join a large table with a narrow batch of its keys (left, left_semi or left_anti).

    The batch is broadcast if ``max_batch_rows`` is within the threshold; Spark's own estimate uses
    compressed file sizes and is far too low for string keys. For a larger batch, only a Bloom
    filter is broadcast. Rows that pass it are shuffled and joined exactly, and the rest cannot
    match, so the shuffle scales with the batch size rather than the table size.

    An anti join would shuffle most of those rows only to drop them. To avoid that, only their keys
    are joined first, and a second Bloom filter of unmatched keys selects the full rows to shuffle.
    """
    broadcast_threshold = BROADCAST_ROWS.of(df.sparkSession)
    if max_batch_rows <= broadcast_threshold:
        return df.join(F.broadcast(batch), list(key), how)
    # Skip the Bloom filter if key types differ, since equal values would hash differently.
    if df.select(*key).dtypes != batch.select(*key).dtypes:
        return df.join(batch.hint("merge"), list(key), how)

    num_blocks = max(min(max_batch_rows // _KEYS_PER_BLOCK, broadcast_threshold), 1)
    bloom, might_match = _build_bloom_filter(batch, key, num_blocks)
    candidates = df.join(bloom, might_match, "left_semi")
    if how == "left_anti":
        unmatched = candidates.select(*key).join(batch.hint("merge"), list(key), how)
        candidates = candidates.join(
            *_build_bloom_filter(unmatched, key, num_blocks), "left_semi"
        )
    joined = candidates.join(batch.hint("merge"), list(key), how)
    if how == "left_semi":
        return joined
    return joined.unionByName(
        df.join(bloom, might_match, "left_anti"), allowMissingColumns=True
    )


def anti_join_batch(
    target: DataFrame, batch: DataFrame, key: Sequence[str], max_batch_rows: int
) -> DataFrame:
    """Return target rows whose key is not in the batch."""
    unmatched = join_batch(target, batch.select(*key), key, "left_anti", max_batch_rows)
    return unmatched.selectExpr(*target.columns)


def merge_by_key(
    target: DataFrame, batch: DataFrame, key: Sequence[str], max_batch_rows: int
) -> DataFrame:
    """Upsert a batch with one row per key into ``target``, replacing matched rows in full."""
    return anti_join_batch(target, batch, key, max_batch_rows).unionByName(batch)


def merge_loads(target: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with a backlog of loads deduplicated and upserted."""
    latest = deduplicate_loads(loads, key).drop(*LOAD_ORDER)
    return merge_by_key(target, latest, [key], loads.count())


def filter_changed_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return batch rows that are new or differ from the target row with the same key.

    On the target side, only the key and a SHA-256 digest of the other columns are shuffled.
    """
    payload = F.struct(*(column for column in batch.columns if column != key))
    digest = F.unhex(F.sha2(F.to_json(payload, _LOSSLESS_JSON), 256))
    target_digests = target.select(
        F.col(key).alias("_key"), digest.alias("_digest")
    ).hint("merge")
    # Digests have a fixed length, so startswith tests equality. Using "=" would make them join
    # keys and reshuffle a batch that is already partitioned by its key.
    is_unchanged = (F.col(key) == F.col("_key")) & F.startswith("_digest", digest)
    return batch.join(target_digests, is_unchanged, "left_anti")


def filter_newer_rows(
    batch: DataFrame, target: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return batch rows that are new or newer than their target row, dropping stale updates.

    A target row without the ``order_by`` columns predates every load. Only target rows at least as
    recent as the oldest batch row are compared, so Parquet statistics can skip older files.
    """
    if not set(order_by) <= set(target.columns):
        return batch
    version = f"struct({', '.join(order_by)})"
    recent_target = target.where(
        F.col(order_by[0]) >= batch.agg(F.min(order_by[0])).scalar()
    )
    recent_target = recent_target.selectExpr(f"{key} as _key", f"{version} as _rank")
    return batch.join(
        recent_target, F.expr(f"{key} = _key and {version} <= _rank"), "left_anti"
    )


def _build_bloom_filter(
    batch: DataFrame, key: Sequence[str], num_blocks: int
) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter of at most ``num_blocks`` rows and its join condition.

    A key's hash selects one block and one bit in each of the block's words. Every key in the batch
    satisfies the condition.
    """
    key_hash = f"xxhash64({', '.join(f'`{column}`' for column in key)})"
    block_index = f"pmod({key_hash}, {num_blocks})"
    masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    word_aggs = [F.expr(f"bit_or({mask}) as {word}") for word, mask in masks.items()]
    bloom = batch.groupBy(F.expr(f"{block_index} as _block")).agg(*word_aggs)
    all_bits_set = " and ".join(
        f"({word} & {mask}) != 0" for word, mask in masks.items()
    )
    return F.broadcast(bloom), F.expr(f"_block = {block_index} and {all_bits_set}")
