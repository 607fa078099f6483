"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.limits import BROADCAST_ROWS, JOIN_ROWS_PER_KEY
from debtdrift.sources.scratch import materialize


class Lookup:
    """A narrow table with one row per key, counted once to choose a broadcast or salted join.

    The rows are read more than once, so they should be materialized or cheap to compute.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows = rows
        self.key = key
        self.is_small = rows.count() <= BROADCAST_ROWS.of(rows.sparkSession)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the lookup's keys with a broadcast semi join.

        This is only an optimization: if the lookup is too large to broadcast, ``df`` is unchanged.
        """
        if not self.is_small:
            return df
        keys = F.broadcast(self.rows.selectExpr(f"{self.key} as _key"))
        return df.join(keys, F.expr(f"{self.key} <=> _key"), "left_semi")

    def join(
        self, df: DataFrame, how: str, *, row_id: str, on: str | None = None
    ) -> DataFrame:
        """Join ``df`` with this lookup (inner, left, left_semi or left_anti).

        A lookup within the broadcast threshold needs no shuffle. Otherwise, each hot key of ``df``
        is salted by ``row_id`` into as many buckets as it needs, and its lookup row is replicated.
        Rows with a null key match nothing and are distributed across all partitions.
        """
        key = on or self.key
        lookup = self.rows.withColumnRenamed(self.key, key)
        if self.is_small:
            return df.join(F.broadcast(lookup), key, how)

        hot_keys = F.broadcast(_find_hot_keys(df, key))

        def add_salt(rows: DataFrame, salt: str) -> DataFrame:
            return (
                rows.join(hot_keys, key, "left")
                .selectExpr("*", f"{salt} as _part")
                .drop("_parts")
            )

        row_hash = f"xxhash64({row_id})"
        salted = add_salt(
            df, f"if({key} is null, {row_hash}, pmod({row_hash}, ifnull(_parts, 1)))"
        )
        replicated_lookup = add_salt(
            lookup, "explode(sequence(0L, ifnull(_parts, 1) - 1))"
        )
        return salted.join(replicated_lookup.hint("merge"), [key, "_part"], how).drop(
            "_part"
        )


def build_cik_lookup(rows: DataFrame) -> Lookup:
    """Build a lookup of the distinct CIKs in a materialized DataFrame."""
    return Lookup(rows.select("cik").distinct(), "cik")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys with too many rows for one task, and the number of salt buckets for each.

    The bucket size is at least the total row count divided by the broadcast threshold, so the
    number of hot keys cannot exceed that threshold.
    """
    spark = rows.sparkSession
    counts = materialize(rows.groupBy(key).agg(F.expr("count(*) as _rows")))
    total_rows = counts.agg(F.sum("_rows")).first()[0] or 0
    bucket_size = max(
        JOIN_ROWS_PER_KEY.of(spark), total_rows // max(BROADCAST_ROWS.of(spark), 1)
    )
    return counts.where(f"_rows > {bucket_size}").selectExpr(
        key, f"ceil(_rows / {bucket_size}) as _parts"
    )
