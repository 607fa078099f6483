"""Pairwise document comparison within each candidate group (*pool*), with bounded task size.

Each pool is hash-partitioned into blocks, and a task processes one pair of blocks (a *tile*) at a
time. Members of a multi-block pool are first compared with a representative pivot. Those close to
the pivot form the *core* and need no comparisons with each other. Only the non-core members (the
*rim*) are compared with all others, so a large cluster of near-duplicates costs one comparison
per document.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize_parquet

TileFunction = Callable[[pa.Table], pa.Table]
# Takes a table and a (2, n) array of row index pairs, and returns the pairs that pass the filter.
PairFilter = Callable[[pa.Table, np.ndarray], np.ndarray]


class BlockingConfig(NamedTuple):
    """Block sizing: about ``rows`` documents per block, weighted by the SQL expression ``load``."""

    rows: int
    load: str = "1"

    def deal(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` and the number of ``blocks`` to compare it against."""
        block_counts = members.groupBy("pool").agg(
            F.expr(f"{self._blocks('true')} as blocks")
        )
        large_pools = Lookup(
            materialize_parquet(block_counts.where("blocks > 1")), "pool"
        )
        return (
            large_pools.join(members, "left", row_id="doc_id")
            .fillna({"blocks": 1})
            .withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
        )

    def split_cores(
        self,
        blocked_df: DataFrame,
        select_pivot: TileFunction,
        filter_near_pairs: PairFilter,
    ) -> tuple[DataFrame, DataFrame]:
        """Reassign blocks to skip core-to-core comparisons; return those rows and the core members."""
        blocked_df = materialize_parquet(blocked_df)
        large_pools_df = blocked_df.where("blocks > 1")
        if large_pools_df.isEmpty():
            return blocked_df, large_pools_df
        flagged_df = materialize_parquet(
            _with_core_membership(large_pools_df, select_pivot, filter_near_pairs)
        )
        block_counts = flagged_df.groupBy("pool").agg(
            F.expr(f"{self._blocks('not in_core')} as rim"),
            F.expr(f"{self._blocks('in_core')} as core"),
        )
        # Number the non-core blocks first so core members only need to enumerate that prefix.
        block_sql = "if(in_core, rim + pmod(xxhash64(doc_id), core), pmod(xxhash64(doc_id), rim))"
        reassigned_df = (
            Lookup(materialize_parquet(block_counts), "pool")
            .join(flagged_df, "inner", row_id="doc_id")
            .where("rim > 0")
            .withColumns(
                {
                    "block": F.expr(block_sql),
                    "blocks": F.expr("if(in_core, rim, rim + core)"),
                }
            )
        )
        return blocked_df.where("blocks = 1").union(
            reassigned_df.select(blocked_df.columns)
        ), flagged_df.where("in_core")

    def _blocks(self, condition: str) -> str:
        return f"ceil(sum(if({condition}, {self.load}, 0)) / {self.rows})"


def map_tiles(blocked_df: DataFrame, tile_fn: TileFunction, schema: str) -> DataFrame:
    """Apply ``tile_fn`` to each block pair (``low``, ``high``) to compare and combine the results."""
    return (
        blocked_df.selectExpr("*", "explode(sequence(0, blocks - 1)) as other")
        .selectExpr("*", "least(block, other) as low", "greatest(block, other) as high")
        .drop("blocks", "other")
        .groupBy("pool", "low", "high")
        .applyInArrow(lambda tile: tile_fn(tile), schema)
    )


def _with_core_membership(
    large_pools_df: DataFrame, select_pivot: TileFunction, filter_near_pairs: PairFilter
) -> DataFrame:
    """Add ``in_core``, using a pivot chosen from each pool's first block and copied to every block."""
    members = large_pools_df.withColumn("in_core", F.lit(False))
    pivots = (
        large_pools_df.where("block = 0")
        .groupBy("pool")
        .applyInArrow(lambda block: select_pivot(block), large_pools_df.schema)
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn("in_core", F.lit(True))
    )
    blocks = members.union(pivots).groupBy("pool", "block")
    return blocks.applyInArrow(
        lambda block: _mark_core_members(block, filter_near_pairs), members.schema
    )


def _mark_core_members(block: pa.Table, filter_near_pairs: PairFilter) -> pa.Table:
    is_pivot = block["in_core"].to_numpy()
    pairs = np.meshgrid(np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot))
    _, core_indices = filter_near_pairs(block, np.reshape(pairs, (2, -1)))
    in_core = pa.array(np.isin(np.arange(len(block)), core_indices))
    return (
        block.drop_columns("in_core")
        .append_column("in_core", in_core)
        .filter(~is_pivot)
    )
