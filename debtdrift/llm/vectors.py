"""Shared vector search utilities: input cleaning, query/candidate tiling and top-k ranking."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.words import Ragged


class Tiling(NamedTuple):
    """A blocked cross join in which each tile pairs one query block with one candidate block.

    Neither side is broadcast, so both can be arbitrarily large. Blocks are hash-partitioned by
    id, so duplicate vectors do not cause skew.
    """

    query_blocks: int
    candidate_blocks: int

    @classmethod
    def of(cls, query_count: int, candidate_count: int, block_rows: int) -> "Tiling":
        return cls(
            *(max(math.ceil(n / block_rows), 1) for n in (query_count, candidate_count))
        )

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``tile_fn`` to every (query block, candidate block) pair and union the results."""
        left = queries.selectExpr(
            "*",
            f"pmod(hash(query_id), {self.query_blocks}) as query_block",
            f"explode(sequence(0, {self.candidate_blocks - 1})) as candidate_block",
        )
        right = candidates.selectExpr(
            "*",
            f"explode(sequence(0, {self.query_blocks - 1})) as query_block",
            f"pmod(hash(vec_id), {self.candidate_blocks}) as candidate_block",
        )
        # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keys = ("query_block", "candidate_block")
        left, right = (
            df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            lambda lhs, rhs: tile_fn(lhs, rhs), schema
        )


def select_finite_vectors(df: DataFrame, id_alias: str, vector_alias: str) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping null or non-finite rows.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    return (
        df.selectExpr(
            f"bigint(vec_id) as {id_alias}",
            "cast(embedding as array<double>) as doubles",
        )
        .where(
            f"{id_alias} is not null and forall(doubles, x -> abs(x) < double('inf'))"
        )
        .groupBy(id_alias)
        .agg(F.min("doubles").alias(vector_alias))
    )


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to a common width."""
    all_vectors = [Ragged.of(column.combine_chunks()) for column in columns]
    width = max(vectors.sizes.max(initial=0) for vectors in all_vectors)
    matrices = [np.zeros((len(vectors.sizes), width)) for vectors in all_vectors]
    for matrix, vectors in zip(matrices, all_vectors, strict=True):
        matrix[np.arange(width) < vectors.sizes[:, None]] = vectors.values
    return matrices


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``, breaking ties by smaller id."""
    rank = (
        "row_number() over (partition by query_id order by score desc, vec_id) as rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")
