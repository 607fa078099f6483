from itertools import combinations

import pyarrow as pa
import pytest

from debtdrift.llm.pools import BlockingConfig, map_tiles


@pytest.mark.parametrize("core_size", [0, 25, 40])
def test_tiles_cover_each_pair_once_excluding_intra_core_pairs(spark, core_size):
    def filter_core_pairs(block, pairs):
        return pairs[:, block["doc_id"].to_numpy()[pairs[1]] < core_size]

    def generate_pairs(tile):
        pairs = [
            {"a": left["doc_id"], "b": right["doc_id"]}
            for left, right in combinations(tile.sort_by("doc_id").to_pylist(), 2)
            if {left["block"], right["block"]} == {left["low"], left["high"]}
        ]
        return pa.Table.from_pylist(
            pairs, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    blocking = BlockingConfig(rows=8)
    blocks_df = blocking.deal(
        spark.range(45).selectExpr("id div 40 as pool", "id as doc_id")
    )
    blocks_df, cores_df = blocking.split_cores(
        blocks_df, lambda block: block.take([0]), filter_core_pairs
    )

    assert sorted(row.doc_id for row in cores_df.collect()) == list(range(core_size))
    assert sorted(map_tiles(blocks_df, generate_pairs, "a long, b long").collect()) == [
        (a, b)
        for a, b in combinations(range(45), 2)
        if a // 40 == b // 40 and b >= core_size
    ]
