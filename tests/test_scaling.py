"""Test large-input execution paths for correctness against brute force and for plan shape."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from debtdrift import limits
from debtdrift.analysis.backfill import compute_ratios_as_of
from debtdrift.operators import ordering
from debtdrift.operators.lookup import Lookup
from debtdrift.operators.models import Models
from debtdrift.plans.analysis.queries import BACKFILL_DATES
from debtdrift.sources import scratch
from debtdrift.sources.settings import (
    MAX_SETTINGS_ROWS,
    create_literal_df,
    read_settings,
)
from debtdrift.sources.tables import RawTables
from tests.catalog import QUERIES
from tests.compare import assert_same_frames
from tests.rows import settings


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows_per_task", [20, 1000])
@pytest.mark.parametrize("by", [(), ("team",)])
def test_count_smaller_matches_brute_force(spark, by, rows_per_task):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(("big", "big", "big", None, f"small{row_id % 9}")),
            rng.choice(
                (0.0, -0.0, 1 / 3, None, float("inf"), rng.random(), rng.random())
            ),
        )
        for row_id in range(400)
    ]
    df = create_literal_df(spark, rows, "id int, team string, value double")
    with settings(spark, {limits.SORT_ROWS_PER_TASK.setting: str(rows_per_task)}):
        ranked = ordering.count_smaller(
            df, {"smaller": "value"}, row_id="id", by=by
        ).collect()

    assert len(ranked) == len(rows)
    for row in ranked:
        peers = [
            v for _, team, v in rows if v is not None and (not by or team == row.team)
        ]
        if row.value is None:
            assert (row.smaller, row.peers) == (None, None)
        else:
            assert (row.smaller, row.peers) == (
                sum(v < row.value for v in peers),
                len(peers),
            )


def test_with_position_orders_strings_by_code_point(spark, split_up):
    names = [
        f"{prefix}{n}" for prefix in ("Z", "a", "É", '"', "😀", "￿") for n in range(9)
    ]
    df = create_literal_df(spark, [(name,) for name in names], "name string")
    numbered_df = ordering.with_position(df, ["name"], row_id="name")
    assert dict(numbered_df.collect()) == {
        name: n for n, name in enumerate(sorted(names), start=1)
    }


def test_range_partitioning_distributes_tied_values(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "struct(0) as _group", "if(id % 3 = 0, 0.5D, id / 30000) as _value"
    )
    with settings(spark, {limits.SORT_ROWS_PER_TASK.setting: "1000"}):
        counts = (
            ordering._assign_ranges(skewed_df, 30_000, "id")
            .groupBy("_range", "_salt")
            .count()
        )
    assert counts.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, split_up, how):
    large_df = spark.range(300).selectExpr(
        "if(id < 200, id % 2, nullif(id % 30, 7)) as key", "id"
    )
    lookup_df = spark.range(1, 20).selectExpr("id as key", "string(id) as label")
    joined_df = Lookup(lookup_df, "key").join(large_df, how, row_id="id")
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_frames(joined_df, large_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("hot", "how"), [("1", "inner"), ("null", "left")])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, split_up, hot, how):
    skewed_df = spark.range(900).selectExpr(f"if(id < 800, {hot}, id) as key", "id")
    # The broadcast limit also caps salt buckets per key; allow many more buckets than tasks.
    conf = {"spark.sql.adaptive.enabled": "false", limits.BROADCAST_ROWS.setting: "999"}
    with settings(spark, conf):
        lookup = Lookup(spark.range(1000).selectExpr("id as key"), "key")
        rows = (
            lookup.join(skewed_df, how, row_id="id")
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(rows) == 900
    assert max(Counter(rows).values()) < 250


def test_trend_plans_scan_facts_once_and_shuffle_them_twice(spark, awkward, rules):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9000",
    }
    with settings(spark, no_broadcast_conf):
        plans = [
            get_executed_plan(Models(awkward, rules).company_trends),
            get_executed_plan(
                compute_ratios_as_of(RawTables.of(awkward), rules, BACKFILL_DATES)
            ),
        ]
    for plan in plans:
        (scan,) = [line for line in plan.splitlines() if "raw_facts.parquet" in line]
        assert "In(concept" in scan.partition("PushedFilters")[2]
        assert not re.search(
            r"ticker|form|frame|fy|fp", scan.partition("ReadSchema")[2]
        )
        # The third shuffle comes from the company table.
        assert plan.count("Exchange hashpartitioning") == 3
        assert "partial_max(struct(filed" in plan
        assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["flatten_company_facts", "flatten_filings", "concept_census"]
)
def test_json_documents_are_parsed_once(spark, awkward, name):
    assert (
        get_executed_plan(QUERIES[name](spark, awkward.folder)).count("from_json") == 1
    )


def test_read_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="may not exceed"):
        read_settings(spark.range(MAX_SETTINGS_ROWS + 1), "rules")


def test_materialize_parquet_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.ensure_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = scratch.materialize_parquet(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.ensure_checkpoint_dir(spark)
