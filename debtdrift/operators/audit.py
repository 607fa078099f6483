"""Audit the changes made by a load or refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.merge import join_batch
from debtdrift.operators.staging import select_primary_listings

# Monetary amounts within half a cent are treated as equal.
MONEY_TOLERANCE = 0.005


def audit_overwrite(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Count the rows inserted, changed and removed per company by a table overwrite."""
    return _count_row_changes(before, before, after, key)


def audit_upsert(before: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Count an upsert's changes per company, comparing only existing rows that match the batch."""
    matched = join_batch(before, batch.select(key), [key], "left_semi", batch.count())
    return _count_row_changes(before, matched, batch, key)


def _count_row_changes(
    before: DataFrame, replaced: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    payload = (
        f"struct({', '.join(c for c in incoming.columns if c not in ('cik', key))})"
    )
    old = replaced.selectExpr("cik", key, f"{payload} as old")
    new = incoming.selectExpr("cik", key, f"{payload} as new")
    changes = old.join(new, ["cik", key], "full").selectExpr(
        "cik",
        "old is null as inserted",
        "old != new as changed",
        "new is null as removed",
    )
    flags = before.selectExpr("cik", "true as rows_before").unionByName(
        changes, allowMissingColumns=True
    )
    counts = flags.groupBy("cik").agg(
        *(F.count_if(c).alias(c) for c in flags.columns[1:])
    )
    return counts.selectExpr("*", "rows_before + inserted - removed as rows_after")


def diff_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the companies added, dropped or changed between two raw company tables."""
    fields = ("ticker", "name", "subsector")
    before, after = (
        select_primary_listings(table).select("cik", F.struct(*fields).alias(side))
        for side, table in (("old", old), ("new", new))
    )
    changes = before.join(after, "cik", "full").where("old is distinct from new")
    return changes.selectExpr(
        "cik",
        "if(old is null, 'added', if(new is null, 'dropped', 'changed')) as change_type",
        *(
            f"{side}.{field} as {side}_{field}"
            for field in fields
            for side in ("old", "new")
        ),
    )


def diff_ratio_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every quarter in either ratio table with its ``change_type`` and new values."""
    money_cols = ("total_debt", "ttm_ebitda", "ttm_interest")
    join_keys = ["quarter_id", "cik", "period_end"]
    old = before.select(*join_keys, F.struct(*money_cols).alias("old"))
    new = after.select(
        *join_keys,
        F.struct(*money_cols, "debt_to_ebitda", "interest_coverage").alias("new"),
    )
    has_changed = " or ".join(
        f"isnull(old.{c}) != isnull(new.{c}) or abs(old.{c} - new.{c}) > {MONEY_TOLERANCE}D"
        for c in money_cols
    )
    change_type = f"""case when old is null then 'inserted' when new is null then 'deleted'
        when {has_changed} then 'updated' else 'unchanged' end as change_type"""
    return old.join(new, join_keys, "full").selectExpr(*join_keys, change_type, "new.*")


def label_merge_actions(
    merged: DataFrame, before: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Label each row of a merged table as ``inserted``, ``replaced`` or ``kept``."""
    batch_row_count = batch.count()
    replaced = join_batch(
        before, batch.select(key), [key], "left_semi", batch_row_count
    )
    grouped_keys = batch.select(key).union(replaced.select(key)).groupBy(key)
    actions = grouped_keys.agg(
        F.expr("if(count(*) > 1, 'replaced', 'inserted') as merge_action")
    )
    labelled = join_batch(merged, actions, [key], "left", batch_row_count)
    return labelled.fillna({"merge_action": "kept"})
