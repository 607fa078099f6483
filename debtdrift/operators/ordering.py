"""Exact ranks and row numbers for groups of any size.

A ranking window sorts each group in a single task, so it is only used when all groups fit the
size limit. Larger groups are range-partitioned on sampled boundaries. Each range is ranked in its
own task, then offset by the row count of the preceding ranges. Sampling only balances the ranges;
the ranks do not depend on the boundaries chosen.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debtdrift.functions.arrays import count_below
from debtdrift.limits import SORT_ROWS_PER_TASK
from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize

MAX_RANGES = 8192
SAMPLES_PER_RANGE = 32


def count_smaller(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    *,
    row_id: str,
    by: Sequence[str] = (),
    size_as: str = "peers",
) -> DataFrame:
    """Add a column per SQL expression counting the group's rows with a strictly smaller value.

    Rows with a null value are excluded from the ranking and get null. ``size_as`` holds the
    group's non-null row count, so all expressions must be null on the same rows. ``row_id``
    identifies rows and is used to salt heavily tied values. ``df`` is scanned more than once, so
    pass a materialized DataFrame.
    """
    if _max_group_size(df, by) <= SORT_ROWS_PER_TASK.of(df.sparkSession):
        return _rank_whole_groups(df, value_exprs, by, size_as)
    row_count = df.count()
    for rank_col, value_expr in value_exprs.items():
        keyed = df.withColumns(
            {"_value": F.expr(value_expr), "_group": F.struct(F.lit(0), *by)}
        )
        ranked = _rank_ranges(
            _assign_ranges(keyed, row_count, row_id), rank_col, size_as, row_id
        )
        df = materialize(
            ranked.select(*dict.fromkeys([*df.columns, rank_col, size_as]))
        )
    return df


def with_position(
    df: DataFrame, order_by: Sequence[str], *, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per group. The ``order_by`` SQL expressions must leave no ties."""
    ranked = count_smaller(
        df,
        {"position": f"struct({', '.join(order_by)})"},
        row_id=row_id,
        by=by,
        size_as="_size",
    )
    return ranked.withColumn("position", F.expr("position + 1")).drop("_size")


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    if not by:
        return df.count()
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def _rank_whole_groups(
    df: DataFrame, value_exprs: Mapping[str, str], by: Sequence[str], size_as: str
) -> DataFrame:
    has_value = f"({next(iter(value_exprs.values()))}) is not null"
    window = f"partition by {', '.join([*by, has_value])}"
    columns = {
        name: f"rank() over ({window} order by {sql}) - 1L"
        for name, sql in value_exprs.items()
    }
    columns[size_as] = f"count(*) over ({window})"
    return df.withColumns(
        {
            name: F.expr(f"if({has_value}, {column}, null)")
            for name, column in columns.items()
        }
    )


def _assign_ranges(df: DataFrame, row_count: int, row_id: str) -> DataFrame:
    """Add ``_range``, which increases with the value, and ``_salt``, which distributes ties.

    Even ranges hold values between two boundaries; odd ranges hold values equal to a boundary. A
    frequent value always becomes a boundary, and tied rows can be ranked in separate partitions.
    """
    num_ranges = min(
        MAX_RANGES, math.ceil(row_count / SORT_ROWS_PER_TASK.of(df.sparkSession))
    )
    keyed = df.withColumn("_place", _flat_sort_key(df))
    boundaries = _sample_range_boundaries(
        keyed.where("_value is not null"), row_count, num_ranges
    )
    indexed = keyed.withColumn(
        "_below", count_below(boundaries, F.col("_place"), num_ranges)
    )
    on_boundary = (
        F.get(boundaries, F.col("_below")).eqNullSafe(F.col("_place")).cast("int")
    )
    return indexed.withColumn(
        "_range",
        F.when(F.isnull("_value"), -1).otherwise(F.col("_below") * 2 + on_boundary),
    ).withColumn(
        "_salt",
        F.expr(f"if(_range % 2 = 0, 0, pmod(xxhash64({row_id}), {num_ranges}))"),
    )


def _flat_sort_key(df: DataFrame) -> Column:
    """Flatten group and value into one struct, as nested structs compare several times slower."""
    fields = []
    for column in ("_group", "_value"):
        data_type = df.schema[column].dataType
        is_struct = isinstance(data_type, StructType)
        fields += (
            [f"{column}.`{name}`" for name in data_type.names]
            if is_struct
            else [column]
        )
    return F.struct(*(F.expr(f"{field} as term{i}") for i, field in enumerate(fields)))


def _sample_range_boundaries(df: DataFrame, row_count: int, num_ranges: int) -> Column:
    """Return evenly spaced sampled sort keys as a literal, identical across tasks and retries."""
    sample = df.sample(
        fraction=min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0
    )
    boundaries_sql = (
        f"filter(places, (place, n) -> n % ceil(size(places) / {num_ranges}) = 0)"
    )
    boundaries = sample.selectExpr(
        "sort_array(collect_list(_place)) as places"
    ).selectExpr(f"{boundaries_sql} as points")
    boundaries_json = boundaries.select(F.to_json("points")).first()[0]
    return F.from_json(F.lit(boundaries_json), boundaries.schema["points"].dataType)


def _rank_ranges(df: DataFrame, rank_col: str, size_as: str, row_id: str) -> DataFrame:
    """Rank within each range, offset by the row count of the group's preceding ranges."""
    offsets = (
        df.groupBy("_group", "_range")
        .agg(F.expr("count(_value) as _rows"))
        .selectExpr(
            "struct(_group, _range) as _cell",
            "sum(_rows) over (partition by _group order by _range) - _rows as _offset",
            "sum(_rows) over (partition by _group) as _total",
        )
    )
    with_offsets = Lookup(materialize(offsets), "_cell").join(
        df.selectExpr("*", "struct(_group, _range) as _cell"), "inner", row_id=row_id
    )
    local_rank_sql = "rank() over (partition by _cell, _salt order by _value) - 1"
    return with_offsets.withColumns(
        {
            rank_col: F.expr(f"if(_value is null, null, _offset + {local_rank_sql})"),
            size_as: F.expr("if(_value is null, null, _total)"),
        }
    )
