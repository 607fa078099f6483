"""Helpers for small driver-side tables, such as input settings and output run summaries."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SETTINGS_ROWS = 10_000


def read_settings(df: DataFrame, label: str) -> list[Row]:
    """Collect a manually maintained settings table. Raise ValueError if it has too many rows."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"{label} are settings and may not exceed {MAX_SETTINGS_ROWS} rows"
        )
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to bypass the Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)
