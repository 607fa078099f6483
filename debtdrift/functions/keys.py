"""String keys for facts, filings and quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_composite_key(*columns: str) -> Column:
    """Concatenate the columns with ``|``. Nulls become empty strings to preserve positions."""
    key_parts = ", ".join(f"ifnull(string({column}), '')" for column in columns)
    return F.expr(f"concat_ws('|', {key_parts})")


def extract_cik_from_filename(column: str) -> Column:
    """The company number in a name like ``CIK0000000042.json``; null for any other name."""
    return F.regexp_extract(column, r"^CIK(\d{10})\.json\z", 1).try_cast("bigint")
