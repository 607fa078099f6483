"""Label mapping and pattern matching for string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def relabel(column: str, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, leaving unmapped codes unchanged."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, column), column)


def matches_pattern(column: str, pattern: str) -> Column:
    """Match the whole string with ILIKE. ``%`` and ``_`` are wildcards; backslashes are literal."""
    return F.col(column).ilike(pattern.replace("\\", "\\\\"))
