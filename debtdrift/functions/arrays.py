"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array strictly below ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]

    def search_step(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    return F.aggregate(F.lit(strides), F.lit(0), search_step)


def sorted_median(column: str) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    lower = f"get({column}, int((size({column}) - 1) div 2))"
    upper = f"get({column}, int(size({column}) div 2))"
    return F.expr(f"({lower} + {upper}) / 2")
