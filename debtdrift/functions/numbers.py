"""Safe arithmetic and ratio formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.expr(f"if({denominator} > 0, {numerator} / {denominator}, null)")


def share_of_others(count: str, group_size: str) -> Column:
    """Return ``count`` as a fraction of the other group members, or 0 for a group of one."""
    return F.expr(f"{count} / greatest({group_size} - 1, 1)")


def round_to_tenths(value: Column) -> Column:
    """Round to one decimal place, with ties toward positive infinity.

    Uses plain double arithmetic so that results are reproducible across engines.
    """
    return F.floor(value * 10 + 0.5) / 10


def format_ratio_change(first: str, latest: str) -> Column:
    """Format two non-null ratios as a string such as ``3.0x to 12.5x``."""
    return F.format_string(
        "%.1fx to %.1fx", round_to_tenths(F.col(first)), round_to_tenths(F.col(latest))
    )


def parse_decimal_or_zero(column: str) -> Column:
    """Parse a decimal string as a double. Anything else, including ``NaN`` and ``5d``, gives 0."""
    text = F.col(column)
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")), F.lit(0.0)
    )
