"""SQL window expressions over a company's reporting dates."""

from collections.abc import Sequence


def company_window_sql(partition_cols: Sequence[str] = ()) -> str:
    """Build a per-company window spec ordered by date. Callers may append a frame or ``desc``.

    Each partition has at most one row per calendar day, however many facts the company files.
    """
    return f"partition by {', '.join([*partition_cols, 'cik'])} order by period_end"


def lag_sql(column: str, offset: int = 1, partition_cols: Sequence[str] = ()) -> str:
    """Build a SQL ``lag`` over the company window, or a ``lead`` if ``offset`` is negative."""
    function = "lag" if offset >= 0 else "lead"
    return f"{function}({column}, {abs(offset)}) over ({company_window_sql(partition_cols)})"
