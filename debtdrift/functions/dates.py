"""Date expressions that do not depend on the session's time zone or parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '2024-03' or '2024-3-1 x', so validate the format first. A regex check
# plus a cast is about twice as fast as parsing with a format string.
_ISO_DATE_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\d\z'"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    return F.expr(
        f"if({column} rlike {_ISO_DATE_PATTERN}, try_cast({column} as date), null)"
    )


def is_iso_date(column: str) -> Column:
    """Check whether `parse_iso_date` can parse the string. Null input returns false, not null."""
    return F.isnotnull(parse_iso_date(column))


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = f"unix_micros({column})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({days}))")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the days from ``start`` to ``end`` as a bigint, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("bigint")
