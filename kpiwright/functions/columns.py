"""Small column builders used across the operators.

All of them are compositions of built-in functions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse calendar: spend may only be booked on these days (inclusive).
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar date of a timestamp (no time zone involved for NTZ input)."""
    return F.to_date(_col(ts))


def month_of(ts) -> Column:
    """First day of the month, as a date.

    ``trunc`` keeps the result a date; ``date_trunc`` would give a zoned
    timestamp for an NTZ input.
    """
    return F.trunc(F.to_date(_col(ts)), "month")


def month_offset(later, earlier) -> Column:
    """Whole months between two month starts: 12 * year difference + month difference."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def money(c) -> Column:
    return _col(c).cast("decimal(12,2)")


def ratio(num, den) -> Column:
    """``num / den`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string; NULL stays NULL."""
    return F.sha2(_col(c), 256)


def text_or_empty(c) -> Column:
    """Render a key part as text, NULL as the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def outside_calendar(day) -> Column:
    d = _col(day)
    return (d < F.lit(CALENDAR_START).cast("date")) | (d > F.lit(CALENDAR_END).cast("date"))
