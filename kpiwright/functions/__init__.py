"""Column expressions shared by the operators (all built-in, JVM-side)."""

from kpiwright.functions.columns import (
    CALENDAR_END,
    CALENDAR_START,
    day_of,
    money,
    month_of,
    month_offset,
    outside_calendar,
    ratio,
    sha256_hex,
    text_or_empty,
)

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "day_of",
    "money",
    "month_of",
    "month_offset",
    "outside_calendar",
    "ratio",
    "sha256_hex",
    "text_or_empty",
]
