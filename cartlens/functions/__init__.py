"""Scalar column helpers: parsing landed text, calendar fields and rates."""

from cartlens.functions.calendar import (
    four_digits,
    monday_week_number,
    monday_week_text,
    month_number,
    month_text,
    two_digits,
    weekday_name,
    year_text,
)
from cartlens.functions.parsing import (
    MISSING_TOKENS,
    STRICT_TIMESTAMP_FORMAT,
    is_missing,
    parse_amount,
    parse_integer,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    present,
    trim_space,
    violates_format,
)

__all__ = [
    "MISSING_TOKENS",
    "STRICT_TIMESTAMP_FORMAT",
    "four_digits",
    "is_missing",
    "monday_week_number",
    "monday_week_text",
    "month_number",
    "month_text",
    "parse_amount",
    "parse_integer",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "present",
    "trim_space",
    "two_digits",
    "violates_format",
    "weekday_name",
    "year_text",
]
