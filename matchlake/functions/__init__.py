"""Column expressions shared by every layer."""

from matchlake.functions.text import (
    DATE_SHAPE,
    SENTINELS,
    date_key,
    int_text,
    is_int_text,
    is_sentinel,
    lenient_int_text,
    parse_mdy_date,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "DATE_SHAPE",
    "SENTINELS",
    "date_key",
    "int_text",
    "is_int_text",
    "is_sentinel",
    "lenient_int_text",
    "parse_mdy_date",
    "strip_whitespace",
    "trim_spaces",
]
