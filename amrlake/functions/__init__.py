"""Scalar column expressions: lenient casts, id flattening, years, rounding, text."""

from amrlake.functions.expressions import (
    NUMBER_PATTERN,
    date_year,
    flatten_ids,
    format_count,
    is_number_text,
    lenient_double,
    lenient_long,
    percent_of,
    round_half_away,
    round_half_even,
    snapshot_date,
    snapshot_prefix,
    snapshot_year,
    utc_date,
    year_prefix,
)

__all__ = [
    "NUMBER_PATTERN",
    "date_year",
    "flatten_ids",
    "format_count",
    "is_number_text",
    "lenient_double",
    "lenient_long",
    "percent_of",
    "round_half_away",
    "round_half_even",
    "snapshot_date",
    "snapshot_prefix",
    "snapshot_year",
    "utc_date",
    "year_prefix",
]
