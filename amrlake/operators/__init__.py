"""Reusable DataFrame operators: filters, panels, ranking, reshaping."""

from amrlake.operators.core import (
    DEFAULT_SELECTION,
    DEFAULT_YEARS,
    Selection,
    conform_schema,
    filter_panel,
    latest_by,
    min_support,
    ordered_concat,
    pivot_matrix,
    require_present,
    top_k,
    top_n_per_group,
    union_all,
)

__all__ = [
    "DEFAULT_SELECTION",
    "DEFAULT_YEARS",
    "Selection",
    "conform_schema",
    "filter_panel",
    "latest_by",
    "min_support",
    "ordered_concat",
    "pivot_matrix",
    "require_present",
    "top_k",
    "top_n_per_group",
    "union_all",
]
