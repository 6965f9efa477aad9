"""Reusable column expressions."""

from carelake.functions.columns import (
    csv_field,
    false_if_null,
    full_name,
    name_score,
    normalize_code,
    parse_long,
    path_segment,
    share_pct,
    sorted_distinct_join,
    strip_ws,
)

__all__ = [
    "csv_field",
    "false_if_null",
    "full_name",
    "name_score",
    "normalize_code",
    "parse_long",
    "path_segment",
    "share_pct",
    "sorted_distinct_join",
    "strip_ws",
]
