"""Column rules: each function maps Columns to a Column and stays inside the JVM."""

from stratum.functions.columns import (
    extract_id,
    format_instant,
    join_list,
    list_blank,
    matches_phrase,
    normalize_phrase,
    parse_instant,
    paper_version,
    string_blank,
    strip_version,
    trim_white,
    valid_date,
    year_month,
)

__all__ = [
    "extract_id",
    "format_instant",
    "join_list",
    "list_blank",
    "matches_phrase",
    "normalize_phrase",
    "parse_instant",
    "paper_version",
    "string_blank",
    "strip_version",
    "trim_white",
    "valid_date",
    "year_month",
]
