"""Column expressions and small checks used across the library."""

from graphpeel.functions.columns import (
    DEFAULT_LABEL,
    EDGE_ATTRIBUTE,
    ID_PATTERN,
    check_k,
    csv_fields,
    distinct_edge_ends,
    edge_ends,
    field,
    high_end,
    is_valid_id,
    low_end,
    parse_id,
    utc_date,
    utc_stamp,
)

__all__ = [
    "DEFAULT_LABEL",
    "EDGE_ATTRIBUTE",
    "ID_PATTERN",
    "check_k",
    "csv_fields",
    "distinct_edge_ends",
    "edge_ends",
    "field",
    "high_end",
    "is_valid_id",
    "low_end",
    "parse_id",
    "utc_date",
    "utc_stamp",
]
