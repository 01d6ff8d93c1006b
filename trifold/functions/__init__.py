"""Column expressions shared by the sources, operators and jobs."""

from trifold.functions.text import (
    ADJACENCY_ID,
    TOKEN_PATTERN,
    adjacency_id,
    adjacency_is_valid,
    adjacency_neighbors,
    is_decimal_count,
    line_ref,
    token_pairs,
    tokens,
)

__all__ = [
    "ADJACENCY_ID",
    "TOKEN_PATTERN",
    "adjacency_id",
    "adjacency_is_valid",
    "adjacency_neighbors",
    "is_decimal_count",
    "line_ref",
    "token_pairs",
    "tokens",
]
