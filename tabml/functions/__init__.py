"""Column expressions shared by the operators: vector arithmetic, seeded hashing, parsing."""
from tabml.functions.parsing import FLOAT_PATTERN, is_float_literal, parse_double, split_csv_line
from tabml.functions.vectors import (
    dot,
    l1_distance,
    l2_distance,
    missing_to_null,
    sigmoid,
    squared_distance,
)

__all__ = [
    "FLOAT_PATTERN",
    "dot",
    "is_float_literal",
    "l1_distance",
    "l2_distance",
    "missing_to_null",
    "parse_double",
    "sigmoid",
    "split_csv_line",
    "squared_distance",
]
