"""Scalar column expressions shared by the operators."""

from vigil.functions.parsing import elapsed_minutes, parse_number, strip_whitespace
from vigil.functions.numeric import format_fixed2, null_if_nan, round_half_even

__all__ = [
    "elapsed_minutes",
    "parse_number",
    "strip_whitespace",
    "format_fixed2",
    "null_if_nan",
    "round_half_even",
]
