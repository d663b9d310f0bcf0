"""Snippets for the reference SQL texts that state what the queries return.

The texts run in any SQL engine with regular expressions, such as DuckDB, over the input
tables registered as views under their own names. They are the independent statement of
each query's result that the test suite compares the Spark plans against.
"""

from __future__ import annotations


def round2_sql(expr: str) -> str:
    """Half-even rounding of a double to 2 decimals on its exact binary value.

    The same recipe as the column expression: round the scaled product, and resolve a
    product that is exactly a half by the product's exact rounding error.
    """
    x = f"CAST(({expr}) AS DOUBLE)"
    p = f"({x} * 100.0)"
    c = f"({x} * 134217729.0)"
    hi = f"({c} - ({c} - {x}))"
    err = f"(({hi} * 100.0 - {p}) + ({x} - {hi}) * 100.0)"
    half_even = f"(CASE WHEN abs({p} - trunc({p})) = 0.5 THEN 2 * round({p} / 2) ELSE round({p}) END)"
    nearest = (f"(CASE WHEN {p} - floor({p}) = 0.5 AND {err} > 0 THEN ceil({p}) "
               f"WHEN {p} - floor({p}) = 0.5 AND {err} < 0 THEN floor({p}) ELSE {half_even} END)")
    return f"(CASE WHEN abs({x}) >= {2.0 ** 52 / 100.0!r} THEN {x} ELSE {nearest} / 100.0 END)"


def in_list_sql(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)
