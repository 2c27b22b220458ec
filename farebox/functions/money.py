"""Exact money aggregates.

Dollar amounts are doubles at whole cents. Summing doubles gives results that depend on
the order rows are added, which varies with partitioning. Summing whole cents as a long is
exact and order-free, stays a fixed-width aggregation buffer, and is turned back into
dollars once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """The amount in whole cents as a long (half-up rounding of sub-cent parts)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * 100).cast("long")


def fixed_point_sum(value: Column | str, places: int = 2) -> Column:
    """Exact sum of a double column recorded at ``places`` decimals, as a double;
    NULLs are ignored and the result is NULL when no value is non-NULL."""
    value = F.col(value) if isinstance(value, str) else value
    scale = 10**places
    return (F.sum(F.round(value * scale).cast("long")) / F.lit(float(scale))).cast("double")


def money_sum(amount: Column | str) -> Column:
    """Sum of a dollar column, exact to the cent, as a double; NULLs are ignored,
    and the result is NULL when no value is non-NULL."""
    return fixed_point_sum(amount, 2)
