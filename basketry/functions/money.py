"""Exact money arithmetic.

Amounts arrive as binary doubles that were rounded to cents.  Summing them
as doubles drifts by fractions of a cent and rounding a double that sits on
a half cent goes either way, so every money aggregate here converts the
values to decimals first (a double converts through its shortest decimal
text, so 449.54 becomes exactly 449.54), sums exactly, rounds half-up
(ties away from zero) and converts to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values up to 10^20 with 8 decimals; a sum widens to DECIMAL(38, 8).
EXACT = "decimal(28,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double amount as an exact decimal; one that does not fit is an error, never lost from a sum."""
    return _col(c).cast(EXACT)


def sum_exact(c: Column | str) -> Column:
    """Exact decimal sum of a double amount column (aggregate)."""
    return F.sum(exact(c))


SUM_TYPE = "decimal(38,8)"


def array_sum_exact(arr: Column | str, amount) -> Column:
    """Exact decimal sum of ``amount(element)`` over an array; nulls count as 0."""
    zero = F.lit(0).cast(SUM_TYPE)
    return F.aggregate(
        _col(arr),
        zero,
        lambda acc, x: (acc + F.coalesce(amount(x), zero)).cast(SUM_TYPE),
    )


def round_half_up(dec: Column, scale: int = 2) -> Column:
    """Round a decimal half-up and return a double."""
    return F.round(dec, scale).cast("double")


def money(c: Column | str) -> Column:
    """Aggregate: exact sum of an amount column, rounded half-up to cents."""
    return round_half_up(sum_exact(c))


def mean_half_up(total: Column, n: Column, scale: int = 2) -> Column:
    """Exact ``total / n`` rounded half-up; null when ``n`` is 0 or null.

    ``total`` is an exact decimal sum.  With the operands below the quotient
    keeps 16 decimals before the final rounding, so the half-up decision is
    exact for any group of fewer than 10^14 rows.
    """
    q = total.cast("decimal(30,8)") / n.cast("decimal(19,0)")
    return F.when(n > 0, round_half_up(q, scale))
