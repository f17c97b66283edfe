"""Exact rounding of ratios, half away from zero.

Floating-point ``round(a / b, k)`` is not exact: 23/40 is stored as
0.57499999... and can round either way depending on the engine. Reports
round ratios of whole numbers (counts, day sums, rupiah sums), so the
rounding is done in integer arithmetic instead::

    q = (2·|n|·10^k + |d|) div (2·|d|)        # |n/d|·10^k, halves up
    result = sign(n)·sign(d) · q / 10^k

Operands are widened to ``decimal(38,0)`` first, so sums of money cannot
overflow while being scaled. A zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def scaled_quotient(numerator, denominator, decimals: int) -> Column:
    """round_half_away(n / d · 10^decimals) as a long, or null if d is 0/null."""
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    k = 10 ** decimals
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * k).cast(_WIDE) + F.abs(d),
        F.abs(d) * F.lit(2).cast(_WIDE),
    )
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def ratio(numerator, denominator, decimals: int) -> Column:
    """n / d rounded half away from zero to ``decimals`` places, as a double.

    The scaled quotient is divided by 10^decimals in decimal arithmetic (an
    exact operation) and converted to double once, so the result is the
    double nearest to the rounded decimal even for very large quotients.
    """
    q = scaled_quotient(numerator, denominator, decimals)
    if decimals == 0:
        return q.cast("double")
    return (q.cast(_WIDE) / F.lit(10 ** decimals).cast("decimal(20,0)")).cast("double")


def percent(part, whole, decimals: int = 1) -> Column:
    """100 · part / whole, rounded half away from zero."""
    return ratio(_col(part).cast(_WIDE) * F.lit(100).cast(_WIDE), whole, decimals)


def round_double(value, decimals: int) -> Column:
    """Half-away rounding of a value that is not a ratio of integers."""
    return F.round(_col(value), decimals)
