"""Exact rounding of ratios and averages.

Reports round the exact ratio, not a binary double, so a tie such as 6.125 rounds the same way in every
engine. All arithmetic is on integers held as decimal(38,0); a quotient is only taken of an exact multiple,
so Spark's decimal division never rounds an intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for any integer ``a`` and ``b > 0``, computed exactly."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded to ``places`` decimals, halves away from zero (non-negative counts)."""
    scale = 10 ** places
    p = part.cast(_INT)
    w = whole.cast(_INT)
    k = int_div(p * F.lit(200 * scale) + w, w * F.lit(2))
    return k.cast("double") / F.lit(float(scale))


def percent_half_even(part: Column, whole: Column, places: int = 1) -> Column:
    """``part * 100 / whole`` rounded to ``places`` decimals, halves to even (non-negative counts)."""
    scale = 10 ** places
    x = part.cast(_INT) * F.lit(100 * scale)
    w = whole.cast(_INT)
    q = int_div(x, w)
    rem = F.pmod(x, w)
    up = (rem * 2 > w) | ((rem * 2 == w) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("double") / F.lit(float(scale))


def average_half_up(total: Column, count: Column, places: int = 2, total_scale: int = 4) -> Column:
    """Exact decimal ``total / count`` rounded to ``places`` decimals, halves away from zero.

    ``total`` is a decimal sum with ``total_scale`` decimals; it is turned into an exact integer first.
    """
    scale = 10 ** places
    unit = 10 ** total_scale
    magnitude = (F.abs(total) * F.lit(unit)).cast(_INT)
    n = count.cast(_INT)
    k = int_div(magnitude * F.lit(2 * scale) + n * F.lit(unit), n * F.lit(2 * unit))
    return F.signum(total) * k.cast("double") / F.lit(float(scale))
