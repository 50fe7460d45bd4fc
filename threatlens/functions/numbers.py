"""Exact rounding of ratios and means, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def int_div(num: Column, den: Column) -> Column:
    """Integral division, truncating toward zero (exact for decimals and longs)."""
    return F.call_function("div", num, den)


def round_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` are integral; the rounding is done in exact integer
    arithmetic, so halves are never lost to binary floating point. Null when
    ``den`` is 0 or null.
    """
    f = 10 ** digits
    n = num.cast(_DEC) * F.lit(scale * f * 2).cast(_DEC)
    d = den.cast(_DEC)
    mag = int_div(F.abs(n) + d, d * 2)
    q = F.when(n < 0, -mag).otherwise(mag)
    out = q.cast("double") / F.lit(float(f))
    return F.when(d > 0, out)


def round_mean(total: Column, count: Column, digits: int, unit_digits: int = 0) -> Column:
    """Mean ``total / count`` rounded half away from zero.

    ``total`` is a sum of values with ``unit_digits`` decimals (e.g. 1 for
    scores such as 7.5); it is scaled to an integer first.
    """
    units = (total * F.lit(10 ** unit_digits)).cast(_DEC)
    return round_ratio(units, count * F.lit(10 ** unit_digits), digits)
