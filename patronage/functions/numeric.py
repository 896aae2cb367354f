"""Exact ratios with half-up rounding, computed in integer arithmetic.

Rounding a double is not exact (1.005 is stored just below 1.005), so report
percentages and means are rounded from the integer numerator and denominator:
``sign(n) * floor((2*|n|*10^p + d) / (2*d)) / 10^p`` for ``d > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def _floor_div(a: Column, b: Column) -> Column:
    """``a div b`` for ``a >= 0`` and ``b > 0``, exact in decimal arithmetic.

    Longs would be divided as doubles, which lose the last digits of large totals.
    """
    a, b = a.cast("decimal(32,0)"), b.cast("decimal(22,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_half_up_int(num: Column | str, den: Column | str, places: int) -> Column:
    """``round(num / den, places)`` half away from zero, scaled by ``10^places``, as a long.

    NULL when ``den`` is 0 or NULL. ``num`` and ``den`` must be integers.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = (F.abs(x).cast("decimal(20,0)") for x in (n, d))
    twice = F.lit(2 * 10 ** places).cast("decimal(10,0)")
    q = _floor_div(an * twice + ad, ad + ad)
    return F.when(d != 0, sign * q)


def ratio_half_up(num: Column | str, den: Column | str, places: int,
                  multiplier: int = 1) -> Column:
    """``round(multiplier * num / den, places)`` half up, as a double; NULL when ``den`` is 0."""
    scaled = round_half_up_int(_col(num).cast("long") * F.lit(multiplier), den, places)
    return scaled / F.lit(float(10 ** places))


def truncate_div(num: Column | str, den: int) -> Column:
    """Integer division truncated toward zero."""
    n = _col(num).cast("long")
    q = _floor_div(F.abs(n), F.lit(den).cast("long"))
    return F.when(n < 0, -q).otherwise(q)
