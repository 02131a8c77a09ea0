"""Occupancy rates as report text.

Detail rows and the total row of the report round differently, and both rules are kept:

* ``percent_half_up`` rounds the exact ratio half away from zero (1/8 is 13), using
  integer arithmetic so that no binary fraction can push 57.5 down to 57.
* ``percent_half_even`` rounds the double-precision ratio half to even (1/8 is 12),
  computing ``n / d * 100`` in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """round_half_up(100 * n / d) as BIGINT, exact for integer inputs; NULL if d is 0.

    For |q| = 100|n| / |d| the rounded magnitude is floor((2*100|n| + |d|) / (2|d|)),
    and the sign is that of n * d.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    num = F.abs(n) * F.lit(200) + F.abs(d)
    den = F.abs(d) * F.lit(2)
    # num - (num mod den) is a multiple of den, so the decimal quotient is exact.
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)")
    magnitude = F.when(d != 0, (whole / den.cast("decimal(38,0)")).cast("long"))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, magnitude * sign)


def percent_half_even(numerator: Column | str, denominator: Column | str) -> Column:
    """bround(n / d * 100) on doubles as BIGINT; NULL if d is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, F.bround(n / d * F.lit(100.0), 0).cast("long"))


def prefix_percent(value: Column, zero_when_null: bool = True) -> Column:
    """'%' followed by the integer, as detail rows show it ('%85')."""
    v = F.coalesce(value, F.lit(0)) if zero_when_null else value
    return F.concat(F.lit("%"), v.cast("long").cast("string"))


def suffix_percent(value: Column, zero_when_null: bool = True) -> Column:
    """The integer followed by '%', as the total row shows it ('85%')."""
    v = F.coalesce(value, F.lit(0)) if zero_when_null else value
    return F.concat(v.cast("long").cast("string"), F.lit("%"))
