"""Exact rounded ratios.

Shares and means are reported as whole numbers, rounded half away from zero,
from the exact rational value.  Doing the division in floating point (or in a
decimal with a fixed scale) can land just below or above a half and round the
wrong way, so the rounding is done in integer arithmetic:

    round(n / d) = sign(n) * sign(d) * floor((2|n| + |d|) / (2|d|))
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integral ``a`` and positive ``b``, exactly.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal quotient is an
    exact whole number.
    """
    dec = "decimal(38,0)"
    return ((a - F.pmod(a, b)).cast(dec) / b.cast(dec)).cast("bigint")


def ratio_rounded(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half away from zero, as bigint.

    Both inputs are integral.  NULL when either is NULL or the denominator is 0.
    """
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    magnitude = floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = (F.signum(n) * F.signum(d)).cast("bigint")
    return F.when(d != 0, sign * magnitude).cast("bigint")


def share_pct(part, total) -> Column:
    """Whole-number percentage ``100 * part / total``, rounded half away from zero.

    NULL when ``total`` is NULL or 0.
    """
    return ratio_rounded(_col(part).cast("bigint") * 100, total)


def rounded_mean(value) -> Column:
    """Aggregate: mean of non-NULL integral ``value``, rounded half away from zero."""
    v = _col(value)
    return ratio_rounded(F.sum(v.cast("bigint")), F.count(v))
