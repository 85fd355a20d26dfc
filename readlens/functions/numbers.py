"""Numeric expressions shared by the KPI tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round1(x: Column) -> Column:
    """Round a double to one decimal the way Python's ``round(x, 1)`` does.

    Python rounds the exact binary value of ``x``, half to even. ``y = 10x`` is
    formed as ``8x + 2x`` (``8x`` is exact) and ``e`` recovers the rounding error
    of that sum. When ``y`` lands exactly on ``.5`` but the exact product did
    not, ``e`` says which way the true value lies; otherwise ``rint`` (half to
    even) decides. Division by 10 then yields the double nearest ``k / 10``.
    """
    x8 = x * F.lit(8.0)
    x2 = x * F.lit(2.0)
    y = x8 + x2
    e = (x8 - y) + x2
    tie = (y - F.floor(y)) == F.lit(0.5)
    r = (
        F.when(tie & (e > 0), F.ceil(y).cast("double"))
        .when(tie & (e < 0), F.floor(y).cast("double"))
        .otherwise(F.rint(y))
    )
    return r / F.lit(10.0)


def click_rate(clicks: Column, opens: Column) -> Column:
    """``clicks / opens * 100`` rounded to one decimal; ``0.0`` without opens."""
    x = (clicks.cast("double") / opens.cast("double")) * F.lit(100.0)
    return F.when(opens > 0, round1(x)).otherwise(F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds, as a ``bigint`` (null conditions count as false)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")
