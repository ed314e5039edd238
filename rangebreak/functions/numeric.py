"""Numeric helpers: banker's rounding and division with sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round half to even on the scaled binary value, like NumPy's ``round``.

    ``rint`` rounds ties to even; adding 0.0 turns a negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column, den: Column, when_zero: float | None = None) -> Column:
    """``num / den``, or ``when_zero`` (null by default) when ``den`` is 0 or null."""
    r = F.try_divide(num, den)
    return r if when_zero is None else F.coalesce(r, F.lit(float(when_zero)))
