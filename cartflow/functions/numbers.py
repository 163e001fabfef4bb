"""Numeric and display expressions used by the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(c: Column) -> Column:
    """A stored DOUBLE measure truncated toward zero; null becomes 0."""
    return F.coalesce(c, F.lit(0.0)).cast("long")


def sum_whole(c: Column) -> Column:
    """Sum of a DOUBLE measure, nulls skipped, truncated toward zero, 0 when there is nothing."""
    return whole(F.sum(c))


def percent(n: Column, d: Column, places: int) -> Column:
    """100 * n / d rounded half-up (away from zero) to ``places`` decimals, 0 when d is 0.

    n and d are whole numbers. The rounding is done in exact integer arithmetic,
    ``(2*|n|*100*10^places + |d|) div (2*|d|)``, so a value such as 6.25 rounds to 6.3 and no
    floating-point error can move a result across a rounding boundary.
    """
    scale = 100 * 10**places
    an = F.abs(n).cast("decimal(38,0)")
    ad = F.abs(d).cast("decimal(38,0)")
    num = an * F.lit(2 * scale) + ad
    den = ad * F.lit(2)
    # Subtracting the remainder first makes the division exact, so no rounding happens before it.
    q = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.signum(n) * F.signum(d) * q.cast("double") / F.lit(10.0**places)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(signed)


def thousands(n: Column) -> Column:
    """A whole number with ',' every three digits, such as '12,345'."""
    return F.format_number(n, 0)
