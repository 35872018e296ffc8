"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_decimals(c, scale: int) -> Column:
    """Round a double to ``scale`` decimals, half away from zero, on its stored binary value.

    Spark's ``round`` rounds the shortest decimal text of a double, so
    0.69505 (stored as 0.6950499999...) becomes 0.6951.  Scaling, rounding
    and unscaling in floating point keeps the stored value's side of the
    midpoint and gives 0.695, as most SQL engines and numeric libraries do.
    Null stays null.
    """
    x = F.col(c) if isinstance(c, str) else c
    m = float(10**scale)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(m) + F.lit(0.5)) / F.lit(m)


def exact_mean(c, scale: int) -> Column:
    """Aggregate: mean of a money column computed in decimals and rounded half up to ``scale`` decimals.

    Summing doubles depends on the order of the rows, so a mean that lies on
    a rounding midpoint (such as 229.195) could round either way from run to
    run.  Summing exact decimals (6 decimal places) makes the result the same
    on every partitioning.  Nulls are skipped; a group of nulls gives null.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(x.cast("decimal(30,6)")), scale).cast("double")


def exact_sum(column: str) -> Column:
    """Sum of a double column in decimals (10 places), so that the order of the rows can't change it."""
    return F.sum(F.col(column).cast("decimal(28,10)")).cast("double")
