"""Right-closed binning of scores.

``Bucketizer`` is left-closed, so bins are computed from the breaks as
Column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def right_closed_bin(value, breaks: Sequence[float]) -> tuple[Column, Column]:
    """Bounds ``(lo, hi)`` of the right-closed bin ``(lo, hi]`` holding ``value``.

    ``breaks`` are ascending; ``float('-inf')`` or ``float('inf')`` may open the
    ends (an infinite lower end is returned as null).  Values outside every bin
    and null values give null bounds.
    """
    v = _col(value)
    lo_expr = hi_expr = None
    for lo, hi in zip(breaks[:-1], breaks[1:]):
        cond = (v > F.lit(lo)) if lo != float("-inf") else v.isNotNull()
        if hi != float("inf"):
            cond = cond & (v <= F.lit(hi))
        lo_val = F.lit(None).cast("double") if lo == float("-inf") else F.lit(float(lo))
        hi_val = F.lit(None).cast("double") if hi == float("inf") else F.lit(float(hi))
        lo_expr = (F.when(cond, lo_val) if lo_expr is None else lo_expr.when(cond, lo_val))
        hi_expr = (F.when(cond, hi_val) if hi_expr is None else hi_expr.when(cond, hi_val))
    return lo_expr, hi_expr


def right_closed_label(value, breaks: Sequence[float]) -> Column:
    """Label ``'(lo,hi]'`` of the right-closed bin holding ``value``; ``inf`` is written ``Inf``."""
    v = _col(value)
    expr = None
    for lo, hi in zip(breaks[:-1], breaks[1:]):
        cond = v > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (v <= F.lit(hi))
        hi_txt = "Inf" if hi == float("inf") else _fmt(hi)
        lo_txt = "-Inf" if lo == float("-inf") else _fmt(lo)
        label = F.lit(f"({lo_txt},{hi_txt}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
