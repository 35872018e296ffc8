"""Date arithmetic used for enrollment and ages.

Whole months are computed with explicit calendar arithmetic rather than
``months_between``, whose end-of-month rule would count Jan-31..Feb-28 as a
whole month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per year used for elapsed ages.
DAYS_PER_YEAR = 365.2453


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d) -> Column:
    """A date literal for ``datetime.date`` values, else a column (name or Column)."""
    if isinstance(d, dt.date):
        return F.lit(d.isoformat()).cast("date")
    return _col(d)


def months_whole(start, end) -> Column:
    """Whole months from ``start`` to ``end``: 12*dy + dm, less one if start's day exceeds end's day."""
    s, e = _date(start), _date(end)
    return (
        (F.year(e) - F.year(s)) * 12
        + (F.month(e) - F.month(s))
        - F.when(F.dayofmonth(s) > F.dayofmonth(e), 1).otherwise(0)
    ).cast("int")


def enrollment_variable(months, cap: int = 12) -> Column:
    """``'ED_'`` + min(months, cap) for a positive number of months, else null."""
    m = _col(months)
    return F.when(m > 0, F.concat(F.lit("ED_"), F.least(m, F.lit(cap)).cast("string")))


def age_year_boundary(birth, as_of) -> Column:
    """Number of year boundaries from the birth date to ``as_of``: year(as_of) - year(birth)."""
    return (F.year(_date(as_of)) - F.year(_col(birth))).cast("int")


def age_elapsed(birth, as_of) -> Column:
    """Elapsed years as days / 365.2453 (a double, negative for later births)."""
    return F.datediff(_date(as_of), _col(birth)) / F.lit(DAYS_PER_YEAR)
