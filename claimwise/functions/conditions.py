"""Age and sex conditions of the diagnosis map, and age/sex band labels.

Age conditions are short texts such as ``age < 2``, ``age >= 21``,
``age = 0`` or ``2<=age<=20``.  They are parsed literally into bounds with
inclusiveness flags; an open bound is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted age-condition forms (white space optional around tokens).
_BETWEEN = r"^\s*(\d+)\s*<=\s*age\s*<=\s*(\d+)\s*$"
_BELOW = r"^\s*age\s*<\s*(\d+)\s*$"
_AT_LEAST = r"^\s*age\s*>=\s*(\d+)\s*$"
_EQUAL = r"^\s*age\s*=\s*(\d+)\s*$"

# Band label forms: MAGE_LAST_21_24, FAGE_LAST_60_GT, AGE0_MALE, AGE1_FEMALE.
_RANGE_LABEL = r"^([MF])AGE_LAST_(\d+)_(\d+|GT)$"
_SINGLE_LABEL = r"^AGE(\d+)_(MALE|FEMALE)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def parse_age_condition(c) -> Column:
    """Struct ``(age_lo, lo_inclusive, age_hi, hi_inclusive)`` of an age condition text.

    A text of no known form, and a null text, give a struct of nulls.
    """
    t = _col(c)
    null_int = F.lit(None).cast("int")
    null_bool = F.lit(None).cast("boolean")
    between, below, at_least, equal = (t.rlike(p) for p in (_BETWEEN, _BELOW, _AT_LEAST, _EQUAL))
    lo = (
        F.when(between, _num(t, _BETWEEN, 1))
        .when(at_least, _num(t, _AT_LEAST, 1))
        .when(equal, _num(t, _EQUAL, 1))
        .otherwise(null_int)
    )
    hi = (
        F.when(between, _num(t, _BETWEEN, 2))
        .when(below, _num(t, _BELOW, 1))
        .when(equal, _num(t, _EQUAL, 1))
        .otherwise(null_int)
    )
    lo_inc = F.when(between | at_least | equal, F.lit(True)).otherwise(null_bool)
    hi_inc = F.when(between | equal, F.lit(True)).when(below, F.lit(False)).otherwise(null_bool)
    return F.struct(
        lo.alias("age_lo"), lo_inc.alias("lo_inclusive"), hi.alias("age_hi"), hi_inc.alias("hi_inclusive")
    )


def age_meets_parsed(age, parsed) -> Column:
    """True when ``age`` meets a condition already parsed by ``parse_age_condition``.

    A struct of nulls (no condition, or a text of no known form) passes; a
    null age fails any condition that has a bound.
    """
    a = _col(age)
    p = _col(parsed)
    lo, lo_inc, hi, hi_inc = p["age_lo"], p["lo_inclusive"], p["age_hi"], p["hi_inclusive"]
    lo_ok = lo.isNull() | F.when(lo_inc, a >= lo).otherwise(a > lo)
    hi_ok = hi.isNull() | F.when(hi_inc, a <= hi).otherwise(a < hi)
    return F.coalesce(lo_ok & hi_ok, F.lit(False))


def age_meets(age, condition) -> Column:
    """True when ``age`` meets the condition text.

    A null condition passes, and so does a text of no known form; a null age
    fails any condition that has a bound.
    """
    return age_meets_parsed(age, parse_age_condition(condition))


def null_or_equal(condition, value) -> Column:
    """A condition passes when it is absent or equals the value (a null value fails a set condition)."""
    c = _col(condition)
    return c.isNull() | F.coalesce(c == _col(value), F.lit(False))


def band_sex(label) -> Column:
    """Sex letter of a band label, null when the label is not a band."""
    t = _col(label)
    return (
        F.when(t.rlike(_RANGE_LABEL), F.regexp_extract(t, _RANGE_LABEL, 1))
        .when(t.rlike(_SINGLE_LABEL), F.substring(F.regexp_extract(t, _SINGLE_LABEL, 2), 1, 1))
    )


def band_age_lo(label) -> Column:
    t = _col(label)
    return F.when(t.rlike(_RANGE_LABEL), _num(t, _RANGE_LABEL, 2)).when(
        t.rlike(_SINGLE_LABEL), _num(t, _SINGLE_LABEL, 1)
    )


def band_age_hi(label) -> Column:
    """Upper age of a band label; null for an open ``_GT`` band or a non-band."""
    t = _col(label)
    return F.when(t.rlike(_RANGE_LABEL), _num(t, _RANGE_LABEL, 3)).when(
        t.rlike(_SINGLE_LABEL), _num(t, _SINGLE_LABEL, 1)
    )


def band_upper_text(label) -> Column:
    """Upper part of a range band label as written: ``'24'`` or ``'GT'``."""
    t = _col(label)
    return F.when(t.rlike(_RANGE_LABEL), F.regexp_extract(t, _RANGE_LABEL, 3))


def is_range_band(label) -> Column:
    return _col(label).rlike(_RANGE_LABEL)
