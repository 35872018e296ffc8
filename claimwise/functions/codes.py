"""Column expressions for diagnosis, condition-category and procedure codes.

All functions take and return ``pyspark.sql.Column`` objects built from
built-in Spark SQL expressions, so they stay inside whole-stage codegen.
Codes are always strings: leading zeros matter and are never cast away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.functions.numbers import round_decimals

# Prefix of a condition-category variable name, e.g. HHS_HCC037_1.
HCC_PREFIX = "HHS_HCC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_to_underscore(c) -> Column:
    """``'37.1'`` -> ``'37_1'``; null stays null."""
    return F.regexp_replace(_col(c), r"\.", "_")


def cc_number_text(c) -> Column:
    """A numeric condition category in shortest text form: 37.1 -> '37.1', 19.0 -> '19'."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def hcc_variable(c) -> Column:
    """Condition-category text to its variable name.

    The text is read as ``<integer part>[_ or .<suffix>]``: the integer part is
    left-padded with zeros to three digits and the suffix, if any, follows an
    underscore.  ``'37_1'`` and ``'37.1'`` give ``HHS_HCC037_1``; ``'19'`` gives
    ``HHS_HCC019``; null stays null.
    """
    text = dot_to_underscore(F.trim(_col(c)))
    head = F.regexp_extract(text, r"^([^_]*)", 1)
    tail = F.regexp_extract(text, r"^[^_]*_(.*)$", 1)
    name = F.concat(
        F.lit(HCC_PREFIX),
        F.lpad(head, 3, "0"),
        F.when(tail != "", F.concat(F.lit("_"), tail)).otherwise(F.lit("")),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(name)


def hcc_variable_from_number(c) -> Column:
    """Numeric condition category (double) to its variable name: 37.1 -> HHS_HCC037_1."""
    return hcc_variable(cc_number_text(c))


def sex_letter(c, trim: bool = False) -> Column:
    """First character, upper-cased (``'female'`` -> ``'F'``); null stays null.

    With ``trim=True`` white space is removed first (member genders such as ``' M'``).
    """
    x = _col(c)
    if trim:
        x = F.trim(x)
    return F.upper(F.substring(x, 1, 1))


def code_class(c) -> Column:
    """Class letter of a procedure code.

    The fifth character when the code is four characters followed by one
    upper-case letter and nothing more (``0241U`` -> ``U``), else the first
    character (``99213`` -> ``9``, ``J1234`` -> ``J``).  Null stays null.
    """
    x = _col(c)
    fifth = F.substring(x, 5, 1)
    is_suffixed = (F.length(x) == 5) & (fifth >= F.lit("A")) & (fifth <= F.lit("Z"))
    return F.when(is_suffixed, fifth).otherwise(F.substring(x, 1, 1))


def coefficient(c, scale: int = 4) -> Column:
    """Coefficient text to a number rounded to ``scale`` decimals; blank or non-numeric gives null."""
    return round_decimals(F.trim(_col(c)).try_cast("double"), scale)


def section_number(seq) -> Column:
    """Section number text of a range statement: 25 -> ``'sec_25'``."""
    return F.concat(F.lit("sec_"), _col(seq).cast("string"))


def section_index(c) -> Column:
    """``'sec_12'`` -> 12 (the number after the last underscore); other texts give null."""
    return F.regexp_extract(_col(c), r"_(\d+)$", 1).try_cast("int")
