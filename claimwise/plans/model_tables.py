"""Builders of the scoring tables from the model spreadsheet tables.

The spreadsheet arrives as small tables (a few thousand rows at most): the
diagnosis-to-condition map, the hierarchy, age/sex bands, rule formulas and
coefficients.  Each builder is a pure DataFrame transformation; rules stay
data (arrays of variable names) instead of generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import coefficient, hcc_variable, hcc_variable_from_number, sex_letter
from claimwise.functions.conditions import band_age_hi, band_age_lo, band_sex, parse_age_condition
from claimwise.operators.windows import fill_down, is_blank, running_group_id

# Model year of the coefficient sheet and the diagnosis validity column it uses.
MODEL_YEAR = 2022
# Name of the band row that lists all three models at once; it is not a band.
MIXED_MODEL = "Adult, Child, Infant"
# Metal levels with the coefficient column of each, in sheet order.
METALS = [
    ("Platinum", "platinum_level"),
    ("Gold", "gold_level"),
    ("Silver", "silver_level"),
    ("Bronze", "bronze_level"),
    ("Catastrophic", "catastrophic_level"),
]


def build_hcc_map(hcc_map: DataFrame, year: int = MODEL_YEAR) -> DataFrame:
    """One row per valid diagnosis code and condition category, with its conditions.

    Rows valid in ``year`` (``valid_<year> = 'Y'``); each non-null ``cc_1..cc_3``
    gives a row whose ``hcc`` is the variable name (37.1 -> HHS_HCC037_1).  Sex
    conditions become their upper-cased first letter, each from its own column.
    """
    valid = hcc_map.filter(F.col(f"valid_{year}") == "Y")
    cc = F.explode(F.array("cc_1", "cc_2", "cc_3")).alias("cc")
    rows = valid.select("icd10", "age_cond", "sex_cond", "age_split", "sex_split", cc).filter(F.col("cc").isNotNull())
    return rows.select(
        "icd10",
        hcc_variable_from_number("cc").alias("hcc"),
        "age_cond",
        sex_letter("sex_cond").alias("sex_cond"),
        "age_split",
        sex_letter("sex_split").alias("sex_split"),
    ).distinct()


def parse_age_conditions(hcc_map: DataFrame) -> DataFrame:
    """Every distinct age condition text of the map with its parsed bounds."""
    texts = hcc_map.select(F.explode(F.array("age_cond", "age_split")).alias("condition")).filter(
        F.col("condition").isNotNull()
    ).distinct()
    p = parse_age_condition("condition")
    return texts.select("condition", p["age_lo"].alias("age_lo"), p["lo_inclusive"].alias("lo_inclusive"),
                        p["age_hi"].alias("age_hi"), p["hi_inclusive"].alias("hi_inclusive"))


def build_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Pairs (head category, category it suppresses) from the comma lists, in variable form."""
    items = hierarchy.select(F.col("hcc").alias("head"), F.explode(F.split("set_zero", ",")).alias("item"))
    items = items.withColumn("item", F.trim("item")).filter(F.col("item") != "")
    return items.select(hcc_variable("head").alias("hcc"), hcc_variable("item").alias("set_zero")).distinct()


def build_age_bands(bands: DataFrame) -> DataFrame:
    """Band labels as (model, variable, sex, age_lo, age_hi); ranges are closed, null hi is open."""
    rows = bands.filter((F.col("model") != MIXED_MODEL) & band_sex("variable").isNotNull())
    return rows.select(
        "model",
        "variable",
        band_sex("variable").alias("sex"),
        band_age_lo("variable").alias("age_lo"),
        band_age_hi("variable").alias("age_hi"),
    )


def fill_down_formulas(formulas: DataFrame) -> DataFrame:
    """Formula sheet with blank model/variable/description/used cells filled from above, and group ids."""
    marked = running_group_id(formulas, "row_no", ~is_blank(F.col("variable")))
    filled = fill_down(marked, "row_no", ["model", "variable", "description", "used"])
    return filled.select("row_no", "model", "variable", "description", "used", "formula", "group_id")


# Grammar of one rule formula, after white space is collapsed to single blanks:
#   if V = 1 [and|or V = 1 ...] then V = 1;
#   if ... then do; V = 0|1; ... end;
# Only a block sets variables to 0.
_NAME = r"[^\s=;]+"
_TERM = _NAME + r" = 1"
_ALL_COND = rf"^{_TERM}( and {_TERM})*$"
_ANY_COND = rf"^{_TERM}( or {_TERM})+$"
_ASSIGN = _NAME + r" = [01];"
_ACTIONS = rf"^({_TERM};|do;( {_ASSIGN})+ end;)$"
_FORMULA = r"^if (.+) then (.+)$"


def normalize_rules(formulas: DataFrame) -> DataFrame:
    """Rule rows from the formula sheet: condition variables, variables set and zeroed.

    ``rule_id`` is the sheet row number; ``model`` is filled down.  A formula
    outside the supported grammar gets ``parsed = false`` and null arrays.
    """
    filled = fill_down(formulas, "row_no", ["model"])
    # Put blanks around '=' and ';' and collapse white space, so spacing does not matter.
    text = F.regexp_replace(F.regexp_replace(F.trim("formula"), r"\s*(=|;)\s*", " $1 "), r"\s+", " ")
    text = F.regexp_replace(F.trim(text), r" ;", ";")
    step = filled.select("row_no", "model", text.alias("f"))
    cond = F.regexp_extract("f", _FORMULA, 1)
    acts = F.regexp_extract("f", _FORMULA, 2)
    step = step.select("row_no", "model", "f", cond.alias("cond"), acts.alias("acts"))
    is_all = F.col("cond").rlike(_ALL_COND)
    is_any = F.col("cond").rlike(_ANY_COND)
    parsed = F.col("f").rlike(_FORMULA) & (is_all | is_any) & F.col("acts").rlike(_ACTIONS)
    terms = F.regexp_extract_all("cond", F.lit(r"(" + _NAME + r") = 1"), 1)
    body = F.regexp_replace("acts", r"^do; | end;$", "")
    empty = F.array().cast("array<string>")
    null_arr = F.lit(None).cast("array<string>")

    def when_parsed(c):
        return F.when(parsed, c).otherwise(null_arr)

    return step.select(
        F.col("row_no").alias("rule_id"),
        "model",
        when_parsed(F.when(is_all, terms).otherwise(empty)).alias("all_of"),
        when_parsed(F.when(is_any & ~is_all, terms).otherwise(empty)).alias("any_of"),
        when_parsed(F.regexp_extract_all(body, F.lit(r"(" + _NAME + r") = 1;"), 1)).alias("set_vars"),
        when_parsed(F.regexp_extract_all(body, F.lit(r"(" + _NAME + r") = 0;"), 1)).alias("zero_vars"),
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
    )


def build_factors_long(factors: DataFrame, year: int = MODEL_YEAR) -> DataFrame:
    """One coefficient per (model, variable, is_used, metal), rounded to 4 decimals."""
    rows = factors.filter(F.col("model").isNotNull())
    pairs = F.array(*[F.struct(F.lit(m).alias("metal"), F.col(c).alias("text")) for m, c in METALS])
    long = rows.select("model", "variable", "is_used", F.inline(pairs))
    return long.select(
        "model", "variable", "is_used", "metal", coefficient("text").alias("coeff"), F.lit(year).alias("year")
    )


def factors_wide(factors: DataFrame) -> DataFrame:
    """Coefficients with one numeric column per metal level."""
    rows = factors.filter(F.col("model").isNotNull())
    return rows.select(
        "model", "variable", "is_used", *[coefficient(c).alias(m.lower()) for m, c in METALS]
    )


def enrollment_factors(factors_long: DataFrame) -> DataFrame:
    """Coefficient rows of the enrollment-duration variables (``ED_n``)."""
    return factors_long.filter(F.col("variable").startswith("ED_"))


def code_sort_order(hcc_map: DataFrame) -> DataFrame:
    """Distinct condition categories of the map in numeric order with a 1-based sort index.

    The window has no partition key; it runs over the distinct categories of
    the fixed map (a few hundred rows), not over member data.
    """
    cc = hcc_map.select(F.explode(F.array("cc_1", "cc_2", "cc_3")).alias("cc")).filter(F.col("cc").isNotNull())
    distinct = cc.distinct().withColumn("hcc", hcc_variable_from_number("cc"))
    w = Window.orderBy("cc")
    return distinct.select("hcc", "cc", F.row_number().over(w).cast("int").alias("sort_index"))
