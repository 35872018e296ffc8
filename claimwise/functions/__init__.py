"""Column functions (``Column -> Column``) built from Spark SQL expressions."""

from claimwise.functions.bins import right_closed_bin, right_closed_label
from claimwise.functions.codes import (
    cc_number_text,
    code_class,
    coefficient,
    dot_to_underscore,
    hcc_variable,
    hcc_variable_from_number,
    section_index,
    section_number,
    sex_letter,
)
from claimwise.functions.conditions import age_meets, age_meets_parsed, null_or_equal, parse_age_condition
from claimwise.functions.numbers import exact_mean, round_decimals
from claimwise.functions.dates import age_elapsed, age_year_boundary, enrollment_variable, months_whole

__all__ = [
    "age_elapsed",
    "age_meets",
    "age_meets_parsed",
    "age_year_boundary",
    "cc_number_text",
    "code_class",
    "coefficient",
    "dot_to_underscore",
    "enrollment_variable",
    "exact_mean",
    "hcc_variable",
    "hcc_variable_from_number",
    "months_whole",
    "null_or_equal",
    "parse_age_condition",
    "right_closed_bin",
    "round_decimals",
    "right_closed_label",
    "section_index",
    "section_number",
    "sex_letter",
]
