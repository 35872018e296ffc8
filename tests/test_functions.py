"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimwise.functions import (
    age_elapsed,
    age_meets,
    age_year_boundary,
    code_class,
    coefficient,
    enrollment_variable,
    exact_mean,
    hcc_variable,
    hcc_variable_from_number,
    months_whole,
    parse_age_condition,
    right_closed_label,
    round_decimals,
    section_index,
    sex_letter,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_decimals_uses_stored_value(spark):
    rows = [(0.69505,), (40.035,), (-2.5,), (1.005,), (None,), (0.0,)]
    got = _one(spark, rows, "x double", round_decimals("x", 4))
    assert got[:2] == [round(0.69505, 4), round(40.035, 4)]
    assert _one(spark, rows, "x double", round_decimals("x", 0)) == [1.0, 40.0, -3.0, 1.0, None, 0.0]
    assert _one(spark, [(40.035,)], "x double", round_decimals("x", 2)) == [40.03]


def test_exact_mean_is_order_free(spark):
    df = spark.createDataFrame([(11.69,), (68.38,), (None,)], "x double")
    assert df.agg(exact_mean("x", 2)).first()[0] == 40.04
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(exact_mean("x", 2)).first()[0] is None


def test_coefficient_text(spark):
    rows = [("0.695050",), (" 1.5 ",), ("",), ("n/a",), (None,)]
    assert _one(spark, rows, "t string", coefficient("t")) == [0.695, 1.5, None, None, None]


def test_hcc_variable_names(spark):
    rows = [("37.1",), ("37_1",), ("19",), (" 2 ",), ("120",), (None,)]
    assert _one(spark, rows, "t string", hcc_variable("t")) == [
        "HHS_HCC037_1", "HHS_HCC037_1", "HHS_HCC019", "HHS_HCC002", "HHS_HCC120", None,
    ]
    assert _one(spark, [(37.1,), (19.0,), (None,)], "x double", hcc_variable_from_number("x")) == [
        "HHS_HCC037_1", "HHS_HCC019", None,
    ]


def test_code_class_and_sex(spark):
    rows = [("99213",), ("0241U",), ("J1234",), ("0001F",), ("0450",), ("$X01",), (None,)]
    assert _one(spark, rows, "c string", code_class("c")) == ["9", "U", "J", "F", "0", "$", None]
    sexes = [("female",), (" M",), ("m",), ("U",), (None,)]
    assert _one(spark, sexes, "g string", sex_letter("g", trim=True)) == ["F", "M", "M", "U", None]


def test_section_index(spark):
    assert _one(spark, [("sec_12",), ("sec_oth",), (None,)], "s string", section_index("s")) == [12, None, None]


def test_parse_and_meet_age_conditions(spark):
    texts = ["age < 2", "age >= 21", "age = 0", "2<=age<=20", " 2 <= age <= 20 ", "weird", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [tuple(r[0]) for r in df.select(parse_age_condition("t")).collect()]
    assert parsed == [
        (None, None, 2, False),
        (21, True, None, None),
        (0, True, 0, True),
        (2, True, 20, True),
        (2, True, 20, True),
        (None, None, None, None),
        (None, None, None, None),
    ]
    ages = spark.createDataFrame(
        [(1, "age < 2"), (2, "age < 2"), (21, "age >= 21"), (0, "age = 0"), (20, "2<=age<=20"),
         (21, "2<=age<=20"), (None, "age < 2"), (None, None), (5, "weird")],
        "a int, t string",
    )
    got = [r[0] for r in ages.select(age_meets("a", "t")).collect()]
    assert got == [True, False, True, True, True, False, False, True, True]


def test_dates(spark):
    rows = [
        (dt.date(2021, 1, 31), dt.date(2021, 2, 28)),
        (dt.date(2021, 6, 1), dt.date(2022, 5, 31)),
        (dt.date(2020, 5, 15), dt.date(2022, 5, 31)),
        (dt.date(2022, 6, 1), dt.date(2022, 5, 31)),
    ]
    df = spark.createDataFrame(rows, "s date, e date")
    months = [r[0] for r in df.select(months_whole("s", "e")).collect()]
    assert months == [0, 11, 24, -1]
    ed = [r[0] for r in df.select(enrollment_variable(months_whole("s", "e"))).collect()]
    assert ed == [None, "ED_11", "ED_12", None]
    b = spark.createDataFrame([(dt.date(1980, 12, 31),), (None,)], "b date")
    end = dt.date(2022, 5, 31)
    assert [r[0] for r in b.select(age_year_boundary("b", end)).collect()] == [42, None]
    elapsed = b.select(age_elapsed("b", end)).first()[0]
    assert abs(elapsed - (end - dt.date(1980, 12, 31)).days / 365.2453) < 1e-12


def test_right_closed_label(spark):
    breaks = [float("-inf"), 0.0, 1.5, float("inf")]
    rows = [(-1.0,), (0.0,), (0.1,), (1.5,), (9.0,), (None,)]
    got = _one(spark, rows, "v double", right_closed_label("v", breaks))
    assert got == ["(-Inf,0]", "(-Inf,0]", "(0,1.5]", "(0,1.5]", "(1.5,Inf]", None]
