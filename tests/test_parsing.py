"""Lenient parsers: accepted forms and what becomes NULL."""

from __future__ import annotations

from datetime import datetime

import pytest

from txlab.functions.parsing import finite_double, parse_datetime, whole_number
from txlab.plans.hourly import field_values


def _one(spark, expr, value, schema="s STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr("s").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [("1", 1), (" 1 ", 1), ("1.0", 1), ("1e3", 1000), ("+7", 7), ("-0012", -12), ("1.50e1", 15),
     ("1.5", None), ("NaN", None), ("inf", None), ("1d", None), ("", None), ("x", None), ("1e-2", None), ("1e-30", None),
     ("1.0000000000000000001", None), ("0\r", None), ("0e-5", 0), ("120e-1", 12), ("120e-2", None), ("0.5e1", 5), (".0", 0),
     ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None)],
)
def test_whole_number(spark, text, expected):
    assert _one(spark, whole_number, text) == expected


def test_whole_number_respects_width(spark):
    assert _one(spark, lambda c: whole_number(c, "int"), "3000000000") is None
    assert _one(spark, lambda c: whole_number(c, "int"), "2147483647") == 2147483647


@pytest.mark.parametrize(
    "text, expected", [("1.5", 1.5), (" 2 ", 2.0), ("1e3", 1000.0), ("NaN", None), ("inf", None), ("1e400", None), ("1d", None)]
)
def test_finite_double(spark, text, expected):
    assert _one(spark, finite_double, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-8-2 1:00:00", datetime(2019, 8, 2, 1)),
        ("2025-2-3 7:05:09", datetime(2025, 2, 3, 7, 5, 9)),
        (" 2025-02-03 07:05:09 ", datetime(2025, 2, 3, 7, 5, 9)),
        ("2025-02-03 24:00:00", None),
        ("2025-02-30 01:00:00", None),
        ("2025-02-03", None),
        ("2025-02-03 07:05:60", None),
    ],
)
def test_parse_datetime(spark, text, expected):
    assert _one(spark, parse_datetime, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("7", 7), (" 7 ", None), ("7.0", None), ("x", None), ("1d", None), ("3000000000", None), ("-12", -12),
     ("+5", 5), ("١٢", 12), ("n/a", None), ("2147483647", 2147483647)],
)
def test_integer_field_of_csv_lines(spark, text, expected):
    lines = spark.createDataFrame([(text + ",x",)], "value STRING")
    assert field_values(lines).first()["field"] == expected
