"""Tests for column expressions, covering edge cases that a plain cast or pad would get wrong."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from lotline.functions.dates import parse_compact_date, parse_month_first
from lotline.functions.keys import build_handle, handle_from_number
from lotline.functions.lookups import literal
from lotline.functions.numbers import canonical_number, parse_number, sum_money
from lotline.functions.text import clean_name
from tests.support.city import INF, NAN


def assert_function_outputs(spark, function, data_type: str, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [
        result for (result,) in input_df.select(function(col("value"))).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_build_handle(spark):
    cases = {
        (123.05, 40): "10123050040",
        (4.35, 7): "10004350007",
        (0.0, 0): "10000000000",
        (9999.99, 999): "19999990999",
        (9999.996, 1): "110000000001",
        (1.0, 1234): "100010001234",
        (-1.5, -5): "100-15000-5",
        (None, 10): "10000NA0010",
        (NAN, 10): "10000NA0010",
        (-INF, None): "10000NA0NA",
        (1.0, None): "10001000NA",
    }
    assert_function_outputs(
        spark,
        lambda key: build_handle(key.block, key.parcel),
        "struct<block double, parcel int>",
        cases,
    )


def test_handle_from_number(spark):
    cases = {
        10001000010.0: "10001000010",
        1e10: "10000000000",
        999999999999999.0: "9" * 15,
        7.0: "7",
    }
    assert_function_outputs(
        spark,
        handle_from_number,
        "double",
        cases | dict.fromkeys([None, NAN, INF, 1.5, 1e15]),
    )


def test_parse_month_first(spark):
    valid_cases = {
        "04/27/98 00:00:00": datetime(1998, 4, 27),
        "01/02/68 00:00:00": datetime(2068, 1, 2),
        "01/02/69 00:00:00": datetime(1969, 1, 2),
        "1/2/0098 0:00:00": datetime(98, 1, 2),
        " 2-29.2016   23:59:59 ": datetime(2016, 2, 29, 23, 59, 59),
        "4/20/2019 12:30:48 AM": datetime(2019, 4, 20, 0, 30, 48),
        "4/20/2019 12:30:48pm": datetime(2019, 4, 20, 12, 30, 48),
        "4/20/2019 09:30:48  pM": datetime(2019, 4, 20, 21, 30, 48),
        "3/12/2017 2:30:00": datetime(2017, 3, 12, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "4/20/2019",
        "4/20/2019 9:30",
        "2/29/2019 0:00:00",
        "13/1/2019 0:00:00",
        "1/1/201 0:00:00",
        "1/1/0000 0:00:00",
        "1/1/2019 24:00:00",
        "1/1/2019 0:00:60",
        "1/1/2019 13:00:00 PM",
        "1/1/2019 0:00:00 AM",
        "1/1/2019\t0:00:00",
        "1/1/2019 0:00:00\n",
        "١/١/2019 0:00:00",
    ]
    assert_function_outputs(
        spark, parse_month_first, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_compact_date(spark):
    invalid_cases = dict.fromkeys([None, "20130229", "2012022", "00000101", "2012-2-2"])
    assert_function_outputs(
        spark,
        parse_compact_date,
        "string",
        {"20120229": date(2012, 2, 29), **invalid_cases},
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                " +12 ": 12,
                "-0": 0,
                "2147483648": None,
                "1.5": None,
                "": None,
                "1\n": None,
            },
        ),
        (
            "double",
            {
                "1.": 1.0,
                "-.5e1": -5.0,
                "NaN": None,
                "Infinity": None,
                "1d": None,
                "0x10": None,
                ".": None,
            },
        ),
    ],
)
def test_parse_number(spark, data_type, cases):
    assert_function_outputs(
        spark, lambda text: parse_number(text, data_type), "string", cases
    )


def test_equal_numbers_have_same_canonical_form(spark):
    cases = {
        **dict.fromkeys(["1200", " 01200.00 ", "+1.2E3", "12000e-1", ".12e+4"], "12e2"),
        **dict.fromkeys(["0", "-0.0", "0e9"], "0"),
        **dict.fromkeys([None, "", "12O0", "1e", "NaN", "1 2"], None),
        "-1200": "-12e2",
        "9007199254740993": "9007199254740993e0",
    }
    assert_function_outputs(spark, canonical_number, "string", cases)


def test_clean_name(spark):
    cases = {
        " Weiß ,  rené inc. ": "WEISS RENÉ INC",
        "a\tb": "A\tB",
        " ., ": None,
        None: None,
    }
    assert_function_outputs(spark, clean_name, "string", cases)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2], 0.3),
        ([0.01] * 1000, 10.0),
        ([0.001, 0.001], 0.002),
        ([1e300, 1.0], 1e300),
        ([INF, 1.0], INF),
    ],
)
def test_sum_money_is_exact_for_cents_and_preserves_other_amounts(
    spark, amounts, total
):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert df.select(sum_money(col("amount"))).first()[0] == total


def test_sql_literals_round_trip(spark):
    values = [None, -3, 1e-7, "it's", "back\\slash\\'"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
