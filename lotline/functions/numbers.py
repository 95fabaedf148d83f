"""Numeric parsing and aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    rint,
    rtrim,
    split_part,
    substring_index,
    translate,
    trim,
    when,
)

from lotline.functions.text import matches

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"

# Types that can be inferred from strings, in widening order: each can represent all values of the previous ones.
INFERRED_TYPES = {0: "empty", 1: "integer", 2: "double", 3: "string"}
_INT_MAX = 2**31 - 1

# Below this amount, the value in whole cents is exactly representable as a double.
_MAX_EXACT_AMOUNT = 1e13


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string as ``int``, ``bigint`` or ``double``, ignoring surrounding spaces; null if invalid or too large.

    A plain cast would also accept literals such as ``NaN`` and suffixes such as ``1d``, and parse ``1e999`` as infinity.
    """
    number = text.try_cast(data_type)
    if data_type == "double":
        return when(
            matches(text, f" *{DECIMAL_PATTERN} *") & (F.abs(number) < float("inf")),
            number,
        )
    return when(matches(text, f" *{INTEGER_PATTERN} *"), number)


def type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` key of the narrowest type that fits a value, ignoring surrounding spaces."""
    value = trim(text)
    return (
        when(value.isNull() | (value == ""), 0)
        .when(parse_number(value, "int") >= -_INT_MAX, 1)
        .when(matches(value, DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def canonical_number(text: Column) -> Column:
    """Normalize a decimal string so that equal numbers have the same representation; null if not numeric.

    The canonical form is the significant digits and a base-10 exponent, so long numbers that would
    round to the same double remain distinct.
    """
    number = translate(trim(text), "E", "e")
    mantissa = substring_index(number, "e", 1)
    digits = translate(mantissa, "+-.", "")
    significant_digits = btrim(digits, lit("0"))
    exponent = when(number.contains("e"), substring_index(number, "e", -1)).otherwise(
        "0"
    )
    trailing_zeros = length(digits) - length(rtrim(digits, lit("0")))
    decimal_places = length(split_part(mantissa, lit("."), lit(2)))
    adjusted_exponent = (
        exponent.try_cast("decimal(30,0)") + trailing_zeros - decimal_places
    )
    sign = when(number.startswith("-"), "-").otherwise("")
    canonical = concat(
        sign, significant_digits, lit("e"), adjusted_exponent.cast("string")
    )
    return when(
        matches(number, DECIMAL_PATTERN),
        when(significant_digits == "", "0").otherwise(canonical),
    )


def finite_or_zero(amount: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(F.abs(amount) < float("inf"), amount).otherwise(0.0)


def sum_money(amount: Column) -> Column:
    """Sum monetary amounts independently of row order.

    Whole cents are summed exactly. Sub-cent remainders and very large amounts are still added, in floating point.
    """
    cents = when(F.abs(amount) < _MAX_EXACT_AMOUNT, rint(amount * 100)).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)
