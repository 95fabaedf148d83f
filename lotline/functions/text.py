"""String matching and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def pad_zeros(text: Column, width: int) -> Column:
    """Left-pad with zeros. Plain ``lpad`` would truncate longer strings and could cause key collisions."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def clean_name(text: Column) -> Column:
    """Normalize a name or address for matching, returning null if the result is empty.

    Converts to uppercase and removes periods, commas and extra spaces. Accents are preserved.
    """
    unpunctuated = translate(upper(text), ".,", "")
    return nullif(trim(regexp_replace(unpunctuated, " {2,}", " ")), lit(""))
