"""Date parsing and arithmetic for the source data. All functions are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    datediff,
    floor,
    get,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    substring,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from lotline.functions.text import matches

_FULL_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = f"[0-9][0-9]?[-/.][0-9][0-9]?[-/.](?:{_FULL_YEAR_PATTERN}|[0-9][0-9])"
_TIME_24H_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_12H_PATTERN = "(?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] *[AaPp][Mm]"
_US_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN} +(?:{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN}) *\z"
)

# Two-digit years at or above the pivot map to 19xx; the rest map to 20xx.
_CENTURY_PIVOT = 69


def parse_month_first(text: Column) -> Column:
    """Text such as ``04/27/98 00:00:00`` or ``4-20-2019 9:30:48 pm`` as a zoneless timestamp.

    Anything else is null, including impossible dates and dates without a time. Spark's own ``yy``
    pattern would read 98 as 2098 and make old permits look recent.
    """
    matched_text = regexp_extract(text, _US_TIMESTAMP_PATTERN, 0)
    parts = regexp_extract_all(matched_text, lit("[0-9]+|[AaPp]"), 0)
    month, day, year, hour, minute, second = (
        get(parts, i).cast("int") for i in range(6)
    )
    century = (
        when(length(get(parts, 2)) == 4, 0)
        .when(year >= _CENTURY_PIVOT, 1900)
        .otherwise(2000)
    )
    is_pm = get(parts, 6).isin("P", "p")
    hour_of_day = coalesce(hour % 12 + 12 * is_pm.cast("int"), hour)
    return try_make_timestamp_ntz(
        century + year, month, day, hour_of_day, minute, second
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for any other input."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(
        matches(text, f"{_FULL_YEAR_PATTERN}[0-9]{{4}}"), iso_date.try_cast("date")
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days between two timestamps."""
    return datediff(end.cast("date"), start.cast("date"))


def add_days(timestamp: Column, days: int) -> Column:
    return timestamp + make_dt_interval(lit(days))


def period_index(timestamp: Column, days: int) -> Column:
    """Return the index of the ``days``-day tumbling window containing a timestamp, counted from the Unix epoch."""
    return floor(unix_date(timestamp.cast("date")) / days)
