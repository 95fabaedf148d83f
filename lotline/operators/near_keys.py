"""Fuzzy-match texts to keys within edit distance 1, without pairwise comparison.

Two different strings are one edit apart if and only if deleting one character from the longer gives
the shorter, or deleting the same position from both gives equal results. Each side is therefore expanded
to its single-deletion variants, and the match becomes an equi-join (Bocek, Hunt and Stiller, "Fast
Similarity Search in Large Dictionaries", 2007).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lotline.operators.frames import named_columns

# Match types, stored in the ``meeting`` column. Positive values are the position of a substitution.
_EQUAL = 0
_KEY_IS_LONGER = -1
_TEXT_IS_LONGER = -2


def nearest_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``distance``, ``n_keys`` and ``least_key`` for each ``text`` with a ``key`` within one edit.

    Both inputs must be deduplicated. ``n_keys`` and ``least_key`` cover only the keys at the minimum distance.
    Keys that share a variant are aggregated before the join, so a common variant causes no fan-out.
    """
    text_variants = _generate_variants(
        _drop_overlong_values(texts, "text", keys, "key"),
        "text",
        _KEY_IS_LONGER,
        _TEXT_IS_LONGER,
    )
    key_index = (
        _generate_variants(
            _drop_overlong_values(keys, "key", texts, "text"),
            "key",
            _TEXT_IS_LONGER,
            _KEY_IS_LONGER,
        )
        .groupBy("variant", "meeting")
        .agg(*named_columns(n_keys="count(*)", least_key="min(key)"))
    )
    is_exact = f"meeting = {_EQUAL}"
    return (
        text_variants.join(key_index, ["variant", "meeting"])
        .groupBy("text")
        .agg(
            *named_columns(
                distance=f"if(bool_or({is_exact}), 0, 1)",
                n_keys=f"if(bool_or({is_exact}), 1, sum(n_keys))",
                least_key=f"if(bool_or({is_exact}), text, min(least_key))",
            )
        )
    )


def _drop_overlong_values(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Drop values that are too long to match anything, as they would generate many large variants."""
    max_length = other_df.agg(F.max(length(other_column))).scalar()
    return df.where(length(column) <= max_length + 1)


def _generate_variants(
    df: DataFrame, column: str, shorter_match_type: int, longer_match_type: int
) -> DataFrame:
    """Return every ``variant`` and match type (``meeting``) a value can be joined on, with no duplicates per value."""
    deletions = df.selectExpr(
        column, f"explode(sequence(0, length({column}))) AS place"
    ).selectExpr(
        column,
        "place",
        f"concat(left({column}, place - 1), substr({column}, place + 1)) AS variant",
        f"substr({column}, place, 1) <> substr({column}, place + 1, 1) AS ends_run",
    )
    # Position 0 deletes nothing. Deleting anywhere in a run of equal characters gives the same variant.
    match_types = f"""
        CASE WHEN place = 0 THEN array({_EQUAL}, {shorter_match_type})
             WHEN ends_run THEN array(place, {longer_match_type})
             ELSE array(place) END
    """
    return deletions.selectExpr(column, "variant", f"explode({match_types}) AS meeting")
