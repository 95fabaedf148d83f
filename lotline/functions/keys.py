"""Build and parse parcel handles: ``1``, block (4 digits), sub-block (2), owner code (1) and parcel (3)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    overlay,
    rint,
    substring,
    translate,
    when,
)

from lotline.functions.text import matches, pad_zeros

_MISSING_PART = "NA"


def build_handle(block: Column, parcel: Column) -> Column:
    """Build a handle from a block number, whose two decimal places hold the sub-block, and a parcel number.

    The owner code is always 0. The result is never null: missing parts are encoded as ``NA`` and
    oversized parts are not truncated, so an invalid record cannot collide with another parcel's key.
    """
    numeric_handle = 10**10 + rint(block * 100).cast("bigint") * 10**4 + parcel

    # String formatting is much slower than the arithmetic above, so use it only for invalid records.
    fallback_handle = concat(
        lit("1"),
        format_block(block),
        lit("0"),
        coalesce(pad_zeros(parcel.cast("string"), 3), lit(_MISSING_PART)),
    )
    return when(
        is_in_handle_range(block, parcel), numeric_handle.cast("string")
    ).otherwise(fallback_handle)


def is_in_handle_range(block: Column, parcel: Column) -> Column:
    """Check that both numbers are in range, which guarantees that ``build_handle`` returns 11 digits."""
    return block.between(0, 9999.99) & parcel.between(0, 999)


def format_block(block: Column) -> Column:
    """Format a block number, whose two decimal places hold the sub-block, as it appears in a handle."""
    digits = when(
        F.abs(block) < float("inf"), translate(format_string("%.2f", block), ".", "")
    )
    return pad_zeros(digits.otherwise(_MISSING_PART), 6)


def handle_from_number(number: Column) -> Column:
    """Convert a handle exported as a double to a digit string, or null unless it is an integer of up to 15 digits."""
    is_exact = (F.abs(number) < 1e15) & (number == rint(number))
    return when(is_exact, number.cast("bigint").cast("string"))


def has_handle_format(handle: Column) -> Column:
    """Check that a handle is exactly 11 ASCII digits, so its parts can be extracted by position."""
    return matches(handle, "[0-9]{11}")


def extract_block(handle: Column) -> Column:
    return substring(handle, 2, 4)


def extract_sub_block(handle: Column) -> Column:
    return substring(handle, 6, 2)


def extract_block_key(handle: Column) -> Column:
    """Extract the block and sub-block as formatted by ``format_block``, or null if the handle is malformed."""
    return when(has_handle_format(handle), substring(handle, 2, 6))


def reset_owner_code(handle: Column) -> Column:
    """Set the owner code to 0, matching the output of ``build_handle`` for the same block and parcel."""
    return overlay(handle, lit("0"), 8)
