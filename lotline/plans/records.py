"""Row-level transformations of the source tables, shared by several jobs."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from lotline.functions.dates import parse_month_first
from lotline.functions.keys import build_handle, handle_from_number
from lotline.functions.text import strip_padding
from lotline.operators.frames import repartition_by_row_count, with_columns_no_pushdown
from lotline.operators.linkage import get_bucket_columns

PERMIT_KINDS = ("demolition", "building", "occupancy")

LEDGER_LINES_PER_TASK = 500_000


def handle_column(df: DataFrame) -> Column:
    """Return the ``Handle`` join key expression for a source table, based on its schema.

    Most sources store the handle as a string, which is never trimmed or repaired; one stores it as a number. It is
    derived from block and parcel for sources without a handle, and for all demolition permits.
    """
    dtypes = dict(df.dtypes)
    handle = col("handle")
    if "permit_kind" in dtypes:
        handle = when(
            expr("permit_kind = 'demolition'"), _handle_from_block_and_parcel()
        ).otherwise(handle)
    elif "city_block" in dtypes:
        handle = _handle_from_block_and_parcel()
    elif dtypes["handle"] == "double":
        handle = handle_from_number(handle)
    return handle.alias("Handle")


@cache
def _handle_from_block_and_parcel() -> Column:
    return build_handle(col("city_block"), col("parcel"))


@cache
def issue_time() -> Column:
    """When a permit was issued; null if its ``issue_date`` cannot be read."""
    return parse_month_first(col("issue_date"))


def commercial_buildings(buildings: DataFrame) -> DataFrame:
    return buildings.where("bldg_kind = 'commercial'")


def available_land(land_bank: DataFrame) -> DataFrame:
    return land_bank.where("parcel_status = 'Available'")


def unpaid_bills(tax_bills: DataFrame) -> DataFrame:
    """Return ``Handle``, ``tax_bal`` and ``bill_year`` for unpaid bills. Credits are excluded, not netted off."""
    unpaid = tax_bills.where("tax_bal > 0 AND NOT isnan(tax_bal)")
    return unpaid.select(
        handle_column(tax_bills), "tax_bal", "bill_year", *get_bucket_columns(tax_bills)
    )


def dated_permits(permits: DataFrame) -> DataFrame:
    """Return ``Handle``, ``permit_kind`` and ``issued_at`` for permits with a parseable issue date."""
    parsed = with_columns_no_pushdown(
        permits.where(col("permit_kind").isin(*PERMIT_KINDS)), issued_at=issue_time()
    )
    dated = parsed.where("issued_at IS NOT NULL")
    return dated.select(
        handle_column(permits), "permit_kind", "issued_at", *get_bucket_columns(permits)
    )


def with_service_descriptions(
    services: DataFrame, service_codes: DataFrame
) -> DataFrame:
    """Add ``descr`` to each service record. It is null if the service code is missing or unknown.

    The lookup table has no broadcast hint: Spark broadcasts it automatically based on its size on disk.
    """
    descriptions = service_codes.select("service_type", strip_padding(col("descr")))
    return services.join(descriptions.toDF("serv_type", "descr"), "serv_type", "left")


def deduplicate_services(services: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``service_id`` and the given columns from the service records, and drop duplicates.

    Rows with the same ``service_id`` are exact duplicates, so a hash-based ``distinct`` is enough. Nearly all rows are
    unique and so stay in its hash table. They are therefore repartitioned by ``service_id`` first, since one input
    split of a highly compressed file can hold many millions of rows.
    """
    return repartition_by_row_count(
        services.select("service_id", *columns), "service_id", LEDGER_LINES_PER_TASK
    ).distinct()
