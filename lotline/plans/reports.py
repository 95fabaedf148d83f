"""Reports on vacancy by location, tax arrears and service costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    percentile_approx,
    sha2,
    substring,
)

from lotline import storage
from lotline.functions.keys import extract_block, has_handle_format, extract_sub_block
from lotline.functions.lookups import literal
from lotline.functions.numbers import finite_or_zero, sum_money
from lotline.functions.rules import IS_VACANT
from lotline.operators.frames import named_columns, with_blank_row
from lotline.plans.features import (
    ALL_TABLES,
    build_handle_features,
    build_labelled_handles,
    join_to_listings,
)
from lotline.plans.records import (
    with_service_descriptions,
    deduplicate_services,
    unpaid_bills,
)
from lotline.policy import (
    AS_OF_2019,
    POSSIBLE_BUILDING,
    POSSIBLE_LOT,
    VACANT_BUILDING,
    VACANT_LOT,
    Policy,
)
from lotline.sources.tables import Source, read_tables

# SQL expression for a labelled parcel's unpaid tax if it is vacant, otherwise 0.
VACANT_ARREARS = f"if({IS_VACANT}, coalesce(Txbalance, 0), 0)"

_URN_DIGITS = 4

_STATUS_COUNTS = {
    "n_vacant_buildings": VACANT_BUILDING,
    "n_possible_buildings": POSSIBLE_BUILDING,
    "n_vacant_lots": VACANT_LOT,
    "n_possible_lots": POSSIBLE_LOT,
}


def with_block_columns(labelled: DataFrame) -> DataFrame:
    """Filter to rows with a well-formed handle, and add the ``block_no`` and ``sub_block`` parsed from it."""
    handle = col("Handle")
    return labelled.where(has_handle_format(handle)).withColumns(
        {"block_no": extract_block(handle), "sub_block": extract_sub_block(handle)}
    )


def block_vacancy_rollup(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Roll up vacancy counts and vacant parcels' arrears by sub-block, block and city. Null keys mark totals."""
    parcels = with_block_columns(
        build_labelled_handles(read_tables(spark, source, *ALL_TABLES), policy)
    )
    count_exprs = {
        name: f"count_if(VacStatus = {literal(status)})"
        for name, status in _STATUS_COUNTS.items()
    }
    per_sub_block = parcels.groupBy("block_no", "sub_block").agg(
        *named_columns(
            n_parcels="count(*)",
            **count_exprs,
            vacant_arrears=sum_money(expr(VACANT_ARREARS)),
        )
    )
    return (
        with_blank_row(per_sub_block)
        .fillna(0)
        .rollup("block_no", "sub_block")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in ("n_parcels", *count_exprs)},
                vacancy_rate=f"try_divide(sum({' + '.join(count_exprs)}), sum(n_parcels))",
                vacant_arrears=sum_money(col("vacant_arrears")),
            )
        )
        .where("n_parcels > 0 OR grouping(block_no) = 1")
    )


def delinquent_vacant_lots(
    spark: SparkSession, source: Source, min_years: int = 3, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return assessed vacant lots that are at least ``min_years`` tax-delinquent and not under construction."""
    tables = read_tables(
        spark, source, "parcels", "assessments", "tax_bills", "permits"
    )
    tables["permits"] = tables["permits"].where("permit_kind = 'building'")
    is_delinquent_lot = (
        f"AsrVacLot AND TaxDelinq >= {min_years} AND NOT PrmBldg AND NOT Rmv"
    )
    lots = join_to_listings(
        tables["parcels"],
        build_handle_features(tables, policy).where(is_delinquent_lot),
    )
    return lots.select("row_no", "Handle", "Txyear", "Txbalance", "TaxDelinq")


def arrears_aging(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Aggregate unpaid tax by vacancy status and bill year, with a running total over the non-null years."""
    tables = read_tables(spark, source, *ALL_TABLES)
    per_parcel = (
        unpaid_bills(tables["tax_bills"])
        .groupBy("Handle", "bill_year")
        .agg(*named_columns(n_bills="count(*)", balance=sum_money(col("tax_bal"))))
    )
    per_year = (
        _with_status(per_parcel, build_labelled_handles(tables, policy))
        .groupBy("VacStatus", "bill_year")
        .agg(
            *named_columns(
                n_bills="sum(n_bills)",
                n_parcels="count(*)",
                balance=sum_money(col("balance")),
            )
        )
    )
    running_total = "sum(if(bill_year IS NULL, NULL, balance)) OVER (PARTITION BY VacStatus ORDER BY bill_year)"
    return per_year.withColumn("running_balance", expr(running_total))


def service_cost_by_status(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Aggregate billed service costs by vacancy status, year and service type."""
    tables = read_tables(spark, source, *ALL_TABLES)
    services = deduplicate_services(
        tables["services"],
        "serv_type",
        *named_columns(
            Handle="handle",
            service_year="year(serviced_at)",
            amount=finite_or_zero(col("amount")),
        ),
    )
    total_amount = sum_money(col("amount"))
    per_parcel = (
        with_service_descriptions(services, tables["service_codes"])
        .groupBy("Handle", "service_year", "descr")
        .agg(*named_columns(n_services="count(*)", amount=total_amount))
    )
    return (
        _with_status(per_parcel, build_labelled_handles(tables, policy))
        .groupBy("VacStatus", "service_year", "descr")
        .agg(
            *named_columns(
                n_services="sum(n_services)",
                n_handles="count(Handle)",
                total_amount=total_amount,
            )
        )
    )


def approx_arrears_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Compute approximate tax balance percentiles by status for parcels in arrears, with at most 0.1% rank error."""
    labelled = build_labelled_handles(read_tables(spark, source, *ALL_TABLES), policy)
    quantiles = percentile_approx(
        "Txbalance", [percent / 100 for percent in percents], accuracy=1000
    )
    return (
        labelled.dropna(subset="Txbalance")
        .groupBy("VacStatus")
        .agg(
            *named_columns(
                n_parcels="count(*)", pct=lit(list(percents)), balance=quantiles
            )
        )
        .selectExpr("VacStatus", "n_parcels", "inline(arrays_zip(pct, balance))")
        .select("VacStatus", "pct", "n_parcels", "balance")
    )


def field_check_sample(
    spark: SparkSession,
    source: Source,
    per_rule: int = 50,
    draw: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Sample parcels for on-site checks, stratified by matched rule. Stratum 0 is ``Not Vacant``.

    Parcels are selected in order of the SHA-256 hash of ``<draw>:<handle>``, so the sample is reproducible
    and auditable. ``draw`` is the seed and defaults to the as-of year. ``weight`` is the number of parcels
    that each sampled parcel represents.
    """
    labelled = build_labelled_handles(read_tables(spark, source, *ALL_TABLES), policy)
    sample_hash = sha2(concat(lit(f"{draw or policy.as_of_year}:"), "Handle"), 256)
    sampling_cols = named_columns(
        stratum="coalesce(rule_no, 0)",
        lot=sample_hash,
        urn=substring(sample_hash, 1, _URN_DIGITS),
    )
    population = storage.checkpoint(
        labelled.where("Handle IS NOT NULL").select(
            "Handle", "VacStatus", *sampling_cols
        )
    )
    # Hashes are uniform, so their prefix (`urn`) splits a stratum into small, even buckets.
    # Only the first few buckets need to be ranked.
    buckets = (
        population.groupBy("stratum", "urn")
        .count()
        .selectExpr(
            "stratum",
            "urn",
            "sum(count) OVER (PARTITION BY stratum ORDER BY urn) - count AS n_before",
            "sum(count) OVER (PARTITION BY stratum) AS n_parcels",
        )
    )
    candidate_buckets = storage.materialize(
        buckets.where(col("n_before") < per_rule), "urns"
    )
    rank_and_weight_cols = named_columns(
        draw_no="int(n_before + row_number() OVER (PARTITION BY stratum, urn ORDER BY lot))",
        weight=f"n_parcels / least(n_parcels, {per_rule:d})",
    )
    ranked = population.join(candidate_buckets, ["stratum", "urn"]).select(
        "Handle", "stratum", "VacStatus", *rank_and_weight_cols
    )
    return ranked.where(col("draw_no") <= per_rule)


def _with_status(per_parcel: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join ``VacStatus`` onto pre-aggregated totals. Each handle has only a few rows, which avoids join key skew."""
    statuses = labelled.select("Handle", "VacStatus")
    return per_parcel.join(statuses, "Handle", "left").fillna(
        {"VacStatus": "Unclassified"}
    )
