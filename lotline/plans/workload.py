"""Distribution of service workload across parcels, and demand forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, element_at, expr, isnotnull, lit

from lotline import storage
from lotline.functions.keys import extract_block, has_handle_format
from lotline.operators.frames import named_columns, with_blank_row
from lotline.plans.records import deduplicate_services
from lotline.sources.tables import Source, read_table

# 2^15 registers give an HLL sketch of about 32 KB and a standard error of 0.6%.
_SKETCH_BITS = 15

# Exponential decay factor: the weight of a year's services relative to the following year's.
_YEARLY_DECAY = 0.5

# Prior strength: at this many weighted services, a block's seasonality has the same weight as the city's.
_SEASON_PRIOR = 500.0

# Cap on the absolute year-over-year change rate. The citywide forecast applies half of the capped rate.
_MAX_CHANGE = 0.2


def approx_serviced_parcels(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct serviced handles by year and service type. A null grouping column marks a total.

    One HyperLogLog sketch is built per year and type, and totals are computed by merging those sketches.
    """
    services = read_table(spark, source, "services")
    # Hash first so that empty handles are counted; the sketch skips empty strings.
    return (
        services.where(
            "handle IS NOT NULL AND serv_type IS NOT NULL AND serviced_at IS NOT NULL"
        )
        .groupBy(F.year("serviced_at").alias("service_year"), "serv_type")
        .agg(
            *named_columns(
                n_rows="count(*)",
                handles=f"hll_sketch_agg(xxhash64(handle), {_SKETCH_BITS})",
            )
        )
        .transform(with_blank_row)
        .cube("service_year", "serv_type")
        .agg(
            *named_columns(
                n_rows="coalesce(sum(n_rows), 0)",
                approx_handles="hll_sketch_estimate(hll_union_agg(handles))",
            )
        )
        .where("n_rows > 0 OR grouping_id() = 3")
    )


def heavy_service_parcels(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Return the heavy hitters: handles with at least ``1 / one_in`` of a year's service records.

    ``approx_rows`` is actually exact: partial aggregation already reduces a hot key to one row per
    task, so a sketch would save little.
    """
    handle_counts = (
        read_table(spark, source, "services")
        .where("handle IS NOT NULL AND serviced_at IS NOT NULL")
        .groupBy(*named_columns(service_year="year(serviced_at)", Handle="handle"))
        .agg(*named_columns(approx_rows="count(*)"))
    )
    # Safe to broadcast: one row per calendar year, regardless of input size.
    yearly_totals = broadcast(
        handle_counts.groupBy("service_year").agg(
            *named_columns(year_rows="sum(approx_rows)")
        )
    )
    return (
        handle_counts.join(yearly_totals, "service_year")
        .where(f"approx_rows * {one_in:d} >= year_rows")
        .select("service_year", "Handle", "year_rows", "approx_rows")
    )


def service_demand_forecast(
    spark: SparkSession, source: Source, year: int = 2019
) -> DataFrame:
    """Forecast each block's monthly service count for ``year`` from earlier years, alongside the actual count.

    The forecast is the expected citywide workload, times the block's share, times the month's
    share. Shares are weighted toward recent years. A block's seasonality is shrunk toward the
    citywide seasonality, more strongly for blocks with less history.
    """
    handle = col("handle")
    valid_services = read_table(spark, source, "services").where(
        isnotnull("serviced_at") & has_handle_format(handle)
    )
    deduplicated = deduplicate_services(
        valid_services,
        *named_columns(
            block_no=extract_block(handle),
            age=f"{year:d} - year(serviced_at)",
            month_no="month(serviced_at)",
        ),
    )
    monthly_stats = storage.checkpoint(
        deduplicated.groupBy("block_no", "month_no").agg(
            *named_columns(
                actual="count_if(age = 0)",
                last_year="count_if(age = 1)",
                year_before="count_if(age = 2)",
                has_history="bool_or(age > 0)",
                weight=f"sum(if(age > 0, pow({_YEARLY_DECAY}, age - 1), 0))",
            )
        )
    )
    city_seasonality, services_per_weight = _forecast_city_workload(monthly_stats)
    # collect_list is bounded: a block has at most twelve rows here, regardless of its service count.
    block_stats = monthly_stats.groupBy("block_no").agg(
        *named_columns(
            has_history="bool_or(has_history)",
            weight="sum(weight)",
            months="map_from_entries(collect_list(struct(month_no, struct(actual, weight))))",
        )
    )
    block_month_weight = expr("coalesce(months[month_no].weight, 0)")
    city_share = element_at(lit(city_seasonality), col("month_no"))
    month_share = (block_month_weight + _SEASON_PRIOR * city_share) / (
        col("weight") + _SEASON_PRIOR
    )
    return (
        block_stats.where("has_history")
        .withColumn("month_no", expr("explode(sequence(1, 12))"))
        .select(
            "block_no",
            "month_no",
            *named_columns(
                actual="coalesce(months[month_no].actual, 0)",
                forecast=col("weight") * services_per_weight * month_share,
            ),
        )
    )


def _forecast_city_workload(monthly_stats: DataFrame) -> tuple[list[float], float]:
    """Return each month's share of the citywide workload and the expected services per unit of history weight.

    Only the twelve monthly totals are collected to the driver.
    """
    totals = monthly_stats.groupBy("month_no").sum("weight", "last_year", "year_before")
    monthly_rows = totals.toDF(
        "month_no", "weight", "last_year", "year_before"
    ).collect()
    weight_by_month = {row.month_no: row.weight for row in monthly_rows}
    total_weight = sum(weight_by_month.values())
    seasonality = [
        (weight_by_month.get(month_no, 0.0) + 1) / (total_weight + 12)
        for month_no in range(1, 13)
    ]
    last_year_total = sum(row.last_year for row in monthly_rows)
    year_before_total = sum(row.year_before for row in monthly_rows)
    growth_rate = (
        min(max(last_year_total / year_before_total - 1, -_MAX_CHANGE), _MAX_CHANGE)
        if year_before_total
        else 0.0
    )
    return seasonality, (
        last_year_total * (1 + growth_rate / 2) / total_weight if total_weight else 0.0
    )
