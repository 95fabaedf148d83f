"""Backfill the vacancy estimate for past years and track when parcels entered and left it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.functions.lookups import literal
from lotline.operators.frames import named_columns, union_by_name
from lotline.operators.keyed import skew_safe_join
from lotline.operators.linkage import combine_sources, join_feature_sources
from lotline.plans.estimate import ESTIMATE_COLUMNS, vacant_listings
from lotline.plans.features import (
    ALL_TABLES,
    fill_defaults,
    apply_label_rules,
    ledger_feature_sources,
    override_features,
    register_feature_sources,
)
from lotline.policy import AS_OF_2019, NOT_VACANT, Policy
from lotline.session import map_concurrently
from lotline.sinks.files import is_write_complete, write_parquet
from lotline.sources.tables import Source, Tables, to_ddl, read_tables


def estimate_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_year: int = 2017,
    last_year: int = 2020,
    redo: Sequence[int] = (),
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Write the point-in-time estimate for the end of each year and return the status history.

    Each year is written to ``output/history/as_of_year=<year>``. A partition completed under the same policy
    is recomputed only if its year is in ``redo``; the policy's own as-of year is ignored. Returns each
    handle's current and previous status for every year in which it is vacant or has just stopped being vacant.
    """
    years = range(first_year, last_year + 1)
    if not years or not set(redo) <= set(years):
        raise ValueError(
            "the range of years must not be empty, and must hold every year to redo"
        )
    output = output or storage.new_folder_path(spark, "backfill")
    partition_paths = {year: f"{output}/history/as_of_year={year}" for year in years}
    # A year's marker file is empty while its partition is being written, then records the settings used.
    marker_paths = {year: f"{output}/history/_settings/{year}" for year in years}
    settings = {year: repr(replace(policy, as_of_year=year)) for year in years}

    def is_up_to_date(year: int) -> bool:
        return (
            is_write_complete(spark, partition_paths[year])
            and storage.read_text_file(spark, marker_paths[year]) == settings[year]
        )

    def write_partition(year: int, estimate: DataFrame) -> None:
        storage.write_note(spark, marker_paths[year], "")
        write_parquet(estimate, partition_paths[year])
        storage.write_note(spark, marker_paths[year], settings[year])

    if pending_years := [
        year for year in years if year in redo or not is_up_to_date(year)
    ]:
        estimates = _yearly_estimates(
            read_tables(spark, source, *ALL_TABLES), pending_years, policy
        )
        map_concurrently(
            spark, lambda year: write_partition(year, estimates[year]), pending_years
        )
    reader = spark.read.schema(to_ddl(ESTIMATE_COLUMNS))
    return _build_status_history(
        {year: reader.parquet(partition_paths[year]) for year in years}
    )


def _yearly_estimates(
    tables: Tables, years: Sequence[int], policy: Policy
) -> dict[int, DataFrame]:
    """Build the estimate for each year, excluding records dated after that year.

    All tables are aggregated once. Ledgers are grouped by the first backfill year in which a record applies.
    """
    ledgers = combine_sources(ledger_feature_sources(tables, policy))
    effective_year = named_columns(record_year=f"greatest(record_year, {min(years)})")
    yearly_aggregates = storage.checkpoint(
        ledgers.tally("Handle", *effective_year).where(f"record_year <= {max(years)}")
    )
    registers = storage.checkpoint(
        join_feature_sources(
            combine_sources(register_feature_sources(tables, policy))
        ).where("n_listed > 0")
    )

    def build_estimate(year: int) -> DataFrame:
        cumulative_features = replace(
            ledgers, facts=yearly_aggregates.where(f"record_year <= {year}")
        ).per_handle()
        features = override_features(
            fill_defaults(
                skew_safe_join(registers, cumulative_features, "Handle", "left")
            ),
            BldgVac=f"BldgVac AND vac_bldg_year <= {year}",
            TaxDelinq=f"{year} - Txyear",
        )
        return vacant_listings(apply_label_rules(features, policy.rules))

    return {year: build_estimate(year) for year in years}


def _build_status_history(estimates: Mapping[int, DataFrame]) -> DataFrame:
    """Build the status history, using each row as its year's status and as the next year's previous status."""
    not_vacant = literal(NOT_VACANT)
    return (
        union_by_name(
            df.selectExpr("Handle", f"{year} AS year", "VacStatus")
            for year, df in estimates.items()
        )
        .selectExpr(
            "Handle",
            "stack(2, year, VacStatus, NULL, year + 1, NULL, VacStatus) AS (as_of_year, now, before)",
        )
        .where(f"Handle IS NOT NULL AND as_of_year <= {max(estimates)}")
        .groupBy("as_of_year", "Handle")
        .agg(
            *named_columns(
                VacStatus=f"coalesce(max(now), {not_vacant})",
                previous_status=f"if(as_of_year > {min(estimates)}, coalesce(max(before), {not_vacant}), NULL)",
            )
        )
    )
