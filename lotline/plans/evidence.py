"""Per-office reports that aggregate each office's records to one row per handle.

Handles are compared as exact strings, and null handles form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, year

from lotline.operators.frames import union_by_name
from lotline.plans import offices
from lotline.plans.records import handle_column, issue_time
from lotline.policy import AS_OF_2019, Policy
from lotline.sources.tables import Source, read_table, read_tables


def parcel_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the handles derived for offices that record only block and parcel, with their row counts."""
    tables = read_tables(spark, source, "buildings", "tax_bills", "permits")
    tables["permits"] = tables["permits"].where("permit_kind = 'demolition'")
    keys = union_by_name(
        df.select(lit(name).alias("source_table"), handle_column(df))
        for name, df in tables.items()
    )
    return keys.groupBy("source_table", "Handle").agg(count("*").alias("n_rows"))


def permit_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct date string in the permit registers with its parsed timestamp."""
    date_counts = (
        read_table(spark, source, "permits")
        .groupBy("issue_date")
        .agg(count("*").alias("n_rows"))
    )
    return date_counts.withColumn("issued_at", issue_time()).select(
        "issue_date", "issued_at", year("issued_at").alias("issue_year"), "n_rows"
    )


def assessor_flags(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return six vacancy and land-use flags from each parcel's first assessment."""
    return offices.assessor_feature_source(
        read_table(spark, source, "assessments"), policy
    ).per_handle()


def building_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parcel's commercial and residential building flags and its commercial category."""
    return offices.building_lists(read_table(spark, source, "buildings")).per_handle()


def condemnation_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the decoded status and type of each condemned parcel's first notice."""
    return offices.inspections(read_table(spark, source, "condemnations")).per_handle()


def land_bank_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parcels available from the land bank, with their usage."""
    return offices.land_inventory(read_table(spark, source, "land_bank")).per_handle()


def maintenance_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the property type of each parcel on the maintenance list."""
    return offices.upkeep_list(read_table(spark, source, "maintained")).per_handle()


def recent_surveys(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the parcels that a recent survey found vacant."""
    return offices.survey_findings(
        read_table(spark, source, "surveys"), policy
    ).per_handle()


def tax_delinquency(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return each parcel's unpaid tax balance, the year of its oldest unpaid bill and the number of years delinquent."""
    return offices.tax_arrears(
        read_table(spark, source, "tax_bills"), policy
    ).per_handle()


def recent_permits(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the parcels with a recent demolition, building or occupancy permit."""
    return offices.permit_registers(
        read_table(spark, source, "permits"), policy
    ).per_handle()


def service_counts(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Count each parcel's board-ups, maintenance services, vacancy registrations and penalties."""
    tables = read_tables(spark, source, "services", "service_codes")
    return offices.service_feature_source(
        tables["services"], tables["service_codes"], policy
    ).per_handle()
