"""Parcel timelines: time from demolition to rebuild, service episodes and vacancy spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotline import storage
from lotline.functions.dates import days_between
from lotline.functions.numbers import finite_or_zero, sum_money
from lotline.operators.frames import named_columns
from lotline.operators.timeline import asof_join_forward, sessionize
from lotline.plans.records import dated_permits, deduplicate_services
from lotline.sources.tables import Source, read_table


def demolition_to_rebuild(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each demolition permit to the next building permit, and that to the next occupancy permit."""
    permits = storage.checkpoint(
        dated_permits(read_table(spark, source, "permits")).distinct()
    )

    def select_permits(kind: str, time_col: str) -> DataFrame:
        return permits.where(f"permit_kind = '{kind}'").selectExpr(
            "Handle", f"issued_at AS {time_col}"
        )

    rebuilds = asof_join_forward(
        select_permits("building", "rebuilt_at"),
        select_permits("occupancy", "occupied_at"),
        "Handle",
        "rebuilt_at",
        "occupied_at",
    )
    joined = asof_join_forward(
        select_permits("demolition", "demolished_at"),
        rebuilds,
        "Handle",
        "demolished_at",
        "rebuilt_at",
    )
    return joined.withColumn(
        "days_to_rebuild", days_between(col("demolished_at"), col("rebuilt_at"))
    )


def service_episodes(
    spark: SparkSession, source: Source, gap_days: int = 90
) -> DataFrame:
    """Sessionize each handle's services into episodes. A gap of more than ``gap_days`` starts a new episode."""
    dated_services = read_table(spark, source, "services").where(
        "handle IS NOT NULL AND serviced_at IS NOT NULL"
    )
    deduplicated = deduplicate_services(
        dated_services,
        "serviced_at",
        *named_columns(Handle="handle", total_amount=finite_or_zero(col("amount"))),
    )
    episodes = sessionize(
        deduplicated.withColumn("n_services", lit(1)),
        "Handle",
        "serviced_at",
        gap_days,
        n_services="sum(n_services)",
        total_amount=sum_money(col("total_amount")),
    )
    return episodes.withColumnRenamed("session_no", "episode_no")


def survey_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the runs of consecutive years in which a building was surveyed as vacant.

    A spell is ``ongoing`` if it includes the latest survey year across all handles.
    """
    surveys = read_table(spark, source, "surveys").where(
        "handle IS NOT NULL AND survey_year IS NOT NULL"
    )
    latest_year = surveys.agg(F.max("survey_year")).scalar()
    # Gaps and islands: year minus row number is constant within a run. The window has one row per distinct year.
    run_id_expr = "bigint(survey_year) - row_number() OVER (PARTITION BY Handle ORDER BY survey_year)"
    return (
        surveys.selectExpr("handle AS Handle", "survey_year")
        .distinct()
        .withColumn("run", expr(run_id_expr))
        .groupBy("Handle", "run")
        .agg(
            *named_columns(
                first_year="min(survey_year)",
                last_year="max(survey_year)",
                n_years="int(count(*))",
            )
        )
        .drop("run")
        .withColumn("ongoing", col("last_year") == latest_year)
    )
