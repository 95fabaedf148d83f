"""Streaming jobs that incrementally maintain tables from the crews' billing ledger.

Late or duplicate ledger lines can arrive at any time, so none of these jobs uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lotline import storage
from lotline.functions.dates import month_start, add_days
from lotline.functions.numbers import finite_or_zero, sum_money
from lotline.operators.frames import named_columns
from lotline.plans import offices
from lotline.plans.features import FEATURES_BY_TABLE
from lotline.plans.records import with_service_descriptions
from lotline.policy import AS_OF_2019, Policy
from lotline.sinks.files import write_parquet
from lotline.sinks.tables import AppendOnlyTable, VersionedTable
from lotline.sources.tables import to_ddl, read_table
from lotline.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    run_aggregation_available_now,
    read_table_stream,
    pin_settings,
    read_once,
)

_LEDGER_SCHEMA = "service_id bigint, Handle string, descr string, serviced_at timestamp_ntz, posted_month date, amount double"
_COUNTED_SERVICES_SCHEMA = "service_id bigint, posted_month date"
_MONTHLY_KEY_COLUMNS = ["service_month", "serv_type"]
_MONTHLY_TOTALS_SCHEMA = (
    "service_month date, serv_type bigint, "
    "n_on_time bigint, n_late bigint, on_time_amount double, late_amount double"
)


def get_service_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table maintained by ``stream_service_counts``."""
    schema = to_ddl({"Handle": "string", **FEATURES_BY_TABLE["services"]})
    return VersionedTable(spark, f"{output}/service_counts", schema, ["Handle"])


def get_monthly_services_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table maintained by ``stream_monthly_services``."""
    return VersionedTable(
        spark,
        f"{output}/monthly_services",
        _MONTHLY_TOTALS_SCHEMA,
        _MONTHLY_KEY_COLUMNS,
    )


def stream_service_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load each ledger line exactly once into ``output/service_ledger``, partitioned by posting month."""
    output = output or storage.new_folder_path(spark, "stream")
    table = AppendOnlyTable(
        spark,
        f"{output}/service_ledger",
        _LEDGER_SCHEMA,
        ["service_id"],
        "posted_month",
    )
    services_df = read_table_stream(spark, source, "services", files_per_batch)
    ledger_df = with_service_descriptions(
        services_df, read_table(spark, source, "service_codes")
    ).select(
        "service_id",
        "descr",
        "serviced_at",
        "amount",
        *named_columns(Handle="handle", posted_month=month_start(col("posted_at"))),
    )
    run_available_now(
        ledger_df,
        f"{output}/checkpoints/service_ledger",
        read_once(table.append_unseen),
    )
    return table.read().drop("batch_id")


def stream_service_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Upsert per-handle board-up, upkeep, registration and penalty totals into ``output/service_counts``."""
    output = output or storage.new_folder_path(spark, "stream")
    table = get_service_counts_table(spark, output)
    pin_settings(spark, table.folder, {"lenient": policy.lenient})
    services_df = read_table_stream(spark, source, "services", files_per_batch)
    counts_df = offices.service_feature_source(
        services_df, read_table(spark, source, "service_codes"), policy
    ).per_handle()
    run_aggregation_available_now(
        counts_df, f"{output}/checkpoints/service_counts", table.upsert
    )
    return table.read()


def stream_monthly_services(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_days: int = 30,
) -> DataFrame:
    """Maintain line counts and amounts by service month and type in ``output/monthly_services``.

    A line is late if it was posted more than ``late_after_days`` after the service, or never posted;
    arrival time is ignored. Late and undated lines are also copied to ``output/irregular_services``.
    """
    output = output or storage.new_folder_path(spark, "stream")
    totals_table = get_monthly_services_table(spark, output)
    pin_settings(spark, totals_table.folder, {"late_after_days": late_after_days})
    dedup_table = AppendOnlyTable(
        spark,
        f"{output}/counted_services",
        _COUNTED_SERVICES_SCHEMA,
        ["service_id"],
        "posted_month",
    )

    @read_once
    def process_new_lines(ledger_df: DataFrame, batch_id: int) -> None:
        write_parquet(
            ledger_df.where("timing <> 'on_time'"),
            f"{output}/irregular_services/batch_id={batch_id}",
        )
        totals_table.replace(
            _update_monthly_totals(
                totals_table.read(before=batch_id),
                ledger_df.where("timing <> 'undated'"),
            ),
            batch_id,
        )
        dedup_table.append(ledger_df.select("service_id", "posted_month"), batch_id)

    def on_batch(ledger_df: DataFrame, batch_id: int) -> None:
        process_new_lines(dedup_table.unseen(ledger_df, batch_id), batch_id)

    serviced_at = col("serviced_at")
    posted_at = col("posted_at")
    timing = (
        when(serviced_at.isNull(), "undated")
        .when(posted_at <= add_days(serviced_at, late_after_days), "on_time")
        .otherwise("late")
    )
    services_df = read_table_stream(spark, source, "services", files_per_batch)
    ledger_df = services_df.withColumns(
        {"posted_month": month_start(posted_at), "timing": timing}
    )
    # Only irregular lines are written in full, so null out the long remarks of the others to reduce shuffle size.
    ledger_df = ledger_df.withColumn(
        "remark", when(col("timing") != "on_time", col("remark"))
    )
    run_available_now(ledger_df, f"{output}/checkpoints/monthly_services", on_batch)
    return totals_table.read()


def _update_monthly_totals(totals_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add the ledger lines to the monthly totals, which have only one row per month and service type."""
    amount = finite_or_zero(col("amount"))
    delta_columns = named_columns(
        service_month=month_start(col("serviced_at")),
        n_on_time="bigint(timing = 'on_time')",
        n_late="bigint(timing = 'late')",
        on_time_amount=when(col("timing") == "on_time", amount).otherwise(0.0),
        late_amount=when(col("timing") == "late", amount).otherwise(0.0),
    )
    aggregations = named_columns(
        n_on_time="sum(n_on_time)",
        n_late="sum(n_late)",
        on_time_amount=sum_money(col("on_time_amount")),
        late_amount=sum_money(col("late_amount")),
    )
    return (
        totals_df.unionByName(ledger_df.select("serv_type", *delta_columns))
        .groupBy(*_MONTHLY_KEY_COLUMNS)
        .agg(*aggregations)
    )
