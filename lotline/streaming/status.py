"""Incremental updates to each parcel's vacancy status from the survey, tax bill, permit and service streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.operators.linkage import combine_sources, join_feature_sources
from lotline.plans.features import (
    ALL_TABLES,
    fill_defaults,
    apply_label_rules,
    ledger_feature_sources,
    register_feature_sources,
)
from lotline.policy import AS_OF_2019, Policy
from lotline.sinks.files import write_parquet
from lotline.sinks.tables import VersionedTable
from lotline.sources.tables import to_ddl, read_tables
from lotline.streaming.runner import (
    FILES_PER_BATCH,
    run_aggregation_available_now,
    read_table_stream,
    pin_settings,
)

_STREAMED_TABLES = ("surveys", "tax_bills", "permits", "services")
_STATUS_COLUMNS = {
    "Handle": "string",
    "rule_no": "int",
    "VacStatus": "string",
    "TaxDelinq": "int",
    "ForServCnt": "bigint",
}


def get_vacancy_status_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table maintained by ``stream_vacancy_status``."""
    return VersionedTable(
        spark, f"{output}/vacancy_status", to_ddl(_STATUS_COLUMNS), ["Handle"]
    )


def stream_vacancy_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Maintain the status of every listed handle in ``output/vacancy_status``.

    The first run stores the features of the static tables and the initial statuses derived from them. The
    four streams are then aggregated together, with one small state row per handle, and each batch relabels
    only the handles it contains. Changing the static tables or the policy requires a new output folder.
    """
    output = output or storage.new_folder_path(spark, "stream")
    table = get_vacancy_status_table(spark, output)
    pin_settings(spark, table.folder, policy)
    static_tables = read_tables(
        spark, source, *(name for name in ALL_TABLES if name not in _STREAMED_TABLES)
    )
    static_source = combine_sources(register_feature_sources(static_tables, policy))
    static_features_df = (
        join_feature_sources(static_source)
        .where("n_listed > 0 AND Handle IS NOT NULL")
        .select("Handle", *static_source.features)
    )
    static_features_path = f"{output}/fixed_evidence"

    def compute_statuses(features_df: DataFrame) -> DataFrame:
        return apply_label_rules(fill_defaults(features_df), policy.rules).select(
            *_STATUS_COLUMNS
        )

    if table.version() is None:
        table.replace(
            compute_statuses(write_parquet(static_features_df, static_features_path)), 0
        )
    stored_features_df = spark.read.schema(static_features_df.schema).parquet(
        static_features_path
    )

    def on_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_statuses(stored_features_df.join(updates_df, "Handle")),
            batch_id + 1,
        )

    streams = {
        name: read_table_stream(spark, source, name, files_per_batch)
        for name in _STREAMED_TABLES
    }
    stream_features_df = combine_sources(
        ledger_feature_sources({**static_tables, **streams}, policy)
    ).per_handle()
    run_aggregation_available_now(
        stream_features_df, f"{output}/checkpoints/vacancy_status", on_batch
    )
    return table.read()
