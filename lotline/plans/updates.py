"""Upsert new deliveries into the estimate and assessments tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from lotline import storage
from lotline.functions.rules import IS_VACANT
from lotline.operators.frames import named_columns
from lotline.operators.keyed import first_by_aggs
from lotline.plans.estimate import ESTIMATE_COLUMNS
from lotline.plans.features import ALL_TABLES, build_labelled_handles
from lotline.plans.refresh import load_snapshot
from lotline.policy import AS_OF_2019, Policy
from lotline.sinks.files import write_parquet
from lotline.sinks.tables import VersionedTable
from lotline.sources.extracts import parse_table, latest_valid_copies
from lotline.sources.tables import Source, Tables, to_ddl, read_table, read_tables

# Maps assessment column names in the stored table to their names in a delivery.
_ASSESSMENT_COLUMN_MAP = {
    "vac_bldg_year": "VacBldgYear",
    "asr_class_code": "AsrClassCode",
    "asr_land_use1": "AsrLandUse1",
    "cda_land_use1": "CDALandUse1",
}


def open_estimate_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open the target table of ``estimate_upsert``: one row per vacant handle, with all 27 columns."""
    return VersionedTable(
        spark, f"{output}/estimate", to_ddl(ESTIMATE_COLUMNS), ["Handle"]
    )


def open_assessments_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open the target table of ``assessment_upsert``: one row per handle, with its source delivery ID."""
    columns = {
        "Handle": "string",
        **dict.fromkeys(_ASSESSMENT_COLUMN_MAP, "int"),
        "delivery_id": "bigint",
    }
    return VersionedTable(spark, f"{output}/assessments", to_ddl(columns), ["Handle"])


def estimate_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot: str | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Upsert the estimate for the delivered districts into the estimate table and report the changes.

    The first run initializes the table from the source tables. A parcel listed in a complete
    delivery is upserted, or deleted if it is no longer vacant; all other rows are left unchanged.
    The merge result is written to ``output/estimate_merges`` before the next version is committed.
    """
    output = output or storage.new_folder_path(spark, "upsert")
    table = open_estimate_table(spark, output)
    if table.version() is None:
        table.replace(
            _vacant_handles(read_tables(spark, source, *ALL_TABLES), policy), 0
        )

    delivered_tables = load_snapshot(
        spark, source, snapshot or f"{output}/snapshot", passphrase, reuse=True
    ).office_tables()
    delivered_handles = (
        delivered_tables["parcels"]
        .selectExpr("handle AS Handle")
        .distinct()
        .withColumn("covered", lit(True))
    )
    updates = _vacant_handles(delivered_tables, policy).selectExpr(
        "Handle", "struct(*) AS new"
    )
    action_sql = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NOT NULL THEN 'replaced'
             WHEN covered THEN 'deleted'
             ELSE 'kept' END
    """
    merged_row_sql = "if(covered OR old IS NULL, new, old)"
    merged = (
        table.read()
        .selectExpr("Handle", "struct(*) AS old")
        .join(delivered_handles, "Handle", "left")
        .join(updates, "Handle", "full")
        .select(
            "Handle",
            *named_columns(
                merge_action=action_sql, old_status="old.VacStatus", row=merged_row_sql
            ),
        )
    )
    next_version = table.version() + 1
    merged = write_parquet(merged, f"{output}/estimate_merges/version={next_version}")
    table.replace(merged.where("row IS NOT NULL").select("row.*"), next_version)
    return merged.selectExpr(
        "Handle",
        "merge_action",
        "old_status",
        "row.VacStatus AS new_status",
        "row.Txbalance",
    )


def assessment_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the delivered assessor records into the assessments table, which has one row per parcel.

    The first run initializes the table from each handle's first stored assessment. Updates are
    deduplicated to the first record of the latest delivery, and an older delivery never overwrites
    a newer one. Records with a null handle are written to ``output/rejected_assessments``.
    """
    output = output or storage.new_folder_path(spark, "upsert")
    table = open_assessments_table(spark, output)
    if table.version() is None:
        assessments = read_table(spark, source, "assessments").where(
            "handle IS NOT NULL"
        )
        first_assessments = assessments.groupBy(*named_columns(Handle="handle")).agg(
            *named_columns(**first_by_aggs("row_no", *_ASSESSMENT_COLUMN_MAP))
        )
        table.replace(
            first_assessments.selectExpr("*", "bigint(NULL) AS delivery_id"), 0
        )

    files = latest_valid_copies(
        read_table(spark, source, "landed_files"), "assessments"
    )
    records = storage.checkpoint(
        parse_table(files, "assessments", require_columns=True)
    )
    write_parquet(records.where("Handle IS NULL"), f"{output}/rejected_assessments")

    aliases_sql = ", ".join(
        f"{source_column} AS {target_column}"
        for target_column, source_column in _ASSESSMENT_COLUMN_MAP.items()
    )
    latest_record_sql = (
        f"max_by(struct({aliases_sql}), struct(delivery_id, -record_no))"
    )
    updates = (
        records.where("Handle IS NOT NULL")
        .groupBy("Handle")
        .agg(*named_columns(new=latest_record_sql, new_id="max(delivery_id)"))
    )
    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN row = old THEN 'unchanged' ELSE 'updated' END"
    merged = (
        table.read()
        .select(
            "Handle",
            *named_columns(old=struct(*_ASSESSMENT_COLUMN_MAP), old_id="delivery_id"),
        )
        .join(updates, "Handle", "full")
        .selectExpr("*", "if(new IS NULL OR new_id < old_id, old, new) AS row")
        .select(
            "Handle",
            "row.*",
            *named_columns(
                delivery_id="greatest(old_id, new_id)", merge_action=action_sql
            ),
        )
    )
    next_version = table.version() + 1
    merged = write_parquet(merged, f"{output}/assessment_merges/version={next_version}")
    table.replace(merged.drop("merge_action"), next_version)
    return merged


def _vacant_handles(tables: Tables, policy: Policy) -> DataFrame:
    return (
        build_labelled_handles(tables, policy)
        .where(f"Handle IS NOT NULL AND {IS_VACANT}")
        .select(*ESTIMATE_COLUMNS)
    )
