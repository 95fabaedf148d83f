"""Jobs that inspect and parse the landed files, by file format.

Only ``landed_file_check`` and ``archive_members`` process every copy of a file. The other jobs use the
latest valid copy in each delivery.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from lotline import storage
from lotline.functions.lookups import decode_label
from lotline.functions.numbers import INFERRED_TYPES, type_rank
from lotline.operators.frames import named_columns, repartition_if_small
from lotline.sinks.files import write_parquet
from lotline.sources.archives import expand_archives
from lotline.sources.extracts import (
    filter_table_copies,
    read_delivered_outlines,
    parse_table,
    latest_valid_copies,
)
from lotline.sources.landed import (
    IS_ARCHIVE,
    inspect_and_materialize,
    filter_used_files,
    with_verdicts,
)
from lotline.sources.protected import derive_decryption_key
from lotline.sources.splitting import FIELD_TEXT_TEMPLATES, split_whole_files
from lotline.sources.tables import Source, read_table

log = logging.getLogger(__name__)


def landed_file_check(
    spark: SparkSession, source: Source, passphrase: str | None = None
) -> DataFrame:
    """Classify each landed file as ``damaged``, ``superseded`` or ``used``, and report its size and checksum."""
    inspected = inspect_and_materialize(
        read_table(spark, source, "landed_files"),
        derive_decryption_key(spark, passphrase),
    )
    return with_verdicts(inspected).select(
        "file_id", "delivery_id", "file_name", "verdict", "n_bytes", "sha256"
    )


def archive_members(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Expand all sound archives into ``output/archive_members``, and list the members.

    The stored table also has each member's ``content``, found by ``file_id`` and ``member_no``.
    """
    archives = repartition_if_small(
        read_table(spark, source, "landed_files").where(IS_ARCHIVE), "file_id"
    )
    members = expand_archives(archives.select("file_id", "payload")).selectExpr(
        "*", "bigint(length(content)) AS n_bytes", "sha2(content, 256) AS sha256"
    )
    output = output or storage.new_folder_path(spark, "archives")
    return write_parquet(members, f"{output}/archive_members").drop("content")


def scan_attribute_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read the non-deleted records from the dBase files that hold each delivery's parcel list."""
    return _parse_landed_table(spark, source, "parcels")


def scan_shape_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per stored vertex of the delivered parcel polygons, with the handle from its attribute record.

    A shape without vertices produces one row with ``ring_no`` and ``vertex_no`` set to 0.
    """
    archives = latest_valid_copies(read_table(spark, source, "landed_files"), "parcels")
    shapes = read_delivered_outlines(archives).join(
        parse_table(archives, "parcels"), ["file_id", "record_no"]
    )
    return explode_vertices(shapes, "file_id")


def explode_vertices(shapes: DataFrame, file_col: str) -> DataFrame:
    """Explode ``outline`` into one row per vertex, keeping ``file_col``, ``record_no`` and ``HANDLE``."""
    return (
        shapes.selectExpr(
            "*",
            "posexplode_outer(if(size(flatten(outline)) > 0, outline, NULL)) AS (ring_index, ring)",
        )
        .where("ring IS NULL OR size(ring) > 0")
        .selectExpr("*", "posexplode_outer(ring) AS (vertex_index, vertex)")
        .selectExpr(
            file_col,
            "record_no",
            "coalesce(ring_index + 1, 0) AS ring_no",
            "coalesce(vertex_index + 1, 0) AS vertex_no",
            "HANDLE",
            "vertex.x",
            "vertex.y",
        )
    )


def scan_csv_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivered CSV extracts of maintained properties, regardless of their column order."""
    return _parse_landed_table(spark, source, "maintained")


def scan_padded_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivered service codes with padding stripped. ``is_new`` flags codes missing from the stored table."""
    stored_codes = read_table(spark, source, "service_codes").selectExpr(
        "service_type AS stored_type"
    )
    return (
        _parse_landed_table(spark, source, "service_codes")
        .join(stored_codes, expr("ServiceType = stored_type"), "left")
        .selectExpr("*", "ServiceType IS NOT NULL AND stored_type IS NULL AS is_new")
        .drop("stored_type")
    )


def scan_protected_extracts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    passphrase: str | None = None,
) -> DataFrame:
    """Decrypt and parse the encrypted service extracts.

    Files that fail authentication are skipped and listed in ``output/rejected_extracts``.
    """
    decryption_key = derive_decryption_key(spark, passphrase)
    service_files = filter_table_copies(
        read_table(spark, source, "landed_files"), "services"
    )
    inspected = inspect_and_materialize(service_files, decryption_key)
    rejected_path = (
        f"{output or storage.new_folder_path(spark, 'protected')}/rejected_extracts"
    )
    if n_rejected := write_parquet(
        inspected.where("damage IS NOT NULL"), rejected_path
    ).count():
        log.warning(
            "%d protected files could not be opened; they are listed in %s",
            n_rejected,
            rejected_path,
        )
    return parse_table(
        filter_used_files(service_files, inspected), "services", decryption_key
    ).drop("delivery_id")


def extract_schema_report(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the type of each column in the archived CSV tables, and report schema drift in header name and position."""
    archives = read_table(spark, source, "landed_files").where(IS_ARCHIVE)
    members = expand_archives(
        filter_used_files(archives, inspect_and_materialize(archives)).select(
            "file_id", "payload"
        )
    )
    records = split_whole_files(
        members.where("endswith(member_name, '.csv')").withColumn("format", lit("csv"))
    )
    field_type_rank = when(
        col("record_no") > 0,
        type_rank(expr(FIELD_TEXT_TEMPLATES["csv"].format("field"))),
    )
    group_cols = ["file_id", "member_no", "member_name", "place"]
    # The first groupBy only counts, so it can use hash aggregation and leaves few rows for the sort-based second one.
    per_file = (
        records.selectExpr("*", "posexplode(fields) AS (place, field)")
        .groupBy(
            *group_cols,
            *named_columns(
                type_rank=field_type_rank, spelling="if(record_no = 0, field, NULL)"
            ),
        )
        .agg(*named_columns(n_fields="count(*)"))
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                spelling="max(spelling)",
                n_values="sum(n_fields) - 1",
                n_missing="sum(if(type_rank = 0, n_fields, 0))",
                type_rank="max(type_rank)",
            )
        )
    )
    return per_file.groupBy(
        "member_name", *named_columns(field_name="translate(spelling, ' .', '__')")
    ).agg(
        *named_columns(
            n_files="count(DISTINCT file_id)",
            n_spellings="count(DISTINCT spelling)",
            n_positions="count(DISTINCT place)",
            n_values="sum(n_values)",
            n_missing="sum(n_missing)",
            inferred_type=decode_label("coalesce(max(type_rank), 0)", INFERRED_TYPES),
        )
    )


def _parse_landed_table(
    spark: SparkSession, source: Source, table_name: str
) -> DataFrame:
    return parse_table(
        latest_valid_copies(read_table(spark, source, "landed_files"), table_name),
        table_name,
    ).drop("delivery_id")
