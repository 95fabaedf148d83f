"""Catalog all data delivered by the offices as typed tables that can be queried with SQL."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotline import storage
from lotline.functions.lookups import literal
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.session import map_concurrently
from lotline.sinks.files import write_parquet
from lotline.sources.catalog import (
    merge_schemas,
    register_tables,
    to_sql_identifiers,
    build_typed_table,
)
from lotline.sources.discovery import TABLE_KEY, discovered
from lotline.sources.tables import Source, read_table

log = logging.getLogger(__name__)

_FIELD_COLUMNS = ("table_name", "field_name", "column_type")


def typed_catalog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    aliases: Mapping[str, str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge same-named tables from all downloads into typed SQL tables and profile their columns.

    Tables are discovered and named as in ``discover_tables``. Fields are matched by name, in any order, and their types
    are inferred. Each table is written under ``output/tables``; ``open_catalog`` registers them in a later session.
    Unreadable files are listed in ``output/unreadable``. If ``database`` is set, the tables are also registered there.
    """
    output = output or storage.new_folder_path(spark, "catalog")
    landed_files = read_table(spark, source, "landed_files")
    with discovered(landed_files, aliases) as (files, records), storage.scratch_folder(
        spark, "catalog"
    ) as staging_path:
        schemas = {schema.name: schema for schema in merge_schemas(files, records)}
        folder_names = dict(zip(schemas, to_sql_identifiers(schemas)))
        # Partition so that each table reads only its own records. Use a hash, as not every name is a valid folder name.
        records = write_parquet(
            records.withColumn("name_hash", F.hash("table_name")),
            staging_path,
            "name_hash",
        )

        def write_table(name: str) -> None:
            table_records = records.where(col("name_hash") == F.hash(lit(name)))
            write_parquet(
                build_typed_table(files, table_records, schemas[name]),
                f"{output}/tables/{folder_names[name]}",
            )

        storage.write_note(spark, f"{output}/tables.json", "")
        map_concurrently(spark, write_table, schemas)
        storage.write_note(spark, f"{output}/tables.json", json.dumps(folder_names))
        unreadable = files.where("field_names IS NULL").select(
            "delivery_id", *TABLE_KEY, "table_name"
        )
        if n_unreadable := write_parquet(unreadable, f"{output}/unreadable").count():
            log.warning(
                "%d tables could not be read; they are listed in %s/unreadable",
                n_unreadable,
                output,
            )
    return profile_columns(spark, open_catalog(spark, output, database))


def open_catalog(
    spark: SparkSession, output: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Register the tables of the last completed ``typed_catalog`` run and return them by name. See ``register_tables``."""
    if not (manifest := storage.read_text_file(spark, f"{output}/tables.json")):
        raise FileNotFoundError(f"{output} holds no finished catalog")
    table_paths = {
        name: f"{output}/tables/{folder}"
        for name, folder in json.loads(manifest).items()
    }
    return register_tables(spark, table_paths, database)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type, row count, null count, distinct count and numeric range of each field in the typed tables."""
    empty_df = empty_dataframe(
        spark,
        f"{' string, '.join(_FIELD_COLUMNS)} string, text string, number double, n bigint",
    )
    unpivoted = union_by_name(
        [
            empty_df,
            *(
                df
                for name, table in tables.items()
                for df in _unpivot_table(name, table)
            ),
        ]
    )
    is_null = "text IS NULL AND number IS NULL"
    agg_exprs = named_columns(
        n_rows="sum(n)",
        n_nulls=f"sum(if({is_null}, n, 0))",
        n_distinct=f"count_if(NOT ({is_null}))",
        min_value="min(number)",
        max_value="max(number)",
    )
    return (
        unpivoted.groupBy(*_FIELD_COLUMNS, "text", "number")
        .agg(*named_columns(n="sum(n)"))
        .groupBy(*_FIELD_COLUMNS)
        .agg(*agg_exprs)
    )


def _unpivot_table(name: str, table: DataFrame) -> list[DataFrame]:
    """Unpivot to one ``text`` or ``number`` row per value, plus a zero-count row per field so empty tables still appear."""
    metadata_exprs, value_exprs = [], []
    for column in (
        column for column in table.schema if "field_name" in column.metadata
    ):
        metadata = {"table_name": name, **column.metadata}
        metadata_exprs.append(
            ", ".join(f"{literal(metadata[key])} AS {key}" for key in _FIELD_COLUMNS)
        )
        is_numeric = column.dataType.simpleString() in ("int", "double")
        text_expr, number_expr = (
            ("NULL", f"`{column.name}`") if is_numeric else (f"`{column.name}`", "NULL")
        )
        value_exprs.append(
            f"struct({metadata_exprs[-1]}, string({text_expr}) AS text, double({number_expr}) AS number, 1L AS n)"
        )
    if not metadata_exprs:
        return []
    placeholders = ", ".join(
        f"struct({metadata_expr}, 0L AS n)" for metadata_expr in metadata_exprs
    )
    single_row_df = table.sparkSession.range(1, numPartitions=1)
    return [
        table.selectExpr(f"inline(array({', '.join(value_exprs)}))"),
        single_row_df.selectExpr(f"inline(array({placeholders}))"),
    ]
