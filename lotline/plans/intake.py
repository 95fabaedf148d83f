"""Ingest data that does not match the declared schemas: unknown tables, numeric handles and planar coordinates."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotline import storage
from lotline.functions.lookups import literal
from lotline.functions.projection import (
    DEFAULT_CRS,
    TransverseMercator,
    reproject_polygon,
)
from lotline.operators.frames import named_columns, repartition_if_small, union_by_name
from lotline.plans.outlines import projected_vertices
from lotline.session import map_concurrently
from lotline.sinks.files import write_parquet
from lotline.sources.discovery import TABLE_KEY, discovered
from lotline.sources.tables import (
    SCHEMAS,
    Source,
    conform_to_schema,
    read_table,
    read_raw_table,
    cast_handles_to_string,
)

log = logging.getLogger(__name__)

HANDLE_TABLES = tuple(name for name, columns in SCHEMAS.items() if "handle" in columns)

_RECORDS_SCHEMA = (
    "delivery_id bigint, file_id bigint, member_no int, record_no bigint, fields array<string>, "
    f"outline {SCHEMAS['parcels']['outline']}, table_name string"
)


def discover_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest every landed CSV, dBase file and shapefile under its own name or an alias, and return a catalog.

    Without ``aliases``, only ``maintained-properties.csv`` is renamed, to ``maintained``. Records are written to
    ``output/tables``, partitioned by table name, and the catalog to ``output/catalog``. Load a table with
    ``read_discovered_table``. Unreadable tables appear in the catalog with null ``field_names`` and ``n_rows``.
    """
    output = output or storage.new_folder_path(spark, "discovery")
    with discovered(read_table(spark, source, "landed_files"), aliases) as (
        tables,
        records,
    ):
        written = write_parquet(
            records.drop("format"), f"{output}/tables", partition_by="table_name"
        )
        row_count_expr = "if(field_names IS NULL, NULL, coalesce(count, 0))"
        catalog = tables.join(written.groupBy(*TABLE_KEY).count(), TABLE_KEY, "left")
        catalog = catalog.select(
            "delivery_id",
            *TABLE_KEY,
            "table_name",
            "field_names",
            *named_columns(n_rows=row_count_expr),
        )
        catalog = write_parquet(catalog, f"{output}/catalog")
    if n_unreadable := catalog.where("n_rows IS NULL").count():
        log.warning(
            "%d tables could not be read; they are listed in %s/catalog",
            n_unreadable,
            output,
        )
    return catalog


def read_discovered_table(
    spark: SparkSession, output: str, table_name: str
) -> DataFrame:
    """Read the records that ``discover_tables`` wrote for ``table_name``, with lineage columns and any ``outline``.

    ``fields`` maps each column name in the source file's header to its string value. For duplicate names,
    the first occurrence is used. For typed columns, see ``catalog.typed_catalog``.
    """
    table_filter = col("table_name") == table_name
    headers = (
        spark.read.parquet(f"{output}/catalog")
        .where(table_filter)
        .select(*TABLE_KEY, "field_names")
    )
    entries_expr = "transform(array_distinct(field_names), name -> (name, fields[array_position(field_names, name) - 1]))"
    records = (
        spark.read.schema(_RECORDS_SCHEMA)
        .parquet(f"{output}/tables")
        .where(table_filter)
        .join(headers, TABLE_KEY)
    )
    return records.selectExpr(
        "delivery_id",
        *TABLE_KEY,
        "record_no",
        f"map_from_entries({entries_expr}) AS fields",
        "outline",
    )


def conform_handles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cast the handles in each office's table to strings, whether the source type is integer, float or string.

    Each table is written in full to ``output/conformed/NAME.parquet``. Returns the row count per table and handle,
    the handle's original data type, and whether the handle is ``listed`` in the parcels table.
    """
    output = output or storage.new_folder_path(spark, "handles")
    raw_tables = map_concurrently(
        spark, lambda name: read_raw_table(spark, source, name), HANDLE_TABLES
    )
    tables = {
        name: cast_handles_to_string(conform_to_schema(raw_df, name))
        for name, raw_df in raw_tables.items()
    }

    def write_table(name: str) -> DataFrame:
        handle_type = literal(dict(raw_tables[name].dtypes)["handle"])
        return write_parquet(
            tables[name], f"{output}/conformed/{name}.parquet"
        ).selectExpr(
            f"'{name}' AS source_table",
            "handle AS Handle",
            f"{handle_type} AS handle_type",
        )

    records = union_by_name(
        map_concurrently(spark, write_table, HANDLE_TABLES).values()
    )
    is_listed = "Handle IS NOT NULL AND bool_or(source_table = 'parcels') OVER (PARTITION BY Handle)"
    return (
        records.groupBy(*records.columns)
        .agg(*named_columns(n_rows="count(*)"))
        .withColumn("listed", expr(is_listed))
    )


def import_planar_parcels(
    spark: SparkSession,
    source: Source,
    source_system: TransverseMercator,
    output: str | None = None,
) -> DataFrame:
    """Reproject a parcel layer from ``source_system`` to lon/lat, and return its vertices in lon/lat and the default CRS.

    Parcels are written to ``output/imported/parcels.parquet``. A vertex that is invalid in the source CRS keeps
    its position in the ring, with null coordinates. Parcels with vertices that cannot be projected to the
    default CRS are written to ``output/unplaced_parcels``.
    """
    output = output or storage.new_folder_path(spark, "import")
    planar_parcels = repartition_if_small(
        read_table(spark, source, "parcels"), "row_no"
    )
    lon_lat_parcels = planar_parcels.withColumn(
        "outline", expr(reproject_polygon("outline", source_system, None))
    )
    parcels = write_parquet(lon_lat_parcels, f"{output}/imported/parcels.parquet")

    invalid_count_expr = f"size(filter(flatten(array_compact(outline)), p -> NOT {DEFAULT_CRS.covers('p')})) AS n_unplaced"
    invalid_parcels = parcels.selectExpr("row_no", "handle", invalid_count_expr).where(
        "n_unplaced > 0"
    )
    if n_invalid := write_parquet(
        invalid_parcels, f"{output}/unplaced_parcels"
    ).count():
        log.warning(
            "%d parcels have vertices that cannot be placed; see %s/unplaced_parcels",
            n_invalid,
            output,
        )
    return projected_vertices(parcels, DEFAULT_CRS)
