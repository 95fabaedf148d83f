"""Discover tables in downloaded files by file extension, and read them without a predefined schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from lotline import storage
from lotline.functions.lookups import decode_label, resolve_alias
from lotline.operators.frames import named_columns, union_by_name
from lotline.sinks.files import write_parquet
from lotline.sources.archives import expand_archives
from lotline.sources.dbase import declared_types_expr
from lotline.sources.landed import (
    IS_ARCHIVE,
    inspect_and_materialize,
    filter_used_files,
)
from lotline.sources.shapefile import read_shapes
from lotline.sources.splitting import FIELD_TEXT_TEMPLATES, split_whole_files

TABLE_KEY = ["file_id", "member_no"]

_FORMATS_BY_EXTENSION = {".csv": "csv", ".dbf": "dbase", ".shp": "shapes"}


@contextmanager
def discovered(
    landed: DataFrame, aliases: Mapping[str, str] | None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the discovered tables and their records, materialized for the duration of the ``with`` block.

    Both DataFrames have ``delivery_id``, the ``TABLE_KEY`` columns, ``table_name`` and ``format``. Tables also have
    ``field_names`` (null if unreadable) and any ``declared`` type codes. Records have ``record_no``, string
    ``fields`` and an optional ``outline``. If ``aliases`` is None, only ``maintained-properties.csv`` is renamed.
    """
    aliases = (
        {"maintained-properties.csv": "maintained"} if aliases is None else aliases
    )
    table_name_expr = resolve_alias("substring_index(name, '/', -1)", aliases)
    with storage.scratch_folder(landed.sparkSession, "discovery") as scratch_dir:
        files_df = write_parquet(find_table_files(landed), f"{scratch_dir}/files")
        files_df = files_df.withColumn("table_name", expr(table_name_expr))
        attributes_df = write_parquet(
            read_attribute_records(files_df), f"{scratch_dir}/attributes"
        )
        records_df = union_by_name(
            [
                attributes_df,
                write_parquet(
                    read_shape_records(files_df, attributes_df), f"{scratch_dir}/shapes"
                ),
            ]
        )
        headers_df = records_df.where("record_no = 0").selectExpr(
            *TABLE_KEY, "fields AS field_names", "declared"
        )
        tables_df = files_df.select(
            "delivery_id", *TABLE_KEY, "table_name", "format"
        ).join(headers_df, TABLE_KEY, "left")
        yield write_parquet(tables_df, f"{scratch_dir}/tables"), records_df.where(
            "record_no > 0"
        ).drop("declared")


def find_table_files(landed: DataFrame) -> DataFrame:
    """Return one row per table found in the landed files that are in use.

    The columns are ``delivery_id``, the ``TABLE_KEY`` columns, ``name``, ``format`` and ``content``.
    ``member_no`` is 0 for a standalone file, i.e. one that is not in an archive.
    """
    candidates_df = landed.where(
        f"{IS_ARCHIVE} OR {decode_label('right(file_name, 4)', _FORMATS_BY_EXTENSION)} IS NOT NULL"
    )
    used_df = filter_used_files(candidates_df, inspect_and_materialize(candidates_df))
    members_df = expand_archives(
        used_df.where(IS_ARCHIVE).select("delivery_id", "file_id", "payload")
    )
    standalone_df = used_df.select(
        "delivery_id",
        "file_id",
        *named_columns(member_no="0", member_name="file_name", content="payload"),
    )
    return (
        union_by_name([members_df, standalone_df])
        .withColumnRenamed("member_name", "name")
        .withColumn(
            "format", expr(decode_label("right(name, 4)", _FORMATS_BY_EXTENSION))
        )
        .where("format IS NOT NULL")
    )


def read_attribute_records(files_df: DataFrame) -> DataFrame:
    """Parse the readable CSV and dBase files from ``find_table_files`` into records.

    Each record has ``delivery_id``, the ``TABLE_KEY`` columns, ``record_no`` and string ``fields``. Record 0 holds
    the field names, trimmed and with spaces and dots replaced by underscores, plus the ``declared`` type codes of a
    dBase file. Additional columns of ``files_df`` are passed through.
    """
    name_expr = r"translate(btrim(field, ' \t'), ' .', '__')"
    value_expr = f"if(format = 'csv', {FIELD_TEXT_TEMPLATES['csv'].format('field')}, {FIELD_TEXT_TEMPLATES['dbase'].format('field')})"
    declared_types = when(
        col("format") == "dbase", expr(declared_types_expr("content"))
    )
    records_df = split_whole_files(
        files_df.where("format <> 'shapes'")
        .withColumn("declared", declared_types)
        .drop("name")
    )
    fields_expr = (
        f"transform(fields, field -> if(record_no = 0, {name_expr}, {value_expr}))"
    )
    return records_df.withColumns(
        {
            "fields": expr(fields_expr),
            "declared": expr("if(record_no = 0, declared, NULL)"),
        }
    )


def read_shape_records(files_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Parse the readable shapefiles into records with the columns of ``read_attribute_records`` plus ``outline``.

    Fields and deletion flags come from the sidecar file: the last dBase file with the same base name in the same
    archive or, for a standalone shapefile, among the standalone files of its delivery.
    """
    join_key_expr = "struct(delivery_id, if(member_no > 0, file_id, NULL), left(name, length(name) - 4)) AS place"
    keyed_df = files_df.selectExpr(*TABLE_KEY, "format", join_key_expr)
    sidecars_df = (
        keyed_df.where("format = 'dbase'")
        .groupBy("place")
        .agg(*named_columns(companion=F.max(struct(*TABLE_KEY))))
    )
    pairs_df = (
        keyed_df.where("format = 'shapes'")
        .join(sidecars_df, "place")
        .select(*TABLE_KEY, "companion")
    )
    shapes_df = read_shapes(
        files_df.where("format = 'shapes'").drop("name").join(pairs_df, TABLE_KEY)
    )
    fields_df = attributes_df.select(
        struct(*TABLE_KEY).alias("companion"), "record_no", "fields", "declared"
    )
    return shapes_df.join(fields_df, ["companion", "record_no"]).drop("companion")
