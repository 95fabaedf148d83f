"""Read the offices' tables from a folder of CSV exports, splitting each export across multiple tasks."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    min_by,
    monotonically_increasing_id,
    row_number,
)

from lotline import storage
from lotline.session import map_concurrently
from lotline.sources.large_csv import LargeCsv
from lotline.sources.tables import SCHEMAS

_RECORDS_PER_FILE = 1 << 42

# The low bits of monotonically_increasing_id() hold the row index within a task.
_ROWS_PER_TASK = 1 << 33
# Leaves enough row numbers between two splits for the rows of thousands of other splits in the same task.
_NUMBERS_PER_BYTE = 1 << 12


def read_csv_tables(
    spark: SparkSession,
    folder: str,
    aliases: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> dict[str, DataFrame]:
    """Read each table in ``SCHEMAS`` that exists in ``folder`` as ``NAME.csv``, either a file or a folder of files.

    ``aliases`` maps export names to table names. Files have a header row, use NA for null and encode
    outlines as JSON; values that cannot be cast to their column's type become null. Pass
    ``line_breaks=False`` only if no field contains a line break. Spark's built-in reader can then split
    the files, and no copy of them is stored.
    """
    export_names = [
        name.removesuffix(".csv")
        for name in storage.list_names(spark, folder)
        if name.endswith(".csv")
    ]
    paths = {
        (aliases or {}).get(name, name): f"{folder}/{name}.csv" for name in export_names
    }
    known_tables = [table for table in paths if table in SCHEMAS]
    read_csv = _read_multiline_csv if line_breaks else _read_single_line_csv

    def read_table(table: str) -> DataFrame:
        column_types = SCHEMAS[table]
        raw_df = read_csv(spark, paths[table], "row_no" in column_types)
        return raw_df.withColumns(
            {
                name: _cast_column(col(name), column_types[name])
                for name in raw_df.columns
                if name in column_types
            }
        )

    return map_concurrently(spark, read_table, known_tables)


def _read_single_line_csv(
    spark: SparkSession, path: str, needs_order: bool
) -> DataFrame:
    raw_df = spark.read.csv(
        path, header=True, nullValue="NA", escape='"', enforceSchema=False
    )
    normalized_names = {
        name: re.sub("[ .]", "_", name.strip().lower()) for name in raw_df.columns
    }
    if needs_order and "row_no" not in normalized_names.values():
        raw_df = _with_row_no(raw_df, path)
    return raw_df.withColumnsRenamed(normalized_names)


def _read_multiline_csv(spark: SparkSession, path: str, needs_order: bool) -> DataFrame:
    """Read a multiline CSV export using the first file's columns. Empty fields are null, as in Spark's reader."""
    export = LargeCsv(spark, path)
    normalized_name_expr = r"translate(lower(btrim(name, ' \t')), ' .', '__')"
    headers_df = export.headers.selectExpr(
        "file",
        f"array_distinct(transform(names, name -> {normalized_name_expr})) AS names",
    )
    column_names = headers_df.agg(min_by("names", "file")).first()[0] or []
    columns = [
        col("texts")[index].alias(name) for index, name in enumerate(column_names)
    ]
    records_df = export.text_columns(
        column_names, ["", "NA", '"NA"'], normalized_name_expr
    )
    if needs_order and "row_no" not in column_names:
        files_df = headers_df.select(
            "file", row_number().over(Window.orderBy("file")).alias("file_no")
        )
        records_df = records_df.join(files_df, "file")
        columns.append(
            (col("file_no") * _RECORDS_PER_FILE + col("record_no")).alias("row_no")
        )
    return records_df.select(*columns)


def _cast_column(text: Column, data_type: str) -> Column:
    return (
        from_json(text, data_type)
        if data_type.startswith("array")
        else text.try_cast(data_type)
    )


def _with_row_no(scan_df: DataFrame, path: str) -> DataFrame:
    """Add a non-consecutive ``row_no`` that increases with the file name and the row's position in the file.

    It combines the byte offset of the row's split across all files with the row's index within its task.
    This needs only the file listing, so the data is scanned once and never sorted.
    """
    files_df = scan_df.sparkSession.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS _file", "length"
    )
    range_size = col("length") * _NUMBERS_PER_BYTE + _ROWS_PER_TASK
    file_offsets_df = files_df.select(
        "_file",
        (F.sum(range_size).over(Window.orderBy("_file")) - range_size).alias(
            "_first_no"
        ),
    )
    row_offset = (
        col("_metadata.file_block_start") * _NUMBERS_PER_BYTE
        + monotonically_increasing_id() % _ROWS_PER_TASK
    )
    return (
        scan_df.select(
            "*", col("_metadata.file_path").alias("_file"), row_offset.alias("_place")
        )
        .join(storage.materialize(file_offsets_df, "files"), "_file", "left")
        .withColumn("row_no", col("_first_no") + col("_place"))
        .drop("_file", "_first_no", "_place")
    )
