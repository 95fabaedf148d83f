"""Parquet, CSV and JSON sinks. Writes overwrite previous output, but never unrelated files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from lotline import storage

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    writer = _overwrite_writer(df, path, partition_by)
    if any(dtype == "binary" for _, dtype in df.dtypes):
        writer = writer.options(**storage.LARGE_ROW_PARQUET_OPTIONS)
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    writer = _overwrite_writer(df, path, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy=partition_by)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and return a DataFrame that reads the written files."""
    _overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header in every file, null as NA, the string NA in quotes, and booleans as TRUE and FALSE.

    Spark leaves the string NA unquoted but writes ``nullValue`` verbatim, so nulls and NA strings are swapped first.
    """

    def format_column(name: str, dtype: str) -> Column:
        string_sql = (
            f"upper(string(`{name}`))" if dtype == "boolean" else f"string(`{name}`)"
        )
        return expr(f"if(`{name}` IS NULL, 'NA', nullif({string_sql}, 'NA'))")

    formatted = df.withColumns(
        {name: format_column(name, dtype) for name, dtype in df.dtypes}
    )
    _overwrite_writer(formatted, path).options(**_CSV_OPTIONS).csv(
        path, nullValue='"NA"'
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any header or value that does not match ``schema``.

    Spark's reader parses both quoted and unquoted NA as null. Use ``sources.large_csv`` to distinguish them.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def _overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    if not storage.contains_only_spark_files(df.sparkSession, path, partition_by):
        raise FileExistsError(
            f"{path} holds files that are no earlier output, and will not be replaced"
        )
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
