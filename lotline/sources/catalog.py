"""Type inference, schema merging and SQL registration for discovered tables.

No schema is predefined. A table has the union of its files' fields, each with the narrowest type that fits all values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotline import storage
from lotline.functions.dates import parse_compact_date
from lotline.functions.lookups import array_literal, decode_label
from lotline.functions.numbers import INFERRED_TYPES, parse_number, type_rank
from lotline.operators.frames import named_columns
from lotline.sources.discovery import TABLE_KEY
from lotline.sources.tables import SchemaError

# Only the schemas are collected to the driver; this limits their size.
MAX_FIELDS = 100_000

# Lineage columns, followed by the geometry column.
RESERVED_COLUMNS = ("delivery_id", *TABLE_KEY, "record_no", "outline")


@dataclass(frozen=True)
class TableSchema:
    """The merged schema of a table: the type of each field, in source file order."""

    name: str
    types: dict[str, str]
    has_outlines: bool


def merge_schemas(files_df: DataFrame, records_df: DataFrame) -> list[TableSchema]:
    """Merge the readable files from ``discovery.discovered`` into one schema per ``table_name``, sorted by name.

    CSV field types are inferred from the values, while dBase files declare theirs. If a file has duplicate field
    names, the first occurrence is used.
    """
    column_key = [*TABLE_KEY, "place"]
    type_ranks_df = (
        records_df.where("format = 'csv'")
        .selectExpr(*TABLE_KEY, "posexplode(fields) AS (place, value)")
        .groupBy(*column_key)
        .agg(F.max(type_rank(col("value"))).alias("rank"))
    )
    declared_type = decode_label(
        "substring(declared, place + 1, 1)", {"N": "double", "F": "double", "D": "date"}
    )
    field_type = f"if(format = 'csv', nullif({decode_label('rank', INFERRED_TYPES)}, 'empty'), coalesce({declared_type}, 'string'))"
    widest_type = """CASE WHEN size(kinds) <= 1 THEN coalesce(get(kinds, 0), 'empty')
                     WHEN sort_array(kinds) = array('double', 'integer') THEN 'double' ELSE 'string' END"""
    fields = (
        files_df.where("field_names IS NOT NULL")
        .selectExpr("*", "explode_outer(array_distinct(field_names)) AS field_name")
        .selectExpr("*", "int(array_position(field_names, field_name)) - 1 AS place")
        .join(type_ranks_df, column_key, "left")
        .groupBy("table_name", "field_name")
        .agg(
            *named_columns(
                kinds=f"collect_set({field_type})",
                place="min(place)",
                has_outlines="bool_or(format = 'shapes')",
            )
        )
        .selectExpr(
            "table_name",
            "coalesce(place, -1)",
            "field_name",
            f"{widest_type} AS kind",
            "has_outlines",
        )
        .take(MAX_FIELDS + 1)
    )
    if len(fields) > MAX_FIELDS:
        raise SchemaError(
            f"the tables have over {MAX_FIELDS} fields; give files of one kind a common alias"
        )
    fields_by_table = {
        name: list(group)
        for name, group in groupby(sorted(fields), lambda field: field.table_name)
    }
    return [
        TableSchema(
            name,
            {
                field.field_name: field.kind
                for field in table_fields
                if field.field_name is not None
            },
            any(field.has_outlines for field in table_fields),
        )
        for name, table_fields in fields_by_table.items()
    ]


def build_typed_table(
    files_df: DataFrame, records_df: DataFrame, schema: TableSchema
) -> DataFrame:
    """Return one table's records with a typed column per field, null where the source file lacks the field.

    Column names come from ``to_sql_identifiers``. Column metadata holds the original ``field_name`` and the
    ``column_type``.
    """
    in_table = col("table_name") == schema.name
    positions = f"transform({array_literal(schema.types)}, name -> int(array_position(field_names, string(name))) - 1)"
    aligned_df = records_df.where(in_table).join(
        files_df.where(in_table).select(*TABLE_KEY, *named_columns(places=positions)),
        TABLE_KEY,
    )
    column_names = to_sql_identifiers(schema.types, RESERVED_COLUMNS)
    columns = (
        _cast_field(expr(f"get(fields, places[{index}])"), field_type).alias(
            column_names[index],
            metadata={"field_name": field_name, "column_type": field_type},
        )
        for index, (field_name, field_type) in enumerate(schema.types.items())
    )
    *lineage_cols, outline_col = RESERVED_COLUMNS
    return aligned_df.select(
        *lineage_cols, *columns, *([outline_col] if schema.has_outlines else [])
    )


def to_sql_identifiers(names: Iterable[str], reserved: Sequence[str] = ()) -> list[str]:
    """Sanitize names into SQL identifiers that are unique ignoring case, as Spark is case-insensitive.

    Names that are already valid and unique are left unchanged.
    """
    used_names = {name.lower() for name in reserved}
    identifiers = []
    for name in names:
        base_name = re.sub(
            r"\A(?![A-Za-z])", "x", re.sub(r"[^A-Za-z0-9_]", "_", name[:100])
        )
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        identifiers.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(identifiers[-1].lower())
    return identifiers


def register_tables(
    spark: SparkSession, folders: dict[str, str], database: str | None = None
) -> dict[str, DataFrame]:
    """Read the tables in ``folders``, which maps table names to paths, and register them for SQL queries.

    Each table is registered as a temporary view under its folder's base name, such as ``surveys_csv``. It is also
    registered under its original name, for use in backticks, unless that collides with another view name. If
    ``database`` is given, the base names are also created there as external tables, which persist as long as the
    session's catalog does.
    """
    tables = {name: spark.read.parquet(folder) for name, folder in folders.items()}
    base_names = {name: folder.rpartition("/")[2] for name, folder in folders.items()}
    used_names = {"", *map(str.lower, base_names.values())}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, df in tables.items():
        df.createOrReplaceTempView(_quote_identifier(base_names[name]))
        if name.lower() not in used_names:
            df.createOrReplaceTempView(_quote_identifier(name))
            used_names.add(name.lower())
        if database:
            _create_catalog_table(
                spark,
                f"{_quote_identifier(database)}.{_quote_identifier(base_names[name])}",
                folders[name],
            )
    return tables


def _create_catalog_table(spark: SparkSession, table_name: str, folder: str) -> None:
    # Dropping a managed table would delete its data.
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(
            f"{table_name} is no earlier entry of a discovered table, and will not be replaced"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.catalog.createTable(
        table_name, storage.qualify_path(spark, folder), "parquet"
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _cast_field(text: Column, field_type: str) -> Column:
    if field_type in ("integer", "double"):
        return parse_number(text, field_type)
    if field_type == "date":
        return parse_compact_date(text)
    return text if field_type == "string" else lit(None).cast("string")
