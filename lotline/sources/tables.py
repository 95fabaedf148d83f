"""Source tables exported by the city offices: declared schemas, readers and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.functions.keys import handle_from_number
from lotline.session import map_concurrently

Tables = Mapping[str, DataFrame]

# Either a folder with one ``NAME.parquet`` per table, or a mapping of table name to DataFrame.
Source = str | Tables

SCHEMAS: dict[str, dict[str, str]] = {
    "parcels": {
        "row_no": "bigint",
        "handle": "string",
        "outline": "array<array<struct<x:double,y:double>>>",
    },
    "assessments": {
        "row_no": "bigint",
        "handle": "string",
        "vac_bldg_year": "int",
        "asr_class_code": "int",
        "asr_land_use1": "int",
        "cda_land_use1": "int",
        "owner_name": "string",
        "owner_addr": "string",
    },
    "buildings": {
        "row_no": "bigint",
        "bldg_kind": "string",
        "city_block": "double",
        "parcel": "int",
        "bldg_category": "string",
    },
    "condemnations": {
        "row_no": "bigint",
        "handle": "string",
        "status_code": "string",
        "inspect_type": "string",
    },
    "land_bank": {
        "row_no": "bigint",
        "handle": "string",
        "parcel_status": "string",
        "parcel_usage": "string",
    },
    "maintained": {"row_no": "bigint", "handle": "double", "property_type": "string"},
    "surveys": {"handle": "string", "survey_year": "int"},
    "tax_bills": {
        "city_block": "double",
        "parcel": "int",
        "tax_bal": "double",
        "bill_year": "int",
    },
    "permits": {
        "permit_kind": "string",
        "handle": "string",
        "city_block": "double",
        "parcel": "int",
        "issue_date": "string",
    },
    "services": {
        "service_id": "bigint",
        "handle": "string",
        "serv_type": "bigint",
        "serviced_at": "timestamp_ntz",
        "posted_at": "timestamp_ntz",
        "amount": "double",
        "remark": "string",
    },
    "service_codes": {"service_type": "bigint", "descr": "string"},
    "landed_files": {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "payload": "binary",
    },
    "districts": {"delivery_id": "bigint", "city_block": "double"},
}

# Columns that an export may omit. They are validated if present; if absent, only the jobs that use them fail.
_OPTIONAL_COLUMNS = ("outline", "owner_name", "owner_addr", "remark")

# Types accepted in place of the declared type, because they can be upcast losslessly.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}

# Types accepted for the handle column of any table.
_HANDLE_TYPES = ("string", "bigint", "double")


class SchemaError(ValueError):
    """Raised when a table or a required column is missing, or a column has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema. Extra columns pass through."""
    return conform_to_schema(read_raw_table(spark, source, name), name)


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as exported, without schema validation."""
    if isinstance(source, Mapping) and name not in source:
        raise SchemaError(f"table {name} is missing")
    return (
        source[name]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate the schema, upcasting narrow integers and casting handles to string if not of the declared type."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in SCHEMAS[name].items():
        if column not in actual_types:
            if column not in _OPTIONAL_COLUMNS:
                errors.append(f"column {column} is missing")
        elif actual_types[column] in _NARROWER_TYPES.get(expected_type, ()):
            df = df.withColumn(column, col(column).cast(expected_type))
        elif actual_types[column] != expected_type:
            if column == "handle" and actual_types[column] in _HANDLE_TYPES:
                df = cast_handles_to_string(df)
            else:
                errors.append(
                    f"column {column} is {actual_types[column]}, expected {expected_type}"
                )
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df


def cast_handles_to_string(df: DataFrame) -> DataFrame:
    """Format numeric handles as plain digits, so equal values join regardless of type. Strings are unchanged."""
    if dict(df.dtypes)["handle"] == "string":
        return df
    return df.withColumn("handle", handle_from_number(col("handle").cast("double")))


def read_tables(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name. All schemas are validated before any rows are read."""
    return map_concurrently(spark, lambda name: read_table(spark, source, name), names)
