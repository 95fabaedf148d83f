"""Specs for the 14 tables in a delivery, and functions to parse them from its nine files.

Python only splits files into text fields. Null handling and type casting are done with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from lotline.functions.dates import parse_compact_date
from lotline.functions.lookups import array_literal, literal
from lotline.functions.numbers import parse_number
from lotline.operators.frames import named_columns
from lotline.sources.landed import (
    IS_ENCRYPTED,
    inspect_and_materialize,
    filter_used_files,
)
from lotline.sources.protected import decrypt
from lotline.sources.shapefile import read_shapes
from lotline.sources.splitting import FIELD_TEXT_TEMPLATES, split_records


@dataclass(frozen=True)
class ExtractSpec:
    """The source file, optional archive member, schema and format of one delivered table."""

    table: str
    file_name: str
    member: str | None
    schema: str
    format: str = "csv"

    @property
    def columns(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def stored_schema(self) -> str:
        return f"delivery_id bigint, file_id bigint, record_no bigint, {self.schema}"


_BLOCK_AND_PARCEL_SCHEMA = "CityBlock double, Parcel int"

EXTRACTS: Mapping[str, ExtractSpec] = {
    extract.table: extract
    for extract in (
        ExtractSpec(
            "parcels",
            "shapes.zip",
            "parcels.dbf",
            "HANDLE string, STREET string, FRONTAGE double, UPDATED date",
            "dbase",
        ),
        ExtractSpec(
            "assessments",
            "assessor.zip",
            "assessments.csv",
            "Handle string, VacBldgYear int, AsrClassCode int, AsrLandUse1 int, CDALandUse1 int",
        ),
        ExtractSpec(
            "commercial",
            "assessor.zip",
            "commercial.csv",
            f"{_BLOCK_AND_PARCEL_SCHEMA}, BldgCategory string",
        ),
        ExtractSpec(
            "residential", "assessor.zip", "residential.csv", _BLOCK_AND_PARCEL_SCHEMA
        ),
        ExtractSpec(
            "tax_bills",
            "taxes.zip",
            "tax_bills.csv",
            f"{_BLOCK_AND_PARCEL_SCHEMA}, TaxBal double, BillYear int",
        ),
        ExtractSpec(
            "land_bank",
            "land_bank.zip",
            "land_bank.csv",
            "Handle string, Parcel_Status string, Usage string",
        ),
        ExtractSpec(
            "condemnations",
            "inspections.zip",
            "condemnations.csv",
            "Handle string, Status string, InspectType string",
        ),
        ExtractSpec(
            "surveys", "inspections.zip", "surveys.csv", "Handle string, SurveyYear int"
        ),
        ExtractSpec(
            "demolition_permits",
            "permits.zip",
            "demolition_permits.csv",
            f"{_BLOCK_AND_PARCEL_SCHEMA}, IssueDate string",
        ),
        ExtractSpec(
            "building_permits",
            "permits.zip",
            "building_permits.csv",
            "Handle string, IssueDate string",
        ),
        ExtractSpec(
            "occupancy_permits",
            "permits.zip",
            "occupancy_permits.csv",
            "Handle string, IssueDate string",
        ),
        ExtractSpec(
            "maintained",
            "maintained-properties.csv",
            None,
            "HANDLE string, PROPERTYTYPE string, CREW_NOTES string",
        ),
        ExtractSpec(
            "services", "services.csv.encrypted", None, "Handle string, ServType bigint"
        ),
        ExtractSpec(
            "service_codes",
            "service_codes.csv",
            None,
            "ServiceType bigint, Descr string",
            "padded_csv",
        ),
    )
}

DELIVERY_FILES = tuple(
    dict.fromkeys(extract.file_name for extract in EXTRACTS.values())
)

# Maps delivered column names to their names in the offices' stored tables, where present.
OFFICE_COLUMNS = {
    "HANDLE": "handle",
    "Handle": "handle",
    "CityBlock": "city_block",
    "Parcel": "parcel",
    "VacBldgYear": "vac_bldg_year",
    "AsrClassCode": "asr_class_code",
    "AsrLandUse1": "asr_land_use1",
    "CDALandUse1": "cda_land_use1",
    "BldgCategory": "bldg_category",
    "TaxBal": "tax_bal",
    "BillYear": "bill_year",
    "Parcel_Status": "parcel_status",
    "Usage": "parcel_usage",
    "Status": "status_code",
    "InspectType": "inspect_type",
    "SurveyYear": "survey_year",
    "IssueDate": "issue_date",
    "PROPERTYTYPE": "property_type",
    "ServType": "serv_type",
    "ServiceType": "service_type",
    "Descr": "descr",
}

# Delivered tables that an office stores as a union: (stored table, discriminator column, discriminator value).
OFFICE_KINDS = {
    "commercial": ("buildings", "bldg_kind", "commercial"),
    "residential": ("buildings", "bldg_kind", "residential"),
    "demolition_permits": ("permits", "permit_kind", "demolition"),
    "building_permits": ("permits", "permit_kind", "building"),
    "occupancy_permits": ("permits", "permit_kind", "occupancy"),
}


def read_raw_records(
    files_df: DataFrame,
    extracts: Sequence[ExtractSpec],
    key: Column | None = None,
    require_columns: bool = True,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the raw records of the given tables from valid landed files, opening each file once.

    Returns ``delivery_id``, ``file_id`` and ``source_table`` with the result of ``split_records`` for
    the table's declared columns.
    """
    payload = col("payload")
    plaintext = (
        payload
        if key is None
        else when(expr(IS_ENCRYPTED), decrypt(payload, key)).otherwise(payload)
    )
    specs_sql = ", ".join(f"""named_struct(
            'name', {literal(extract.table)},
            'held_in', {literal(extract.file_name)},
            'member', string({literal(extract.member)}),
            'format', {literal(extract.format)},
            'columns', {array_literal(extract.columns)})""" for extract in extracts)
    contents_df = files_df.where(
        col("file_name").isin(*{extract.file_name for extract in extracts})
    ).select(
        "delivery_id",
        "file_id",
        *named_columns(
            content=plaintext,
            tables=f"filter(array({specs_sql}), t -> t.held_in = file_name)",
        ),
    )
    return split_records(contents_df, require_columns, aliases)


def cast_records(raw_df: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Cast one table's rows from ``read_raw_records`` to its schema. Values that cannot be cast become null."""
    columns = {
        name: cast_field(f"fields[{index}]", extract.format, data_type)
        for index, (name, data_type) in enumerate(extract.columns.items())
    }
    records_df = raw_df.where(
        f"source_table = {literal(extract.table)} AND record_no > 0"
    )
    return records_df.select(
        "delivery_id", "file_id", "record_no", *named_columns(**columns)
    )


def cast_field(field_expr: str, file_format: str, data_type: str) -> Column:
    text = expr(FIELD_TEXT_TEMPLATES[file_format].format(field_expr))
    if data_type == "string":
        return text
    return (
        parse_compact_date(text)
        if data_type == "date"
        else parse_number(text, data_type)
    )


def filter_table_copies(landed_df: DataFrame, table: str) -> DataFrame:
    """Return all landed copies of the source file for ``table``."""
    return landed_df.where(col("file_name") == EXTRACTS[table].file_name)


def latest_valid_copies(landed_df: DataFrame, table: str) -> DataFrame:
    """Return each delivery's latest valid copy of the source file for ``table``, which must be unencrypted."""
    copies_df = filter_table_copies(landed_df, table)
    return filter_used_files(copies_df, inspect_and_materialize(copies_df))


def parse_table(
    files_df: DataFrame,
    table: str,
    key: Column | None = None,
    require_columns: bool = False,
) -> DataFrame:
    """Parse one table from valid files into typed records. By default, missing columns are filled with null."""
    extract = EXTRACTS[table]
    return cast_records(
        read_raw_records(files_df, [extract], key, require_columns), extract
    )


def read_delivered_outlines(
    files_df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``file_id``, ``record_no`` and ``outline`` for each parcel shape in valid files."""
    archives_df = filter_table_copies(files_df, "parcels").selectExpr(
        "file_id", "payload AS content"
    )
    return read_shapes(archives_df, "parcels.shp", aliases).where("record_no > 0")
