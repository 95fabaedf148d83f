"""Pure-Python reference parsers for the landed files, used to verify the Spark jobs."""

from __future__ import annotations

import io
import re
import struct
import zipfile
from contextlib import suppress
from datetime import datetime
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit, try_aes_decrypt

from lotline.sources.extracts import EXTRACTS
from tests.support.city import write_tables
from tests.support.deliveries import KEY


@cache
def landed(spark: SparkSession, folder: str) -> list[dict]:
    """Load the landed files, adding a status (``verdict``), plaintext bytes (``plain``) and zip ``members``."""
    landed_df = spark.read.parquet(f"{folder}/landed_files.parquet")
    decrypted_df = landed_df.withColumn("plain", try_aes_decrypt("payload", lit(KEY)))
    files = [row.asDict() for row in decrypted_df.orderBy(desc("file_id")).collect()]
    seen_keys = set()
    for file in files:
        name, file["members"] = file["file_name"], []
        if not name.endswith(".encrypted"):
            file["plain"] = file["payload"] or None
        if name.endswith(".zip") and file["plain"]:
            try:
                archive = zipfile.ZipFile(io.BytesIO(file["plain"]))
                file["members"] = [
                    (e.filename, archive.read(e))
                    for e in archive.infolist()
                    if not e.is_dir()
                ]
            except zipfile.BadZipFile:
                file["plain"] = None
        if file["plain"] is None:
            file["verdict"] = "damaged"
        else:
            file["verdict"] = (
                "superseded" if (file["delivery_id"], name) in seen_keys else "used"
            )
            seen_keys.add((file["delivery_id"], name))
    return sorted(files, key=lambda file: (file["delivery_id"], file["file_id"]))


def get_used_files(spark: SparkSession, folder: str, file_name: str) -> list[dict]:
    return [
        file
        for file in landed(spark, folder)
        if (file["file_name"], file["verdict"]) == (file_name, "used")
    ]


def parse_csv(content: bytes) -> list[list[str]]:
    text = content.decode()
    records = []
    fields = [""]
    pos = 0
    in_quotes = False
    is_blank_line = True
    while pos < len(text):
        char, step = text[pos], 1
        if in_quotes and text.startswith('""', pos):
            fields[-1], step = fields[-1] + '"', 2
        elif char == '"' and (in_quotes or not fields[-1]):
            in_quotes, is_blank_line = not in_quotes, False
        elif in_quotes or not text.startswith((",", "\n", "\r\n"), pos):
            fields[-1], is_blank_line = fields[-1] + char, False
        elif char == ",":
            fields, is_blank_line = [*fields, ""], False
        elif not is_blank_line:
            records.append(fields)
            fields, is_blank_line = [""], True
        pos += step
    return records if is_blank_line else [*records, fields]


def table_in(file: dict, table: str) -> tuple[bool, list[tuple]]:
    """Return whether the file has all of the table's columns, and its typed rows prefixed with their record numbers."""
    extract = EXTRACTS[table]
    content = (
        dict(file["members"]).get(extract.member) if extract.member else file["plain"]
    )
    if not content:
        return False, []
    if table == "parcels":
        header, records = _parse_dbase(content)
    else:
        padding, null_values = (
            (" \t", ("NA", "")) if table == "service_codes" else ("", ("NA",))
        )
        header, *lines = [
            [field.strip(padding) for field in line] for line in parse_csv(content)
        ]
        header = [name.replace(" ", "_").replace(".", "_") for name in header]
        records = enumerate(
            (
                [None if field in null_values else field for field in line]
                for line in lines
            ),
            1,
        )
    rows = []
    for record_no, line in records:
        fields = dict(zip(header, line, strict=False))
        rows.append(
            (
                record_no,
                *(
                    parse_typed_value(fields.get(name), dtype)
                    for name, dtype in extract.columns.items()
                ),
            )
        )
    return set(extract.columns) <= set(header), rows


def load_delivery_tables(
    spark: SparkSession, folder: str
) -> dict[int, dict[str, list[tuple]]]:
    """Return the rows of each loadable table, without record numbers, keyed by delivery ID and table name."""
    deliveries = {file["delivery_id"]: {} for file in landed(spark, folder)}
    for table, extract in EXTRACTS.items():
        for file in get_used_files(spark, folder, extract.file_name):
            has_columns, rows = table_in(file, table)
            if has_columns:
                deliveries[file["delivery_id"]][table] = [row[1:] for row in rows]
    return deliveries


def write_merged_deliveries(spark: SparkSession, folder: str, output_dir: Path) -> str:
    """Merge the records of all complete deliveries and write them as the source tables."""
    complete = {
        key: tables
        for key, tables in load_delivery_tables(spark, folder).items()
        if len(tables) == len(EXTRACTS)
    }
    rows = {
        table: [row for tables in complete.values() for row in tables[table]]
        for table in EXTRACTS
    }
    parcels = []
    for file in get_used_files(spark, folder, "shapes.zip"):
        if file["delivery_id"] in complete:
            shapes = parse_shapes(dict(file["members"])["parcels.shp"])
            parcels += [
                (handle, shapes[record_no - 1])
                for record_no, handle, *_ in table_in(file, "parcels")[1]
            ]
    # The maintained table stores handles as numbers, so map any non-canonical handle to a sentinel that never joins.
    maintained = [
        (
            (
                handle
                if handle is None
                else float(handle if re.fullmatch("[1-9][0-9]{0,14}", handle) else -1)
            ),
            kind,
        )
        for handle, kind, _ in rows["maintained"]
    ]
    tables_to_number = {
        "parcels": parcels,
        "buildings": [
            (kind, *row) for kind in ("commercial", "residential") for row in rows[kind]
        ],
        "maintained": maintained,
        **{
            table: rows[table]
            for table in ("assessments", "condemnations", "land_bank")
        },
    }
    permits = [("demolition", None, *row) for row in rows["demolition_permits"]]
    for kind in ("building", "occupancy"):
        permits += [
            (kind, handle, None, None, issue_date)
            for handle, issue_date in rows[f"{kind}_permits"]
        ]
    tables = {
        **{
            table: [(row_no, *row) for row_no, row in enumerate(records)]
            for table, records in tables_to_number.items()
        },
        "surveys": rows["surveys"],
        "tax_bills": rows["tax_bills"],
        "permits": permits,
        "services": [
            (service_id, *row) for service_id, row in enumerate(rows["services"])
        ],
        "service_codes": [
            pair for pair in dict(rows["service_codes"]).items() if None not in pair
        ],
    }
    return write_tables(output_dir, tables)


def parse_typed_value(text: str | None, dtype: str):
    if text is None or dtype == "string":
        return text
    with suppress(ValueError):
        if dtype == "date":
            return datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 else None
        if not text.strip(" +-.0123456789eE"):
            if dtype == "double":
                return float(text)
            return (
                int(text)
                if abs(int(text)) < 2 ** (31 if dtype == "int" else 63)
                else None
            )
    return None


def parse_shapes(content: bytes) -> list[list[list[tuple]]]:
    shapes, offset = [], 100
    while offset < len(content):
        length_in_words = struct.unpack_from(">i", content, offset + 4)[0]
        rings = []
        if length_in_words > 2:
            n_rings, n_vertices = struct.unpack_from("<ii", content, offset + 44)
            bounds = [
                *struct.unpack_from(f"<{n_rings}i", content, offset + 52),
                n_vertices,
            ]
            vertices = list(
                struct.iter_unpack(
                    "<dd", content[offset + 52 + 4 * n_rings :][: 16 * n_vertices]
                )
            )
            rings = [
                vertices[bounds[ring] : bounds[ring + 1]] for ring in range(n_rings)
            ]
        shapes.append(rings)
        offset += 8 + 2 * length_in_words
    return shapes


def _parse_dbase(content: bytes) -> tuple[list[str], list[tuple]]:
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    widths = {
        content[pos : pos + 11].rstrip(b"\0").decode(): content[pos + 16]
        for pos in range(32, header_size - 1, 32)
    }
    records = []
    for index in range(n_records):
        record = io.BytesIO(content[header_size + index * record_size :])
        if record.read(1) != b"*":
            fields = [
                record.read(width).decode("cp1252").strip(" ") or None
                for width in widths.values()
            ]
            records.append((index + 1, fields))
    return list(widths), records
