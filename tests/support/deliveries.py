"""Builders for delivery files. The contents, corruption and passphrase are all synthetic test data."""

from __future__ import annotations

import hashlib
import io
import random
import struct
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import SparkSession
from pyspark.sql.functions import aes_encrypt, lit

from lotline.sources.extracts import EXTRACTS
from tests.support.city import make_edge_case_city

PASSPHRASE = "sample passphrase"
KEY = hashlib.sha256(PASSPHRASE.encode()).digest()


def make_csv_file(
    header: str, rows: Iterable[Sequence], line_end: str = "\n", backwards: bool = False
) -> bytes:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else str(value)

    lines = [
        header.split(","),
        *([format_field(value) for value in row] for row in rows),
    ]
    return "".join(
        ",".join(line[::-1] if backwards else line) + line_end for line in lines
    ).encode()


def make_zip_file(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_dbase_file(
    widths: dict[str, int],
    rows: Sequence[Sequence[str]],
    deleted: Sequence[int] = (),
    **types,
) -> bytes:
    header = struct.pack(
        "<4BIHH20x",
        3,
        119,
        12,
        31,
        len(rows),
        33 + 32 * len(widths),
        1 + sum(widths.values()),
    )
    fields = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), types.get(name, b"C"), widths[name])
        for name in widths
    )
    records = "".join(
        ("*" if record_no in deleted else " ")
        + "".join(map(str.ljust, row, widths.values()))
        for record_no, row in enumerate(rows, 1)
    )
    return header + fields + b"\r" + records.encode("cp1252") + b"\x1a"


def make_shapefile(outlines: Sequence[Sequence | None]) -> bytes:
    body = b""
    for record_no, rings in enumerate(outlines, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            *starts, n_vertices = [0, *accumulate(map(len, rings))]
            coords = [value for ring in rings for vertex in ring for value in vertex]
            content = struct.pack(
                f"<i32xii{len(rings)}i{len(coords)}d",
                5,
                len(rings),
                n_vertices,
                *starts,
                *coords,
            )
        body += struct.pack(">ii", record_no, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def make_shape_index(outlines: Sequence[Sequence | None]) -> bytes:
    lengths = [(len(make_shapefile([rings])) - 108) // 2 for rings in outlines]
    offsets = accumulate((length + 4 for length in lengths), initial=50)
    return make_shapefile([]) + b"".join(
        struct.pack(">ii", *entry) for entry in zip(offsets, lengths)
    )


def encrypt(spark: SparkSession, plaintext: bytes, key: bytes = KEY) -> bytes:
    return bytes(
        spark.range(1).select(aes_encrypt(lit(plaintext), lit(key))).first()[0]
    )


def make_delivery(spark: SparkSession, seed: int) -> dict[str, bytes]:
    """Build the nine files of a delivery. All deliveries cover the same blocks, so their records conflict."""
    city = make_edge_case_city(seed)
    csv_options = {"line_end": "\r\n" if seed % 2 else "\n", "backwards": seed % 3 == 0}

    def export_csv(
        header: str, table: str, column_indices: Sequence[int], kind: str | None = None
    ) -> bytes:
        rows = [
            [row[index] for index in column_indices]
            for row in city[table][::3]
            if kind is None or kind in row
        ]
        return make_csv_file(header, rows, **csv_options)

    rng = random.Random(seed)
    parcels = city["parcels"][seed % 2 :: 2] + [
        (0, f"1000{seed % 10}99{parcel_no:04d}", None) for parcel_no in range(5)
    ]
    attributes = [
        (
            rng.choice(["", "20190230", "20120229", "2012022", "00000000"]),
            handle or "",
            rng.choice(["", " Côte d’Or", "NA"]),
            rng.choice(["", "  47.57", "*******", "1e2", "NaN"]),
        )
        for _, handle, _ in parcels
    ]
    shapes = [
        outline
        and [
            [vertex for vertex in ring or [] if vertex and None not in vertex]
            for ring in outline
        ]
        for *_, outline in parcels
    ]
    extra_surveys = "".join(
        f"2018,{row[1]}\n" if csv_options["backwards"] else f"{row[1]},2018\n"
        for row in parcels[-5:]
    )
    notes = ['two\r\nlines, "quoted"', "", " back\\slash ", None, "NA", "naïve ☕"]
    maintained = [
        (f"{row[1] or 0:.0f}", row[2], rng.choice(notes))
        for row in city["maintained"][::3]
    ]
    code_lines = [f"{code},{descr}" for code, descr in city["service_codes"]] + [
        f"{seed}00,\tNew",
        "x,\tNA",
        "5,\t",
    ]
    return {
        "shapes.zip": make_zip_file(
            ("parcels.shp", make_shapefile(shapes)),
            (
                "parcels.dbf",
                make_dbase_file(
                    {"UPDATED": 8, "HANDLE": 16, "STREET": 12, "FRONTAGE": 7},
                    attributes,
                    [2, 9],
                ),
            ),
        ),
        "assessor.zip": make_zip_file(
            (
                "assessments.csv",
                export_csv(
                    "Handle,VacBldgYear,AsrClassCode,AsrLandUse1,CDALandUse1",
                    "assessments",
                    range(1, 6),
                ),
            ),
            (
                "commercial.csv",
                export_csv(
                    "CityBlock,Parcel,BldgCategory",
                    "buildings",
                    [2, 3, 4],
                    "commercial",
                ),
            ),
            (
                "residential.csv",
                export_csv("CityBlock,Parcel", "buildings", [2, 3], "residential"),
            ),
            ("notes/", b""),
            (
                "notes/types.csv",
                b'a b,big,small,blank,word\n+1,2147483648,-2147483647, ,1\n" 2 ",1.,3,NA,1d\n3\n',
            ),
        ),
        "taxes.zip": make_zip_file(
            (
                "tax_bills.csv",
                export_csv("CityBlock,Parcel,TaxBal,BillYear", "tax_bills", range(4)),
            )
        ),
        "land_bank.zip": make_zip_file(
            (
                "land_bank.csv",
                export_csv(
                    f"Handle,Parcel{' .'[seed % 2]}Status,Usage", "land_bank", [1, 2, 3]
                ),
            ),
            compression=zipfile.ZIP_STORED,
        ),
        "inspections.zip": make_zip_file(
            (
                "condemnations.csv",
                export_csv("Handle,Status,InspectType", "condemnations", [1, 2, 3]),
            ),
            (
                "surveys.csv",
                export_csv("Handle,SurveyYear", "surveys", [0, 1])
                + extra_surveys.encode(),
            ),
        ),
        "permits.zip": make_zip_file(
            (
                "demolition_permits.csv",
                export_csv(
                    "CityBlock,Parcel,IssueDate", "permits", [2, 3, 4], "demolition"
                ),
            ),
            (
                "building_permits.csv",
                export_csv("Handle,IssueDate", "permits", [1, 4], "building"),
            ),
            (
                "occupancy_permits.csv",
                export_csv("Handle,IssueDate", "permits", [1, 4], "occupancy"),
            ),
        ),
        "maintained-properties.csv": make_csv_file(
            "HANDLE,PROPERTYTYPE,CREW NOTES", maintained, **csv_options
        )
        + b'\n\nshort\na,5" pipe,c,surplus',
        "services.csv.encrypted": encrypt(
            spark, export_csv("Handle,ServType", "services", [1, 2]) + b"1.5,1.5\n"
        ),
        "service_codes.csv": "\n".join(["ServiceType,\tDescr", *code_lines]).encode(),
    }


def make_small_delivery(
    spark: SparkSession, parcels: Sequence[tuple], **records: Sequence[tuple]
) -> dict[str, bytes]:
    """Build the nine files of a delivery containing only the given (handle, outline) parcels and records."""
    widths = {"HANDLE": 16, "STREET": 1, "FRONTAGE": 1, "UPDATED": 8}
    attributes = make_dbase_file(
        widths, [(handle, "", "", "") for handle, _ in parcels]
    )
    members = {
        "shapes.zip": {
            "parcels.shp": make_shapefile([shape for _, shape in parcels]),
            "parcels.dbf": attributes,
        }
    }
    for table, extract in EXTRACTS.items():
        if table != "parcels":
            content = make_csv_file(",".join(extract.columns), records.get(table, []))
            members.setdefault(extract.file_name, {})[extract.member] = content
    files = {
        name: contents.get(None) or make_zip_file(*contents.items())
        for name, contents in members.items()
    }
    return {
        **files,
        "services.csv.encrypted": encrypt(spark, files["services.csv.encrypted"]),
    }


def to_landed_rows(*deliveries: dict[str, bytes]) -> list[tuple]:
    """Convert deliveries to ``landed_files`` rows, with delivery and file IDs starting at 1."""
    files = (
        (delivery_id, *file)
        for delivery_id, delivery in enumerate(deliveries, 1)
        for file in delivery.items()
    )
    landed_at = datetime(2019, 12, 31)
    return [
        (file_id, delivery_id, name, landed_at, payload)
        for file_id, (delivery_id, name, payload) in enumerate(files, 1)
    ]


def make_edge_case_landed_files(spark: SparkSession) -> list[tuple]:
    """Build five deliveries: two complete, one complete despite bad copies, one with invalid tables, one corrupt."""
    first, second, third, fourth = (make_delivery(spark, seed) for seed in (1, 2, 3, 4))
    stored_zip = second["land_bank.zip"]
    fourth |= {
        "taxes.zip": make_zip_file(
            ("tax_bills.csv", b"CityBlock,Parcel,TaxBal\n1,10,5\n")
        ),
        "land_bank.zip": make_zip_file(
            ("land_bank.csv", b"Handle,Parcel Status,Usage\n")
        ),
        "inspections.zip": make_zip_file(
            ("surveys.csv", b""),
            ("a.txt", b"1"),
            ("a.txt", b"2"),
            ("in.zip", stored_zip),
        ),
        "shapes.zip": make_zip_file(
            ("parcels.dbf", make_dbase_file({"HANDLE": 4}, [["1"], ["2"]])),
            ("parcels.shp", b"junk"),
        ),
        "maintained-properties.csv": b"<html>Try again later</html>\n<p>\n",
    }
    landed_files = [
        *((1, *file) for file in first.items()),
        (2, "taxes.zip", third["taxes.zip"]),
        (2, "assessor.zip", third["assessor.zip"]),
        (2, "shapes.zip", second["shapes.zip"][:-30]),
        *((2, *file) for file in second.items()),
        (2, "service_codes.csv", second["service_codes.csv"]),
        (2, "land_bank.zip", stored_zip[:60] + b"?" + stored_zip[61:]),
        (2, "services.csv.encrypted", second["services.csv.encrypted"][:-1]),
        (2, "Taxes.ZIP", b"no archive, but not called one either"),
        *((3, *file) for file in third.items()),
        (4, "land_bank.zip", stored_zip),
        *((4, *file) for file in fourth.items()),
        (5, "taxes.zip", None),
        (5, "service_codes.csv", b""),
        (5, "services.csv.encrypted", b"tiny"),
        (5, "services.csv.encrypted", bytes(12)),
        (
            5,
            "services.csv.encrypted",
            encrypt(spark, b"Handle,ServType\n", key=bytes(32)),
        ),
    ]
    start = datetime(2019, 12, 31)
    return [
        (
            file_id,
            delivery_id,
            name,
            start + timedelta(minutes=file_id * 37 % 50),
            payload,
        )
        for file_id, (delivery_id, name, payload) in enumerate(landed_files, 1)
    ]
