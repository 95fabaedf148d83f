"""Test the scan for each file format against a plain Python reference parser."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from datetime import datetime

import pytest

from lotline.plans import scans
from lotline.sources.extracts import parse_table
from lotline.sources.landed import read_landing_folder
from lotline.sources.protected import PASSPHRASE_ENV_VAR
from tests.support import by_hand
from tests.support.city import make_lot, write_tables
from tests.support.compare import assert_same_rows, load_duckdb
from tests.support.deliveries import (
    KEY,
    PASSPHRASE,
    to_landed_rows,
    make_csv_file,
    make_dbase_file,
    make_shapefile,
    make_zip_file,
)


@pytest.fixture(params=["larger_sample", "odd"])
def city(request) -> str:
    return request.getfixturevalue(request.param)


def write_landed_files(folder, file_name: str, *payloads: bytes) -> str:
    """Write the input tables, with each payload landed as a separate single-file delivery."""
    files = [
        (file_id, file_id, file_name, datetime(2019, 12, 31), payload)
        for file_id, payload in enumerate(payloads)
    ]
    return write_tables(folder, {"landed_files": files})


def reference_records(spark, data_dir: str, file_name: str, table: str) -> list[tuple]:
    files = by_hand.get_used_files(spark, data_dir, file_name)
    return [
        (file["file_id"], *row)
        for file in files
        for row in by_hand.table_in(file, table)[1]
    ]


def size_and_digest(content: bytes | None) -> tuple:
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def test_landed_file_check_matches_reference(spark, city):
    expected = [
        (
            file["file_id"],
            file["delivery_id"],
            file["file_name"],
            file["verdict"],
            *size_and_digest(file["payload"]),
        )
        for file in by_hand.landed(spark, city)
    ]
    assert {row[3] for row in expected} == {"used", "superseded", "damaged"}
    assert_same_rows(scans.landed_file_check(spark, city), expected)


def test_archive_members_are_listed_and_stored(spark, city, tmp_path):
    members = [
        (file["file_id"], member_no, *member)
        for file in by_hand.landed(spark, city)
        for member_no, member in enumerate(file["members"], 1)
    ]
    listing = scans.archive_members(spark, city, str(tmp_path))
    assert_same_rows(
        listing, [(*member[:3], *size_and_digest(member[3])) for member in members]
    )
    stored = spark.read.parquet(f"{tmp_path}/archive_members")
    assert_same_rows(
        stored.select("file_id", "member_no", "member_name", "content"), members
    )


def test_attribute_files(spark, city):
    assert_same_rows(
        scans.scan_attribute_files(spark, city),
        reference_records(spark, city, "shapes.zip", "parcels"),
    )


def test_csv_extracts(spark, city):
    expected = reference_records(spark, city, "maintained-properties.csv", "maintained")
    assert_same_rows(scans.scan_csv_extracts(spark, city), expected)


def test_padded_lookups(spark, city):
    known_codes = {
        code
        for (code,) in load_duckdb(city)
        .sql("SELECT service_type FROM service_codes")
        .fetchall()
    }
    records = reference_records(spark, city, "service_codes.csv", "service_codes")
    expected = [(*record, record[2] not in {None, *known_codes}) for record in records]
    assert_same_rows(scans.scan_padded_lookups(spark, city), expected)


def test_protected_extracts(spark, city, tmp_path):
    file_name = "services.csv.encrypted"
    result = scans.scan_protected_extracts(spark, city, str(tmp_path))
    assert_same_rows(result, reference_records(spark, city, file_name, "services"))
    encrypted_files = [
        file for file in by_hand.landed(spark, city) if file["file_name"] == file_name
    ]
    rejected = [
        (file["file_id"],) for file in encrypted_files if file["verdict"] == "damaged"
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_extracts").select("file_id"), rejected
    )


def test_shape_files(spark, city):
    expected = []
    for file in by_hand.get_used_files(spark, city, "shapes.zip"):
        handles = {
            record[0]: record[1] for record in by_hand.table_in(file, "parcels")[1]
        }
        for record_no, rings in enumerate(
            by_hand.parse_shapes(dict(file["members"])["parcels.shp"]), 1
        ):
            vertices = [
                (r, v, *xy)
                for r, ring in enumerate(rings, 1)
                for v, xy in enumerate(ring, 1)
            ]
            if record_no in handles:
                for ring_no, vertex_no, x, y in vertices or [(0, 0, None, None)]:
                    expected.append(
                        (
                            file["file_id"],
                            record_no,
                            ring_no,
                            vertex_no,
                            handles[record_no],
                            x,
                            y,
                        )
                    )
    assert_same_rows(scans.scan_shape_files(spark, city), expected)


def test_schema_report(spark, city):
    occurrences_by_column = defaultdict(list)
    values_by_column = defaultdict(list)
    for file in by_hand.landed(spark, city):
        for member, content in file["members"]:
            if file["verdict"] == "used" and member.endswith(".csv") and content:
                header, *records = by_hand.parse_csv(content)
                for position, raw_name in enumerate(header):
                    column = member, raw_name.replace(" ", "_").replace(".", "_")
                    occurrences_by_column[column].append(
                        (file["file_id"], raw_name, position)
                    )
                    values_by_column[column] += [
                        record[position] if position < len(record) else "NA"
                        for record in records
                    ]
    expected = []
    for column, occurrences in occurrences_by_column.items():
        non_missing = [
            value
            for value in values_by_column[column]
            if value != "NA" and value.strip(" ")
        ]
        dtypes = ("int", "double", "string")
        matching_types = [
            dtype
            for dtype in dtypes
            if all(
                by_hand.parse_typed_value(value, dtype) is not None
                for value in non_missing
            )
        ]
        inferred_type = (
            matching_types[0].replace("int", "integer") if non_missing else "empty"
        )
        distinct_counts = [
            len(set(field_values)) for field_values in zip(*occurrences, strict=True)
        ]
        expected.append(
            (
                *column,
                *distinct_counts,
                len(values_by_column[column]),
                len(values_by_column[column]) - len(non_missing),
                inferred_type,
            )
        )
    assert_same_rows(scans.extract_schema_report(spark, city), expected)


def test_large_files_and_long_fields_are_not_truncated(spark, tmp_path):
    rows = [
        (str(record_no), "x" * (300_000 if record_no == 7 else 1), None)
        for record_no in range(1, 120_001)
    ]
    data_dir = write_landed_files(
        tmp_path,
        "maintained-properties.csv",
        make_csv_file("HANDLE,PROPERTYTYPE,CREW.NOTES", rows),
    )
    result = scans.scan_csv_extracts(spark, data_dir)
    totals = result.selectExpr(
        "count_if(HANDLE = string(record_no))", "max(length(PROPERTYTYPE))"
    ).first()
    assert tuple(totals) == (120_000, 300_000)


def test_truncated_members_are_skipped_without_affecting_other_files(spark, tmp_path):
    attributes = make_dbase_file({"HANDLE": 3}, [["a"], ["b"]])
    shapes = make_shapefile([None, [make_lot(0, 0)]])
    # Every archive but the first has a deliberately truncated member.
    members = [
        (attributes, shapes),
        (attributes[:-3], shapes),
        (attributes, shapes[:-8]),
        (attributes[:9], b""),
    ]
    data_dir = write_landed_files(
        tmp_path,
        "shapes.zip",
        *(
            make_zip_file(("parcels.dbf", dbf), ("parcels.shp", shp))
            for dbf, shp in members
        ),
    )
    assert_same_rows(
        scans.scan_shape_files(spark, data_dir).groupBy("file_id").count(), [(0, 6)]
    )


def test_wrong_passphrase_returns_no_rows(spark, odd):
    assert scans.scan_protected_extracts(
        spark, odd, passphrase="made up and wrong"
    ).isEmpty()


def test_missing_passphrase_raises(spark, odd, monkeypatch):
    monkeypatch.delenv(PASSPHRASE_ENV_VAR)
    with pytest.raises(RuntimeError, match=PASSPHRASE_ENV_VAR):
        scans.scan_protected_extracts(spark, odd)


def test_query_plans_do_not_leak_key_or_passphrase(spark, odd, capsys):
    result = scans.scan_protected_extracts(spark, odd)
    result.collect()
    for mode in ("extended", "formatted", "codegen"):
        result.explain(mode)
    explain_output = capsys.readouterr().out.lower()
    assert "aes" in explain_output
    assert PASSPHRASE not in explain_output and KEY.hex()[:16] not in explain_output


def test_landing_folder_can_replace_landed_files_table(spark, tmp_path):
    paths = [
        "delivery_id=4/retry/a.csv",
        "delivery_id=4/a.csv",
        "delivery_id=4/b.zip",
        "delivery_id=12/a.csv",
    ]
    for age, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * (age + 1))
        os.utime(tmp_path / path, (0, 1_000_000 - age))
    result = scans.landed_file_check(
        spark, {"landed_files": read_landing_folder(spark, str(tmp_path))}
    )
    assert_same_rows(
        result.select("delivery_id", "file_name", "n_bytes", "verdict"),
        [
            (4, "a.csv", 1, "used"),
            (4, "a.csv", 2, "superseded"),
            (4, "b.zip", 3, "damaged"),
            (12, "a.csv", 4, "used"),
        ],
    )


def test_bare_carriage_return_is_preserved_and_float_overflow_is_null(spark, tmp_path):
    tax_bills_csv = (
        b"CityBlock,Parcel,TaxBal,BillYear\n-1e999,1,1e308,2\n1e2,1,1e999,2\n"
    )
    files = {
        "maintained-properties.csv": b"HANDLE,PROPERTYTYPE,CREW NOTES\n1,Vacant Lot,a\rb\n2,,\n",
        "taxes.zip": make_zip_file(("tax_bills.csv", tax_bills_csv)),
    }
    data_dir = write_tables(tmp_path, {"landed_files": to_landed_rows(files)})
    assert_same_rows(
        scans.scan_csv_extracts(spark, data_dir),
        [(1, 1, "1", "Vacant Lot", "a\rb"), (1, 2, "2", "", "")],
    )
    bills = parse_table(
        spark.read.parquet(f"{data_dir}/landed_files.parquet"), "tax_bills"
    )
    assert_same_rows(
        bills.select("CityBlock", "TaxBal"), [(None, 1e308), (100.0, None)]
    )
