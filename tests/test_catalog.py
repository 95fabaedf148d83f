"""Tests for inferring typed tables from files with no declared schema. All files are synthetic."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import date

import pytest

from lotline.plans.catalog import open_catalog, typed_catalog
from lotline.sources.catalog import to_sql_identifiers
from lotline.sources.discovery import find_table_files
from lotline.sources.tables import read_table
from tests.support.city import make_lot, write_tables
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    to_landed_rows,
    make_dbase_file,
    make_shapefile,
    make_zip_file,
)


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory) -> tuple[str, list]:
    """Build a catalog from two deliveries with schema drift and return its output path and column profile."""
    widths = {"AREA": 5, "SEEN": 8, "CODE": 2}
    rows = [["1.5", "20190230", "7"], ["****", "20120229", ""], ["9", "20200101", "9"]]
    first_delivery = {
        "bills.csv": b"id,Due Sum,note,a,A,a,record_no,blank\n1,7,x,1,p,junk,-0,\n+2, ,NA,2,q,junk,0.0, \n",
        "maps.zip": make_zip_file(
            (
                "lots.dbf",
                make_dbase_file(widths, rows, [3], AREA=b"N", SEEN=b"D", CODE=b"N"),
            ),
            ("lots.shp", make_shapefile([[make_lot(0, 0)], None, None])),
            ("alone.shp", make_shapefile([])),
        ),
        "Bills.csv": b"only\n",
    }
    second_delivery = {
        "bills.csv": b'note,Due.Sum,id,new\n"",7.0,1,2147483648\n x,1e999,1\n',
        "lots.dbf": make_dbase_file(
            {"CODE": 2, "AREA": 5}, [["07", "1.50"]], AREA=b"F"
        ),
    }
    folder = tmp_path_factory.mktemp("catalog")
    input_dir = write_tables(
        folder, {"landed_files": to_landed_rows(first_delivery, second_delivery)}
    )
    return f"{folder}/out", typed_catalog(spark, input_dir, f"{folder}/out").collect()


def test_merges_drifting_schemas_into_typed_columns(spark, catalog):
    output_dir, profile = catalog
    expected = {
        "Bills.csv": [("only", "empty", 0, 0, 0)],
        "bills.csv": [
            ("id", "integer", 4, 0, 2, 1.0, 2.0),
            ("Due_Sum", "double", 4, 2, 1, 7.0, 7.0),
            ("note", "string", 4, 1, 3),
            ("a", "integer", 4, 2, 2, 1.0, 2.0),
            ("A", "string", 4, 2, 2),
            ("record_no", "double", 4, 2, 1, 0.0, 0.0),
            ("blank", "empty", 4, 4, 0),
            ("new", "double", 4, 3, 1, 2.0**31, 2.0**31),
        ],
        "lots.dbf": [
            ("AREA", "double", 3, 1, 1, 1.5, 1.5),
            ("SEEN", "date", 3, 2, 1),
            ("CODE", "string", 3, 1, 2),
        ],
        "lots.shp": [
            ("AREA", "double", 2, 1, 1, 1.5, 1.5),
            ("SEEN", "date", 2, 1, 1),
            ("CODE", "double", 2, 1, 1, 7.0, 7.0),
        ],
    }
    assert_same_rows(
        profile,
        [
            (name, *field, None, None)[:8]
            for name in expected
            for field in expected[name]
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/unreadable"), [(1, 2, 3, "alone.shp")]
    )


def test_sample_profile_matches_reference_implementation(spark, larger_sample):
    tables, expected = defaultdict(list), []
    for file in (
        find_table_files(read_table(spark, larger_sample, "landed_files"))
        .where("format = 'csv'")
        .collect()
    ):
        header, *records = filter(
            None, csv.reader(io.StringIO(file.content.decode(), newline=""))
        )
        names = [re.sub("[ .]", "_", name.strip(" \t")) for name in header]
        tables[file.name] += [dict(zip(names, record)) for record in records]
    for table, records in tables.items():
        for field in set().union(*records):
            values = [
                record[field] for record in records if record.get(field, "NA") != "NA"
            ]
            dtype, non_blank = "string", [
                value.strip(" ") for value in values if value.strip(" ")
            ]
            if all(
                re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
                for value in non_blank
            ):
                values = [*map(float, non_blank)]
                dtype = (
                    "integer"
                    if all(
                        v.lstrip("+-").isdigit() and abs(int(v)) < 2**31
                        for v in non_blank
                    )
                    else "double"
                )
            bounds = (None, None) if dtype == "string" else (min(values), max(values))
            expected.append(
                (
                    table,
                    field,
                    dtype,
                    len(records),
                    len(records) - len(values),
                    len(set(values)),
                    *bounds,
                )
            )
    profile_df = typed_catalog(spark.newSession(), larger_sample, aliases={})
    assert_same_rows(profile_df.where("table_name LIKE '%.csv'"), expected)


def test_new_session_queries_tables_with_column_pruning_and_filter_pushdown(
    spark, catalog, capsys
):
    session = spark.newSession()
    assert list(open_catalog(session, catalog[0])) == [
        "Bills.csv",
        "bills.csv",
        "lots.dbf",
        "lots.shp",
    ]
    shapes_df = session.sql(
        "SELECT delivery_id, record_no, SEEN, outline FROM `lots.shp`"
    )
    assert_same_rows(
        shapes_df, [(1, 1, None, [make_lot(0, 0)]), (1, 2, date(2012, 2, 29), [])]
    )
    notes_df = session.sql("SELECT note FROM bills_csv_2 WHERE id = 1")
    assert_same_rows(notes_df, [("x",), ("",), (" x",)])
    notes_df.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:int,note:string>" in plan and "EqualTo(id,1)" in plan


def test_database_tables_are_visible_across_sessions(spark, catalog):
    for _ in range(2):
        open_catalog(spark.newSession(), catalog[0], database="deliveries")
    assert (
        spark.newSession().sql("SELECT sum(AREA) FROM deliveries.lots_dbf").first()[0]
        == 3
    )


def test_rerun_overwrites_tables(spark, empty, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {"landed_files": to_landed_rows({"maintained-properties.csv": b"x\n1\n"})},
    )
    session = spark.newSession()
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        assert_same_rows(
            typed_catalog(session, input_dir, output_dir),
            [("maintained", "x", "integer", 1, 0, 1, 1.0, 1.0)],
        )
    assert (
        typed_catalog(session, empty, output_dir).collect() == []
        and open_catalog(session, output_dir) == {}
    )


def test_sql_identifiers_are_sanitized_and_unique():
    assert to_sql_identifiers(["a", "A", "a_2", "", "1 é`", "../x"], ["X"]) == [
        "a",
        "A_2",
        "a_2_2",
        "x_2",
        "x1___",
        "x___x",
    ]
