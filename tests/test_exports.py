"""Tests for reading tables from CSV exports."""

from __future__ import annotations

import pytest

from lotline.plans.features import ALL_TABLES, parcel_features
from lotline.sources.exports import read_csv_tables
from lotline.sources.tables import SCHEMAS, SchemaError
from tests.support.city import make_edge_case_city
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.deliveries import make_csv_file
from tests.support.settings import changed_settings


def test_csv_exports_produce_same_features_as_parquet_tables(spark, odd, tmp_path):
    for name, rows in make_edge_case_city().items():
        column_indices = [
            i
            for i, column in enumerate(SCHEMAS[name])
            if column not in ("row_no", "outline")
        ]
        header = ",".join(
            list(SCHEMAS[name])[i].replace("_", ".") for i in column_indices
        )
        ordered_rows = (
            sorted(rows, key=lambda row: row[0]) if "row_no" in SCHEMAS[name] else rows
        )
        content = make_csv_file(
            header, ([row[i] for i in column_indices] for row in ordered_rows)
        )
        (tmp_path / f"{name.replace('surveys', 'Findings')}.csv").write_bytes(content)

    tables = read_csv_tables(spark, str(tmp_path), aliases={"Findings": "surveys"})
    assert set(tables) == set(ALL_TABLES)
    expected = [row[1:] for row in run_reference_sql(odd, "parcel_features")]
    assert_same_rows(parcel_features(spark, tables).drop("row_no"), expected)


def test_rows_are_numbered_across_files_and_splits(spark, tmp_path):
    (tmp_path / "parcels.csv").mkdir()
    for name, handles in [
        ("a", range(100)),
        ("b", range(100, 5000)),
        ("c", range(5000, 6000)),
    ]:
        (tmp_path / "parcels.csv" / f"{name}.csv").write_bytes(
            make_csv_file("handle", zip(handles))
        )
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parcels = read_csv_tables(spark, str(tmp_path), line_breaks=False)["parcels"]
        rows = (
            parcels.selectExpr("*", "spark_partition_id() AS task")
            .orderBy("row_no")
            .collect()
        )
    assert [int(row.handle) for row in rows] == list(range(6000))
    assert len({row.task for row in rows[100:5000]}) > 3


def test_preserves_existing_row_numbers_and_outlines(spark, tmp_path):
    (tmp_path / "parcels.csv").write_bytes(
        make_csv_file("Row No,HANDLE,Outline", [(7, "a", '[[{"x": 1.5, "y": 2}]]')])
    )
    assert_same_rows(
        read_csv_tables(spark, str(tmp_path))["parcels"], [(7, "a", [[(1.5, 2.0)]])]
    )


def test_missing_export_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(SchemaError, match="table parcels is missing"):
        parcel_features(spark, read_csv_tables(spark, str(tmp_path)))
