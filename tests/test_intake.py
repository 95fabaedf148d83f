"""Tests for ingesting input that differs from the expected layout, schema or CRS. All files are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from lotline.functions.projection import DEFAULT_CRS
from lotline.plans import intake
from lotline.plans.layers import delivered_map_layers, spatial_export
from lotline.sources.tables import read_table, read_tables
from lotline.streaming.ledger import stream_service_counts
from tests.support.city import INF, SERVICE_CODES, make_lot, write_rows, write_tables
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    to_landed_rows,
    make_dbase_file,
    make_shapefile,
    make_small_delivery,
    make_zip_file,
)

UTM_15 = replace(
    DEFAULT_CRS,
    origin_longitude=-93.0,
    origin_latitude=0.0,
    scale=0.9996,
    false_easting_m=5e5,
    unit_m=1.0,
)


def test_tables_are_discovered_by_extension_and_read_by_name(spark, tmp_path):
    shapefile = make_shapefile([[make_lot(0, 0)], None, [make_lot(2, 0)]])
    archive = make_zip_file(
        ("maps/lots.dbf", make_dbase_file({"OLD": 1}, [["x"]])),
        ("maps/lots.shp", shapefile),
        (
            "maps/lots.dbf",
            make_dbase_file(
                {"ID": 2, "A.B": 3}, [["1", "é"], ["2", ""], ["3", "c"]], deleted=[3]
            ),
        ),
        ("alone.shp", shapefile),
        ("empty.csv", b""),
        ("LOUD.CSV", b"a\n1\n"),
        ("a/b/old name.csv", b"x\n"),
    )
    standalone_files = {
        "old name.csv": b"Crew Notes,\tx.y ,NA\n1,NA\n1,NA\n",
        "alone.shp": make_shapefile([]),
        "broken.zip": b"junk",
    }
    landed_rows = to_landed_rows(
        {
            "any.zip": archive,
            **standalone_files,
            "alone.dbf": make_dbase_file({"ID": 1}, []),
            "notes.txt": b"a\n1\n",
        }
    )
    discovered = intake.discover_tables(
        spark,
        write_tables(tmp_path, {"landed_files": landed_rows}),
        f"{tmp_path}/out",
        {"old name.csv": "../crew"},
    )
    expected = [
        (1, 1, "lots.dbf", ["OLD"], 1),
        (1, 2, "lots.shp", ["ID", "A_B"], 2),
        (1, 3, "lots.dbf", ["ID", "A_B"], 2),
        (1, 4, "alone.shp", None, None),
        (1, 5, "empty.csv", None, None),
        (1, 7, "../crew", ["x"], 0),
        (2, 0, "../crew", ["Crew_Notes", "x_y", "NA"], 2),
        (3, 0, "alone.shp", ["ID"], 0),
        (5, 0, "alone.dbf", ["ID"], 0),
    ]
    assert_same_rows(discovered, [(1, *row) for row in expected])
    lots = intake.read_discovered_table(spark, f"{tmp_path}/out", "lots.shp").select(
        "record_no", "fields", "outline"
    )
    assert_same_rows(
        lots,
        [
            (1, {"ID": "1", "A_B": "é"}, [make_lot(0, 0)]),
            (2, {"ID": "2", "A_B": None}, []),
        ],
    )
    crew_rows = intake.read_discovered_table(
        spark, f"{tmp_path}/out", "../crew"
    ).collect()
    assert [row.fields for row in crew_rows] == [
        {"Crew_Notes": "1", "x_y": None, "NA": None}
    ] * 2


def test_aliases_apply_to_files_and_archive_members(spark, tmp_path):
    """Handles are joined by exact string match here, and each parcel record yields at most one map feature."""
    parcels = [
        (handle, [make_lot(n, 0)])
        for n, handle in enumerate(
            ["junk", "junk", "junk", "other junk", "", "7", "7.0"]
        )
    ]
    files = make_small_delivery(spark, parcels)
    files["GIS.zip"] = files.pop("shapes.zip")
    files["inspections.zip"] = make_zip_file(
        ("Findings.csv", b"Handle,SurveyYear\njunk,2019\n7,2019\n"),
        ("condemnations.csv", b"Handle,Status,InspectType\n"),
    )
    input_dir = write_tables(tmp_path, {"landed_files": to_landed_rows(files)})
    map_layers = delivered_map_layers(
        spark,
        input_dir,
        aliases={"GIS.zip": "shapes.zip", "Findings.csv": "surveys.csv"},
    )
    assert_same_rows(
        map_layers.select("layer", "record_no"),
        [("buildings", record_no) for record_no in (1, 2, 3, 6)],
    )


def test_equal_numeric_handles_normalize_to_same_string(spark, empty, tmp_path):
    def make_table(name: str, handles: list, handle_type: str):
        df = spark.createDataFrame(
            [(handle, "kept") for handle in handles],
            f"handle {handle_type}, extra string",
        )
        return (
            read_table(spark, empty, name)
            .drop("handle")
            .unionByName(df, allowMissingColumns=True)
        )

    tables = read_tables(spark, empty, *intake.HANDLE_TABLES) | {
        "parcels": make_table("parcels", [10001000010, 10**15, None], "bigint"),
        "surveys": make_table(
            "surveys", [10001000010.0, 10001000010.0, 1.5, 7.0], "double"
        ),
        "maintained": make_table(
            "maintained", ["10001000010", " 10001000010"], "string"
        ),
    }
    expected = [
        ("parcels", "10001000010", "bigint", 1, True),
        ("parcels", None, "bigint", 2, False),
    ]
    expected += [("surveys", "10001000010", "double", 2, True)]
    expected += [
        ("surveys", None, "double", 1, False),
        ("surveys", "7", "double", 1, False),
    ]
    expected += [
        ("maintained", "10001000010", "string", 1, True),
        ("maintained", " 10001000010", "string", 1, False),
    ]
    assert_same_rows(intake.conform_handles(spark, tables, str(tmp_path)), expected)
    conformed = read_table(spark, f"{tmp_path}/conformed", "surveys")
    assert_same_rows(
        conformed.where("handle = '7'").select("handle", "extra"), [("7", "kept")]
    )


def test_stream_accepts_numeric_handles(spark, tmp_path):
    services = read_table(
        spark, write_tables(tmp_path, {"services": [(1, "7", 2)]}), "services"
    )
    services.withColumn("handle", lit(7.0)).write.parquet(
        f"{tmp_path}/in/services.parquet"
    )
    write_rows(
        tmp_path / "in" / "service_codes.parquet", "service_codes", SERVICE_CODES
    )
    assert_same_rows(
        stream_service_counts(spark, f"{tmp_path}/in"), [("7", 1, 1, 0, 0)]
    )


def test_planar_layer_is_reprojected_to_degrees(spark, tmp_path):
    """On the central meridian of a UTM zone, latitude 40 degrees north has a northing of 4,427,757.219 m."""
    ring = [(500_000.0, 4_427_757.219), None, (None, 1.0), (INF, 1.0), (500_000.0, 0.0)]
    input_dir = write_tables(
        tmp_path,
        {
            "parcels": [
                (1, "odd", [[], ring]),
                (2, "fine", [ring[:1]]),
                (3, "none", None),
            ]
        },
    )
    vertices = intake.import_planar_parcels(spark, input_dir, UTM_15, str(tmp_path))
    first, *others = vertices.orderBy("row_no", "vertex_no").take(5)
    assert (
        first[:5] == pytest.approx((1, 2, 1, -93.0, 40.0), abs=1e-7)
        and first.x_ft < 820_208
    )
    assert [row[3:] for row in others] == [(None,) * 4] * 3 + [(-93.0, 0.0, None, None)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unplaced_parcels"), [(1, "odd", 4)]
    )
    imported = read_table(spark, f"{tmp_path}/imported", "parcels")
    ring_sizes = imported.selectExpr("handle", "transform(outline, ring -> size(ring))")
    assert_same_rows(ring_sizes, [("odd", [0, 5]), ("fine", [1]), ("none", None)])
