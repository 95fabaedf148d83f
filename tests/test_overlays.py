"""Tests for reprojecting layers from their declared CRS and clipping outlines to tiles. All parcels are synthetic."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise, product

import pytest

from lotline.functions.projection import DEFAULT_CRS
from lotline.operators.tiling import clip_to_tiles
from lotline.plans import overlays
from lotline.plans.layers import spatial_export
from lotline.sources.declarations import read_declaration
from lotline.sources.tables import SCHEMAS, to_ddl
from tests.support.city import make_lot, write_tables
from tests.support.compare import assert_same_rows, load_duckdb, run_reference_sql

EARTH_RADIUS_M = 6378137

DEGREES_WKT = (
    'GEOGCS["Any",DATUM["Any",SPHEROID["Any",6378137,298.257222101]],PRIMEM["Greenwich",0],'
    'UNIT["Degree",0.017453292519943295]]'
)
PARIS_GRADS_WKT = DEGREES_WKT.replace('"Greenwich",0', '"Paris",2.5').replace(
    "0.017453292519943295", "0.01570796326794897"
)


def make_projected_wkt(
    meridian, latitude, scale, easting, unit, projection: str = "Transverse_Mercator"
) -> str:
    values = {
        "central_meridian": meridian,
        "Latitude_Of_Origin": latitude,
        "scale_factor": scale,
    }
    values |= {"False_Easting": easting, "false_northing": 0}
    parameters = ", ".join(
        f'PARAMETER["{name}", {value}]' for name, value in values.items()
    )
    return f'PROJCS["A [misleading] name, 102696",\n{DEGREES_WKT},PROJECTION["{projection}"],{parameters},UNIT["u",{unit}]]'


UTM_15 = make_projected_wkt(-93, 0, 0.9996, 5e5, 1)
MAP_FEET_WKT = make_projected_wkt(
    -90.5, 35 + 5 / 6, 14999 / 15000, 820208.3333333333, 1200 / 3937
)


def reference_area_in_tile(
    ring: list, west: float, south: float, tile_size: float
) -> float:
    """Compute the ring's area in a tile without clipping, by integrating y along its edges clamped to the tile."""
    total = 0
    for (ax, ay), (bx, by) in pairwise((x - west, y - south) for x, y in ring):
        crossings = {
            (border - a) / (b - a)
            for a, b in ((ax, bx), (ay, by))
            if a != b
            for border in (0, tile_size)
        }
        breakpoints = sorted({0, 1} | {t for t in crossings if 0 < t < 1})
        clamped = [
            (
                min(max(ax + t * (bx - ax), 0), tile_size),
                min(max(ay + t * (by - ay), 0), tile_size),
            )
            for t in breakpoints
        ]
        total += sum(
            (x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in pairwise(clamped)
        )
    return abs(total)


def compute_tile_areas(outline: list, zooms: range) -> dict[tuple, float]:
    def to_mercator_from_top_left(x: float, y: float) -> tuple[float, float]:
        return EARTH_RADIUS_M * (math.pi + math.radians(x)), EARTH_RADIUS_M * (
            math.pi - math.atanh(math.sin(math.radians(y)))
        )

    rings = [
        [to_mercator_from_top_left(*vertex) for vertex in ring] for ring in outline
    ]
    area_by_tile = {}
    for zoom in zooms:
        tile_size = 2 * math.pi * EARTH_RADIUS_M / 2**zoom
        for x, y in product(
            *(
                range(int(min(coords) / tile_size), int(max(coords) / tile_size) + 1)
                for coords in zip(*rings[0])
            )
        ):
            exterior_area, *hole_areas = (
                reference_area_in_tile(ring, x * tile_size, y * tile_size, tile_size)
                for ring in rings
            )
            area_by_tile[zoom, x, y] = exterior_area - sum(hole_areas)
    return {tile: area for tile, area in area_by_tile.items() if area >= 0.01}


def test_wkt_is_interpreted_by_parameter_values():
    assert read_declaration(
        DEGREES_WKT.replace("0.017453292519943295", "0.0174532925")
    ) == {"meridian": 0, "unit": 1}
    assert read_declaration(MAP_FEET_WKT) == {
        "meridian": -90.5,
        "frame": pytest.approx(DEFAULT_CRS.frame(), abs=1e-6),
    }
    out_of_range = [
        make_projected_wkt(0, 0, 0, 0, 1),
        make_projected_wkt(0, 0, 1, "nan", 1),
    ]
    wkts_by_error = {
        "absent": [None, " \n"],
        "unreadable": [
            "<html>",
            "]",
            DEGREES_WKT[:-1],
            DEGREES_WKT * 2,
            "GEOGCS[]",
            *out_of_range,
        ],
        "unsupported": [
            make_projected_wkt(0, 0, 1, 0, 1, "Albers"),
            DEGREES_WKT.replace("6378137", "6378206.4"),
            'LOCAL_CS["site"]',
        ],
    }
    for error, wkts in wkts_by_error.items():
        assert [read_declaration(wkt) for wkt in wkts] == [{"problem": error}] * len(
            wkts
        )


def test_same_point_in_different_crs_reprojects_to_same_coordinates(spark, tmp_path):
    """The point is at 40 degrees north on the central meridian of UTM zone 15, which is also the map's western edge."""
    points = {
        0: (-93.0, 40.0),
        1: (500_000.0, 4_427_757.219),
        2: (-95.499999999 / 0.9, 40 / 0.9),
    }
    parcels = [(layer, "point", [[point]], layer) for layer, point in points.items()]
    parcels += [(3, "feet", [[(820_000.0, 1e6), (820_001.0, 1e6)], []], 3)]
    parcels += [(4, "far", [[(8e5, 1e6), (8e5, 0.0), None]], 3), (5, "none", [None], 0)]
    parcels += [
        (10 + n, "lost", [make_lot(0, 0)], layer)
        for n, layer in enumerate([4, 5, 6, None])
    ]
    layer_wkts = [
        *enumerate(
            [DEGREES_WKT, UTM_15, PARIS_GRADS_WKT, MAP_FEET_WKT, "junk", DEGREES_WKT]
        ),
        (5, UTM_15),
        (0, DEGREES_WKT),
    ]
    tables = {
        "parcels": spark.createDataFrame(
            parcels, f"{to_ddl(SCHEMAS['parcels'])}, layer_no int"
        ),
        "layers": spark.createDataFrame(layer_wkts, "layer_no int, declaration string"),
    }
    rows = sorted(
        overlays.merge_declared_layers(spark, tables, str(tmp_path)).collect()
    )
    assert all(
        row[2:] == pytest.approx(("placed", 1, 1, *rows[0][5:]), abs=0.01)
        for row in rows[:3]
    )
    assert [row[2:] for row in rows[3:]] == [
        ("placed", 2, 2, 820_000, 1e6, 820_001, 1e6),
        ("unplaced", 3, 1, 8e5, 1e6, 8e5, 1e6),
        ("missing", 0, 0, *[None] * 4),
        *[("no_system", 5, 0, *[None] * 4)] * 4,
    ]
    merged = spark.read.parquet(f"{tmp_path}/merged_layer")
    assert (
        merged.count() == 4
        and spark.read.parquet(f"{tmp_path}/unplaced_parcels").count() == 6
    )
    assert_same_rows(merged.where("row_no = 3"), [(*parcels[3][:3], 102696)])
    unusable_layers = spark.read.parquet(f"{tmp_path}/unusable_layers").drop(
        "declaration"
    )
    assert_same_rows(
        unusable_layers,
        [(4, "unreadable"), (5, "contradictory"), (6, "absent"), (None, "absent")],
    )


def test_undeclared_crs_is_reported(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path, {"parcels": [(1, "7", [[(5e5, 4e6)] * 4])], "surveys": [("7", 2019)]}
    )
    spatial_export(spark, input_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unplaced_parcels").select(
            "row_no", "n_unplaced"
        ),
        [(1, 4)],
    )
    assert "another coordinate system" in caplog.text


def test_clips_large_concave_polygon_with_hole_exactly(spark):
    def make_star_ring(radius: float, n_points: int, orientation: int) -> list:
        angles = [
            orientation * math.pi * step / n_points
            for step in [*range(2 * n_points), 0]
        ]
        points = [
            (math.cos(angle) / (1 + n % 2), math.sin(angle))
            for n, angle in enumerate(angles)
        ]
        return [(-90.35 + radius * x, 38.55 + radius * y) for x, y in points]

    outline = [make_star_ring(0.05, 7, 1), make_star_ring(0.012, 3, -1)]
    outlines = spark.createDataFrame(
        [(1, outline)], f"key int, outline {SCHEMAS['parcels']['outline']}"
    )
    rows = clip_to_tiles(outlines, 12, 16, 0.01).collect()
    assert {row[1:4]: row.piece_sqm for row in rows} == pytest.approx(
        compute_tile_areas(outline, range(12, 17)), abs=1e-3
    )
    assert (
        all(ring[0] == ring[-1] for row in rows for ring in row.geometry)
        and len(rows) > 300
    )


def test_overlay_includes_every_vacant_parcel_with_valid_geometry_at_every_zoom(
    spark, odd, tmp_path
):
    labels = run_reference_sql(odd, "classify_vacancy")
    statuses = {
        row_no: status for row_no, *_, status in labels if status != "Not Vacant"
    }
    valid_row_nos = {
        row_no
        for row_no, _, *validation in run_reference_sql(odd, "outline_validation")
        if validation == ["usable", False]
    }
    expected = {
        (row_no, *tile, "buildings" if "Building" in statuses[row_no] else "lots"): area
        for row_no, outline in load_duckdb(odd)
        .sql("SELECT row_no, outline FROM parcels")
        .fetchall()
        if row_no in statuses.keys() & valid_row_nos
        for tile, area in compute_tile_areas(
            [[p.values() for p in ring] for ring in outline], range(10, 19)
        ).items()
    }
    rows = overlays.clip_map_overlay(spark, odd, str(tmp_path)).collect()
    assert {row[:5]: row.piece_sqm for row in rows} == pytest.approx(
        expected, abs=1e-4
    ) and len(rows) == len(expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/left_out").select("row_no"),
        zip(statuses.keys() - valid_row_nos),
    )
    parcels_by_tile = defaultdict(list)
    for row in rows:
        parcels_by_tile[row[1:4]].append((row.row_no, row.layer))
    tile = overlays.read_overlay_tile(
        spark, str(tmp_path), *max(parcels_by_tile)
    ).where("size(geometry[0]) > 3")
    assert_same_rows(
        tile.select("row_no", "layer"), parcels_by_tile[max(parcels_by_tile)]
    )
