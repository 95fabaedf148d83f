"""Test reprojection, self-intersection detection, polygon dissolving and radius searches."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from lotline.functions.projection import DEFAULT_CRS, reproject_polygon
from lotline.operators import crossings
from lotline.operators.frames import repartition_by_row_count
from lotline.operators.proximity import CELL_CAPACITY, SiteIndex
from lotline.plans import assemblies, layers, neighborhoods, outlines
from lotline.sources.tables import SCHEMAS
from tests.support.city import grid_point, make_lot, make_ring, write_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)


def make_parcels_df(spark, polygons: list):
    return spark.createDataFrame(
        list(enumerate(polygons)),
        f"row_no bigint, outline {SCHEMAS['parcels']['outline']}",
    )


def merged(spark, polygons: list) -> tuple[list, dict[int, list]]:
    """Dissolve polygons into sorted sites and their rings, checking each site's area and perimeter against its rings."""
    sites, vertices = assemblies.build_site_polygons(make_parcels_df(spark, polygons))
    sites = sorted(sites.collect())
    rings = defaultdict(list)
    for (site, ring_no), ring_vertices in groupby(
        sorted(vertices.collect()), lambda vertex: vertex[:2]
    ):
        vertex_nos, points = zip(
            *((vertex.vertex_no, (vertex.x, vertex.y)) for vertex in ring_vertices)
        )
        rings[site].append(points)
        assert (ring_no, vertex_nos, points[0]) == (
            len(rings[site]),
            tuple(range(1, len(points) + 1)),
            points[-1],
        )
    for site in sites:
        edges = [
            edge for points in rings[site.assembly_id] for edge in pairwise(points)
        ]
        assert site.perimeter_ft == pytest.approx(
            sum(math.dist(*edge) for edge in edges)
        )
        assert site.area_sqft == pytest.approx(
            sum((a[0] + b[0]) * (b[1] - a[1]) / 2 for a, b in edges), abs=0.01
        )
    return sites, rings


def make_star_polygon(n_vertices: int) -> list[tuple[float, float]]:
    polar_coords = [
        ((0.01, 0.001)[n % 2], 2 * math.pi * n / n_vertices)
        for n in (*range(n_vertices), 0)
    ]
    return [
        (-90 + radius * math.cos(angle), 38 + radius * math.sin(angle))
        for radius, angle in polar_coords
    ]


def haversine_metres(a: tuple, b: tuple) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371008.8
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_projection_control_points(spark):
    extended_crs = replace(DEFAULT_CRS, latitudes=(35.0, 42.0))
    points = make_parcels_df(
        spark, [[[(-90.5, 35 + 50 / 60), (-90.5, 41.0), (-92.0, 39.0), (-89.0, 39.0)]]]
    )
    origin, north, west, east = points.selectExpr(
        reproject_polygon("outline", target=extended_crs)
    ).first()[0][0]
    assert tuple(origin) == pytest.approx((820208.333, 0), abs=1e-3)
    assert north.x == pytest.approx(origin.x, abs=1e-6)
    assert (west.x + east.x, west.y) == pytest.approx((2 * origin.x, east.y), abs=1e-6)


def test_projection_round_trip_through_another_zone(spark):
    other_crs = replace(
        DEFAULT_CRS,
        origin_longitude=-93.0,
        origin_latitude=0.0,
        scale=0.9996,
        unit_m=1.0,
    )
    vertices = [(-92.9, 36.1), (-88.1, 41.9), (-90.25, 38.6)]
    points = make_parcels_df(spark, [[vertices]])
    for source, target in [
        (None, other_crs),
        (other_crs, DEFAULT_CRS),
        (DEFAULT_CRS, None),
    ]:
        points = points.withColumn(
            "outline", expr(reproject_polygon("outline", source, target))
        )
    for actual, expected in zip(points.first().outline[0], vertices, strict=True):
        assert tuple(actual) == pytest.approx(expected, abs=1e-10)


def test_detects_self_intersections_in_rings_of_any_size(spark, tmp_path):
    rng, polygons = random.Random(5), []
    for _ in range(150):
        n_vertices = rng.choice([4, 6, 11, 12, 13, 40, 200])
        angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n_vertices))
        vertices = [(math.cos(angle), math.sin(angle)) for angle in angles]
        vertices[rng.randrange(n_vertices)] = rng.choice(
            [vertices[0], (0, 0), (500, 300)]
        )
        polygons.append([make_ring(*vertices)])
    # A ring with overlapping collinear edges and a self-touching ring: neither counts as a self-intersection.
    polygons.append([[(-90.0, 38 + step / 64) for step in (*range(20), 0)]])
    polygons.append(
        [
            [
                (-90.0, 38.0),
                (-89.0, 38.0),
                (-89.0, 39.0),
                (-89.5, 38.0),
                (-90.0, 39.0),
                (-90.0, 38.0),
            ]
        ]
    )
    data_dir = write_tables(
        tmp_path,
        {
            "parcels": [
                (row_no, None, polygon) for row_no, polygon in enumerate(polygons)
            ]
        },
    )
    assert (
        20
        < sum(row[3] for row in run_reference_sql(data_dir, "outline_validation"))
        < 130
    )
    assert_matches_reference_sql(
        outlines.outline_validation(spark, data_dir), data_dir, "outline_validation"
    )


@settings(max_examples=1500, database=None, derandomize=True, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 4)] * 4), min_size=1, max_size=25))
def test_sweep_line_matches_brute_force_on_touching_and_overlapping_edges(candidates):
    def straddles(edge: tuple, line: tuple) -> bool:
        x1, y1, x2, y2 = line
        return (
            math.prod(
                (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                for x, y in (edge[:2], edge[2:])
            )
            < 0
        )

    edges = []
    for edge in candidates:
        crosses = any(
            straddles(edge, other) and straddles(other, edge) for other in edges
        )
        assert crossings.any_edges_cross([*edges, edge]) == crosses
        edges += [] if crosses else [edge]


def test_sweep_line_scales_near_linearly_on_star_polygons(monkeypatch):
    calls, original_turn = [], crossings._turn
    monkeypatch.setattr(
        crossings, "_turn", lambda *args: calls.append(None) or original_turn(*args)
    )
    call_counts = []
    for n_vertices in (2000, 4000):
        assert not crossings.any_edges_cross(
            [(*a, *b) for a, b in pairwise(make_star_polygon(n_vertices))]
        )
        call_counts.append(len(calls) - sum(call_counts))
    assert call_counts[1] < 2.3 * call_counts[0]


def test_detects_self_intersections_across_edge_blocks(spark):
    self_intersecting = make_star_polygon(400)
    self_intersecting[101] = (-90.0001, 37.98)
    result = crossings.find_large_ring_self_intersections(
        make_parcels_df(spark, [[make_star_polygon(400)], [self_intersecting]]),
        "row_no",
        block_edges=30,
    )
    assert_same_rows(result, [(1,)])


def test_partition_count_scales_with_rows_and_is_at_least_default_parallelism(spark):
    counts = [
        repartition_by_row_count(spark.range(n_rows), "id", 100).rdd.getNumPartitions()
        for n_rows in (10, 1000, 3000)
    ]
    assert counts == [spark.sparkContext.defaultParallelism, 10, 30]


def test_radius_search_in_subdivided_cells_matches_brute_force(spark):
    rng = random.Random(6)
    points = [
        grid_point(rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in [0.05, 0.5, 4, 12]
        for _ in range(70)
    ]
    rows = [(site, *point, site % 3) for site, point in enumerate(points)]
    sites = spark.createDataFrame(
        rows, "site long, lon double, lat double, weight long"
    )
    expected_totals, expected_nearest = [], []
    for probe, point in enumerate(points):
        neighbors = {
            site: metres
            for site, other in enumerate(points)
            if (metres := haversine_metres(point, other)) <= 50
        }
        expected_totals.append((probe, sum(site % 3 for site in neighbors)))
        target_distances = [
            metres
            for site, metres in neighbors.items()
            if site != probe and site % 5 == 0
        ]
        expected_nearest.append(
            (*expected_totals[-1], min(target_distances, default=None))
        )

    index = SiteIndex(sites, 50, 42, ["weight"], capacity=20, targets="site % 5 = 0")
    matches = index.within(sites)
    assert_same_rows(matches.groupBy("probe").sum("weight"), expected_totals)
    assert_same_rows(index.around(sites), expected_nearest)
    assert matches.count() < 140**2 / 2


def test_proximity_jobs_match_reference_sql_on_skewed_data(spark, tmp_path):
    rng = random.Random(7)
    dense_cluster = [
        make_lot(rng.gauss(0, 0.8), rng.gauss(0, 0.4)) for _ in range(4 * CELL_CAPACITY)
    ]
    rings = [
        *dense_cluster,
        *[make_lot(30, 0)] * 200,
        *(make_lot(rng.uniform(-40, 40), rng.uniform(-20, 20)) for _ in range(400)),
    ]
    handles = ["building", "lot", "lot", "home"]
    tables = {
        "parcels": [
            (row_no, rng.choice(handles), [ring]) for row_no, ring in enumerate(rings)
        ],
        "surveys": [("building", 2019)],
        "land_bank": [(1, "lot", "Available")],
    }
    data_dir = write_tables(tmp_path, tables)
    assert {row[2] for row in run_reference_sql(data_dir, "vacancy_hotspots")} == {
        "core",
        "border",
        "noise",
    }
    assert_matches_reference_sql(
        neighborhoods.vacancy_hotspots(spark, data_dir), data_dir, "vacancy_hotspots"
    )
    assert_matches_reference_sql(
        neighborhoods.nearby_vacancy(spark, data_dir), data_dir, "nearby_vacancy"
    )


def test_dissolve_preserves_holes_and_ignores_duplicates(spark):
    with_hole = [
        [make_lot(x, y)[:: (-1) ** x]]
        for x in range(3)
        for y in range(3)
        if (x, y) != (1, 1)
    ]
    # The second site omits a corner lot, so its hole touches the exterior ring at a single vertex.
    with_touching_hole = [
        [make_lot(10 + x, y)]
        for x in range(3)
        for y in range(3)
        if (x, y) not in [(0, 0), (1, 1)]
    ]
    with_filled_hole = [[make_lot(20, 0, 3), make_lot(21, 1)], [make_lot(21, 1)]]
    polygons = [
        *with_hole,
        with_hole[0],
        *with_touching_hole,
        *with_filled_hole,
        [make_lot(3, 3)],
    ]
    sites, rings = merged(spark, polygons)
    *sites, single_lot = sites
    sizes = [
        (site.n_members, list(map(len, rings[site.assembly_id]))) for site in sites
    ]
    assert sizes == [(9, [13, 5]), (7, [13, 5]), (2, [5])]
    assert [site.area_sqft / single_lot.area_sqft for site in sites] == pytest.approx(
        [8, 7, 9], rel=1e-4
    )
    assert not any(site.self_crossing for site in sites)


def test_dissolve_returns_one_polygon_per_site_for_any_size_or_shape(spark, many_tasks):
    grid = [[make_lot(x, y)] for x in range(70) for y in range(50)]
    fan = [
        [make_ring((100, 0), (101, 0), (100.5, 0.1 + step / 1000))]
        for step in range(80)
    ]
    bow_tie = [make_ring((110, 0), (111, 1), (111, 0), (110, 1))]
    (grid_site, fan_site, bow_tie_site, point_site), _ = merged(
        spark, [*grid, *fan, bow_tie, [[grid_point(120, 0)] * 4]]
    )
    half_boundary = [*((x, 0) for x in range(70)), *((70, y) for y in range(50))]
    expected = outlines.with_area_and_perimeter(
        make_parcels_df(
            spark,
            [
                [
                    make_ring(
                        *half_boundary, *((70 - x, 50 - y) for x, y in half_boundary)
                    )
                ]
            ],
        )
    ).first()
    assert (
        grid_site.n_members,
        grid_site.n_rings,
        grid_site.n_vertices,
        grid_site.self_crossing,
    ) == (3500, 1, 241, False)
    assert (grid_site.area_sqft, grid_site.perimeter_ft) == pytest.approx(
        (expected.area_sqft, expected.perimeter_ft), rel=1e-12
    )
    assert (fan_site.n_members, fan_site.n_vertices - fan_site.n_rings) == (80, 240)
    assert bow_tie_site.self_crossing and point_site.n_rings == 0


def test_site_layer_matches_reference_member_counts_and_areas(
    spark, larger_sample, tmp_path
):
    members = run_reference_sql(larger_sample, "vacant_land_assemblies")
    measures = {
        row[0]: row[2:] for row in run_reference_sql(larger_sample, "outline_measures")
    }
    assemblies.assembly_outlines(spark, larger_sample, str(tmp_path))
    sites = spark.read.parquet(f"{tmp_path}/layers/sites").collect()
    assert_same_rows(
        [(site.assembly_id, site.n_members) for site in sites],
        {row[2:4] for row in members},
    )
    for site in sites:
        deduplicated_areas = {
            measures[row[0]][2:]: measures[row[0]][0]
            for row in members
            if row[2] == site.assembly_id
        }
        assert site.area_sqft == pytest.approx(
            sum(deduplicated_areas.values()), abs=1e-2
        )
        assert site.crs == 102696
