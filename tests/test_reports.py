"""Test each report on small inputs with hand-computed expected results. All names and addresses are fictitious."""

from __future__ import annotations

from datetime import datetime

import pytest

from lotline.jobs import JOBS
from lotline.plans import records
from tests.support.city import NAN, SERVICE_CODES, make_lot, write_tables
from tests.support.compare import assert_same_rows

# Handles for parcels 1 to 6 of block 1.
A, B, C, D, E, F = (f"1000100000{parcel}" for parcel in range(1, 7))
RECENT_DATE = "1/1/2018 0:00:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, tables))


def test_assessor_flags_use_lowest_row_number_even_with_null_values(run):
    rows = [
        (9, A, 2018, 19, 1010),
        (2, A),
        (3, B, 2016, 27, 9400, 6242),
        (4, None, 2017, 28, 9140),
    ]
    rows += [(5, C, 0, 30, 9100)]
    expected = [
        (A, None, False, False, False, False, False),
        (B, False, True, False, True, False, True),
        (None, True, False, False, False, True, False),
        (C, False, True, True, False, False, False),
    ]
    assert_same_rows(run("assessor_flags", assessments=rows), expected)


def test_building_flags_use_category_of_first_commercial_building(run):
    rows = [
        (1, "residential", 1.0, 1, "IN"),
        (3, "commercial", 1.0, 1, "LO"),
        (2, "commercial", 1.0, 1, "OF"),
        (4, "commercial", 1.0, 2, "of"),
        (5, "commercial", 1.0, 2, "OF"),
        (6, "Commercial", 1.0, 3, "OF"),
        (7, "residential", None, 10),
    ]
    expected = [
        (A, "Office", True, True),
        (B, None, True, False),
        ("10000NA0010", None, False, True),
    ]
    assert_same_rows(run("building_flags", buildings=rows), expected)


def test_condemnation_status_flags_any_notice_and_decodes_the_first(run):
    rows = [
        (2, A, "B", "CB"),
        (1, A, "L", "CF"),
        (3, None, "b", None),
        (4, None, "W", "SG"),
    ]
    expected = [
        (A, True, "Lifted", "Condmened for Occupancy"),
        (None, True, None, None),
    ]
    assert_same_rows(run("condemnation_status", condemnations=rows), expected)


def test_land_bank_inventory_uses_first_available_record_and_ignores_sold_records(run):
    rows = [
        (1, A, "Sold", "x"),
        (3, A, "Available", "later"),
        (2, A, "Available", ""),
        (4, A, "Sold", "y"),
    ]
    rows += [
        (5, B, "available", "z"),
        (6, C, "Available", None),
        (7, C, "Available", "later"),
    ]
    assert_same_rows(
        run("land_bank_inventory", land_bank=rows), [(A, "", True), (C, None, True)]
    )


def test_owner_code_gaps_report_records_missed_by_the_handle_join(run):
    result = run(
        "owner_code_gaps",
        parcels=list(
            enumerate(
                [
                    A,
                    "10001005001",
                    "10001005001",
                    "10001009001",
                    "10001001002",
                    "1000100100x",
                    None,
                ]
            )
        ),
        buildings=[(1, "residential", 1.0, 1)],
        tax_bills=[(1.0, 1, 10.5, 2015), (1.0, 1, 2.0, 2016), (1.0, 2, -3.0, 2016)],
        permits=[("demolition", None, 1.0, 2, RECENT_DATE)],
    )
    expected = [
        (handle, A, True, True, 12.5, False)
        for handle in ("10001005001", "10001009001")
    ]
    assert_same_rows(result, [*expected, ("10001001002", B, False, False, None, True)])


def test_duplicate_conflicts_include_only_records_with_differing_values(run):
    result = run(
        "duplicate_conflicts",
        condemnations=[
            (1, A, "B", "CB"),
            (2, A, "B", None),
            (3, A, "B", "CB"),
            (4, B, "L"),
            (5, B, "L"),
        ],
        maintained=[
            (8, float(A), "Occupied"),
            (7, float(A), "occupied"),
            (1, None, "x"),
            (2, None, "y"),
        ],
        land_bank=[(1, A, "Available", "x"), (2, A, "Sold", "y")],
    )
    assert_same_rows(
        result, [("condemnations", A, 3, 2, 1, False), ("maintained", A, 2, 2, 7, True)]
    )


def test_unknown_codes_are_counted_by_raw_value(run):
    result = run(
        "unknown_codes",
        buildings=[
            (1, "commercial", 1.0, 1, "of"),
            (2, "commercial", 1.0, 1, "of"),
            (3, "residential", 1.0, 1, "zz"),
        ],
        condemnations=[(1, A, "", "CB"), (2, None, None, "CB")],
        services=[(1, A, 1), (2, A, 77), (3, B, 77)],
        service_codes=SERVICE_CODES,
    )
    expected = [
        ("bldg_category", "of", 2, 1),
        ("status_code", "", 1, 1),
        ("status_code", None, 1, 0),
    ]
    assert_same_rows(result, [*expected, ("serv_type", "77", 2, 2)])


def test_delinquent_vacant_lots_require_three_years_of_arrears_and_no_construction(run):
    result = run(
        "delinquent_vacant_lots",
        parcels=list(enumerate([A, A, B, C, D, E])),
        assessments=[
            (n, handle, 0, 0, 1010, 4500 if handle == E else 0)
            for n, handle in enumerate([A, B, C, D, E])
        ],
        tax_bills=[(1.0, n, 5.0, 2017 if n == 2 else 2016) for n in (1, 1, 2, 3, 4, 5)]
        + [(1.0, 3, 1.0, None)],
        permits=[
            ("building", D, None, None, RECENT_DATE),
            ("occupancy", A, None, None, RECENT_DATE),
        ],
    )
    assert_same_rows(result, [(0, A, 2016, 10.0, 3), (1, A, 2016, 10.0, 3)])


def test_arrears_aging_running_total_excludes_null_years(run):
    bills = [
        (1.0, 1, 10.0, 2015),
        (1.0, 1, 10.0, 2015),
        (1.0, 1, 5.0, 2017),
        (1.0, 1, 1.0, None),
        (1.0, 1, -9.0, 2016),
    ]
    result = run(
        "arrears_aging",
        parcels=[(1, A), (2, A)],
        surveys=[(A, 2018)],
        tax_bills=[*bills, (1.0, 2, 7.0, 2015)],
    )
    vacant = [
        (2015, 2, 1, 20.0, 20.0),
        (2017, 1, 1, 5.0, 25.0),
        (None, 1, 1, 1.0, None),
    ]
    assert_same_rows(
        result,
        [
            *(("Vacant Building", *row) for row in vacant),
            ("Unclassified", 2015, 1, 1, 7.0, 7.0),
        ],
    )


def test_service_cost_counts_duplicate_records_once(run):
    june = datetime(2018, 6, 1)
    rows = [(1, A, 1, june, None, 30.0)] * 2 + [
        (2, A, 8, june, None, -5.0),
        (3, A, 1, june, None, NAN),
        (4, None, 77),
    ]
    result = run(
        "service_cost_by_status",
        parcels=[(1, A), (2, A)],
        services=rows,
        service_codes=SERVICE_CODES,
    )
    assert_same_rows(
        result,
        [
            ("Not Vacant", 2018, "Mowing", 3, 1, 25.0),
            ("Unclassified", None, None, 1, 0, 0.0),
        ],
    )


def test_top_vacant_owners_use_normalized_name_from_first_assessment(run):
    names = [
        (A, " zed,  l.l.c."),
        (B, "ZED LLC"),
        (C, "Zed LLC"),
        (D, "Émile"),
        (E, "Abe"),
        (F, " ., "),
        (A, "Abe"),
    ]
    result = run(
        "top_vacant_owners",
        parcels=list(enumerate([A, A, B, C, D, E, F])),
        assessments=[
            (n, handle, 0, 0, 0, 0, name) for n, (handle, name) in enumerate(names)
        ],
        surveys=[(handle, 2018) for handle in (A, B, D, E, F)],
        tax_bills=[(1.0, 1, 4.0, 2018), (1.0, 3, 100.0, 2018)],
    )
    assert_same_rows(
        result,
        [(1, "ZED LLC", 3, 2, 4.0), (2, "ABE", 1, 1, 0.0), (3, "ÉMILE", 1, 1, 0.0)],
    )


def test_owner_groups_link_names_and_addresses_transitively(run):
    owners = [(C, "Ann", "1 Elm"), (B, "ann.", "2 Oak"), (A, "Bo", "2  OAK")]
    owners += [(D, "1 Elm", ""), (E, None, ""), (E, "Bo", "")]
    assessments = [
        (n, handle, 0, 0, 0, 0, name, address)
        for n, (handle, name, address) in enumerate(owners)
    ]
    result = run(
        "owner_groups",
        assessments=assessments,
        parcels=[(1, B)],
        surveys=[(B, 2018), (C, 2018)],
    )
    assert_same_rows(
        result,
        [
            *((handle, A, 3, 2, 1) for handle in (A, B, C)),
            (D, D, 1, 1, 0),
            (E, E, 1, 0, 0),
        ],
    )


def make_square(west: float, south: float, side: float) -> list[tuple]:
    return [
        (west + side * x, south + side * y)
        for x, y in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ]


def test_tile_includes_its_western_edge(run):
    """At zoom 10, 90 degrees west is the boundary of columns 255 and 256, and row 387 spans 39.91 to 40.18 north."""
    on_boundary = make_square(-90 - 2**-10, 40.0, 2**-9)
    just_west = make_square(-90.003, 40.0, 0.002)
    parcels = [
        (1, A, [on_boundary]),
        (2, A, [on_boundary]),
        (3, B, [just_west]),
        (4, C, [just_west]),
        (5, A, None),
    ]
    result = run(
        "vacancy_tiles",
        parcels=parcels,
        surveys=[(A, 2018)],
        land_bank=[(1, B, "Available")],
    )
    assert_same_rows(
        result.where("zoom = 10"), [(10, 256, 387, 2, 2, 0), (10, 255, 387, 2, 0, 1)]
    )


def test_polygon_hole_reduces_area_and_increases_perimeter(run):
    """At 40 degrees north, a thousandth of a degree is 85.394 m wide and 111.035 m high."""
    width, height = (
        metres * 14999 / 15000 * 3937 / 1200 for metres in (85.394, 111.035)
    )
    polygon = [
        make_square(-90.5, 39.9995, 0.001)[::-1],
        make_square(-90.4999, 39.9996, 0.0005),
    ]
    (row,) = run(
        "outline_measures", parcels=[(1, A, polygon), (2, B, [polygon[0][:-1]])]
    ).collect()
    assert row[2:4] == pytest.approx(
        (0.75 * width * height, 3 * (width + height)), rel=2e-5
    )
    assert row[4:] == pytest.approx((-90.4995, 40.0), abs=1e-9)


def test_side_lot_must_share_an_edge_with_an_occupied_home_without_tax_arrears(run):
    """Lot A lies between homes B and C. Lot D adjoins only E, which owes tax, and vacant F, and touches C's corner."""
    positions = {A: (1, 0), C: (2, 0), B: (0, 0), D: (3, 1), E: (3, 2), F: (4, 1)}
    result = run(
        "side_lot_candidates",
        parcels=[
            (n, handle, [make_lot(*position)])
            for n, (handle, position) in enumerate(positions.items())
        ],
        buildings=[(n, "residential", 1.0, n) for n in (2, 3, 5, 6)],
        land_bank=[(1, A, "Available"), (2, D, "Available")],
        tax_bills=[(1.0, 5, 1.0, 2019)],
        surveys=[(F, 2018)],
    )
    assert_same_rows(result.drop("area_sqft"), [(0, A, True, 1, C)])


def test_services_are_repartitioned_by_id_before_deduplication(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(records, "LEDGER_LINES_PER_TASK", 100)
    services = records.deduplicate_services(
        spark.range(2000, numPartitions=1).selectExpr("id % 1900 AS service_id")
    )
    partition_sizes = [
        n
        for _, n in services.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1900 and max(partition_sizes) < 150
    services.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]
