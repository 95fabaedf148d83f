"""Tests for deliveries that overwrite their districts, and the resulting changes. All records are synthetic."""

from __future__ import annotations

import pytest

from lotline.plans import districts
from lotline.plans.changes import (
    _build_change_lineage,
    estimate_audit_trail,
    estimate_changes,
)
from lotline.plans.versions import store_versions
from lotline.sources.extracts import EXTRACTS
from lotline.sources.versions import union_as_records
from tests.support.city import NAN, SERVICE_CODES, make_lot, write_tables
from tests.support.compare import assert_same_rows
from tests.support.deliveries import to_landed_rows, make_small_delivery

# Parcel handles in blocks 1, 2 and 3.
A, B, C, D, E = (f"1000100000{parcel}" for parcel in range(1, 6))
TWO, THREE = "10002000001", "10003000001"


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory) -> str:
    """Delivery 1 covers blocks 1 and 2; delivery 2 supersedes it for block 2. 3 is incomplete; 4 has no files."""
    square = make_lot(0, 0)
    reordered_square = [*square[2:-1], *square[:3]][::-1]
    first_delivery = make_small_delivery(
        spark,
        [
            (A, [reordered_square]),
            (A, [square]),
            (B, [make_lot(1, 0, 2)]),
            (D, None),
            (E, [[], [(NAN, 1.0), (2.0, 1.0)]]),
            ("", None),
        ],
        surveys=[(B, 2019), (B, 2012), (TWO, 2019), (None, 2019), (f"{A} ", 2019)],
        assessments=[(E, 0, 0, 4500, 0)],
        demolition_permits=[
            (1.0, 1, "1/1/2018 0:00:00"),
            (1.0, 1234, "1/1/2018 0:00:00"),
        ],
        condemnations=[(B, "B", "CB")],
        service_codes=[(1, "Building Board Up")],
    )
    incomplete_delivery = make_small_delivery(spark, [("junk", None)])
    del incomplete_delivery["taxes.zip"]
    tables = {
        "parcels": [
            (1, A, [square]),
            (2, B, [make_lot(1, 0)]),
            (3, C),
            (4, C),
            (5, TWO),
            (6, THREE),
            (7, E),
            (8, None),
        ],
        "surveys": [(A, 2018), (C, 2018), (TWO, 2018), (None, 2010)],
        "maintained": [(1, float(A), "Occupied"), (2, float(THREE), "Vacant Lot")],
        "buildings": [
            (1, "commercial", 3.0, 1, "OF"),
            (2, "other", 3.0, 1),
            (0, "commercial", 3.0, 1, "IN"),
        ],
        "services": [(1, THREE, 1)],
        "service_codes": SERVICE_CODES,
        "landed_files": to_landed_rows(
            first_delivery, make_small_delivery(spark, []), incomplete_delivery
        ),
        "districts": [
            (1, 1.0),
            (1, 1.0),
            (1, 2.0),
            (1, None),
            (2, 2.0),
            (3, 3.0),
            (4, 1.0),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("districts"), tables)


def test_audit_trail_traces_changes_to_records_and_service_codes(spark, city, tmp_path):
    """No delivery updates block 3, so its parcel changes only because its service code does."""
    vacant_building = "Vacant Building"
    audit_rows = estimate_audit_trail(spark, city, str(tmp_path)).collect()
    expected = [(1, handle, "left", vacant_building, None) for handle in (A, C, TWO)]
    expected += [
        (1, B, "entered", None, vacant_building),
        (1, THREE, "entered", None, "Possible Building"),
    ]
    assert {row[:5] for row in audit_rows} == set(expected)
    assert_same_rows(
        [row[5:] for row in audit_rows if row.Handle == C],
        [
            ("parcels", f'{{"Handle":"{C}"}}', -2),
            ("surveys", f'{{"Handle":"{C}","SurveyYear":2018}}', -1),
        ],
    )
    assert ("demolition_permits", 1) in {
        (row.source_table, row.gained) for row in audit_rows if row.Handle == A
    }
    code_changes = [
        (row.source_table, "Board Up" in row.record, row.gained)
        for row in audit_rows
        if row.Handle == THREE
    ]
    assert_same_rows(
        code_changes, [("service_codes", False, -1), ("service_codes", True, 1)]
    )


def test_lineage_only_diffs_records_of_parcels_with_status_changes(spark, tmp_path):
    rows_by_table = {
        "surveys": [(A, 2018), (B, 2018)],
        "tax_bills": [(1.0, 1, 5.0, 2018), (1.0, 2, 5.0, 2018)],
    }
    tables = {
        name: spark.createDataFrame(
            [(None, None, None, *row) for row in rows_by_table[name]],
            EXTRACTS[name].stored_schema,
        )
        for name in rows_by_table
    }
    store = districts.open_city_store(spark, str(tmp_path))
    initial_version = store.create(tables)
    emptied_version = store.replace_places(
        spark.sql("SELECT '000100'"), union_as_records(tables).limit(0), "test"
    )
    lineage = _build_change_lineage(
        initial_version,
        emptied_version,
        spark.createDataFrame([(1, A), (2, B)], "version_no int, Handle string"),
    )
    assert_same_rows(
        lineage.select("Handle", "source_table", "gained"),
        [(A, "surveys", -1), (A, "tax_bills", -1)],
    )


def test_detects_added_redrawn_and_retired_parcels(spark, city):
    expected = [
        (1, B, "redrawn", 1, 1),
        (1, C, "retired", 2, 0),
        (1, D, "added", 0, 1),
        (1, TWO, "retired", 1, 0),
    ]
    expected += [(3, "junk", "added", 0, 1), (3, THREE, "retired", 1, 0)]
    assert_same_rows(districts.delivery_parcel_changes(spark, city), expected)


def test_status_change_reports_deciding_features(spark, city):
    expected = [
        (
            A,
            "Vacant Building",
            2,
            "Not Vacant",
            None,
            ["ForestryType", "PrmDemo", "VacantSurvery"],
            ["VacantSurvery"],
        ),
        (
            B,
            "Not Vacant",
            None,
            "Vacant Building",
            2,
            ["Condemn", "VacantSurvery"],
            ["VacantSurvery"],
        ),
        (E, "Not Vacant", None, "Excluded", None, ["Rmv"], ["Rmv"]),
    ]
    assert_same_rows(districts.status_change_causes(spark, city), expected)
