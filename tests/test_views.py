"""Tests for incremental refresh of per-handle materialized views over the city store. All records are synthetic."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotline import storage
from lotline.sources.extracts import EXTRACTS
from lotline.sources.store import CityStore
from lotline.sources.versions import CODES_TABLE, union_as_records
from lotline.sources.views import HandleView
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_after

SEVEN = "10007000001"
OTHER = "10007000002"
NINE = "10009000001"
SERVICES = [(f"1{block:04d}000001", 1) for block in range(1, 41)] + [
    (NINE, 2),
    (None, 2),
    ("junk", 2),
    ("", 1),
]
MOWING_CODES = [(1, "mowing")]


def make_tables(spark, services, codes) -> dict:
    return {
        name: spark.createDataFrame(
            [(None, None, None, *row) for row in rows], EXTRACTS[name].stored_schema
        )
        for name, rows in {"services": services, CODES_TABLE: codes}.items()
    }


def replace_block_7(city: CityStore, services, codes=MOWING_CODES):
    records = union_as_records(make_tables(city.spark, services, codes))
    return city.replace_places(city.spark.sql("SELECT '000700'"), records, "test")


def summarize_services(version):
    joined_df = version.table("services").join(
        version.table(CODES_TABLE), expr("ServType = ServiceType"), "left"
    )
    return joined_df.groupBy("Handle").agg(
        count("*").alias("n"), F.max("Descr").alias("work")
    )


@pytest.fixture
def city(spark, tmp_path) -> CityStore:
    city = CityStore(spark, str(tmp_path))
    city.create(make_tables(spark, SERVICES, MOWING_CODES), n_buckets=8)
    return city


@pytest.fixture
def derived() -> list:
    """Collect the store versions passed to the view's ``derive`` callback."""
    return []


@pytest.fixture
def view(city, derived) -> HandleView:
    def derive(version):
        derived.append(version)
        return nullcontext(summarize_services(version))

    view = HandleView(city, "work", {"n": "bigint", "work": "string"}, derive)
    view.refresh(city.open())
    return view


def test_refresh_recomputes_only_replaced_sub_block_despite_interruption(
    city, view, derived
):
    version = replace_block_7(city, [(OTHER, 1), (OTHER, 1)])
    with stopped_after(storage, "write_note"):
        view.refresh(version)
    assert view.versions() == [0]
    for _ in range(2):
        view.refresh(version)
    _, recomputed = derived
    assert sorted(part.table for part in recomputed.parts) == [
        CODES_TABLE,
        "services",
        "services",
    ]
    assert_same_rows(recomputed.table("services").select("Handle"), [(OTHER,)] * 2)
    assert_same_rows(
        view.changes(),
        [(SEVEN, (1, "mowing"), None, 1), (OTHER, None, (2, "mowing"), 1)],
    )
    assert_same_rows(view.read(), summarize_services(version))
    with pytest.raises(ValueError, match="has reached version 1"):
        view.refresh(city.open(0))

    late_view = HandleView(
        city,
        "late",
        {"n": "bigint"},
        lambda version: nullcontext(summarize_services(version)),
    )
    late_view.refresh(version)
    assert late_view.changes().isEmpty()
    with pytest.raises(ValueError, match="knows only"):
        late_view.changes(0)


def test_new_code_propagates_to_any_handle_and_rolls_back_across_compaction_and_expiry(
    city, view, derived
):
    initial_rows = view.read().collect()
    view.refresh(replace_block_7(city, [(SEVEN, 1)], [*MOWING_CODES, (2, "weeding")]))
    changes_df = view.changes(0).select("Handle", "new.work")
    assert_same_rows(
        changes_df, [(NINE, "weeding"), (None, "weeding"), ("junk", "weeding")]
    )
    assert {area for area in derived[-1].areas if area.isdigit()} == {"000900"}

    city.roll_back(0)
    version = city.compact(3)
    city.expire([0, 1, 2])
    view._table = replace(view._table, max_changes=1)
    view.refresh(version)
    assert view.versions() == [0, 1, 3]
    assert_same_rows(view.read(), initial_rows)
    assert_same_rows(view.changes(1).select("Handle", "old.work"), changes_df)
    assert view.read(1).where("work = 'weeding'").count() == 3


def test_new_code_recomputes_only_parcels_billed_under_it(city, view, derived):
    services = [(SEVEN, 1), (OTHER, 1), (OTHER, 3)]
    view.refresh(replace_block_7(city, services))
    view.refresh(
        version := replace_block_7(city, services, [*MOWING_CODES, (3, "weeding")])
    )
    assert_same_rows(
        derived[-1].table("services").select("Handle", "ServType"), services[1:]
    )
    assert_same_rows(view.changes(1), [(OTHER, (2, "mowing"), (2, "weeding"), 2)])
    assert_same_rows(view.read(), summarize_services(version))
