"""Tests for city store versioning and in-place table linking. All records are synthetic."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline import storage
from lotline.plans import districts, versions
from lotline.plans.versions import stored_estimate, version_history
from lotline.sources import store
from lotline.sources.extracts import EXTRACTS
from lotline.sources.store import CityStore
from lotline.sources.versions import PARCEL_TABLES, union_as_records
from tests.support.city import NAN
from tests.support.compare import assert_same_rows
from tests.support.counters import measure_rows_read

SURVEYS = [
    (None, None, None, f"1{block:04d}000001", 2018) for block in range(1, 101)
] + [(None,) * 5]
BILLS = [(None, None, None, 7.0, 1, NAN, None)] * 3 + [
    (None, None, None, 8.0, 1, 5.0, 2018)
]


def make_tables(spark, **records) -> dict:
    return {
        name: spark.createDataFrame(rows, EXTRACTS[name].stored_schema)
        for name, rows in records.items()
    }


def replace_block_7(city: CityStore, **records):
    return city.replace_places(
        city.spark.sql("SELECT '000700'"),
        union_as_records(make_tables(city.spark, **records)),
        "test",
    )


def list_part_folders(city: CityStore) -> set[str]:
    return set(map(str, Path(city.folder).glob("data/*/part=*")))


@pytest.fixture
def city(spark, tmp_path) -> CityStore:
    city = CityStore(spark, str(tmp_path / "a store"))
    city.create(make_tables(spark, surveys=SURVEYS, tax_bills=BILLS), n_buckets=8)
    return city


@pytest.fixture(scope="module")
def odd_output(spark, odd, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("stored") / "odd 100% city")
    districts.open_or_init_city_store(spark, odd, output)
    return output


def test_update_writes_only_its_records_and_rollback_writes_no_data(spark, city):
    first = city.open()
    folders = list_part_folders(city)
    second = replace_block_7(
        city, surveys=[(1, 1, 1, "10007000002", 2019)], tax_bills=BILLS[:3]
    )
    new_parts = second.parts - first.parts
    assert first.parts < second.parts and list_part_folders(city) == folders | set(
        map(second.folder_of, new_parts)
    )
    assert sorted((part.table, part.n_rows) for part in new_parts) == [
        ("surveys", 1),
        ("tax_bills", 3),
    ]
    changes = second.changes_since(first).select("Handle", "SurveyYear", "gained")
    assert_same_rows(changes, [("10007000001", 2018, -1), ("10007000002", 2019, 1)])
    assert len(changes.inputFiles()) == 4

    third = city.roll_back(0)
    assert (third.number, third.parts, len(list_part_folders(city))) == (
        2,
        first.parts,
        len(folders) + 2,
    )
    assert_same_rows(third.table("surveys"), SURVEYS)
    assert_same_rows(
        replace_block_7(city, surveys=[]).table("surveys"), SURVEYS[:6] + SURVEYS[7:]
    )


def test_bucket_is_rewritten_after_max_writes(city, monkeypatch):
    monkeypatch.setattr(store, "MAX_WRITES_PER_BUCKET", 2)
    for year in (2019, 2020):
        version = replace_block_7(
            city, surveys=[survey := (1, 1, 1, "10007000002", year)]
        )
    (new_part,) = (part for part in version.parts if part.written_in > 0)
    assert version.within({new_part.bucket}).parts == {new_part}
    assert_same_rows(version.table("surveys"), [*SURVEYS[:6], survey, *SURVEYS[7:]])


def test_diff_counts_duplicates_and_ignores_lineage_columns(city):
    first = city.open()
    second = replace_block_7(
        city, tax_bills=[(1, 1, 1, 7.0, 1, NAN, None)], surveys=[SURVEYS[6]]
    )
    assert_same_rows(
        second.changes_since(first).select("source_table", "TaxBal", "gained"),
        [("tax_bills", NAN, -2)],
    )
    with pytest.raises(ValueError, match="outside the sub-blocks"):
        replace_block_7(city, surveys=SURVEYS)
    assert city.version() == 1


def test_create_scans_input_twice_and_first_update_scans_no_bucket(spark, tmp_path):
    make_tables(spark, surveys=SURVEYS * 50)["surveys"].write.parquet(
        source := str(tmp_path / "surveys")
    )
    city = CityStore(spark, str(tmp_path / "store"))
    surveys = spark.read.parquet(source)
    n_rows = len(SURVEYS) * 50
    assert (
        measure_rows_read(spark, lambda: city.create({"surveys": surveys})) // n_rows
        == 2
    )
    assert measure_rows_read(spark, lambda: replace_block_7(city, surveys=[])) < min(
        city.open(0).bucket_sizes().values()
    )
    assert_same_rows(city.open().table("surveys"), (SURVEYS[:6] + SURVEYS[7:]) * 50)


@pytest.mark.parametrize("reopened", [False, True])
def test_detects_noop_updates_with_duplicates_and_nulls_with_or_without_initial_digests(
    spark, city, reopened
):
    city = CityStore(spark, city.folder) if reopened else city
    unchanged = {"surveys": [SURVEYS[6]], "tax_bills": BILLS[:3]}
    fewer_bills = unchanged | {"tax_bills": BILLS[:2]}
    assert [
        replace_block_7(city, **records).number
        for records in (unchanged, fewer_bills, fewer_bills)
    ] == [0, 1, 1]
    assert city.roll_back(0).number == replace_block_7(city, **unchanged).number == 2
    assert city.faulty_parts() == []


def test_history_counts_shared_parts_once_and_rollback_adds_no_reads(spark, city):
    first = city.open()
    for year in (2019, 2020):
        last = replace_block_7(city, surveys=[(1, 1, 1, "10007000002", year)])
    (bucket,) = {part.bucket for part in last.parts - first.parts}
    n_read = measure_rows_read(spark, version_history(city).collect)
    # One scan counts the rows. Update 1 is diffed against its bucket, and update 2 against update 1's single record.
    assert n_read == last.bucket_sizes().total() + (
        1 + first.bucket_sizes()[bucket]
    ) + (1 + 1)
    city.roll_back(1)
    assert measure_rows_read(spark, version_history(city).collect) == n_read


@pytest.mark.parametrize("per_pass", [2, 8])
def test_history_counts_nulls_and_duplicates_across_rewrites_and_rollbacks(
    city, monkeypatch, per_pass
):
    monkeypatch.setattr(versions, "_VERSIONS_PER_PASS", per_pass)
    monkeypatch.setattr(store, "MAX_WRITES_PER_BUCKET", 2)
    replace_block_7(
        city, surveys=[(1, 1, 1, "10007000002", None)] * 2, tax_bills=BILLS[:1]
    )
    replace_block_7(city, tax_bills=BILLS[:2])
    city.compact(3)
    city.roll_back(1)
    expected = {
        "surveys": [(101, 101, 0), (102, 2, 1), (100, 0, 2), (100, 0, 0), (102, 2, 0)],
        "tax_bills": [(4, 4, 0), (2, 0, 2), (3, 1, 0), (3, 0, 0), (2, 0, 1)],
    }
    counts = {name: expected.get(name, [(0, 0, 0)] * 5) for name in PARCEL_TABLES}
    assert_same_rows(
        version_history(city),
        [(n, name, *row) for name in counts for n, row in enumerate(counts[name])],
    )


def test_history_of_empty_store_is_all_zeros(spark, tmp_path):
    city = CityStore(spark, str(tmp_path))
    city.create(make_tables(spark, surveys=[]))
    assert_same_rows(
        version_history(city), [(0, name, 0, 0, 0) for name in PARCEL_TABLES]
    )
    city.roll_back(0)
    assert_same_rows(
        version_history(city),
        [(n, name, 0, 0, 0) for name in PARCEL_TABLES for n in (0, 1)],
    )


def test_expire_releases_unreferenced_parts_but_does_not_delete_those_of_earlier_runs(
    spark, city, monkeypatch
):
    monkeypatch.setattr(store, "MAX_WRITES_PER_BUCKET", 1)
    first = city.open()
    second = replace_block_7(city, surveys=[(1, 1, 1, "10007000002", 2019)])
    later_run = CityStore(spark, city.folder)
    replace_block_7(later_run, surveys=[(2, 2, 1, "10007000003", 2019)])
    later_run.roll_back(1)
    with pytest.raises(ValueError, match="current version"):
        later_run.expire([3])
    assert (
        set(later_run.expire([0, 1, 2]))
        == set(map(first.folder_of, first.parts - second.parts))
        != set()
    )
    assert list_part_folders(city) == set(
        map(first.folder_of, first.parts | second.parts)
    )
    assert city.expire([]) == [] and list_part_folders(city) == set(
        map(first.folder_of, second.parts)
    )
    assert city.versions() == [3] and city.tables()["surveys"].count() == len(SURVEYS)
    with pytest.raises(FileNotFoundError, match="not 0"):
        city.open(0)


def test_compaction_preserves_records_and_missing_parts_are_detected(city):
    first, second = city.open(), city.compact(3)
    assert {part.bucket for part in second.parts} == {0, 1, 2}
    assert_same_rows(second.records(), first.records())
    missing_part, emptied_part, *_ = sorted(second.parts)
    shutil.rmtree(second.folder_of(missing_part))
    next(Path(second.folder_of(emptied_part)).glob("part-*")).unlink()
    assert city.faulty_parts() == [missing_part, emptied_part]
    assert city.roll_back(0).n_buckets == 8 and city.faulty_parts() == []


def test_large_table_is_written_without_columns_of_other_tables(
    spark, city, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "WRITE_ROWS", 50)
    large_store = CityStore(spark, str(tmp_path / "large"))
    version = large_store.create(
        make_tables(spark, surveys=SURVEYS, tax_bills=BILLS), n_buckets=8
    )
    files = list(Path(large_store.folder).glob("data/*/part=surveys-*/part-*"))
    assert len(files) == 8 and not any(
        "TaxBal" in pq.read_schema(file).names for file in files
    )
    assert_same_rows(version.records(), city.open().records())
    checksum = (
        version.records()
        .selectExpr(f"sum(CAST({store._ROW_HASH} AS decimal(20, 0)))")
        .first()[0]
    )
    assert (
        sum(part.checksum for part in version.parts) == checksum
        and large_store.faulty_parts() == []
    )

    updated = replace_block_7(
        large_store, surveys=[(1, 1, 60 - n, "10007000002", 2019) for n in range(60)]
    )
    (new_part,) = updated.parts - version.parts
    assert pq.read_table(updated.folder_of(new_part))["record_no"].to_pylist() == list(
        range(1, 61)
    )


def test_large_table_omits_lineage_columns_only_if_all_null(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "WRITE_ROWS", 2)
    bills = [*BILLS, (None, 5, None, 9.0, 1, 5.0, 2018)]
    large_store = CityStore(spark, str(tmp_path))
    version = large_store.create(make_tables(spark, surveys=SURVEYS, tax_bills=bills))
    files = list(tmp_path.glob("data/*/part=surveys-*/part-*"))
    assert files and not any("file_id" in pq.read_schema(file).names for file in files)
    assert_same_rows(version.table("surveys"), SURVEYS)
    assert_same_rows(version.table("tax_bills"), bills)
    replace_block_7(
        large_store, surveys=[(1, 1, n, "10007000002", 2019) for n in range(3)]
    )
    assert large_store.faulty_parts() == []


def test_bucket_count_is_balanced_across_cores():
    assert [
        store._bucket_count(n_rows, 12)
        for n_rows in (0, 800_000, 8_000_000, 80_000_000)
    ] == [4, 4, 12, 24]


def test_version_is_published_only_once(spark, tmp_path):
    storage.write_text_atomic(spark, f"{tmp_path}/v1.json", "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomic(spark, f"{tmp_path}/v1.json", "second")
    assert (tmp_path / "v1.json").read_text() == "first"


def test_empty_city_can_be_stored(spark, empty):
    assert stored_estimate(spark, empty).collect() == []
