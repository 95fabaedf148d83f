"""Test that each stream matches its batch result, regardless of micro-batch boundaries and interruptions."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline.policy import Policy
from lotline.sinks.tables import AppendOnlyTable, VersionedTable
from lotline.sources.extracts import DELIVERY_FILES, EXTRACTS
from lotline.sources.tables import SCHEMAS, SchemaError
from lotline.streaming import deliveries
from lotline.streaming.alerts import stream_board_up_alerts
from lotline.streaming.ledger import (
    stream_monthly_services,
    stream_service_counts,
    stream_service_ledger,
)
from lotline.streaming.status import stream_vacancy_status
from tests.support import by_hand
from tests.support.city import SERVICE_CODES, write_rows, write_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    load_duckdb,
    run_reference_sql,
)
from tests.support.deliveries import make_zip_file
from tests.support.stops import stopped_after

# Each entry: the job, its reference SQL, its streamed tables, and the write after which a failure is injected.
STREAMS = [
    (
        stream_service_ledger,
        "service_ledger",
        ["services"],
        (AppendOnlyTable, "append"),
    ),
    (stream_service_counts, "service_counts", ["services"], (VersionedTable, "upsert")),
    (
        stream_monthly_services,
        "monthly_services",
        ["services"],
        (VersionedTable, "replace"),
    ),
    (
        stream_board_up_alerts,
        "board_up_alerts",
        ["services", "permits"],
        (AppendOnlyTable, "append"),
    ),
    (
        stream_vacancy_status,
        "vacancy_status",
        ["surveys", "tax_bills", "permits", "services"],
        (VersionedTable, "upsert"),
    ),
]


class IncrementalSource:
    """A copy of the source tables in which the ``streamed`` tables arrive in three randomly split parts."""

    def __init__(self, source: str, folder: Path, streamed: list[str]) -> None:
        self.folder, self.streamed = str(folder), {}
        folder.mkdir()
        for name in SCHEMAS:
            table = pq.read_table(f"{source}/{name}.parquet")
            if name in streamed:
                self.streamed[name] = table.take(
                    random.Random(3).sample(range(len(table)), len(table))
                )
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(table, folder / f"{name}.parquet")

    def deliver(self, *parts: int) -> None:
        for part in parts:
            for name, table in self.streamed.items():
                rows = table.take(list(range(part, len(table), 3)))
                pq.write_table(rows, f"{self.folder}/{name}.parquet/{part}.parquet")


@pytest.mark.parametrize(("job", "definition"), [stream[:2] for stream in STREAMS])
def test_tables_stored_as_single_files(spark, sample, job, definition):
    assert_matches_reference_sql(job(spark, sample), sample, definition)


@pytest.mark.parametrize(("job", "definition", "streamed", "write"), STREAMS)
def test_resumes_after_failure(spark, odd, tmp_path, job, definition, streamed, write):
    source = IncrementalSource(odd, tmp_path / "input", streamed)
    output = str(tmp_path / "output")
    source.deliver(0, 1)
    with stopped_after(*write, when=lambda table, df, batch_id: batch_id == 1):
        job(spark, source.folder, output, files_per_batch=1)
    source.deliver(2)
    assert run_reference_sql(odd, definition)
    assert_matches_reference_sql(
        job(spark, source.folder, output, files_per_batch=1), odd, definition
    )
    assert_matches_reference_sql(
        job(spark, source.folder, output, files_per_batch=1), odd, definition
    )


def test_status_stream_initializes_from_static_tables_and_rejects_policy_change(
    spark, odd, tmp_path
):
    streamed = ["surveys", "tax_bills", "permits", "services"]
    empty_source = IncrementalSource(odd, tmp_path / "input", streamed)
    expected = run_reference_sql(
        odd, "vacancy_status", *(f"DELETE FROM {name}" for name in streamed)
    )
    assert_same_rows(
        stream_vacancy_status(spark, empty_source.folder, str(tmp_path)), expected
    )
    with pytest.raises(ValueError, match="use a new output folder"):
        stream_vacancy_status(
            spark, empty_source.folder, str(tmp_path), policy=Policy(as_of_year=2020)
        )


def test_alerts_at_two_year_window_boundaries(spark, tmp_path):
    permitted_at = datetime(2015, 3, 13, 2, 30)
    microsecond = timedelta(microseconds=1)
    delays = [
        -microsecond,
        timedelta(0),
        microsecond,
        timedelta(730),
        timedelta(730) + microsecond,
    ]
    tables = {
        "permits": [
            ("occupancy", "home", None, None, f"{permitted_at:%m/%d/%Y %H:%M:%S}")
        ],
        "services": [
            (service_id, "home", 2, permitted_at + delay)
            for service_id, delay in enumerate(delays)
        ],
        "service_codes": SERVICE_CODES,
    }
    alerts = stream_board_up_alerts(spark, write_tables(tmp_path, tables))
    assert_same_rows(alerts.select("service_id", "days_after"), [(2, 0), (3, 730)])


def test_stream_rejects_missing_table_or_column(spark, odd, tmp_path):
    with pytest.raises(SchemaError, match="table services is missing"):
        stream_monthly_services(spark, str(tmp_path))
    spark.read.parquet(f"{odd}/services.parquet").drop("amount").write.parquet(
        f"{tmp_path}/services.parquet"
    )
    with pytest.raises(SchemaError, match="column amount is missing"):
        stream_monthly_services(spark, str(tmp_path))


def test_late_and_undated_records_are_quarantined(spark, odd, tmp_path):
    stream_monthly_services(spark, odd, str(tmp_path))
    expected = load_duckdb(odd).sql("""
        SELECT DISTINCT service_id, remark, if(serviced_at IS NULL, 'undated', 'late') FROM services
        WHERE (posted_at <= serviced_at + INTERVAL 30 DAY) IS NOT TRUE
        """)
    irregular_df = spark.read.parquet(f"{tmp_path}/irregular_services")
    assert_same_rows(
        irregular_df.select("service_id", "remark", "timing"), expected.fetchall()
    )


def reference_progress(spark, folder: str) -> list[tuple]:
    progress = []
    for delivery_id, tables in by_hand.load_delivery_tables(spark, folder).items():
        files = [
            file
            for file in by_hand.landed(spark, folder)
            if file["delivery_id"] == delivery_id
        ]
        verdicts = [file["verdict"] for file in files]
        valid_files = [file for file in files if file["verdict"] != "damaged"]
        times = [
            [file["landed_at"] for file in valid_files if file["file_name"] == name]
            for name in DELIVERY_FILES
        ]
        counts = len(files), verdicts.count("damaged"), verdicts.count("superseded")
        ready_at = max(map(min, times)) if all(times) else None
        progress.append(
            (delivery_id, *counts, all(times), ready_at, sum(map(len, tables.values())))
        )
    return progress


def test_landed_files_in_one_batch(spark, larger_sample):
    assert_same_rows(
        deliveries.stream_landed_files(spark, larger_sample),
        reference_progress(spark, larger_sample),
    )


def test_landed_files_out_of_order_with_restart(spark, odd, tmp_path):
    source = IncrementalSource(odd, tmp_path / "input", ["landed_files"])
    output = str(tmp_path / "output")
    source.deliver(0, 1)
    with stopped_after(
        deliveries,
        "write_parquet",
        when=lambda df, folder: folder.endswith("files/batch_id=1"),
    ):
        deliveries.stream_landed_files(spark, source.folder, output, files_per_batch=1)
    source.deliver(2)
    progress = deliveries.stream_landed_files(
        spark, source.folder, output, files_per_batch=1
    )
    assert_same_rows(progress, reference_progress(spark, odd))

    reference_tables = by_hand.load_delivery_tables(spark, odd)
    for name, table in deliveries.read_delivered_tables(spark, output).items():
        expected = [
            (delivery_id, *row)
            for delivery_id, tables in reference_tables.items()
            for row in tables.get(name, [])
        ]
        parquet_df = spark.read.parquet(f"{output}/delivered/{name}")
        for df in (table, parquet_df):
            assert_same_rows(
                df.select("delivery_id", *EXTRACTS[name].columns), expected
            )
    damaged_ids = [
        (file["file_id"],)
        for file in by_hand.landed(spark, odd)
        if file["verdict"] == "damaged"
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/delivered/quarantine").select("file_id"),
        damaged_ids,
    )


def test_newer_file_overwrites_stored_records_and_clears_omitted_tables(
    spark, tmp_path
):
    def ingest_file(file_id: int, *members: tuple[str, bytes]) -> None:
        row = (
            file_id,
            1,
            "inspections.zip",
            datetime(2019, 1, 1),
            make_zip_file(*members),
        )
        write_rows(
            tmp_path / "landed_files.parquet" / f"{file_id}.parquet",
            "landed_files",
            [row],
        )
        deliveries.stream_landed_files(spark, str(tmp_path), f"{tmp_path}/out")

    condemnations = "condemnations.csv", b"Handle,Status,InspectType\nold,,\n"
    ingest_file(2, ("surveys.csv", b"Handle,SurveyYear\nold,1\n"), condemnations)
    with stopped_after(deliveries, "replace_partitions"):
        ingest_file(3, ("surveys.csv", b"Handle,SurveyYear\nnew,2\n"))
    ingest_file(1, ("surveys.csv", b"Handle,SurveyYear\noldest,0\n"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/delivered/surveys").select("Handle"),
        [("new",)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/delivered/condemnations").isEmpty()


def test_deliveries_share_partitions_and_survive_interrupted_overwrite(spark, tmp_path):
    def ingest_files(revision: int, delivery_ids: range) -> None:
        # The survey records are synthetic.
        payload = make_zip_file(
            ("surveys.csv", b"Handle,SurveyYear\na,%d\n" % revision)
        )
        rows = [
            (100 * revision + n, n, "inspections.zip", datetime(2019, 1, 1), payload)
            for n in delivery_ids
        ]
        write_rows(
            tmp_path / "landed_files.parquet" / f"{revision}.parquet",
            "landed_files",
            rows,
        )
        deliveries.stream_landed_files(spark, str(tmp_path), f"{tmp_path}/out")

    ingest_files(1, range(40))
    partitions = list(tmp_path.glob("out/delivered/surveys/*=*"))
    assert len(partitions) <= 8
    with stopped_after(
        deliveries.storage, "write_note", when=lambda _, path, text: "/surveys/" in path
    ):
        ingest_files(2, range(1))
    # Simulate a failure between deleting the old partition and moving the new one into place.
    shutil.rmtree(
        next(
            part
            for part in partitions
            if 0 in pq.read_table(part)["delivery_id"].to_pylist()
        )
    )
    deliveries.stream_landed_files(spark, str(tmp_path), f"{tmp_path}/out")
    surveys = deliveries.read_delivered_tables(spark, f"{tmp_path}/out")["surveys"]
    assert_same_rows(
        surveys.select("delivery_id", "SurveyYear"),
        [(0, 2), *((n, 1) for n in range(1, 40))],
    )
