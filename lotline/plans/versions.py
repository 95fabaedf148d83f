"""Version history of the city store: apply updates, then diff, roll back and expire versions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.functions.lookups import array_literal
from lotline.operators.frames import named_columns, union_by_name
from lotline.operators.keyed import with_row_number
from lotline.plans.districts import (
    DistrictUpdate,
    open_or_init_city_store,
    write_stored_estimate,
)
from lotline.plans.refresh import load_snapshot
from lotline.policy import AS_OF_2019, Policy
from lotline.session import map_concurrently
from lotline.sinks.files import is_write_complete, write_parquet
from lotline.sources.store import CityStore
from lotline.sources.tables import Source, read_table
from lotline.sources.versions import PARCEL_TABLES, Version, read_version_records

log = logging.getLogger(__name__)

# Each version in a scan of the store adds a column, so long histories are counted in batches.
_VERSIONS_PER_PASS = 8


def store_versions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_updates: int = 3,
    roll_back_to: int = 2,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Apply the deliveries in several updates, roll back to one of them, and report what each version changed.

    Version 0 of ``output/store`` holds the source tables. Complete deliveries are split evenly, in order, into
    ``n_updates`` batches, each committed as a version; the rollback creates the final version. ``version_history`` is
    written to ``output/history``. All earlier versions are then expired, and the estimate is written from the final one.

    An interrupted run resumes from its last version. Raises ``FileExistsError`` if ``output`` was started with
    different files or settings.
    """
    if not 0 <= roll_back_to <= n_updates:
        raise ValueError(f"the rollback must go to a version from 0 to {n_updates}")
    output = output or storage.new_folder_path(spark, "versions")
    snapshot = load_snapshot(
        spark, source, f"{output}/snapshot", passphrase, reuse=True
    )
    store = open_or_init_city_store(spark, source, output)
    districts = read_table(spark, source, "districts")
    run_signature = (
        f"{n_updates} updates, back to {roll_back_to}, from {snapshot.fingerprint()}"
    )
    if store.version() == 0:
        storage.write_note(spark, f"{output}/_PLAN", run_signature)
    elif storage.read_text_file(spark, f"{output}/_PLAN") != run_signature:
        raise FileExistsError(
            f"{output} holds versions that were made from other files or settings"
        )

    ranked = with_row_number(
        snapshot.complete_deliveries(), [], ["delivery_id"], "rank", "total"
    )
    updates = ranked.selectExpr(
        "delivery_id", f"1 + {n_updates:d} * (rank - 1) div total AS number"
    )
    updates = storage.materialize(updates, "updates")
    for update_no in range(store.version() + 1, n_updates + 1):
        update = DistrictUpdate(
            snapshot,
            updates.where(f"number = {update_no}").select("delivery_id"),
            districts,
        )
        update.apply(store, f"update {update_no} of {n_updates}", allow_empty=True)
    if store.version() == n_updates:
        store.roll_back(roll_back_to)
    if not is_write_complete(spark, f"{output}/history"):
        write_parquet(version_history(store), f"{output}/history")
    if unused_parts := store.expire(range(n_updates + 1)):
        log.warning(
            "%d parts of earlier runs are unused; they are listed in %s/unused.txt",
            len(unused_parts),
            store.folder,
        )
    write_stored_estimate(store.open(), policy, f"{output}/vacancy_estimate")
    return spark.read.parquet(f"{output}/history")


def stored_estimate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    version: int | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Compute the estimate from a retained version of the city store, joining its co-located tables without a shuffle.

    The store is ``output/store``, as maintained by ``district_replace``; if missing, it is initialized from the source
    tables. ``version`` defaults to the current version. The CSV files are written to ``output/vacancy_estimate``.
    """
    output = output or storage.new_folder_path(spark, "districts")
    store = open_or_init_city_store(spark, source, output)
    return write_stored_estimate(
        store.open(version), policy, f"{output}/vacancy_estimate"
    )


def version_history(store: CityStore) -> DataFrame:
    """Return the row count and the rows added and removed for each retained version and parcel table.

    Changes are relative to the previous retained version and include duplicates. All rows of the oldest count as added.
    """
    version_nos = store.versions()
    versions = {version_no: store.open(version_no) for version_no in version_nos}
    previous_version_nos = dict(zip(version_nos[1:], version_nos))

    def diff_with_previous(version_no: int) -> DataFrame:
        changes = versions[version_no].changes_since(
            versions[previous_version_nos[version_no]]
        )
        return changes.selectExpr(
            f"{version_no} AS version_no", "source_table", "gained"
        )

    row_counts = union_by_name(
        map(_count_table_rows, batched(versions.values(), _VERSIONS_PER_PASS))
    )
    row_counts = row_counts.selectExpr(
        "*", f"if(version_no = {version_nos[0]}, held, 0) AS gained"
    )
    combined = union_by_name(
        [
            row_counts,
            *map_concurrently(
                store.spark, diff_with_previous, previous_version_nos
            ).values(),
        ]
    )
    aggs = named_columns(
        n_rows="sum(held)",
        n_added="sum(greatest(gained, 0))",
        n_removed="sum(greatest(-gained, 0))",
    )
    return (
        combined.where(combined["source_table"].isin(*PARCEL_TABLES))
        .groupBy("version_no", "source_table")
        .agg(*aggs)
    )


def _count_table_rows(versions: Iterable[Version]) -> DataFrame:
    """Return the row count (``held``) per ``version_no`` and ``source_table``, scanning the versions' parts once."""
    versions_by_column = {f"held_{version.number}": version for version in versions}
    records = read_version_records(versions_by_column).select(
        "source_table", *versions_by_column
    )
    placeholder_rows = records.sparkSession.sql(
        f"SELECT explode({array_literal(PARCEL_TABLES)}) AS source_table"
    )
    aggs = named_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in versions_by_column}
    )
    stack_args = ", ".join(
        f"{version.number}, {name}" for name, version in versions_by_column.items()
    )
    row_counts = (
        union_by_name([placeholder_rows, records]).groupBy("source_table").agg(*aggs)
    )
    return row_counts.selectExpr(
        "source_table",
        f"stack({len(versions_by_column)}, {stack_args}) AS (version_no, held)",
    )
