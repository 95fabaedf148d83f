"""Change feed and audit trail of the estimate, for downstream systems and for owners who dispute a status."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from lotline import storage
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.operators.keyed import skew_safe_join
from lotline.plans.districts import (
    STORED_ESTIMATE_COLUMNS,
    DistrictUpdate,
    open_estimate_view,
    open_or_init_city_store,
    open_city_store,
)
from lotline.plans.refresh import load_snapshot
from lotline.policy import AS_OF_2019, Policy
from lotline.session import run_concurrently
from lotline.sources.tables import Source, read_table
from lotline.sources.versions import (
    CODES_TABLE,
    COMPARED_COLUMNS,
    Version,
    place_from_handle,
    record_handle,
)

_LINEAGE_SCHEMA = (
    "version_no int, Handle string, source_table string, record string, gained bigint"
)


def estimate_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: int | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Apply the complete deliveries to the city store and return the changes to the estimate after version ``since``.

    The store is ``output/store``, as maintained by ``district_replace``. Only the first run with a policy computes the
    whole city; later runs read just the buckets affected by the deliveries. The change feed starts at the first version
    computed, which is also the default for ``since``.

    Returns one row per version and handle that ``entered`` or ``left`` the estimate, was ``relabelled``, or was
    ``revised`` (only its evidence or listing count changed). The last two kinds populate ``changed_columns``.
    """
    output = output or storage.new_folder_path(spark, "districts")
    store = open_city_store(spark, output)
    estimate_view = open_estimate_view(store, policy)
    _, landed_snapshot = run_concurrently(
        spark,
        lambda: estimate_view.refresh(
            open_or_init_city_store(spark, source, output).open()
        ),
        lambda: load_snapshot(
            spark, source, f"{output}/snapshot", passphrase, reuse=True
        ),
    )
    update = DistrictUpdate(
        landed_snapshot,
        landed_snapshot.complete_deliveries(),
        read_table(spark, source, "districts"),
    )
    estimate_view.refresh(
        update.apply(store, f"deliveries in {landed_snapshot.fingerprint().strip()}")
    )

    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in STORED_ESTIMATE_COLUMNS
    )
    change_kind_expr = """CASE WHEN old IS NULL THEN 'entered' WHEN new IS NULL THEN 'left'
        WHEN old.VacStatus <> new.VacStatus THEN 'relabelled' ELSE 'revised' END"""
    return estimate_view.changes(since).select(
        "version_no",
        "Handle",
        *named_columns(
            change_kind=change_kind_expr,
            old_status="old.VacStatus",
            new_status="new.VacStatus",
        ),
        *named_columns(
            changed_columns=f"if(old IS NULL OR new IS NULL, NULL, array_compact(array({diff_exprs})))"
        ),
    )


def estimate_audit_trail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: int | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Run ``estimate_changes`` and trace each status change to the source records that were inserted or deleted.

    Each row has the ``record`` as JSON, its ``source_table``, and the net number of copies ``gained`` (negative if lost).
    A changed service code is listed for the parcels billed under it. The store versions before and after a change
    must both be retained; otherwise the change has a single row with a null record.
    """
    output = output or storage.new_folder_path(spark, "districts")
    changes = estimate_changes(spark, source, output, since, passphrase, policy).where(
        "change_kind <> 'revised'"
    )
    store = open_city_store(spark, output)
    retained_versions = set(store.versions())
    version_pairs = pairwise(open_estimate_view(store, policy).versions())
    traceable_pairs = [
        pair
        for pair in version_pairs
        if pair[1] > (since or 0) and retained_versions >= {*pair}
    ]
    lineage = union_by_name(
        [
            empty_dataframe(spark, _LINEAGE_SCHEMA),
            *(
                _build_change_lineage(*map(store.open, pair), changes)
                for pair in traceable_pairs
            ),
        ]
    )
    return skew_safe_join(
        changes.drop("changed_columns"), lineage, ["version_no", "Handle"], "left"
    ).select(
        "version_no",
        "Handle",
        "change_kind",
        "old_status",
        "new_status",
        "source_table",
        "record",
        "gained",
    )


def _build_change_lineage(
    previous_version: Version, version: Version, changes: DataFrame
) -> DataFrame:
    """Return the records that differ between two versions, each paired with the handles it affects.

    Most parcels in a replaced sub-block keep their status, so both versions are first filtered to those in ``changes``.
    """
    changed_parcels = changes.where(col("version_no") == version.number).select(
        place_from_handle(col("Handle")), "Handle"
    )
    previous_version = previous_version.at(changed_parcels)
    version = version.at(changed_parcels)
    record_json = to_json(struct(*COMPARED_COLUMNS)).alias("record")
    changed_records = version.changes_since(previous_version).select(
        record_handle(), "source_table", record_json, "gained", "ServiceType"
    )
    changed_records = storage.materialize(changed_records, "changed-records")
    is_service_code = col("source_table") == CODES_TABLE
    changed_codes = (
        changed_records.where(is_service_code)
        .drop("Handle")
        .withColumnRenamed("ServiceType", "ServType")
    )
    billed_handles = (
        version.table("services")
        .select("Handle", "ServType")
        .join(changed_codes, "ServType", "left_semi")
        .distinct()
    )
    lineage = union_by_name(
        [
            changed_records.where(~is_service_code),
            skew_safe_join(billed_handles, changed_codes, "ServType"),
        ]
    )
    return lineage.selectExpr(
        f"{version.number:d} AS version_no",
        "Handle",
        "source_table",
        "record",
        "gained",
    )
