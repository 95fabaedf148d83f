"""Apply deliveries as full exports of their districts and report the resulting changes.

The ``districts`` table lists the sub-blocks that each delivery covers. A stored record that belongs to a
covered sub-block but is missing from the delivery is therefore treated as deleted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from lotline import storage
from lotline.functions.keys import format_block, extract_block_key
from lotline.functions.lookups import array_literal, literal
from lotline.functions.rules import IS_VACANT, first_matching_rule, vacancy_status
from lotline.functions.text import matches, strip_padding
from lotline.operators.edges import EDGE_COLUMNS, undirected_edges
from lotline.operators.frames import (
    with_columns_no_pushdown,
    named_columns,
    union_by_name,
    with_blank_row,
)
from lotline.operators.keyed import skew_safe_join
from lotline.plans.estimate import ESTIMATE_COLUMNS, vacant_listings
from lotline.plans.features import (
    ALL_TABLES,
    FEATURES,
    build_handle_features,
    build_labelled_handles,
)
from lotline.plans.records import handle_column
from lotline.plans.refresh import load_snapshot
from lotline.policy import AS_OF_2019, EXCLUDED, Policy
from lotline.session import map_concurrently, run_concurrently
from lotline.sinks.files import write_csv, write_parquet
from lotline.sources.extracts import (
    EXTRACTS,
    OFFICE_COLUMNS,
    OFFICE_KINDS,
    read_delivered_outlines,
    parse_table,
    latest_valid_copies,
)
from lotline.sources.snapshot import Snapshot, as_office_tables
from lotline.sources.store import BUCKET_ROWS, CityStore
from lotline.sources.tables import Source, Tables, read_table, read_tables
from lotline.sources.versions import (
    CODES_TABLE,
    PARCEL_TABLES,
    Version,
    union_as_records,
    extract_table,
    place_join_condition,
    read_version_records,
)
from lotline.sources.views import HandleView

# Each bucket is joined in a single task. Above this many records, the extra parallelism is worth a shuffle.
LINKED_BUCKET_ROWS = 50 * BUCKET_ROWS

# Columns persisted in the store for each vacant handle.
STORED_ESTIMATE_COLUMNS = {
    name: data_type for name, data_type in ESTIMATE_COLUMNS.items() if name != "Handle"
} | {"n_listed": "bigint"}


def open_city_store(spark: SparkSession, output: str) -> CityStore:
    """Open the store maintained by ``district_replace``."""
    return CityStore(spark, f"{output}/store")


def open_or_init_city_store(
    spark: SparkSession, source: Source, output: str
) -> CityStore:
    """Open the city store, initializing version 0 from the offices' tables if it has no version yet."""
    store = open_city_store(spark, output)
    if store.version() is None:
        store.create(_to_delivery_schema(read_tables(spark, source, *ALL_TABLES)))
    return store


class DistrictUpdate:
    """An update from some of a snapshot's complete deliveries. A sub-block's ``owner`` is the latest one covering it.

    Each snapshot table is joined to its owners before the union, so rows need not carry the columns of all 14 tables.
    """

    def __init__(self, snapshot: Snapshot, deliveries: DataFrame, districts: DataFrame):
        covered_sub_blocks = _delivered_sub_blocks(districts).join(
            deliveries, "delivery_id", "left_semi"
        )
        covered_sub_blocks = covered_sub_blocks.where(
            matches(col("sub_block"), "[0-9]{6}")
        )
        self.owners = storage.materialize(
            covered_sub_blocks.groupBy("sub_block").agg(
                *named_columns(owner="max(delivery_id)")
            ),
            "owners",
        )
        self._landed = {
            name: self.with_owners(union_as_records({name: snapshot.table(name)}))
            for name in EXTRACTS
        }
        self._deliveries = deliveries

    def records(self, *table_names: str) -> DataFrame:
        """Union the delivered records of the given tables, each with the ``owner`` of its sub-block."""
        return union_by_name(self._landed[name] for name in table_names).join(
            self._deliveries, "delivery_id"
        )

    def with_owners(self, records: DataFrame) -> DataFrame:
        """Add ``owner`` with a broadcast join. Valid sub-blocks have six digits, so at most a million rows are broadcast."""
        return records.join(
            broadcast(self.owners), place_join_condition("sub_block"), "left"
        ).drop("sub_block")

    def apply(
        self, store: CityStore, commit_message: str, allow_empty: bool = False
    ) -> Version:
        """Overwrite each covered sub-block with its owner's records and upsert the delivered service codes."""
        stored_codes = union_as_records({CODES_TABLE: store.open().table(CODES_TABLE)})
        merged_codes = _latest_per_service_code(
            union_by_name([stored_codes, self.records(CODES_TABLE)])
        )
        # Without coalesce, Spark would infer a not-null filter and recompute every record's place to evaluate it.
        owned_records = union_by_name(
            self._landed[name] for name in PARCEL_TABLES
        ).where("coalesce(owner = delivery_id, false)")
        records = union_by_name(
            [owned_records, storage.materialize(merged_codes, "codes")]
        )
        return store.replace_places(
            self.owners.select("sub_block"), records, commit_message, allow_empty
        )


def label_stored_handles(
    table_groups: Sequence[Tables], service_codes: DataFrame, policy: Policy
) -> DataFrame:
    """Run ``build_labelled_handles`` on each table group from ``Version.bucketed``, using the version's service codes."""
    # No deduplication needed: the store already has one description per code.
    code_lookup = {
        CODES_TABLE: service_codes.selectExpr(
            "ServiceType AS service_type", "Descr AS descr"
        )
    }
    office_table_groups = (
        {**as_office_tables({**tables, CODES_TABLE: service_codes}), **code_lookup}
        for tables in table_groups
    )
    return union_by_name(
        build_labelled_handles(tables, policy) for tables in office_table_groups
    )


def open_estimate_view(store: CityStore, policy: Policy = AS_OF_2019) -> HandleView:
    """Open the store's incrementally refreshed view of vacant handles. Each policy has its own view."""

    @contextmanager
    def compute_vacant_handles(version: Version) -> Iterator[DataFrame]:
        with version.bucketed(LINKED_BUCKET_ROWS) as table_groups:
            yield label_stored_handles(
                table_groups, version.table(CODES_TABLE), policy
            ).where(IS_VACANT)

    digest = hashlib.sha256(
        repr((policy, STORED_ESTIMATE_COLUMNS)).encode()
    ).hexdigest()[:16]
    return HandleView(
        store, f"estimate-{digest}", STORED_ESTIMATE_COLUMNS, compute_vacant_handles
    )


def write_stored_estimate(version: Version, policy: Policy, path: str) -> DataFrame:
    """Compute the estimate from a store version, write it to ``path`` as CSV and return it."""
    with version.bucketed(LINKED_BUCKET_ROWS) as table_groups:
        estimate = storage.checkpoint(
            vacant_listings(
                label_stored_handles(table_groups, version.table(CODES_TABLE), policy)
            )
        )
    write_csv(estimate, path)
    return estimate


def district_replace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot: str | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Replace every office's records for the delivered districts and write the city-wide estimate.

    The first run initializes ``output/store`` from the offices' tables. A sub-block is owned by the latest complete
    delivery that covers it. Records outside their delivery's sub-blocks are quarantined in ``output/set_aside``. Returns
    the before, after and quarantined record counts per table and delivery, with a null delivery for the rest of the city.

    Only changed sub-blocks are written, as a new version, and after the first run only those are recomputed.
    The update is idempotent: reapplying the same deliveries writes nothing to the store.
    """
    output = output or storage.new_folder_path(spark, "districts")
    districts = read_table(spark, source, "districts")
    store, landed_snapshot = run_concurrently(
        spark,
        lambda: open_or_init_city_store(spark, source, output),
        lambda: load_snapshot(
            spark, source, snapshot or f"{output}/snapshot", passphrase, reuse=True
        ),
    )
    deliveries = landed_snapshot.complete_deliveries()
    update = DistrictUpdate(landed_snapshot, deliveries, districts)

    def quarantine_records() -> DataFrame:
        quarantined = (
            update.records(*PARCEL_TABLES)
            .where("NOT owner <=> delivery_id")
            .drop("place", "owner")
        )
        # Each task writes records of only one table, so readers can skip the other tables' files.
        quarantined = storage.materialize(quarantined, "strays")

        def write_table(name: str) -> None:
            write_parquet(
                extract_table(quarantined.where(col("source_table") == name), name),
                f"{output}/set_aside/{name}",
            )

        map_concurrently(spark, write_table, PARCEL_TABLES)
        return quarantined

    old_version = store.open()
    commit_message = f"deliveries in {landed_snapshot.fingerprint().strip()}"
    new_version, quarantined = run_concurrently(
        spark, lambda: update.apply(store, commit_message), quarantine_records
    )
    estimate_view = open_estimate_view(store, policy)
    estimate_view.refresh(new_version)
    write_csv(vacant_listings(estimate_view.read()), f"{output}/vacancy_estimate")
    stored_counts = update.with_owners(
        read_version_records({"n_before": old_version, "n_after": new_version})
    )
    return _count_by_owner(
        deliveries,
        stored_counts.select("source_table", "owner", "n_before", "n_after"),
        quarantined.selectExpr(
            "source_table", "delivery_id AS owner", "1 AS n_set_aside"
        ),
    )


def delivery_parcel_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each delivered shapefile with the parcel list and return the ``added``, ``redrawn`` and ``retired`` parcels.

    A parcel is redrawn if its set of outline edges has changed, and retired if it lies in the delivery's
    district but is missing from the shapefile. A delivery without readable shapes retires no parcels.
    """
    archives = latest_valid_copies(read_table(spark, source, "landed_files"), "parcels")
    records = read_delivered_outlines(archives).join(
        parse_table(archives, "parcels"), ["file_id", "record_no"]
    )
    records = storage.materialize(
        records.selectExpr("delivery_id", "HANDLE AS Handle", "outline"), "delivered"
    )
    stored = (
        read_table(spark, source, "parcels")
        .selectExpr("handle AS Handle", "outline")
        .dropna(subset="Handle")
    )
    delivered = records.dropna(subset="Handle")
    parcel_key = ["delivery_id", "Handle"]

    stored_counts = stored.groupBy("Handle").agg(*named_columns(n_stored="count(*)"))
    delivered_counts = delivered.groupBy(*parcel_key).agg(
        *named_columns(n_delivered="count(*)")
    )
    joined_counts = delivered_counts.join(stored_counts, "Handle", "left")
    readable_deliveries = records.select("delivery_id").distinct()
    covered_sub_blocks = _delivered_sub_blocks(
        read_table(spark, source, "districts")
    ).join(readable_deliveries, "delivery_id")
    expected_parcels = stored_counts.withColumn(
        "sub_block", extract_block_key(col("Handle"))
    ).join(covered_sub_blocks, "sub_block")
    changes = {
        "added": joined_counts.where("n_stored IS NULL"),
        "redrawn": joined_counts.where("n_stored > 0").join(
            _find_outline_mismatches(delivered, stored), parcel_key, "left_semi"
        ),
        "retired": expected_parcels.join(delivered_counts, parcel_key, "left_anti"),
    }
    return union_by_name(
        df.withColumn("change_kind", lit(kind)) for kind, df in changes.items()
    ).selectExpr(
        *parcel_key,
        "change_kind",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_delivered, 0) AS n_delivered",
    )


def status_change_causes(
    spark: SparkSession,
    source: Source,
    snapshot: str | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Return the parcels whose status is changed by the complete deliveries, with the features behind each change.

    ``changed_fields`` lists the changed features that the rules reference. ``decisive_fields`` lists those
    whose old value alone would prevent the new status. Parks and rights of way have the status ``Excluded``.
    """
    stored_tables = read_tables(spark, source, *ALL_TABLES)
    landed_snapshot = load_snapshot(
        spark,
        source,
        snapshot or storage.new_folder_path(spark, "snapshot"),
        passphrase,
        reuse=True,
    )
    return explain_changes(
        build_handle_features(stored_tables, policy),
        build_handle_features(landed_snapshot.office_tables(), policy),
        policy,
    )


def explain_changes(
    old_features: DataFrame, new_features: DataFrame, policy: Policy
) -> DataFrame:
    """Compare two per-handle feature tables and return the rows described in ``status_change_causes``."""
    conditions = " ".join(["Rmv", *(rule.condition for rule in policy.rules)])
    rule_features = sorted(
        name for name in FEATURES if re.search(rf"(?i)\b{name}\b", conditions)
    )
    status_expr = f"if(Rmv, {literal(EXCLUDED)}, {vacancy_status(policy.rules)})"

    def label_features(features: DataFrame, side: str) -> DataFrame:
        label_exprs = {
            f"{side}_status": status_expr,
            f"{side}_rule": f"if(Rmv, NULL, {first_matching_rule(policy.rules)})",
        }
        return with_columns_no_pushdown(features, **label_exprs).select(
            "Handle", *label_exprs, struct(*rule_features).alias(side)
        )

    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in rule_features
    )
    counterfactual_columns = {
        name: expr(f"if(field = '{name}', old.{name}, new.{name})")
        for name in rule_features
    }
    return (
        label_features(old_features, "old")
        .join(label_features(new_features, "new"), "Handle")
        .where("old_status <> new_status")
        .withColumn("field", expr(f"explode(array_compact(array({diff_exprs})))"))
        .withColumns(counterfactual_columns)
        .withColumn("decisive", expr(f"if({status_expr} <> new_status, field, NULL)"))
        .groupBy("Handle", "old_status", "old_rule", "new_status", "new_rule")
        .agg(
            sort_array(collect_list("field")).alias("changed_fields"),
            sort_array(collect_list("decisive")).alias("decisive_fields"),
        )
    )


def _delivered_sub_blocks(districts: DataFrame) -> DataFrame:
    return districts.select(
        "delivery_id", format_block(col("city_block")).alias("sub_block")
    ).distinct()


def _to_delivery_schema(office_tables: Tables) -> dict[str, DataFrame]:
    """Conform the offices' tables to the delivery schema. ``row_no`` becomes ``record_no``; missing columns are null."""
    office_tables = {
        **office_tables,
        "maintained": office_tables["maintained"].withColumn(
            "handle", handle_column(office_tables["maintained"])
        ),
        "service_codes": office_tables["service_codes"].withColumn(
            "descr", strip_padding(col("descr"))
        ),
    }
    column_mapping = {"record_no": "row_no", **OFFICE_COLUMNS}
    tables = {}
    for name, extract in EXTRACTS.items():
        office_table_name, kind_column, kind = OFFICE_KINDS.get(
            name, (name, None, None)
        )
        df = (
            office_tables[office_table_name].where(col(kind_column) == kind)
            if kind
            else office_tables[office_table_name]
        )
        available_columns = {
            target_column: source_column
            for target_column, source_column in column_mapping.items()
            if source_column in df.columns
        }
        tables[name] = df.selectExpr(
            *(
                f"CAST({available_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in StructType.fromDDL(extract.stored_schema)
            )
        )
    return tables


def _latest_per_service_code(service_codes: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct("*"), struct("delivery_id", "file_id", "record_no")
    ).alias("last")
    return (
        service_codes.dropna(subset="ServiceType")
        .groupBy("ServiceType")
        .agg(latest_record)
        .select("last.*")
    )


def _count_by_owner(deliveries: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Sum the counts per table and owning delivery, including a null delivery for records without an owner.

    Every column of ``count_dfs`` except ``source_table`` and ``owner`` is summed.
    """
    source_table_expr = f"explode({array_literal(PARCEL_TABLES)}) AS source_table"
    all_keys = with_blank_row(deliveries).selectExpr(
        source_table_expr, "delivery_id AS owner"
    )
    counts = union_by_name([all_keys, *count_dfs]).where(
        col("source_table") != CODES_TABLE
    )
    agg_exprs = named_columns(
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in counts.columns
            if name not in all_keys.columns
        }
    )
    return counts.groupBy("source_table", col("owner").alias("delivery_id")).agg(
        *agg_exprs
    )


def _find_outline_mismatches(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` and ``Handle`` of delivered parcels whose delivered and stored edge sets differ."""
    parcels = delivered.select("delivery_id", "Handle").distinct()
    stored_edges = undirected_edges(
        stored.join(parcels, "Handle", "left_semi"), "Handle"
    ).distinct()
    edges_by_side = {
        False: skew_safe_join(stored_edges, parcels, "Handle"),
        True: undirected_edges(delivered, "delivery_id", "Handle"),
    }
    return (
        union_by_name(
            edges.withColumn("is_new", lit(is_new))
            for is_new, edges in edges_by_side.items()
        )
        .groupBy("delivery_id", "Handle", *EDGE_COLUMNS)
        .agg(*named_columns(is_one_sided="min(is_new) = max(is_new)"))
        .where("is_one_sided")
        .select("delivery_id", "Handle")
        .distinct()
    )
