"""The map layers of vacant buildings and vacant lots."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotline import storage
from lotline.functions.geometry import bounding_box, non_null_vertices
from lotline.functions.numbers import canonical_number
from lotline.functions.projection import (
    DEFAULT_CRS,
    TransverseMercator,
    reproject_polygon,
)
from lotline.functions.rules import IS_VACANT_BUILDING
from lotline.operators.frames import (
    with_columns_no_pushdown,
    named_columns,
    repartition_if_small,
)
from lotline.operators.keyed import skew_safe_join, replicate_rows
from lotline.plans.estimate import read_estimate, vacancy_estimate
from lotline.plans.refresh import full_refresh
from lotline.policy import AS_OF_2019, Policy
from lotline.session import map_concurrently
from lotline.sinks.files import write_parquet
from lotline.sources.extracts import read_delivered_outlines
from lotline.sources.landed import apply_file_aliases
from lotline.sources.snapshot import Snapshot
from lotline.sources.tables import Source, read_table

log = logging.getLogger(__name__)

LAYERS = ("buildings", "lots")

LAYER_EXPR = f"if({IS_VACANT_BUILDING}, 'buildings', 'lots')"


def write_layers(
    vacant_parcels: DataFrame,
    output: str,
    source_system: TransverseMercator | None = None,
) -> DataFrame:
    """Reproject each row's ``outline``, without repairing it, and write it ``count`` times to ``output/layers/<layer>``.

    Returns the other columns and each written geometry's bounding box. Outlines are in lon/lat, or in ``source_system``.
    Rows with vertices that cannot be projected are also written to ``output/unplaced_parcels``, with a warning.
    """
    n_projected = "coalesce(array_size(placed), 0)"
    vertex_counts = {
        "n_unplaced": f"array_size(flatten(array_compact(outline))) - {n_projected}",
        "n_vertices": n_projected,
    }
    features = (
        vacant_parcels.withColumn(
            "geometry", expr(reproject_polygon("outline", source_system))
        )
        .withColumn("placed", expr(non_null_vertices("geometry")))
        .select("*", *named_columns(**vertex_counts, **bounding_box("placed")))
        .drop("outline", "placed")
    )
    # With partition pruning by layer and column pruning, each geometry is read back only once.
    materialized = storage.materialize(
        features, "features", partition_by="layer"
    ).select(*features.columns)
    replicated = replicate_rows(materialized.drop("n_unplaced"), "count")

    geometries = replicated.selectExpr(
        "layer", "geometry", f"{DEFAULT_CRS.code} AS crs"
    )
    datasets = {
        f"layers/{layer}": geometries.where(col("layer") == layer).drop("layer")
        for layer in LAYERS
    }
    datasets["unplaced_parcels"] = materialized.where("n_unplaced > 0").drop(
        "geometry", "count"
    )

    def write_dataset(name: str) -> DataFrame:
        return write_parquet(datasets[name], f"{output}/{name}")

    if not map_concurrently(vacant_parcels.sparkSession, write_dataset, datasets)[
        "unplaced_parcels"
    ].isEmpty():
        log.warning(
            "%s/unplaced_parcels lists outlines that are faulty or in another coordinate system",
            output,
        )
    return replicated.drop("geometry")


def spatial_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    estimate: str | None = None,
    policy: Policy = AS_OF_2019,
    source_system: TransverseMercator | None = None,
) -> DataFrame:
    """Write the vacant buildings and lots to ``output/layers``, and list each written geometry's bounds.

    ``estimate`` is the folder of an estimate's CSV files. Without it, one is first written to ``output``.
    Handles are compared as numbers, because tools that pass the CSV on tend to rewrite them as such. Text
    that is no number counts as null, and null matches null. Outlines are in degrees, or in ``source_system``.
    """
    output = output or storage.new_folder_path(spark, "export")
    if estimate is None:
        vacancy_estimate(spark, source, output, policy)
    estimate_df = read_estimate(spark, estimate or f"{output}/vacancy_estimate")
    parcels = repartition_if_small(read_table(spark, source, "parcels"), "row_no")
    join_key = canonical_number(col("handle"))
    layer_counts = (
        with_columns_no_pushdown(estimate_df, number=join_key)
        .groupBy("number", *named_columns(layer=LAYER_EXPR))
        .count()
    )
    vacant_parcels = repartition_if_small(
        skew_safe_join(
            with_columns_no_pushdown(parcels, number=join_key), layer_counts, "number"
        ),
        "row_no",
    )
    return write_layers(
        vacant_parcels.select("layer", "row_no", "count", "outline"),
        output,
        source_system,
    )


def delivered_map_layers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    passphrase: str | None = None,
    policy: Policy = AS_OF_2019,
    source_system: TransverseMercator | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a full refresh from the landed files, then write both map layers from the delivered shapefiles.

    Each parcel record with a vacant handle produces one geometry. Returns its bounding box and its source
    archive and record number. The shapefiles are in lon/lat, or in ``source_system``.
    """
    output = output or storage.new_folder_path(spark, "export")
    snapshot = Snapshot(spark, f"{output}/snapshot")
    estimate = full_refresh(
        spark, source, output, snapshot.folder, passphrase, policy, aliases
    )
    handle_layers = estimate.select(
        "Handle", *named_columns(layer=LAYER_EXPR)
    ).distinct()
    record_key = ["file_id", "record_no"]
    vacant_records = skew_safe_join(
        snapshot.complete("parcels")["parcels"], handle_layers, "Handle"
    ).select("layer", *record_key)
    vacant_records = storage.materialize(vacant_records, "listed")
    archives = repartition_if_small(
        apply_file_aliases(read_table(spark, source, "landed_files"), aliases),
        "file_id",
    )
    outlines = read_delivered_outlines(
        archives.join(
            vacant_records.select("file_id").distinct(), "file_id", "left_semi"
        ),
        aliases,
    )
    vacant_parcels = outlines.join(vacant_records, record_key).selectExpr(
        "layer", *record_key, "1 AS count", "outline"
    )
    return write_layers(vacant_parcels, output, source_system)
