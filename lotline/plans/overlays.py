"""Map overlay jobs: reproject and merge parcel layers, and clip parcel outlines to web map tiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotline import storage
from lotline.functions.geometry import bounding_box, non_null_vertices
from lotline.functions.lookups import literal
from lotline.functions.projection import (
    DEFAULT_CRS,
    apply_transform_steps,
    inverse_projection_steps,
)
from lotline.functions.rules import IS_VACANT
from lotline.operators.frames import named_columns, repartition_if_small
from lotline.operators.keyed import skew_safe_join
from lotline.operators.tiling import clip_to_tiles
from lotline.plans.features import ALL_TABLES, build_labelled_handles, join_to_listings
from lotline.plans.layers import LAYER_EXPR
from lotline.plans.outlines import outline_validation
from lotline.policy import AS_OF_2019, Policy
from lotline.sinks.files import write_parquet
from lotline.sources.declarations import parse_crs_column
from lotline.sources.tables import (
    SCHEMAS,
    Source,
    read_table,
    read_tables,
    read_raw_table,
)

log = logging.getLogger(__name__)

_PIECES_SCHEMA = (
    f"row_no bigint, layer string, tile_x int, tile_y int, geometry {SCHEMAS['parcels']['outline']}, "
    "piece_sqm double, zoom int"
)


def merge_declared_layers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reproject parcel layers from their declared coordinate reference systems (CRS) and merge them into one layer.

    Expects an extra ``layer_no`` column in ``parcels``, and a ``layers`` table that maps each ``layer_no`` to the text
    of its ``.prj`` file in ``declaration``. Parcels whose vertices can all be reprojected are written to
    ``output/merged_layer``, and the rest to ``output/unplaced_parcels``. Layers whose declaration is missing,
    unparseable, unsupported or conflicting are written to ``output/unusable_layers``. Returns each parcel's
    ``verdict`` and its bounding box in the map CRS.
    """
    output = output or storage.new_folder_path(spark, "layers")
    parcels = read_table(spark, source, "parcels").select(
        "row_no", "layer_no", "handle", "outline"
    )
    layer_crs = storage.materialize(
        _resolve_layer_crs(parcels, read_raw_table(spark, source, "layers")), "systems"
    )
    invalid_layers = layer_crs.where("problem IS NOT NULL").select(
        "layer_no", "problem", "declaration"
    )
    if n_layers := write_parquet(invalid_layers, f"{output}/unusable_layers").count():
        log.warning(
            "%d layers have no usable coordinate system; see %s/unusable_layers",
            n_layers,
            output,
        )

    verdict = """CASE WHEN problem IS NOT NULL THEN 'no_system' WHEN n_vertices = 0 THEN 'missing'
                      WHEN n_placed < n_vertices THEN 'unplaced' ELSE 'placed' END"""
    vertex_arrays = {
        "n_vertices": "flatten(array_compact(outline))",
        "n_placed": "placed",
    }
    reprojected = (
        skew_safe_join(
            repartition_if_small(parcels, "row_no"),
            layer_crs.drop("declaration"),
            "layer_no",
        )
        .withColumn("geometry", expr(_reproject_to_map_crs("outline")))
        .withColumn("placed", expr(non_null_vertices("geometry")))
        .select(
            "*",
            *named_columns(
                **{
                    name: f"coalesce(array_size({array_expr}), 0)"
                    for name, array_expr in vertex_arrays.items()
                }
            ),
        )
        .select(
            *parcels.columns,
            "geometry",
            *named_columns(verdict=verdict),
            *vertex_arrays,
            *named_columns(**bounding_box("placed")),
        )
    )
    reprojected = storage.materialize(reprojected, "placements")
    merged_layer = reprojected.where("verdict = 'placed'").selectExpr(
        "row_no", "handle", "geometry", f"{DEFAULT_CRS.code} AS crs"
    )
    write_parquet(merged_layer, f"{output}/merged_layer")
    write_parquet(
        reprojected.where("verdict <> 'placed'").select(*parcels.columns, "verdict"),
        f"{output}/unplaced_parcels",
    )
    return reprojected.drop("handle", "outline", "geometry")


def clip_map_overlay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_zoom: int = 10,
    max_zoom: int = 18,
    min_sqm: float = 0.01,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Clip vacant parcel outlines to web map tiles and return the clipped pieces with their areas.

    The pieces are written to ``output/overlay``, partitioned by zoom and sorted by tile; use ``read_overlay_tile`` to
    read one tile. Slivers smaller than ``min_sqm``, measured in Web Mercator, are dropped. Vacant parcels with an
    invalid or self-intersecting outline are written to ``output/left_out``. A rerun overwrites both outputs.
    """
    output = output or storage.new_folder_path(spark, "overlay")
    tables = read_tables(spark, source, *ALL_TABLES)
    layers = (
        build_labelled_handles(tables, policy)
        .where(IS_VACANT)
        .select("Handle", *named_columns(layer=LAYER_EXPR))
    )
    vacant = join_to_listings(tables["parcels"], layers).selectExpr(
        "row_no", "Handle AS handle", "layer", "outline"
    )
    vacant = storage.materialize(vacant, "vacant")
    invalid_outlines = outline_validation(spark, {"parcels": vacant}).where(
        "verdict <> 'usable' OR self_crossing"
    )
    invalid_outlines = write_parquet(invalid_outlines, f"{output}/left_out")
    if n_parcels := invalid_outlines.count():
        log.warning(
            "%d vacant parcels have outlines that cannot be drawn; see %s/left_out",
            n_parcels,
            output,
        )

    valid_outlines = (
        repartition_if_small(vacant, "row_no")
        .join(invalid_outlines, "row_no", "left_anti")
        .drop("handle")
    )
    tile_cols = ["zoom", "tile_x", "tile_y"]
    pieces = clip_to_tiles(
        valid_outlines, min_zoom, max_zoom, min_sqm
    ).repartitionByRange(*tile_cols, "row_no")
    overlay = write_parquet(
        pieces.sortWithinPartitions(*tile_cols),
        f"{output}/overlay",
        partition_by="zoom",
    )
    return overlay.select("row_no", *tile_cols, "layer", "piece_sqm")


def read_overlay_tile(
    spark: SparkSession, output: str, zoom: int, tile_x: int, tile_y: int
) -> DataFrame:
    """Read the pieces that ``clip_map_overlay`` wrote for one tile, with ``geometry`` in Web Mercator metres."""
    pieces = spark.read.schema(_PIECES_SCHEMA).parquet(f"{output}/overlay")
    return pieces.where(
        f"zoom = {zoom:d} AND tile_x = {tile_x:d} AND tile_y = {tile_y:d}"
    )


def _resolve_layer_crs(parcels: DataFrame, layers: DataFrame) -> DataFrame:
    """Return the ``declaration`` and parsed CRS fields of each layer that is declared or has parcels."""
    all_layers = layers.select("layer_no", "declaration").unionByName(
        parcels.select("layer_no").distinct(), True
    )
    declarations = all_layers.groupBy("layer_no").agg(
        *named_columns(declaration="max(declaration)", other="min(declaration)")
    )
    layer_crs = declarations.withColumn(
        "system", parse_crs_column(col("declaration"))
    ).select("*", "system.*")
    problem = expr("if(declaration <> other, 'contradictory', problem)")
    return layer_crs.withColumn("problem", problem).drop("other", "system")


def _reproject_to_map_crs(outline: str) -> str:
    """Build a SQL expression that reprojects an outline to the map CRS.

    The source CRS is read from each row, so one query plan handles any number of layers. Layers already in the map
    CRS keep their coordinates, because a round trip could push a vertex outside the map bounds.
    """
    inverse_steps = inverse_projection_steps(
        "frame[0]", "frame[1]", "frame[2]", "meridian"
    )
    geographic_steps = ["named_struct('x', meridian + p.x * unit, 'y', p.y * unit)"]
    same_frame_conditions = (
        f"abs(frame[{i}] - {literal(value)}) < 1e-4"
        for i, value in enumerate(DEFAULT_CRS.frame())
    )
    rounded_degrees = apply_transform_steps(
        outline,
        [
            *inverse_steps,
            "named_struct('x', rint(p.x * 1e9) / 1e9, 'y', rint(p.y * 1e9) / 1e9)",
        ],
    )
    in_bounds_vertices = f"zip_with(ring, degrees, (vertex, p) -> if({DEFAULT_CRS.covers('p')}, vertex, NULL))"
    return f"""
        CASE WHEN problem IS NOT NULL THEN NULL
             WHEN frame IS NULL THEN {apply_transform_steps(outline, geographic_steps + DEFAULT_CRS.from_degrees())}
             WHEN meridian = {literal(DEFAULT_CRS.origin_longitude)} AND {" AND ".join(same_frame_conditions)}
                 THEN zip_with({outline}, {rounded_degrees}, (ring, degrees) -> {in_bounds_vertices})
             ELSE {apply_transform_steps(outline, inverse_steps + DEFAULT_CRS.from_degrees())} END"""
