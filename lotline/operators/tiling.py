"""Clip outlines to web map tiles in Spark SQL.

Each ring is clipped against the four sides of a tile in turn (Sutherland and Hodgman, "Reentrant polygon clipping",
1974). Where a ring exits and re-enters a tile, its parts stay connected by a zero-area line along the border.

Zoom levels are processed from coarse to fine, a few per pass, each pass starting from the materialized pieces of a
coarser zoom. This bounds the fan-out per row and spreads a very large outline over progressively more tasks, each
of which sees only part of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from lotline import storage
from lotline.functions.geometry import bounding_box, signed_area
from lotline.functions.lookups import literal
from lotline.operators.frames import (
    repartition_by_row_count,
    with_columns_no_pushdown,
    union_by_name,
)

# The radius of the Web Mercator sphere, in metres.
_WEB_MERCATOR_RADIUS_M = 6378137.0

# At this zoom, the full map extent covers a few hundred tiles.
_COARSE_ZOOM = 10
_ZOOMS_PER_PASS = 4
_PIECES_PER_TASK = 50_000


def clip_to_tiles(
    outlines: DataFrame, min_zoom: int, max_zoom: int, min_sqm: float
) -> DataFrame:
    """Clip each usable ``outline`` into one row per ``zoom``, ``tile_x`` and ``tile_y`` that contains a piece of it.

    A piece's ``geometry`` has closed rings in Web Mercator metres. ``piece_sqm`` is the area of the exterior ring
    minus its holes, and is at least ``min_sqm``. The other input columns must uniquely identify a row.
    """
    if not 0 <= min_zoom <= max_zoom <= 30 or min_sqm <= 0:
        raise ValueError(
            "zooms must rise from at least 0 to at most 30, and the least area must be positive"
        )
    keys = [name for name in outlines.columns if name != "outline"]
    projected_vertex = f"named_struct('x', {_WEB_MERCATOR_RADIUS_M}D * radians(p.x), 'y', {_WEB_MERCATOR_RADIUS_M}D * asinh(tan(radians(p.y))))"
    projected_geometry = f"transform(outline, ring -> transform(ring, p -> {projected_vertex})) AS geometry"
    parents = outlines.selectExpr(
        *keys, "0 AS zoom", "0 AS tile_x", "0 AS tile_y", projected_geometry
    )
    passes = []
    first_zoom = min(min_zoom, _COARSE_ZOOM)
    last_zoom = min(max_zoom, _COARSE_ZOOM)
    while True:
        passes.append(
            storage.materialize(
                _clip_zoom_range(parents, keys, first_zoom, last_zoom, min_sqm),
                "pieces",
            )
        )
        if last_zoom == max_zoom:
            return union_by_name(passes).where(
                (col("zoom") >= min_zoom) & (col("piece_sqm") >= min_sqm)
            )
        parents = (
            passes[-1]
            .where(f"zoom = {last_zoom}")
            .withColumn("piece", xxhash64(*keys, "tile_x", "tile_y"))
        )
        parents = repartition_by_row_count(parents, "piece", _PIECES_PER_TASK)
        first_zoom = last_zoom + 1
        last_zoom = min(last_zoom + _ZOOMS_PER_PASS, max_zoom)


def _clip_zoom_range(
    parents: DataFrame, keys: list[str], first_zoom: int, last_zoom: int, min_sqm: float
) -> DataFrame:
    """Clip each parent, at each zoom in the range, to the tiles within its own tile that overlap its bounding box."""
    half_extent = literal(math.pi * _WEB_MERCATOR_RADIUS_M)

    def explode_tile_range(axis: str, low: str, high: str) -> str:
        parent_tile = f"bigint(tile_{axis})"
        scale = "shiftleft(1L, level - zoom)"
        start = f"greatest(floor({low} / side), {parent_tile} * {scale})"
        stop = f"least(floor({high} / side), ({parent_tile} + 1) * {scale} - 1)"
        return f"explode(if({start} <= {stop}, sequence(int({start}), int({stop})), NULL)) AS {axis}_no"

    half_planes = [
        ("x", ">=", "west"),
        ("x", "<=", "west + side"),
        ("y", "<=", "north"),
        ("y", ">=", "north - side"),
    ]
    clipped = "geometry"
    for half_plane in half_planes:
        clipped = f"transform({clipped}, ring -> {_clip_ring('ring', *half_plane)})"
    is_within_tile = " AND ".join(
        f"p.{axis} {op} {border}" for axis, op, border in half_planes
    )
    candidates = (
        with_columns_no_pushdown(parents, **bounding_box("geometry[0]"))
        .selectExpr("*", f"explode(sequence({first_zoom}, {last_zoom})) AS level")
        .selectExpr("*", f"2 * {half_extent} / shiftleft(1L, level) AS side")
        .selectExpr(
            "*",
            explode_tile_range(
                "x", f"({half_extent} + min_x)", f"({half_extent} + max_x)"
            ),
        )
        .selectExpr(
            "*",
            explode_tile_range(
                "y", f"({half_extent} - max_y)", f"({half_extent} - min_y)"
            ),
        )
        .selectExpr(
            "*",
            f"x_no * side - {half_extent} AS west",
            f"{half_extent} - y_no * side AS north",
        )
    )
    rings = f"if(forall(geometry, ring -> forall(ring, p -> {is_within_tile})), geometry, {clipped})"
    areas = (
        f"transform(rings, ring -> if(size(ring) < 4, 0D, abs({signed_area('ring')})))"
    )
    return (
        with_columns_no_pushdown(
            with_columns_no_pushdown(candidates, rings=rings), areas=areas
        )
        .where(col("areas")[0] >= min_sqm)
        .selectExpr(
            *keys,
            "level AS zoom",
            "x_no AS tile_x",
            "y_no AS tile_y",
            "filter(rings, (ring, place) -> areas[place] > 0) AS geometry",
            "aggregate(areas, 2 * areas[0], (rest, area) -> rest - area) AS piece_sqm",
        )
    )


def _clip_ring(ring: str, axis: str, op: str, border: str) -> str:
    """Return SQL that clips a closed ring to a half-plane and closes it again.

    Each edge emits its intersection with the border, if any, and its end vertex, if inside.
    """
    a = f"{ring}[place - 1]"
    other_axis = "y" if axis == "x" else "x"
    interpolated = f"{a}.{other_axis} + (b.{other_axis} - {a}.{other_axis}) * (({border}) - {a}.{axis}) / (b.{axis} - {a}.{axis})"
    x, y = (border, interpolated) if axis == "x" else (interpolated, border)
    intersection = f"if(({a}.{axis} {op} {border}) <> (b.{axis} {op} {border}), named_struct('x', {x}, 'y', {y}), NULL)"
    edge_vertices = f"if(place = 0, array(), array_compact(array({intersection}, if(b.{axis} {op} {border}, b, NULL))))"
    vertices = f"flatten(transform({ring}, (b, place) -> {edge_vertices}))"
    return f"transform(array({vertices}), unclosed -> concat(unclosed, slice(unclosed, 1, 1)))[0]"
