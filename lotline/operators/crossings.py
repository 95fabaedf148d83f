"""Detect rings and boundaries in which two edges cross at a point interior to both.

Edges are tested with a sweep-line algorithm (Shamos and Hoey, "Geometric intersection problems", 1976), in O(n log n)
steps regardless of shape. Each sweep processes one bounded block of edges, or two blocks whose bounding boxes overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, expr

from lotline import storage
from lotline.functions.geometry import edges_cross, ring_edges
from lotline.operators.frames import named_columns, union_by_name
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_EDGES = 1 << 16

# Rings with up to this many vertices use a pairwise edge test within the row, with no Python UDF.
_SMALL_RING_MAX_VERTICES = 12

HAS_LARGE_RING = f"exists(outline, ring -> size(ring) > {_SMALL_RING_MAX_VERTICES})"
SMALL_RING_SELF_INTERSECTS = f"""
    exists(outline, ring -> size(ring) BETWEEN 5 AND {_SMALL_RING_MAX_VERTICES} AND
        exists(sequence(0, size(ring) - 4), i -> exists(sequence(i + 2, size(ring) - 2), j ->
            {edges_cross("ring[i]", "ring[i + 1]", "ring[j]", "ring[j + 1]")})))"""

# (x1, y1, x2, y2), with the lexicographically smaller endpoint first.
Edge = tuple[float, float, float, float]


def find_large_ring_self_intersections(
    outlines: DataFrame, key: str, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the ``key`` of each usable outline with a self-intersecting ring too large for ``SMALL_RING_SELF_INTERSECTS``."""
    ring_slices = f"transform(sequence(1, size(ring) - 1, {block_edges}), at -> slice(ring, at, {block_edges} + 1))"
    blocks = (
        outlines.selectExpr(key, "posexplode(outline) AS (ring_no, ring)")
        .where(f"size(ring) > {_SMALL_RING_MAX_VERTICES}")
        .selectExpr(key, "ring_no", f"posexplode({ring_slices}) AS (block, stretch)")
        .selectExpr(key, "ring_no", "block", f"{ring_edges('stretch')} AS edges")
    )
    return _find_crossing_groups(blocks, [key, "ring_no"]).select(key).distinct()


def find_crossing_boundaries(
    edges: DataFrame, key: str, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each ``key`` with two crossing edges. Edges have endpoints ``a`` and ``b`` and a per-key ``edge_no``."""
    block = expr(f"edge_no div {block_edges} AS block")
    blocks = edges.groupBy(key, block).agg(
        *named_columns(edges="collect_list(struct(a, b))")
    )
    return _find_crossing_groups(blocks, [key]).distinct()


def any_edges_cross(edges: Sequence[Sequence[float]]) -> bool:
    """Return whether any two edges, each given as (x1, y1, x2, y2), cross. Touching or overlapping does not count.

    The active edges, those intersecting the sweep line, are kept sorted from bottom to top. Two edges
    become adjacent in that order before they cross, so only newly adjacent pairs are tested.
    """
    edges = {
        (*min(a, b), *max(a, b)) for edge in edges if (a := edge[:2]) != (b := edge[2:])
    }
    # At the same point, end events sort before start events.
    events = sorted(
        [
            *((edge[2:], False, edge) for edge in edges),
            *((edge[:2], True, edge) for edge in edges),
        ]
    )
    active: list[Edge] = []
    for point, is_start, edge in events:
        other_end = edge[2:] if is_start else edge[:2]
        index = bisect_left(
            active,
            True,
            key=lambda other: (_turn(other, *point) or _turn(other, *other_end)) <= 0,
        )
        if is_start:
            if any(
                _edges_cross(edge, other)
                for other in active[max(index - 1, 0) : index + 1]
            ):
                return True
            active.insert(index, edge)
        else:
            if active[index : index + 1] != [edge]:
                index = active.index(edge)
            del active[index]
            if 0 < index < len(active) and _edges_cross(
                active[index - 1], active[index]
            ):
                return True
    return False


def _find_crossing_groups(blocks: DataFrame, group: list[str]) -> DataFrame:
    """Return the groups whose ``edges`` cross within one ``block`` or between two. May contain duplicates."""
    has_crossing = arrow_udf(_check_blocks_for_crossings, "boolean")
    bbox = {
        f"{bound}_{axis}": f"array_{bound}(edges.a.{axis} || edges.b.{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }
    blocks = storage.materialize(
        blocks.select("*", *named_columns(crosses=has_crossing("edges"), **bbox)),
        "edge-blocks",
    )
    bboxes = blocks.where("NOT crosses").select(*group, "block", *bbox)
    overlap = " AND ".join(
        f"one.min_{axis} <= two.max_{axis} AND two.min_{axis} <= one.max_{axis}"
        for axis in "xy"
    )
    block_pairs = (
        bboxes.alias("one")
        .join(bboxes.where("block > 0").alias("two"), group)
        .where(f"one.block < two.block AND {overlap}")
        .selectExpr(*group, "one.block AS first", "two.block AS second")
    )
    crossing_dfs = [blocks.where("crosses")]
    if not block_pairs.isEmpty():
        for side in ("first", "second"):
            side_edges = blocks.selectExpr(
                *group, f"block AS {side}", f"edges AS {side}_edges"
            )
            block_pairs = block_pairs.join(side_edges.hint("merge"), [*group, side])
        crossing_dfs.append(
            block_pairs.where(has_crossing(concat("first_edges", "second_edges")))
        )
    return union_by_name(df.select(*group) for df in crossing_dfs)


def _check_blocks_for_crossings(blocks: pa.Array) -> pa.Array:
    coords = np.column_stack(
        [
            axis.to_numpy()
            for endpoint in blocks.flatten().flatten()
            for axis in endpoint.flatten()
        ]
    )
    end_offsets = np.cumsum(blocks.value_lengths().to_numpy())
    return pa.array(
        [
            any_edges_cross(edges.tolist())
            for edges in np.split(coords, end_offsets)[:-1]
        ],
        pa.bool_(),
    )


def _turn(edge: Edge, x: float, y: float) -> float:
    x1, y1, x2, y2 = edge
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _edges_cross(edge: Edge, other: Edge) -> bool:
    return _straddles(edge, other) and _straddles(other, edge)


def _straddles(edge: Edge, line: Edge) -> bool:
    start_side = _turn(line, *edge[:2])
    end_side = _turn(line, *edge[2:])
    return start_side < 0 < end_side or end_side < 0 < start_side
