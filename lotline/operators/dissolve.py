"""Dissolve outlines that share edges into a single polygon of any size.

Once all outlines are oriented counterclockwise, a shared edge is traversed once in each direction,
so summing directions per edge cancels every interior edge. The remaining edges are linked to their
successors and ranked within their rings by pointer doubling. No step collects a whole polygon, or
all edges at one vertex, in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from lotline import storage
from lotline.functions.geometry import ring_edges, signed_area
from lotline.operators.frames import named_columns, union_by_name
from lotline.operators.keyed import skew_safe_join, with_row_number, replicate_rows


def boundary_edges(outlines: DataFrame, key: str) -> DataFrame:
    """Return the directed edges (``a`` to ``b``) of each ``key``'s dissolved polygon, with the interior on their left.

    The outlines must be usable and should not overlap, except for exact duplicates. ``edge_no`` numbers
    a polygon's ``n_edges`` edges from west to east.
    """
    has_correct_winding = f"(place = 0) = ({signed_area('ring')} >= 0)"
    oriented_rings = f"transform(outline, (ring, place) -> if({has_correct_winding}, ring, reverse(ring)))"
    directed_edges = f"filter(flatten(transform({oriented_rings}, ring -> {ring_edges('ring')})), e -> e.a <> e.b)"
    net_edges = (
        outlines.selectExpr(key, f"sort_array({directed_edges}) AS edges")
        .distinct()
        .selectExpr(key, "inline_outer(edges)")
        .where("a IS NOT NULL")
        .groupBy(key, *named_columns(low="least(a, b)", high="greatest(a, b)"))
        .agg(*named_columns(net="sum(if(a < b, 1, -1))"))
        .selectExpr(
            key,
            "if(net > 0, low, high) AS a",
            "if(net > 0, high, low) AS b",
            "abs(net) AS times",
        )
    )
    edges = storage.checkpoint(replicate_rows(net_edges, "times", "copy_no"))
    return storage.checkpoint(
        with_row_number(edges, [key], ["a", "b", "copy_no"], "edge_no", "n_edges").drop(
            "copy_no"
        )
    )


def ring_vertices(edges: DataFrame, key: str) -> DataFrame:
    """Assemble ``boundary_edges`` into rings, returning ``key``, ``ring_no``, ``vertex_no`` and ``vertex``.

    Exterior rings run counterclockwise and holes clockwise. Each ring starts and ends at its westernmost
    vertex, and rings are numbered in that order, so the exterior ring comes first.
    """
    ranked_edges = _find_ring_starts(
        edges.join(_link_next_edges(edges, key), [key, "edge_no"]).drop("b"), key
    )
    rings = storage.checkpoint(
        ranked_edges.groupBy(key, "start").agg(*named_columns(length="count(*)"))
    )
    vertex_no_expr = "explode(if(steps = 0, array(1, length + 1), array(length + 1 - steps))) AS vertex_no"
    return skew_safe_join(
        ranked_edges,
        with_row_number(rings, [key], ["start"], "ring_no"),
        [key, "start"],
    ).selectExpr(key, "ring_no", vertex_no_expr, "a AS vertex")


def _link_next_edges(edges: DataFrame, key: str) -> DataFrame:
    """Map each ``edge_no`` to the ``next`` edge in its ring.

    Where rings touch, an incoming edge continues with the next outgoing edge counterclockwise. Both border
    the same exterior region, so a hole that touches the boundary remains a separate ring.
    """
    endpoints_expr = "stack(2, true, a, b, false, b, a) AS (leaves, vertex, far)"
    endpoints = edges.selectExpr(key, "edge_no", endpoints_expr).selectExpr(
        key,
        "edge_no",
        "leaves",
        "vertex",
        "atan2(far.y - vertex.y, far.x - vertex.x) AS angle",
    )
    outgoing_is_first = (
        "int(min(if(leaves, angle, NULL)) < min(if(leaves, NULL, angle)))"
    )
    shifts = endpoints.groupBy(key, "vertex").agg(
        *named_columns(shift=outgoing_is_first)
    )
    ranked_by_angle = with_row_number(
        endpoints, [key, "vertex", "leaves"], ["angle", "edge_no"], "turn", "n_turns"
    )
    return (
        skew_safe_join(ranked_by_angle, shifts, [key, "vertex"])
        .groupBy(key, "vertex", expr("(turn + if(leaves, 0, shift)) % n_turns"))
        .agg(
            *named_columns(
                edge_no="max(if(leaves, NULL, edge_no))",
                next="max(if(leaves, edge_no, NULL))",
            )
        )
        .select(key, "edge_no", "next")
    )


def _find_ring_starts(linked_edges: DataFrame, key: str) -> DataFrame:
    """Add ``start``, the lowest ``edge_no`` in each edge's ring, and the number of ``steps`` to reach it.

    Each edge tracks the minimum over the next ``span`` edges and points past them, so each self-join
    doubles the span. A polygon drops out of the loop once the span covers all its edges.
    """
    active = storage.checkpoint(
        linked_edges.selectExpr("*", "edge_no AS start", "0L AS steps")
    )
    max_edges = active.agg(F.max("n_edges")).first()[0] or 0
    finished, span = [], 1
    while span < max_edges:
        finished.append(active.where(col("n_edges") <= span))
        active = active.where(col("n_edges") > span)
        successors = active.selectExpr(
            key, "edge_no AS next", "struct(next, start, steps) AS ahead"
        )
        updates = {
            "steps": expr(f"if(ahead.start < start, {span} + ahead.steps, steps)"),
            "start": least("start", "ahead.start"),
            "next": col("ahead.next"),
        }
        joined = active.join(successors.hint("merge"), [key, "next"])
        active = storage.checkpoint(joined.withColumns(updates).drop("ahead"))
        span *= 2
    return union_by_name([*finished, active])
