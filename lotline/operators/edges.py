"""Extract outline edges in a canonical form, so that shared edges compare equal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotline.functions.geometry import ring_edges

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]


def undirected_edges(outlines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per edge of each ``outline``, with ``columns`` and ``EDGE_COLUMNS``, smaller endpoint first.

    An edge connects two distinct consecutive vertices. Edges with a non-finite coordinate are dropped.
    """
    is_finite = " AND ".join(
        f"abs({endpoint}.{axis}) < double('inf')" for endpoint in "ab" for axis in "xy"
    )
    return (
        outlines.selectExpr(*columns, "explode(outline) AS ring")
        .where("size(ring) > 1")
        .selectExpr(*columns, f"inline({ring_edges('ring')})")
        .where(f"a <> b AND {is_finite}")
        .selectExpr(*columns, "least(a, b) AS low", "greatest(a, b) AS high")
        .select(*columns, "low.*", "high.*")
        .toDF(*columns, *EDGE_COLUMNS)
    )
