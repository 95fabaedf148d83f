"""Validate, reproject and measure parcel outlines, and find adjacent parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lotline.functions import geometry
from lotline.functions.projection import (
    DEFAULT_CRS,
    TransverseMercator,
    reproject_polygon,
)
from lotline.operators.crossings import (
    HAS_LARGE_RING,
    SMALL_RING_SELF_INTERSECTS,
    find_large_ring_self_intersections,
)
from lotline.operators.edges import EDGE_COLUMNS, undirected_edges
from lotline.operators.frames import named_columns, repartition_if_small
from lotline.operators.keyed import self_join_pairs
from lotline.sources.tables import Source, read_table

CENTER_EXPRS = {
    "center_lon": geometry.bbox_center("outline", "x"),
    "center_lat": geometry.bbox_center("outline", "y"),
}


def filter_usable_outlines(parcels: DataFrame) -> DataFrame:
    """Return the parcels whose outline passes validation, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        parcels.where(f"{geometry.validate_polygon('outline')} = 'usable'"), "row_no"
    )


def with_area_and_perimeter(parcels: DataFrame) -> DataFrame:
    """Add ``area_sqft`` and ``perimeter_ft``, measured in the default CRS, to parcels with usable outlines."""
    projected = parcels.withColumn("planar", expr(reproject_polygon("outline")))
    measures = named_columns(
        area_sqft=geometry.area("planar"), perimeter_ft=geometry.perimeter("planar")
    )
    return projected.select("*", *measures).drop("planar")


def projected_vertices(parcels: DataFrame, system: TransverseMercator) -> DataFrame:
    """Explode outlines to one row per vertex, with lon/lat and the projected coordinates in ``system``."""
    vertices = (
        parcels.selectExpr("row_no", "posexplode(outline) AS (ring_index, ring)")
        .selectExpr("row_no", "ring_index", "posexplode(ring) AS (vertex_index, p)")
        .selectExpr(
            "row_no", "ring_index + 1 AS ring_no", "vertex_index + 1 AS vertex_no", "p"
        )
        .selectExpr("*", "p.x AS lon", "p.y AS lat")
    )
    for step in system.from_degrees():
        vertices = vertices.withColumn("p", expr(step))
    return vertices.selectExpr("*", "p.x AS x_ft", "p.y AS y_ft").drop("p")


def reproject_outlines(
    spark: SparkSession, source: Source, system: TransverseMercator = DEFAULT_CRS
) -> DataFrame:
    """Project every outline vertex to ``system``. Null and out-of-range vertices are kept with null coordinates."""
    return projected_vertices(
        repartition_if_small(read_table(spark, source, "parcels"), "row_no"), system
    ).drop("lon", "lat")


def outline_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each outline's first validation error or ``usable``, and whether a usable one has a self-intersecting ring."""
    parcels = read_table(spark, source, "parcels")
    self_intersections = find_large_ring_self_intersections(
        filter_usable_outlines(parcels.where(HAS_LARGE_RING)), "row_no"
    ).withColumn("crosses", lit(True))
    return (
        repartition_if_small(parcels, "row_no")
        .withColumn("verdict", expr(geometry.validate_polygon("outline")))
        .select(
            "row_no",
            "handle",
            "verdict",
            *named_columns(
                small=f"if(verdict = 'usable', {SMALL_RING_SELF_INTERSECTS}, NULL)"
            ),
        )
        .join(self_intersections, "row_no", "left")
        .selectExpr(
            "row_no",
            "handle AS Handle",
            "verdict",
            "coalesce(crosses, small) AS self_crossing",
        )
    )


def outline_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the area, perimeter and bounding box center of each usable outline."""
    measured = with_area_and_perimeter(
        filter_usable_outlines(read_table(spark, source, "parcels"))
    )
    return measured.select(
        "row_no",
        *named_columns(Handle="handle"),
        "area_sqft",
        "perimeter_ft",
        *named_columns(**CENTER_EXPRS),
    )


def parcel_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of usable parcels that share complete edges, with the number of shared edges.

    Duplicate outlines are adjacent to each other, so n copies produce n(n-1)/2 rows. For that reason,
    no other job depends on this output.
    """
    edges = undirected_edges(
        filter_usable_outlines(read_table(spark, source, "parcels")), "row_no", "handle"
    ).distinct()
    return (
        self_join_pairs(edges, EDGE_COLUMNS, "row_no")
        .groupBy(
            *named_columns(row_a="row_no_a", row_b="row_no_b"), "handle_a", "handle_b"
        )
        .agg(*named_columns(n_edges="count(*)"))
    )
