"""Vacant land reuse analysis: contiguous parcel assemblies and side-lot candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from lotline import storage
from lotline.functions import geometry
from lotline.functions.projection import DEFAULT_CRS, reproject_polygon
from lotline.functions.rules import IS_VACANT, IS_VACANT_LOT
from lotline.operators.components import min_node_per_component
from lotline.operators.crossings import find_crossing_boundaries
from lotline.operators.dissolve import boundary_edges, ring_vertices
from lotline.operators.edges import EDGE_COLUMNS, undirected_edges
from lotline.operators.frames import (
    with_columns_no_pushdown,
    named_columns,
    union_by_name,
)
from lotline.operators.keyed import skew_safe_join
from lotline.plans.features import ALL_TABLES, build_labelled_handles, join_to_listings
from lotline.plans.outlines import filter_usable_outlines, with_area_and_perimeter
from lotline.policy import AS_OF_2019, Policy
from lotline.sinks.files import write_parquet
from lotline.sources.tables import Source, read_tables

_IS_PAID_UP_HOME = (
    f"NOT ({IS_VACANT}) AND BldgRes AND NOT PrmDemo AND Txbalance IS NULL"
)


def load_parcels_with_outlines(
    spark: SparkSession, source: Source, policy: Policy, condition: str = IS_VACANT
) -> DataFrame:
    """Load the listings that have a usable ``outline`` and whose label and features satisfy ``condition``."""
    tables = read_tables(spark, source, *ALL_TABLES)
    listings = join_to_listings(
        filter_usable_outlines(tables["parcels"]),
        build_labelled_handles(tables, policy).where(condition),
    )
    return listings.select("row_no", "Handle", "outline", "VacStatus", "LRA_Inventory")


def with_assembly_id(parcels: DataFrame) -> DataFrame:
    """Add ``assembly_id``: the minimum ``row_no`` in each connected component of parcels that share edges.

    Each parcel on an edge is linked only to the minimum ``row_no`` on that edge. This gives the same components
    as linking all pairs, but keeps the link count linear however often an outline is duplicated.
    """
    parcels = storage.checkpoint(parcels)
    edges = undirected_edges(parcels, "row_no")
    shared_edges = (
        edges.groupBy(*EDGE_COLUMNS)
        .agg(*named_columns(lowest="min(row_no)", highest="max(row_no)"))
        .where("lowest < highest")
    )
    links = (
        skew_safe_join(edges, shared_edges, EDGE_COLUMNS)
        .where("lowest < row_no")
        .selectExpr("lowest AS a", "row_no AS b")
    )
    components = min_node_per_component(links).toDF("row_no", "assembly_id")
    return parcels.join(components, "row_no", "left").withColumn(
        "assembly_id", coalesce("assembly_id", "row_no")
    )


def vacant_land_assemblies(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return each vacant parcel's site, with the site's parcel count, land bank parcel count and total area."""
    members = with_assembly_id(
        with_area_and_perimeter(load_parcels_with_outlines(spark, source, policy)).drop(
            "perimeter_ft"
        )
    )
    members = storage.checkpoint(members.drop("outline"))
    agg_exprs = named_columns(
        n_members="count(*)",
        n_land_bank="count_if(LRA_Inventory)",
        assembly_sqft="sum(area_sqft)",
    )
    sites = members.groupBy("assembly_id").agg(*agg_exprs)
    return skew_safe_join(
        members.select("row_no", "Handle", "assembly_id"), sites, "assembly_id"
    )


def build_site_polygons(parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dissolve parcels into sites, returning one row per site and one row per projected polygon vertex.

    Ring 1 is the exterior ring and runs counterclockwise; holes run clockwise. ``self_crossing`` flags a site
    in which two edges cross, because its parcels overlap or self-intersect.
    """
    site_key = "assembly_id"
    members = storage.checkpoint(with_assembly_id(parcels.select("row_no", "outline")))
    edges = boundary_edges(members, site_key)
    vertices = ring_vertices(edges, site_key).withColumn(
        "vertex", expr(f"{reproject_polygon('array(array(vertex))')}[0][0]")
    )
    vertices = storage.checkpoint(
        vertices.select(site_key, "ring_no", "vertex_no", "vertex.*")
    )

    # Compute the area relative to one of the site's vertices to avoid precision loss from large coordinates.
    origins = edges.where("edge_no = 1").selectExpr(site_key, "a AS origin")
    triangles = with_columns_no_pushdown(
        edges.join(origins, site_key),
        corners=f"{reproject_polygon('array(array(origin, a, b))')}[0]",
    )
    area_expr = (
        f"{geometry.cross_product('corners[0]', 'corners[1]', 'corners[2]')} / 2"
    )
    length_expr = "hypot(corners[2].x - corners[1].x, corners[2].y - corners[1].y)"
    metric_dfs = [
        members.select(site_key, "row_no"),
        vertices.select(site_key, "ring_no"),
        triangles.select(site_key, *named_columns(area=area_expr, length=length_expr)),
        find_crossing_boundaries(edges, site_key).withColumn("crosses", lit(True)),
    ]
    agg_exprs = named_columns(
        n_members="count(row_no)",
        n_rings="coalesce(max(ring_no), 0)",
        n_vertices="count(ring_no)",
        area_sqft="coalesce(sum(area), 0)",
        perimeter_ft="coalesce(sum(length), 0)",
        self_crossing="count(crosses) > 0",
        crs=lit(DEFAULT_CRS.code),
    )
    return union_by_name(metric_dfs).groupBy(site_key).agg(*agg_exprs), vertices


def assembly_outlines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Merge each site's outlines into one polygon, and write the map layer ``output/layers/sites``.

    The layer, which is returned, has one row per site. The polygons are in ``output/layers/site_vertices``,
    with a row per ``assembly_id``, ``ring_no`` and ``vertex_no``, so that a site can be of any size.
    """
    output = output or storage.new_folder_path(spark, "export")
    sites, vertices = build_site_polygons(
        load_parcels_with_outlines(spark, source, policy)
    )
    write_parquet(vertices, f"{output}/layers/site_vertices")
    return write_parquet(sites, f"{output}/layers/sites")


def side_lot_candidates(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Find vacant lots that could become the side yard of an adjacent home.

    The home must share an edge with the lot, be occupied and owe no tax. If several qualify, the one with the
    lowest ``row_no`` is chosen. ``on_offer`` indicates whether the land bank can sell the lot immediately.
    """
    parcels = storage.checkpoint(
        load_parcels_with_outlines(
            spark, source, policy, f"{IS_VACANT_LOT} OR {_IS_PAID_UP_HOME}"
        )
    )
    lots = parcels.where(IS_VACANT_LOT)
    first_home_per_edge = (
        undirected_edges(parcels.where(f"NOT {IS_VACANT_LOT}"), "row_no")
        .groupBy(*EDGE_COLUMNS)
        .agg(*named_columns(home_row_no="min(row_no)"))
    )
    first_home_per_lot = (
        skew_safe_join(
            undirected_edges(lots, "row_no"), first_home_per_edge, EDGE_COLUMNS
        )
        .groupBy("row_no")
        .agg(*named_columns(home_row_no="min(home_row_no)"))
    )
    homes = parcels.selectExpr("row_no AS home_row_no", "Handle AS home_handle")
    return with_area_and_perimeter(
        lots.join(skew_safe_join(first_home_per_lot, homes, "home_row_no"), "row_no")
    ).selectExpr(
        "row_no",
        "Handle",
        "LRA_Inventory AS on_offer",
        "area_sqft",
        "home_row_no",
        "home_handle",
    )
