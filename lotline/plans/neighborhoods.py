"""Spatial analysis of vacancy: map tiles, exposure within walking distance, and density-based clusters.

Each parcel record with a usable outline is represented by its center point. Records with the same center
are first aggregated into one weighted site, so duplicate outlines add no cost to the radius searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.functions.geometry import tile_x, tile_y
from lotline.functions.projection import DEFAULT_CRS
from lotline.functions.rules import IS_VACANT, IS_VACANT_BUILDING, IS_VACANT_LOT
from lotline.operators.components import min_node_per_component
from lotline.operators.frames import (
    repartition_by_row_count,
    named_columns,
    union_by_name,
)
from lotline.operators.keyed import skew_safe_join
from lotline.operators.proximity import SiteIndex, grid_cell_expr
from lotline.plans.features import ALL_TABLES, build_labelled_handles, join_to_listings
from lotline.plans.outlines import CENTER_EXPRS, filter_usable_outlines
from lotline.policy import AS_OF_2019, Policy
from lotline.sources.tables import Source, read_tables

SITES_PER_TASK = 200_000

_MAX_LATITUDE = max(map(abs, DEFAULT_CRS.latitudes))

_COUNT_AGGS = {
    "n_parcels": "count(*)",
    "n_buildings": f"count_if({IS_VACANT_BUILDING})",
    "n_lots": f"count_if({IS_VACANT_LOT})",
}
_SUM_AGGS = {name: f"sum({name})" for name in _COUNT_AGGS}


def load_labelled_points(
    spark: SparkSession, source: Source, policy: Policy
) -> DataFrame:
    """Return ``row_no``, ``lon``, ``lat`` and ``VacStatus`` for every labelled parcel record with a usable outline."""
    tables = read_tables(spark, source, *ALL_TABLES)
    centers = filter_usable_outlines(tables["parcels"]).select(
        "row_no", "handle", *named_columns(**CENTER_EXPRS)
    )
    points = join_to_listings(centers, build_labelled_handles(tables, policy))
    return points.selectExpr(
        "row_no", "center_lon AS lon", "center_lat AS lat", "VacStatus"
    )


def vacancy_tiles(
    spark: SparkSession,
    source: Source,
    min_zoom: int = 10,
    max_zoom: int = 18,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Parcels, vacant buildings and vacant lots per Web Mercator tile. Coarser zooms add up the finest."""
    return (
        load_labelled_points(spark, source, policy)
        .groupBy(*named_columns(x=tile_x("lon", max_zoom), y=tile_y("lat", max_zoom)))
        .agg(*named_columns(**_COUNT_AGGS))
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *named_columns(
                tile_x=f"x >> ({max_zoom} - zoom)", tile_y=f"y >> ({max_zoom} - zoom)"
            ),
        )
        .agg(*named_columns(**_SUM_AGGS))
    )


def nearby_vacancy(
    spark: SparkSession,
    source: Source,
    radius_m: float = 100.0,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """For each parcel, the other parcels, vacant buildings and vacant lots within ``radius_m``."""
    return compute_exposure(load_labelled_points(spark, source, policy), radius_m)


def vacancy_hotspots(
    spark: SparkSession,
    source: Source,
    radius_m: float = 60.0,
    min_close: int = 10,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Find dense clusters of vacant parcels, regardless of street and block boundaries."""
    return find_hotspots(
        load_labelled_points(spark, source, policy).where(IS_VACANT),
        radius_m,
        min_close,
    )


def compute_exposure(points: DataFrame, radius_m: float) -> DataFrame:
    """Each point's counts of neighbors, and its distance to the nearest vacant building among them."""
    points = storage.checkpoint(points)
    sites = _aggregate_sites(points)
    index = SiteIndex(
        sites, radius_m, _MAX_LATITUDE, list(_COUNT_AGGS), targets="n_buildings > 0"
    )
    probe_sites = sites.selectExpr(
        "site AS probe", "lon", "lat", "n_buildings AS buildings_here"
    )
    neighbor_stats = index.around(sites).join(probe_sites, "probe")
    own_building_count = f"int({IS_VACANT_BUILDING})"
    return skew_safe_join(points, neighbor_stats, ["lon", "lat"]).selectExpr(
        "row_no",
        "VacStatus",
        "n_parcels - 1 AS n_near",
        f"n_buildings - {own_building_count} AS n_buildings",
        f"n_lots - int({IS_VACANT_LOT}) AS n_lots",
        f"if(buildings_here > {own_building_count}, 0D, metres) AS nearest_building_m",
    )


def find_hotspots(points: DataFrame, radius_m: float, min_close: int) -> DataFrame:
    """Cluster points with DBSCAN. Each cluster's ID is the lowest ``row_no`` among its core points.

    A ``core`` point has at least ``min_close`` points within the radius, including itself. A ``border``
    point is within the radius of a core point, and is assigned to the lowest-numbered such cluster.
    """
    points = storage.checkpoint(points)
    sites = _aggregate_sites(points)
    neighbors = SiteIndex(sites, radius_m, _MAX_LATITUDE, ["n_parcels"]).within(sites)
    density = (
        neighbors.groupBy("probe")
        .agg(*named_columns(n_close="sum(n_parcels)"))
        .withColumnRenamed("probe", "site")
    )
    sites = storage.checkpoint(
        sites.join(density, "site").selectExpr(
            "*", f"n_close >= {min_close:d} AS is_core"
        )
    )

    cores = _merge_cores_by_cell(sites.where("is_core"), radius_m)
    index = SiteIndex(cores, radius_m, _MAX_LATITUDE)
    # Proximity is symmetric, so edges to cells with lower IDs are enough. Self-loops keep isolated cells in the graph.
    edges = index.within(cores).where("site <= probe").toDF("a", "b").distinct()
    # Map each core site to its own cell, and every other site to the cells with a core site within the radius.
    memberships = union_by_name(
        [
            cores.selectExpr("own_site AS probe", "site"),
            index.within(sites.where("NOT is_core")),
        ]
    )
    clusters = (
        skew_safe_join(
            memberships,
            min_node_per_component(edges).toDF("site", "hotspot_id"),
            "site",
        )
        .groupBy(*named_columns(site="probe"))
        .agg(*named_columns(hotspot_id="min(hotspot_id)"))
    )
    point_kind_expr = "CASE WHEN is_core THEN 'core' WHEN hotspot_id IS NULL THEN 'noise' ELSE 'border' END"
    return skew_safe_join(
        points, sites.join(clusters, "site", "left"), ["lon", "lat"]
    ).select(
        "row_no", "n_close", *named_columns(point_kind=point_kind_expr), "hotspot_id"
    )


def _merge_cores_by_cell(cores: DataFrame, radius_m: float) -> DataFrame:
    """Assign one ``site`` ID per grid cell to keep the graph small. Core sites in a cell always share a cluster."""
    cores_with_cell = cores.selectExpr(
        "site AS own_site", "lon", "lat", f"{grid_cell_expr(radius_m)} AS patch"
    )
    cell_ids = cores_with_cell.groupBy("patch").agg(
        *named_columns(site="min(own_site)")
    )
    return storage.checkpoint(
        skew_safe_join(cores_with_cell, cell_ids, "patch").drop("patch")
    )


def _aggregate_sites(points: DataFrame) -> DataFrame:
    """Aggregate points to one row per distinct center, using the lowest ``row_no`` as the ``site`` ID."""
    sites = points.groupBy("lon", "lat").agg(
        *named_columns(site="min(row_no)", **_COUNT_AGGS)
    )
    return storage.checkpoint(
        repartition_by_row_count(storage.checkpoint(sites), "site", SITES_PER_TASK)
    )
