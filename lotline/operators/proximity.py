"""Exact radius searches by great-circle distance, for both sparse and dense areas.

Points are joined on a grid whose cells are as wide as the radius. A dense cell would produce a
quadratic number of pairs, so it is subdivided recursively until each cell holds only a few points. A
search then uses the totals of cells entirely within the radius, prunes cells entirely outside it,
and descends only into cells that the circle intersects.

Distances are compared as chord lengths, which increase monotonically with great-circle
distance and for which a bounding box gives exact bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotline import storage
from lotline.functions.lookups import literal
from lotline.operators.frames import named_columns, union_by_name

EARTH_RADIUS_M = 6371008.8

# Maximum number of points in a leaf cell, which bounds the comparisons per probe and cell.
CELL_CAPACITY = 128

# Each cell splits 4 by 4. After 18 levels, the cell size reaches the limit of double precision.
_CELL_SPLIT_BITS = 2
_MAX_DEPTH = 18

_CELL_COLUMNS = ["cell_x", "cell_y", "depth"]
_PROBE_COLUMNS = ["probe", "px", "py", "pz"]


def _sum_of_squares(term: str) -> str:
    return " + ".join(
        f"({term.format(axis)}) * ({term.format(axis)})" for axis in "xyz"
    )


# Squared chord lengths from a probe to a site, and to the nearest and farthest points of a cell's bounding box.
_SQ_DIST_TO_SITE = _sum_of_squares("p{0} - {0}")
_MIN_SQ_DIST_TO_BOX = _sum_of_squares("greatest(min_{0} - p{0}, p{0} - max_{0}, 0)")
_MAX_SQ_DIST_TO_BOX = _sum_of_squares("greatest(p{0} - min_{0}, max_{0} - p{0})")
_SQ_BOX_DIAGONAL = _sum_of_squares("max_{0} - min_{0}")


def grid_cell_expr(radius_m: float) -> str:
    """Return SQL for the grid cell of ``lon`` and ``lat``, sized so its points are all within ``radius_m`` of each other."""
    cell_size = literal(0.7 * math.degrees(radius_m / EARTH_RADIUS_M))
    return f"array(floor(lon / {cell_size}), floor(lat / {cell_size}))"


class SiteIndex:
    """A spatial index of sites for searches within ``radius_m``.

    ``sites`` has an integer ``site``, ``lon``, ``lat`` and the ``weights`` columns, with no duplicate
    coordinates. It is read several times and should be checkpointed. Probes (query points) have the same first
    three columns. No point may lie beyond ``max_latitude``, and searches do not cross the antimeridian.
    ``targets`` is a SQL predicate selecting the candidates for the nearest-neighbor search in ``around``.
    """

    def __init__(
        self,
        sites: DataFrame,
        radius_m: float,
        max_latitude: float,
        weights: Sequence[str] = (),
        capacity: int = CELL_CAPACITY,
        targets: str = "true",
    ) -> None:
        half_chord = math.sin(radius_m / EARTH_RADIUS_M / 2)
        self._weights = list(weights)
        self._reach = literal((2 * EARTH_RADIUS_M * half_chord) ** 2)
        self._cell_height = 1.0001 * math.degrees(2 * math.asin(half_chord))
        self._cell_width = 1.0001 * math.degrees(
            2 * math.asin(half_chord / math.cos(math.radians(max_latitude)))
        )
        sites_with_coords = self._locate(sites).withColumn("is_target", expr(targets))
        self._levels, self._leaves = self._divide(sites_with_coords, capacity)

    def within(self, probes: DataFrame) -> DataFrame:
        """Return ``probe``, ``site`` and the weights of the sites within the radius of each probe, including itself.

        A row is either one site or a group of sites all within the radius of the probe and of each other.
        A group has its lowest ``site`` and its summed weights. Each site is counted at most once per probe.
        """
        return self._descend(probes, seek_nearest=False).select(
            "probe", "site", *self._weights
        )

    def around(self, probes: DataFrame) -> DataFrame:
        """Return each ``probe`` with the summed weights and the ``metres`` to the nearest other target, within the radius."""
        diameter = literal(2 * EARTH_RADIUS_M)
        totals = {name: f"sum(if(counted, 0, {name}))" for name in self._weights}
        nearest_distance = f"{diameter} * asin(sqrt(min(to_target)) / {diameter})"
        return (
            self._descend(probes, seek_nearest=True)
            .groupBy("probe")
            .agg(*named_columns(**totals, metres=nearest_distance))
        )

    def _locate(self, points: DataFrame) -> DataFrame:
        """Add each point's Cartesian coordinates, and its coordinates ``u`` and ``v`` on the coarsest grid."""
        radius = literal(EARTH_RADIUS_M)
        return points.selectExpr(
            "*",
            f"{radius} * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{radius} * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{radius} * sin(radians(lat)) AS z",
            f"lon / {literal(self._cell_width)} AS u",
            f"lat / {literal(self._cell_height)} AS v",
        )

    def _divide(
        self, sites: DataFrame, capacity: int
    ) -> tuple[list[DataFrame], DataFrame]:
        """Return the bounding boxes and totals of the cells at each depth, and every site with its leaf cell.

        Only dense cells are kept at depth 0; if there are none, the list of levels is empty.
        """
        cell_aggs = named_columns(
            n_sites="count(*)",
            site="min(site)",
            first_target="min(if(is_target, site, NULL))",
            last_target="max(if(is_target, site, NULL))",
            **{name: f"sum({name})" for name in self._weights},
            **{
                f"{bound}_{axis}": f"{bound}({axis})"
                for bound in ("min", "max")
                for axis in "xyz"
            },
        )
        is_dense = f"n_sites > {capacity} AND depth < {_MAX_DEPTH}"
        levels, leaves = [], []
        for depth in range(_MAX_DEPTH + 1):
            scale = 1 << (_CELL_SPLIT_BITS * depth)
            cell_cols = named_columns(
                depth=str(depth),
                cell_x=f"floor(u * {scale})",
                cell_y=f"floor(v * {scale})",
            )
            gridded_sites = sites.select("*", *cell_cols)
            cells = (
                gridded_sites.groupBy(*_CELL_COLUMNS)
                .agg(*cell_aggs)
                .withColumn("crowded", expr(is_dense))
            )
            cells = storage.checkpoint(cells.where("crowded OR depth > 0"))
            dense_cells = cells.where("crowded").select(*_CELL_COLUMNS)
            if dense_cells.isEmpty():
                break
            levels.append(cells)
            leaves.append(gridded_sites.join(dense_cells, _CELL_COLUMNS, "left_anti"))
            sites = storage.checkpoint(
                gridded_sites.join(dense_cells, _CELL_COLUMNS, "left_semi").drop(
                    *_CELL_COLUMNS
                )
            )
        return ([*levels, cells] if levels else []), union_by_name(
            [*leaves, gridded_sites]
        )

    def _descend(self, probes: DataFrame, seek_nearest: bool) -> DataFrame:
        """Return the whole cells and individual sites within the radius of each probe.

        Target sites other than the probe have their squared chord length in ``to_target``. A cell is expanded
        if the circle intersects it or if it may contain the nearest target. The contents of a cell whose
        totals were already included are marked as ``counted``.

        The probe side drives the cost. Merge join hints stop Spark from broadcasting the probes to the few
        tasks that read the cells.
        """
        neighbor_cells = (
            self._locate(probes)
            .selectExpr(
                "site AS probe", "x AS px", "y AS py", "z AS pz", "0 AS depth", "u", "v"
            )
            .selectExpr("*", "explode(sequence(floor(u) - 1, floor(u) + 1)) AS cell_x")
            .selectExpr("*", "explode(sequence(floor(v) - 1, floor(v) + 1)) AS cell_y")
            .selectExpr(*_PROBE_COLUMNS, *_CELL_COLUMNS, "false AS counted")
        )
        has_target = "(first_target <> probe OR last_target <> probe)"
        upper_bound = f"min(if({has_target}, {_MAX_SQ_DIST_TO_BOX}, NULL)) OVER (PARTITION BY probe)"
        cell_flags = named_columns(
            is_whole=f"counted OR ({_MAX_SQ_DIST_TO_BOX} <= {self._reach} AND {_SQ_BOX_DIAGONAL} <= {self._reach})",
            may_be_nearest=(
                f"{has_target} AND {_MIN_SQ_DIST_TO_BOX} <= {upper_bound}"
                if seek_nearest
                else "false"
            ),
        )
        contained_cells = []
        leaf_candidates = [neighbor_cells]
        frontier = neighbor_cells
        for depth, cells in enumerate(self._levels):
            parent_shift = _CELL_SPLIT_BITS if depth else 0
            keyed_cells = cells.selectExpr(
                "*",
                f"cell_x >> {parent_shift} AS via_x",
                f"cell_y >> {parent_shift} AS via_y",
            )
            keyed_probes = frontier.selectExpr(
                *_PROBE_COLUMNS, "counted", "cell_x AS via_x", "cell_y AS via_y"
            )
            matches = keyed_probes.join(
                keyed_cells.hint("merge"), ["via_x", "via_y"]
            ).where(f"{_MIN_SQ_DIST_TO_BOX} <= {self._reach}")
            matches = storage.checkpoint(
                matches.select(
                    *neighbor_cells.columns,
                    "crowded",
                    "site",
                    *self._weights,
                    *cell_flags,
                )
            )
            contained_cells.append(
                matches.where("is_whole AND NOT counted").select(
                    "probe", "site", "counted", *self._weights
                )
            )
            to_expand = matches.where("may_be_nearest OR NOT is_whole").withColumn(
                "counted", col("is_whole")
            )
            leaf_candidates.append(
                to_expand.where("NOT crowded").select(*neighbor_cells.columns)
            )
            frontier = to_expand.where("crowded")
        sites = (
            union_by_name(leaf_candidates)
            .join(self._leaves.hint("merge"), _CELL_COLUMNS)
            .where(f"{_SQ_DIST_TO_SITE} <= {self._reach}")
        )
        sq_dist_to_target = (
            f"if(is_target AND site <> probe, {_SQ_DIST_TO_SITE}, NULL) AS to_target"
        )
        return union_by_name(
            [
                sites.selectExpr(
                    "probe", "site", "counted", *self._weights, sq_dist_to_target
                ),
                *contained_cells,
            ]
        )
