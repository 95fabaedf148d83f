"""Spark SQL expression builders for polygon geometry.

A polygon is an array of rings: the exterior ring followed by any holes. A ring is a closed array of
``x, y`` structs whose last vertex equals its first. Arguments should be column names, since
they are repeated in the generated SQL.
"""

from __future__ import annotations

from lotline.functions.projection import DEFAULT_CRS


def validate_polygon(polygon: str) -> str:
    """Return the first validation error of a lon/lat polygon, or ``usable``. Other functions assume valid input."""
    return f"""
        CASE WHEN {polygon} IS NULL OR size({polygon}) = 0 THEN 'missing'
             WHEN exists({polygon}, ring -> exists(ring, p -> NOT {DEFAULT_CRS.covers("p")})) THEN 'bad_vertex'
             WHEN exists({polygon}, ring -> ring IS NULL OR size(ring) < 4) THEN 'short_ring'
             WHEN exists({polygon}, ring -> ring[0] <> element_at(ring, -1)) THEN 'open_ring'
             ELSE 'usable' END"""


def bbox_center(polygon: str, axis: str) -> str:
    """Return the center of the exterior ring's bounding box along the ``x`` or ``y`` axis."""
    return f"(array_min({polygon}[0].{axis}) + array_max({polygon}[0].{axis})) / 2"


def non_null_vertices(polygon: str) -> str:
    """Flatten all rings into one array, dropping vertices without coordinates."""
    return f"filter(flatten(array_compact({polygon})), p -> p.x IS NOT NULL)"


def bounding_box(vertices: str) -> dict[str, str]:
    return {
        f"{bound}_{axis}": f"array_{bound}({vertices}.{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }


def cross_product(a: str, b: str, c: str) -> str:
    """Return twice the signed area of triangle abc, positive if its vertices are in counterclockwise order."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def edges_cross(a: str, b: str, c: str, d: str) -> str:
    """Check whether edges ab and cd intersect at a single point interior to both. Touching does not count."""
    return f"(sign({cross_product(a, b, c)}) * sign({cross_product(a, b, d)}) < 0 AND sign({cross_product(c, d, a)}) * sign({cross_product(c, d, b)}) < 0)"


def ring_edges(ring: str) -> str:
    """Return a ring's edges as structs with endpoints ``a`` and ``b``."""
    vertex_pairs = f"arrays_zip(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1))"
    return f"CAST({vertex_pairs} AS array<struct<a: struct<x: double, y: double>, b: struct<x: double, y: double>>>)"


def signed_area(ring: str) -> str:
    """Compute the shoelace area relative to the first vertex, to avoid precision loss with large coordinates."""
    cross_term = cross_product(f"{ring}[0]", f"{ring}[i - 1]", f"{ring}[i]")
    return f"aggregate(sequence(1, size({ring}) - 1), 0D, (twice, i) -> twice + {cross_term}) / 2"


def area(polygon: str) -> str:
    """Compute the area of the exterior ring minus its holes, regardless of winding order."""
    ring_areas = f"transform({polygon}, (ring, place) -> if(place = 0, 1, -1) * abs({signed_area('ring')}))"
    return f"aggregate({ring_areas}, 0D, (total, part) -> total + part)"


def perimeter(polygon: str) -> str:
    """Compute the total length of all rings."""
    edge_length = "hypot(ring[i].x - ring[i - 1].x, ring[i].y - ring[i - 1].y)"
    return (
        f"aggregate({polygon}, 0D, (total, ring) -> "
        f"aggregate(sequence(1, size(ring) - 1), total, (length, i) -> length + {edge_length}))"
    )


def tile_x(longitude: str, zoom: int) -> str:
    """Return the Web Mercator tile column for a longitude, increasing eastward."""
    return f"int(floor(({longitude} + 180) / 360 * {2**zoom}))"


def tile_y(latitude: str, zoom: int) -> str:
    """Return the Web Mercator tile row for a latitude, increasing southward."""
    return f"int(floor((1 - asinh(tan(radians({latitude}))) / pi()) / 2 * {2**zoom}))"
