"""Spark SQL expression builders for Transverse Mercator projections on the GRS80 ellipsoid.

Uses the Krueger series to fourth order in the third flattening, as given by Karney,
"Transverse Mercator with an accuracy of a few nanometers" (2011).

A coordinate transform is a list of steps, each mapping a struct named ``p`` to the next step's input. Steps
can be applied to a column or to array elements, and intermediate values are computed only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from lotline.functions.lookups import literal
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# GRS80 equatorial radius in meters, and flattening.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101

US_SURVEY_FOOT = 1200 / 3937

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_N = FLATTENING / (2 - FLATTENING)
_RECTIFYING_RADIUS = SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Series coefficients: conformal sphere to plane, plane to conformal sphere, and conformal to geodetic latitude.
_FORWARD_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


@dataclass(frozen=True)
class TransverseMercator:
    """A projected coordinate reference system (CRS) and its area of use in longitude and latitude."""

    code: int
    origin_longitude: float
    origin_latitude: float
    scale: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float
    longitudes: tuple[float, float]
    latitudes: tuple[float, float]

    def covers(self, vertex: str) -> str:
        """Check whether a lon/lat vertex is within the area of use. False for null and NaN."""
        (west, east), (south, north) = map(literal, self.longitudes), map(
            literal, self.latitudes
        )
        return f"coalesce({vertex}.x BETWEEN {west} AND {east} AND {vertex}.y BETWEEN {south} AND {north}, false)"

    def from_degrees(self) -> list[str]:
        """Return the forward projection steps from lon/lat. Out-of-range input yields null ``x`` and ``y``."""
        e = literal(_ECCENTRICITY)
        sin_lat = "sin(radians(p.y))"
        radius, easting, northing = map(literal, self.frame())
        return [
            f"""if({self.covers("p")}, named_struct(
                'psi', atanh({sin_lat}) - {e} * atanh({e} * {sin_lat}),
                'lam', radians(p.x - {literal(self.origin_longitude)})), NULL)""",
            "named_struct('xi', atan2(sinh(p.psi), cos(p.lam)), 'eta', atanh(sin(p.lam) / cosh(p.psi)))",
            f"""named_struct(
                'x', {easting} + {radius} * (p.eta + {_series_sum(_FORWARD_COEFFS, "cos({0} * p.xi) * sinh({0} * p.eta)")}),
                'y', {northing} + {radius} * (p.xi + {_series_sum(_FORWARD_COEFFS, "sin({0} * p.xi) * cosh({0} * p.eta)")}))""",
        ]

    def to_degrees(self) -> list[str]:
        """Return the inverse projection steps to lon/lat. Coordinates are null where the inverse is undefined."""
        return inverse_projection_steps(
            *map(literal, (*self.frame(), self.origin_longitude))
        )

    def frame(self) -> tuple[float, float, float]:
        return compute_projection_frame(
            self.origin_latitude,
            self.scale,
            self.false_easting_m,
            self.false_northing_m,
            self.unit_m,
        )


def compute_projection_frame(
    origin_latitude: float,
    scale: float,
    false_easting_m: float,
    false_northing_m: float,
    unit_m: float,
) -> tuple[float, float, float]:
    """Return the scaled radius and the easting and northing of the central meridian at the equator, in map units."""
    sin_lat = math.sin(math.radians(origin_latitude))
    xi = math.atan(
        math.sinh(
            math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)
        )
    )
    rectifying_lat = xi + sum(
        coeff * math.sin(2 * order * xi)
        for order, coeff in enumerate(_FORWARD_COEFFS, 1)
    )
    radius = scale * _RECTIFYING_RADIUS
    return tuple(
        length / unit_m
        for length in (
            radius,
            false_easting_m,
            false_northing_m - radius * rectifying_lat,
        )
    )


# CRS of the map layers: a State Plane zone in US survey feet.
DEFAULT_CRS = TransverseMercator(
    code=102696,
    origin_longitude=-90.5,
    origin_latitude=35 + 50 / 60,
    scale=14999 / 15000,
    false_easting_m=250_000.0,
    false_northing_m=0.0,
    unit_m=US_SURVEY_FOOT,
    longitudes=(-93.0, -88.0),
    latitudes=(36.0, 42.0),
)


def inverse_projection_steps(
    radius: str, easting: str, northing: str, central_meridian: str
) -> list[str]:
    """Build the ``TransverseMercator.to_degrees`` steps from SQL expressions, so the parameters can vary by row."""
    return [
        f"named_struct('xi', (p.y - {northing}) / {radius}, 'eta', (p.x - {easting}) / {radius})",
        f"""named_struct(
            'xi', p.xi - {_series_sum(_INVERSE_COEFFS, "sin({0} * p.xi) * cosh({0} * p.eta)")},
            'eta', p.eta - {_series_sum(_INVERSE_COEFFS, "cos({0} * p.xi) * sinh({0} * p.eta)")})""",
        "named_struct('chi', asin(sin(p.xi) / cosh(p.eta)), 'lam', atan2(sinh(p.eta), cos(p.xi)))",
        f"""named_struct(
            'x', nanvl({central_meridian} + degrees(p.lam), NULL),
            'y', nanvl(degrees(p.chi + {_series_sum(_LATITUDE_COEFFS, "sin({0} * p.chi)")}), NULL))""",
    ]


def build_transform_steps(
    source: TransverseMercator | None, target: TransverseMercator | None
) -> list[str]:
    """Build the steps that transform coordinates from one CRS to another. ``None`` means lon/lat in degrees."""
    return [
        *(source.to_degrees() if source else []),
        *(target.from_degrees() if target else []),
    ]


def reproject_polygon(
    polygon: str,
    source: TransverseMercator | None = None,
    target: TransverseMercator | None = DEFAULT_CRS,
) -> str:
    """Reproject every vertex of a polygon, preserving ring and vertex order."""
    return apply_transform_steps(polygon, build_transform_steps(source, target))


def apply_transform_steps(polygon: str, steps: Sequence[str]) -> str:
    vertices = "ring"
    for step in steps:
        vertices = f"transform({vertices}, p -> {step})"
    return f"transform({polygon}, ring -> {vertices})"


def _series_sum(coefficients: Sequence[float], term_template: str) -> str:
    terms = (
        f"{literal(coeff)} * {term_template.format(2 * order)}"
        for order, coeff in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"
