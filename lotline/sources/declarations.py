"""Parse a layer's coordinate reference system (CRS) from the well-known text (WKT) in its ``.prj`` file.

Only parameter values are used. CRS names and authority codes vary between programs and are often stale.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lotline.functions.projection import (
    FLATTENING,
    SEMI_MAJOR_AXIS,
    compute_projection_frame,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A geographic CRS has a ``unit`` in degrees. A projected CRS has a ``frame`` from ``compute_projection_frame``.
_CRS_SCHEMA = "struct<problem:string,meridian:double,unit:double,frame:array<double>>"
_CRS_ARROW_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "meridian": pa.float64(),
        "unit": pa.float64(),
        "frame": pa.list_(pa.float64()),
    }
)

_WKT_TOKEN_PATTERN = r'"[^"]*"|\w+\s*[\[(]|[^\s,"\[\]()]+|[^\s,]'
_SUPPORTED_PROJECTIONS = ("transverse_mercator", "gauss_kruger")
_PROJECTION_PARAMETERS = (
    "central_meridian",
    "latitude_of_origin",
    "scale_factor",
    "false_easting",
    "false_northing",
)


def parse_crs_column(wkt: Column) -> Column:
    """Apply ``read_declaration`` to a WKT column and return the result as a struct."""
    return arrow_udf(_parse_declarations, _CRS_SCHEMA)(wkt)


def read_declaration(text: str | None) -> dict:
    """Parse WKT into a ``meridian`` and a ``unit`` or ``frame``, or a ``problem``: absent, unreadable or unsupported.

    Supports geographic and transverse Mercator systems on GRS80, and on WGS 84, whose axes differ from those of
    GRS80 by a tenth of a millimetre. No datum shift is applied.
    """
    if not (text or "").strip():
        return {"problem": "absent"}
    try:
        return _extract_crs(_parse_wkt(text.removeprefix("\ufeff")))
    except NotImplementedError:
        return {"problem": "unsupported"}
    except (ArithmeticError, AttributeError, LookupError, TypeError, ValueError):
        return {"problem": "unreadable"}


def _parse_declarations(texts: pa.Array) -> pa.Array:
    return pa.array(map(read_declaration, texts.to_pylist()), _CRS_ARROW_TYPE)


def _extract_crs(root: list) -> dict:
    if root[0] not in ("GEOGCS", "PROJCS"):
        raise NotImplementedError
    geogcs = root if root[0] == "GEOGCS" else _find_child(root, "GEOGCS")
    semi_major_axis, inverse_flattening = map(
        _parse_number, _find_child(_find_child(geogcs, "DATUM"), "SPHEROID")[2:4]
    )
    if (
        abs(semi_major_axis - SEMI_MAJOR_AXIS) > 0.001
        or abs(inverse_flattening - 1 / FLATTENING) > 1e-5
    ):
        raise NotImplementedError
    # Round so that a degree unit, written in radians with as few as nine digits, converts to exactly 1.
    unit_degrees = float(
        f"{math.degrees(_parse_number(_find_child(geogcs, 'UNIT')[2], above=0)):.7g}"
    )
    prime_meridian = _parse_number(_find_child(geogcs, "PRIMEM")[2])
    if root is geogcs:
        return {"meridian": prime_meridian, "unit": unit_degrees}

    params = {
        _node_name(node): _parse_number(node[2])
        for node in root
        if node[0] == "PARAMETER"
    }
    if _node_name(
        _find_child(root, "PROJECTION")
    ) not in _SUPPORTED_PROJECTIONS or params.keys() - set(_PROJECTION_PARAMETERS):
        raise NotImplementedError
    longitude, latitude, scale, easting, northing = (
        params[name] for name in _PROJECTION_PARAMETERS
    )
    unit_metres = _parse_number(_find_child(root, "UNIT")[2], above=0)
    frame = compute_projection_frame(
        latitude * unit_degrees,
        _parse_number(scale, above=0),
        easting * unit_metres,
        northing * unit_metres,
        unit_metres,
    )
    return {"meridian": prime_meridian + longitude * unit_degrees, "frame": frame}


def _parse_wkt(text: str) -> list:
    """Parse WKT into nested lists, each holding a keyword followed by its arguments."""
    stack = [[]]
    for token in re.findall(_WKT_TOKEN_PATTERN, text):
        if token in "])":
            stack[-2].append(stack.pop())
        elif token.endswith(("[", "(")):
            stack.append([token[:-1].strip().upper()])
        else:
            stack[-1].append(token)
    ((root,),) = stack
    if isinstance(root, str):
        raise ValueError("no well-known text")
    return root


def _find_child(node: list, keyword: str) -> list:
    (child,) = (child for child in node if child[0] == keyword)
    return child


def _node_name(node: list) -> str:
    return node[1].strip('"').lower().replace(" ", "_")


def _parse_number(text: str | float, above: float = -math.inf) -> float:
    if not above < float(text) < math.inf:
        raise ValueError(f"{text} is out of range")
    return float(text)
