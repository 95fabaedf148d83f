"""Read polygons from shapefiles stored in a binary column, distributing large files across tasks.

The task that extracts a file scans its record headers, validates the ring and vertex counts and splits
the file into pieces. The pieces are shuffled into balanced partitions, where their coordinates are passed
to Arrow as raw bytes.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotline.session import register_pickle_by_value
from lotline.sources.archives import read_members
from lotline.sources.decoding import Chunk, decode_files
from lotline.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

SHAPES_PER_PIECE = 10_000
SHAPES_SCHEMA = f"record_no bigint, outline {SCHEMAS['parcels']['outline']}"

# File header: file code and file length. Record header: content length. Both lengths are in 16-bit words.
_HEADER, HEADER_BYTES = ">i20xI72x", 100
_RECORD, RECORD_BYTES = ">4xI", 8
# Byte offsets within a record's content, after the shape type and the bounding box.
_N_RINGS, _N_VERTICES, _RING_STARTS = 36, 40, 44
_VERTEX_BYTES = 16
_FILE_CODE = 9994
# Shape types: Null Shape, then Polygon, PolygonZ and PolygonM.
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)


def read_shapes(
    files_df: DataFrame,
    member: str | None = None,
    aliases: Mapping[str, str] | None = None,
    piece_shapes: int = SHAPES_PER_PIECE,
) -> DataFrame:
    """Replace each file's ``content`` with a row per shape: its ``record_no`` and its ``outline`` exactly as stored.

    If ``member`` is given, the content is an archive containing the shapefile. ``files_df`` must also have
    a ``file_id`` column. Record 0 represents the header and, like a null shape, has no rings. A malformed or
    truncated file yields no rows.
    """

    def split_file(content: bytes) -> Iterator[Chunk]:
        (content,) = read_members(content, [member], aliases)
        try:
            file_offsets = scan_record_offsets(
                content, HEADER_BYTES, read_declared_length(content, len(content))
            )
            piece_starts = range(0, max(len(file_offsets) - 1, 1), piece_shapes)
            offsets_by_piece = {
                start + 1: file_offsets[start : start + piece_shapes + 1]
                for start in piece_starts
            }
            for offsets in offsets_by_piece.values():
                validate_records(content, offsets)
        except (ValueError, struct.error):
            return
        for first_no, offsets in offsets_by_piece.items():
            yield pa.array([first_no]), pa.array(
                [content[offsets[0] : offsets[-1]]]
            ), pa.array([(offsets - offsets[0]).tobytes()])

    pieces_df = decode_files(
        files_df,
        split_file,
        ["content"],
        "first_no bigint, piece binary, borders binary",
    )
    pieces_df = pieces_df.hint("rebalance", col("file_id"), col("first_no"))
    return decode_files(
        pieces_df, decode_shapes, ["first_no", "piece", "borders"], SHAPES_SCHEMA
    )


def decode_shapes(first_no: int, piece: bytes, borders: bytes) -> Iterator[Chunk]:
    n_rings, ring_sizes, starts, stops = _parse_record_layout(
        piece, np.frombuffer(borders, np.int64)
    )
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(piece)
    )
    is_coordinate = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    coordinates = (
        np.frombuffer(piece, np.uint8)[is_coordinate].view("<f8").reshape(-1, 2)
    )
    if first_no == 1:
        first_no, n_rings = 0, np.append(0, n_rings)
    outlines = _to_list_array(
        _to_list_array(
            pa.StructArray.from_arrays(coordinates.T, ["x", "y"]), ring_sizes
        ),
        n_rings,
    )
    yield pa.array(np.arange(len(outlines)) + first_no), outlines


def read_declared_length(header: bytes, file_bytes: int) -> int:
    """Return the file length in bytes declared in the header, which must not exceed the actual file size."""
    file_code, file_words = struct.unpack_from(_HEADER, header)
    _require(file_code == _FILE_CODE and 2 * file_words <= file_bytes)
    return 2 * file_words


def scan_record_offsets(content: bytes, start: int, limit: int) -> np.ndarray:
    """Return the start offset of each record from ``start`` up to ``limit``, plus the end offset of the last one."""
    offsets = array("q", [end := start])
    while end < limit:
        offsets.append(
            end := end + RECORD_BYTES + 2 * struct.unpack_from(_RECORD, content, end)[0]
        )
    return np.array(offsets)


def validate_records(content: bytes, borders: np.ndarray) -> None:
    """Raise a ``ValueError`` unless the offsets in ``borders`` delimit complete polygons or null shapes."""
    _require(borders[-1] <= len(content))
    _parse_record_layout(content, borders)


def _parse_record_layout(content: bytes, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the ring count per record, the size of each ring, and each polygon's coordinate start and stop offsets."""
    data = np.frombuffer(content, np.uint8)

    def read_uint32(offsets: np.ndarray) -> np.ndarray:
        return (
            data[offsets[:, None] + np.arange(4)].view("<u4").ravel().astype(np.int64)
        )

    starts = borders[:-1] + RECORD_BYTES
    ends = borders[1:]
    _require(starts + 4 <= ends)
    is_polygon = read_uint32(starts) != _NULL_SHAPE
    starts = starts[is_polygon]
    ends = ends[is_polygon]
    _require(
        np.isin(read_uint32(starts), _POLYGON_SHAPES) & (starts + _RING_STARTS <= ends)
    )
    n_rings = read_uint32(starts + _N_RINGS)
    n_vertices = read_uint32(starts + _N_VERTICES)
    coord_starts = starts + _RING_STARTS + 4 * n_rings
    _require(
        (coord_starts + _VERTEX_BYTES * n_vertices <= ends)
        & ((n_rings > 0) | (n_vertices == 0))
    )

    shape_idx = np.repeat(np.arange(len(starts)), n_rings)
    ring_idx = np.arange(len(shape_idx)) - (np.cumsum(n_rings) - n_rings)[shape_idx]
    ring_starts = read_uint32(starts[shape_idx] + _RING_STARTS + 4 * ring_idx)
    ring_sizes = (
        np.where(
            ring_idx == n_rings[shape_idx] - 1,
            n_vertices[shape_idx],
            np.roll(ring_starts, -1),
        )
        - ring_starts
    )
    _require((ring_sizes >= 0) & ((ring_idx > 0) | (ring_starts == 0)))

    rings_per_record = np.zeros(len(is_polygon), np.int64)
    rings_per_record[is_polygon] = n_rings
    return (
        rings_per_record,
        ring_sizes,
        coord_starts,
        coord_starts + _VERTEX_BYTES * n_vertices,
    )


def _require(conditions: np.ndarray | bool) -> None:
    if not np.all(conditions):
        raise ValueError("not a whole shapefile of polygons")


def _to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)
