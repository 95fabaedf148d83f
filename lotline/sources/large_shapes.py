"""Read shapefiles of any size in byte ranges derived from their ``.shx`` index.

Records are variable-length, and each header only locates the next record. The index lists all record offsets, so each
task finds its records by binary search. The index is not trusted: each task verifies that the records run contiguously
from its first offset to the next task's. If this check fails for any task of a file, or the index is missing, a single
task scans that file's record headers sequentially to compute the ranges instead.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotline import storage
from lotline.operators.frames import union_by_name
from lotline.session import register_pickle_by_value
from lotline.sources.decoding import Chunk, decode_files
from lotline.sources.ranges import SPLIT_BYTES, list_files, open_ranged
from lotline.sources.shapefile import (
    HEADER_BYTES,
    RECORD_BYTES,
    SHAPES_SCHEMA,
    validate_records,
    decode_shapes,
    read_declared_length,
    scan_record_offsets,
)

register_pickle_by_value(__name__)

# Index entry: a record's offset and length, both in 16-bit words.
_ENTRY, _ENTRY_BYTES = ">I4x", 8

_RANGES_SCHEMA = "first_no bigint, start bigint, stop bigint, is_sound boolean"
_INVALID_RANGE = (0, 0, 0, False)


def read_shape_files(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``path``, ``record_no`` and ``outline`` for every shape in the ``.shp`` files under ``folder``, recursively.

    As in ``shapefile.read_shapes``, record 0 represents the header, and a malformed or truncated file yields no rows.
    Each task holds about ``split_bytes`` in memory at a time, or a single shape if that is larger.
    """
    files_df = storage.materialize(list_files(spark, folder, "*.shp"), "shapefiles")
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        (files_df.agg(F.sum("length")).first()[0] or 0) // split_bytes,
    )
    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0, greatest(length - 1, 0), {split_bytes:d})) AS low"
    )

    def run_decoder(
        df: DataFrame, decoder: Callable[..., Iterator[Chunk]], output_schema: str
    ) -> DataFrame:
        repartitioned_df = df.repartition(n_tasks, *df.columns).withColumn(
            "file", col("path")
        )
        return decode_files(
            repartitioned_df, decoder, df.columns, output_schema
        ).withColumnRenamed("file", "path")

    indexed_df = storage.materialize(
        run_decoder(
            splits_df, partial(_range_from_index, width=split_bytes), _RANGES_SCHEMA
        ),
        "ranges",
    )
    scanned_df = run_decoder(
        _find_invalid_files(indexed_df),
        partial(_walked_ranges, width=split_bytes),
        _RANGES_SCHEMA,
    )
    candidate_dfs = [indexed_df, storage.materialize(scanned_df, "ranges")]
    ranges_df = union_by_name(
        df.join(_find_invalid_files(df), "path", "left_anti") for df in candidate_dfs
    )
    return run_decoder(
        ranges_df.drop("is_sound").distinct(), _read_shape_range, SHAPES_SCHEMA
    )


def _find_invalid_files(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.where("NOT is_sound").select("path").distinct()


def _range_from_index(path: str, low: int, width: int) -> Iterator[Chunk]:
    """Look up a split's record range in the index. Adjacent splits share a boundary, so their ranges are contiguous."""
    try:
        with open_ranged(path) as file, open_ranged(
            f"{path.removesuffix('.shp')}.shx"
        ) as index:
            end = read_declared_length(file.read(HEADER_BYTES), file.size())
            entry_nos = range((index.size() - HEADER_BYTES) // _ENTRY_BYTES)

            def read_offset(entry_no: int) -> int:
                position = HEADER_BYTES + entry_no * _ENTRY_BYTES
                return (
                    2 * struct.unpack(_ENTRY, index.read_at(_ENTRY_BYTES, position))[0]
                    if entry_no in entry_nos
                    else end
                )

            first = bisect_left(entry_nos, low, key=read_offset)
            last = (
                bisect_left(entry_nos, low + width, key=read_offset)
                if low + width < file.size()
                else len(entry_nos)
            )
            start = read_offset(first) if low else HEADER_BYTES
            stop = read_offset(last)
            actual_stop, n_records = _validate_record_range(
                file, start, min(low + width, end), min(stop, file.size())
            )
            record_range = (
                (first + 1, start, stop, True)
                if (actual_stop, n_records) == (stop, last - first)
                else _INVALID_RANGE
            )
    except (FileNotFoundError, ValueError, struct.error):
        record_range, n_records = _INVALID_RANGE, 0
    if record_range == _INVALID_RANGE or n_records or end <= HEADER_BYTES:
        yield [pa.array([value]) for value in record_range]


def _walked_ranges(path: str, width: int) -> Iterator[Chunk]:
    ranges, first_no, start = [], 1, HEADER_BYTES
    try:
        with open_ranged(path) as file:
            end = read_declared_length(file.read(HEADER_BYTES), file.size())
            while start < end or not ranges:
                stop, n_records = _validate_record_range(
                    file, start, min(start + width, end), file.size()
                )
                ranges.append((first_no, start, stop, True))
                first_no, start = first_no + n_records, stop
    except (ValueError, struct.error):
        ranges = [_INVALID_RANGE]
    yield [pa.array(column) for column in zip(*ranges)]


def _validate_record_range(
    file: pa.NativeFile, start: int, limit: int, max_stop: int
) -> tuple[int, int]:
    """Validate the consecutive records from ``start`` that begin before ``limit``; return their end offset and count."""
    if start >= limit:
        return start, 0
    content = file.read_at(limit - start + RECORD_BYTES, start)
    offsets = scan_record_offsets(content, 0, limit - start)
    if start + offsets[-1] > max_stop:
        raise ValueError("a record reaches too far")
    content += file.read_at(max(offsets[-1] - len(content), 0), start + len(content))
    validate_records(content, offsets)
    return start + int(offsets[-1]), len(offsets) - 1


def _read_shape_range(
    path: str, first_no: int, start: int, stop: int
) -> Iterator[Chunk]:
    with open_ranged(path) as file:
        content = file.read_at(stop - start, start)
    return decode_shapes(
        first_no, content, scan_record_offsets(content, 0, len(content)).tobytes()
    )
