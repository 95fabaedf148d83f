"""Tests that byte-range reads match whole-file reads. All files are synthetic, some deliberately corrupted."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_extract

from lotline.operators.frames import union_by_name
from lotline.sources import large_shapes
from tests.support.city import make_lot, write_tables
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    to_landed_rows,
    make_dbase_file,
    make_shapefile,
    make_shape_index,
    make_zip_file,
)

OUTLINES = [
    (
        None
        if n % 7 == 0
        else [make_lot(n, 0) * (1 + 30 * (n == 20)), make_lot(n, 1)][: n % 3]
    )
    for n in range(60)
]
RECORDS = [("20190228", f"{n}", " Côte", f"{n / 4}") for n in range(60)]
ATTRIBUTES = make_dbase_file(
    {"UPDATED": 8, "HANDLE": 11, "STREET": 9, "FRONTAGE": 6},
    RECORDS,
    deleted=[1, 17, 60],
)
SHAPES = make_shapefile(OUTLINES)
INDEX = make_shape_index(OUTLINES)

# The (.shp, .shx, .dbf) file contents of each layer.
LAYERS = [
    (SHAPES, INDEX, ATTRIBUTES),
    (SHAPES, None, make_dbase_file({"HANDLE": 3}, [[f"{n}"] for n in range(50)])),
    (SHAPES, INDEX[:300] + INDEX[308:], ATTRIBUTES),
    (SHAPES, INDEX[:-8], ATTRIBUTES),
    (SHAPES, INDEX + INDEX[-8:], ATTRIBUTES),
    (SHAPES, make_shape_index(OUTLINES[::-1]), ATTRIBUTES),
    (SHAPES + b"padding" * 200, random.Random(1).randbytes(len(INDEX)), ATTRIBUTES),
    (SHAPES, b"", ATTRIBUTES),
    (SHAPES[:-1], INDEX, ATTRIBUTES),
    (SHAPES[:-300] + b"\xff" * 300, INDEX, ATTRIBUTES),
    (SHAPES, INDEX, ATTRIBUTES[:-9]),
    (b"junk", INDEX, b"junk"),
    (make_shapefile([]), make_shape_index([]), make_dbase_file({"HANDLE": 1}, [])),
]


def replace_path_with_file_id(df):
    return df.withColumn(
        "path", regexp_extract("path", r"file (\d+)", 1).cast("bigint")
    )


@pytest.fixture(scope="module")
def layers(tmp_path_factory) -> tuple[str, str]:
    """Write the layers both as plain files and as a landed files table, and return the two directories."""
    layers_dir = tmp_path_factory.mktemp("layers")
    deliveries = []
    for file_id, contents in enumerate(LAYERS, 1):
        files = {
            f"parcels.{extension}": data
            for extension, data in zip(("shp", "shx", "dbf"), contents)
            if data is not None
        }
        (layers_dir / f"file {file_id} 5%").mkdir()
        for name, content in files.items():
            (layers_dir / f"file {file_id} 5%" / name).write_bytes(content)
        deliveries.append({"shapes.zip": make_zip_file(*files.items())})
    return str(layers_dir), write_tables(
        tmp_path_factory.mktemp("landed"), {"landed_files": to_landed_rows(*deliveries)}
    )


@pytest.fixture(scope="module")
def odd_downloads(odd, tmp_path_factory) -> str:
    downloads_dir = tmp_path_factory.mktemp("downloads")
    for landed_file in pq.read_table(f"{odd}/landed_files.parquet").to_pylist():
        path = (
            downloads_dir
            / "delivery_id={delivery_id}/file {file_id:03d} 5%/{file_name}".format(
                **landed_file
            )
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(landed_file["payload"] or b"")
    return str(downloads_dir)


def test_valid_index_avoids_sequential_scan(spark, layers, monkeypatch):
    monkeypatch.setattr(large_shapes, "_walked_ranges", lambda path, width: iter(()))
    shapes = replace_path_with_file_id(
        large_shapes.read_shape_files(spark, layers[0], 1000)
    )
    assert_same_rows(shapes.groupBy("path").count(), [(1, 61), (11, 61), (13, 1)])
