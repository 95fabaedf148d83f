"""Test that parsed records do not depend on how a file is split into chunks."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.sources.delimited import csv_pieces, parse_csv_records
from lotline.sources.shapefile import read_shapes
from lotline.sources.splitting import split_records
from tests.support.by_hand import parse_csv
from tests.support.city import make_lot
from tests.support.compare import assert_same_rows
from tests.support.deliveries import make_csv_file, make_dbase_file, make_shapefile

SHAPEFILE_SCHEMA = "file_id bigint, content binary"


def make_plain_files_df(spark, files: list[tuple]):
    schema = "file_id bigint, format string, columns array<string>, content binary"
    table_expr = "struct('any' AS name, string(NULL) AS member, format, columns)"
    return spark.createDataFrame(files, schema).selectExpr(
        "file_id", "content", f"array({table_expr}) AS tables"
    )


def max_rows_per_partition(df) -> int:
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


@settings(max_examples=2000, database=None, derandomize=True, deadline=None)
@given(st.text('aé ",\r\n\\', max_size=40), st.integers(1, 3))
def test_csv_is_split_on_record_boundaries(text, chunk_size):
    header = parse_csv(text.encode())[:1]
    records = parse_csv(text.encode())[1:]
    starts = range(0, max(len(records), len(header)), chunk_size)
    expected = [header + records[start : start + chunk_size] for start in starts]
    chunks = list(csv_pieces(text.encode(), chunk_size))
    assert [parse_csv(chunk) for chunk in chunks] == expected
    expected_padded = [
        [(row + [None] * len(rows[0]))[: len(rows[0])] for row in rows]
        for rows in expected
    ]
    assert [
        parse_csv_records(chunk, None)[1].to_pylist() for chunk in chunks
    ] == expected_padded


@pytest.mark.parametrize("piece_records", [1, 2, 100])
def test_record_numbering_continues_across_chunks(spark, piece_records):
    files = [
        (1, "csv", ["b"], b'\xef\xbb\xbfb,a\r\n"x\ny",1\r\n\r\n,2\r\n"cut off'),
        (2, "padded_csv", ["b"], b'a,\tb\n1,\t"x, ""y"""\n2'),
        (
            3,
            "dbase",
            ["b"],
            make_dbase_file(
                {"a": 1, "b": 2}, [("1", "x"), ("2", "y"), ("3", "é")], deleted=[2]
            ),
        ),
        (4, "dbase", ["b"], make_dbase_file({"b": 1}, [])),
        (5, "csv", ["b"], b"a\n1\n2\n3\n"),
        (6, "csv", ["b"], b"a,b\n1,x\ry\n2,ends\r\r\n\r,\rstarts\n4,last\r"),
    ]
    expected = {
        1: {0: "b", 1: "x\ny", 2: "", 3: "cut off"},
        2: {0: "\tb", 1: 'x, "y"', 2: None},
        3: {0: "b", 1: "x ", 3: "é "},
        4: {0: "b"},
        5: {0: None},
        6: {0: "b", 1: "x\ry", 2: "ends\r", 3: "\rstarts", 4: "last\r"},
    }
    records = split_records(
        make_plain_files_df(spark, files),
        require_columns=True,
        piece_records=piece_records,
    )
    assert_same_rows(
        records.drop("source_table"),
        [
            (file_id, record_no, [field])
            for file_id, records in expected.items()
            for record_no, field in records.items()
        ],
    )


def test_large_file_is_parsed_across_partitions(spark, many_tasks):
    files = make_plain_files_df(
        spark, [(1, "csv", None, make_csv_file("a", zip(range(5000))))]
    )
    assert max_rows_per_partition(split_records(files, piece_records=100)) < 5000 / 3


def test_large_shapefile_is_decoded_across_partitions(spark, many_tasks):
    polygons = [
        [make_lot(n, 0), [], make_lot(n, 1)][: n % 4] if n % 7 else None
        for n in range(5000)
    ]
    shapes = read_shapes(
        spark.createDataFrame([(1, make_shapefile(polygons))], SHAPEFILE_SCHEMA),
        piece_shapes=100,
    )
    assert max_rows_per_partition(shapes) < 5000 / 3
    assert_same_rows(
        shapes,
        [
            (1, record_no, polygon or [])
            for record_no, polygon in enumerate([None, *polygons])
        ],
    )


def test_corrupt_last_chunk_invalidates_entire_shapefile(spark):
    """Simulate corruption by overwriting the last record's shape type, ring count, vertex count or first ring offset."""
    intact = make_shapefile([[make_lot(n, 0)] for n in range(5)])
    corrupted = [
        intact[:offset] + b"\x07" + intact[offset + 1 :]
        for offset in (-128, -92, -88, -84)
    ]
    files = spark.createDataFrame(
        list(enumerate([intact, intact[:-1], b"", *corrupted])), SHAPEFILE_SCHEMA
    )
    assert_same_rows(
        read_shapes(files, piece_shapes=2).groupBy("file_id").count(), [(0, 6)]
    )
