from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotline.llm.queries import shard_report
from lotline.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.samples import collect_by_doc_id, edge_case_texts


def curve_index_to_cell(index: int, n_axes: int, bits: int) -> list[int]:
    """Decode a Hilbert curve index into its cell coordinates (the inverse of `hilbert_index`)."""
    gray_code = f"{index ^ index >> 1:0{n_axes * bits}b}"
    cell = [int(gray_code[axis::n_axes], 2) for axis in range(n_axes)]
    for bit in range(1, bits):
        for axis in reversed(range(n_axes)):
            if cell[axis] >> bit & 1:
                cell[0] ^= 2**bit - 1
            else:
                difference = cell[axis] % 2**bit - cell[0] % 2**bit
                cell[0], cell[axis] = cell[0] + difference, cell[axis] - difference
    return cell


def test_cells_shards_and_slots_match_reference(spark, many_tasks, larger_sample):
    docs = pq.read_table(f"{larger_sample}/documents.parquet").to_pylist()
    rows = collect_by_doc_id(shard_report(spark, larger_sample))
    points = {
        doc["doc_id"]: (doc["lang"], doc["source"], len(doc["text"].encode()))
        for doc in docs
    }
    axes = [sorted(values) for values in zip(*points.values())]
    for doc_id, point in points.items():
        cell = [
            (axis.index(value) + axis.count(value) // 2) * 256 // len(docs)
            for axis, value in zip(axes, point)
        ]
        assert curve_index_to_cell(rows[doc_id].curve, 3, 8) == cell
    sort_keys = sorted(
        (rows[doc["doc_id"]].curve, zlib.crc32(doc["text"].encode()), doc["doc_id"])
        for doc in docs
    )
    shards = [rank * 40 // len(docs) for rank in range(len(docs))]
    expected = [
        (shard, rank - shards.index(shard)) for rank, shard in enumerate(shards)
    ]
    assert [
        (rows[doc_id].shard, rows[doc_id].slot) for *_, doc_id in sort_keys
    ] == expected


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_assigns_distinct_shards_when_fewer_documents_than_shards(spark, odd_corpus):
    rows = collect_by_doc_id(shard_report(spark, odd_corpus))
    contents = {n: (text or "").encode() for n, text in edge_case_texts().items()}
    expected = {
        n: (len(content) + 16, zlib.crc32(content), 0)
        for n, content in contents.items()
    }
    assert {
        n: (row.size, row.text_crc32, row.slot) for n, row in rows.items()
    } == expected
    assert len({row.shard for row in rows.values()} & set(range(40))) == len(rows)


def test_written_shards_are_balanced_and_clustered_on_every_dimension(
    spark, many_tasks, tmp_path
):
    grid_columns = "pow(2, id % 32) AS x", "char(65 + id div 32) AS y"
    docs = spark.range(1024).selectExpr("id AS doc_id", "'' AS text", *grid_columns)
    assignment = assign_shards(docs, 16, ["x", "y"])
    write_shards(docs, assignment, str(tmp_path / "shards"))
    rows = collect_by_doc_id(assignment)
    for shard in range(16):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        written = pq.ParquetFile(file).read().to_pydict()
        assert [(rows[n].shard, rows[n].slot) for n in written["doc_id"]] == [
            (shard, slot) for slot in range(64)
        ]
        assert len(set(written["x"])) == len(set(written["y"])) == 8


def test_splits_skewed_cell_into_shards_balanced_by_bytes(spark, many_tasks):
    columns = "repeat('x', int(id % 90)) AS text", "nullif(id < 400, false) AS hot"
    docs = spark.range(600).selectExpr("id AS doc_id", *columns)
    rows = assign_shards(docs, 7, ["hot"], balance="bytes").collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(7)) and all(
        abs(size - sizes.total() / 7) <= 105 for size in sizes.values()
    )
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in counts for n in range(counts[shard])
    }
