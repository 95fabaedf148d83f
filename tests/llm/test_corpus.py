"""Tests common to all operators: edge-case rows, empty tables, parity with reference SQL, and shared helpers."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotline.llm import queries
from lotline.llm.arrays import distinct, hash_words, occurrence_numbers, stable_argsort
from lotline.llm.corpus import ensure_unique_ids, read_table
from lotline.llm.ordering import count_below, running_total
from tests.llm.samples import collect_by_doc_id, edge_case_texts
from tests.support.compare import assert_same_rows

REPORTS = (
    queries.license_report,
    queries.exact_duplicate_report,
    queries.bpe_round_trip,
    queries.repeated_passage_report,
    queries.near_duplicate_report,
    queries.shard_report,
    queries.quality_report,
    queries.language_model_report,
    queries.packing_report,
    queries.benchmark_match_report,
    queries.toxicity_report,
)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_table_returns_no_rows(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.license_report, "license_phrases"),
        (queries.exact_duplicate_report, "exact_duplicates"),
        (queries.benchmark_match_report, "best_matches"),
    ],
)
def test_report_matches_reference_sql(
    spark, sample, odd_corpus, tidy_corpus, report, statement
):
    for folder, reference_folder in ((sample, sample), (odd_corpus, tidy_corpus)):
        connection = duckdb.connect()
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{reference_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(queries.load_reference_sql(statement))
        assert_same_rows(
            report(spark, folder).select(expected.columns), expected.fetchall()
        )


def test_ensure_unique_ids_drops_null_ids_and_deduplicates(spark, odd_corpus):
    docs = read_table(spark, odd_corpus)
    deduplicated_df = ensure_unique_ids(docs)
    assert deduplicated_df.columns == docs.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    } == edge_case_texts()


def test_running_total_spans_partitions(spark, many_tasks):
    df, total = running_total(
        spark.range(100).withColumn("key", -col("id")), ["key"], "id"
    )
    rows = df.withColumn("below", count_below(col("id"), [3, 10, 50])).collect()
    assert total == 4950
    assert {row.id: row.before for row in rows} == {
        n: sum(range(n + 1, 100)) for n in range(100)
    }
    assert all(
        row.below == sum(bound < row.id for bound in (3, 10, 50)) for row in rows
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \t\x00", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts])[1:], b"\t")
    words = [text.encode().lower().split() for text in texts]
    assert counts.tolist() == [len(doc_words) for doc_words in words]
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1]), max_size=30))
def test_sorts_and_counts_hashes_that_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert stable_argsort(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    assert all(
        map(np.array_equal, distinct(hashes), np.unique(hashes, return_inverse=True))
    )
    expected = [
        values[: n + 1].count(value) * (values.count(value) > 1)
        for n, value in enumerate(values)
    ]
    assert occurrence_numbers(hashes).tolist() == expected
