"""Tests for spelling variant grouping. All words are synthetic test data, and misspellings are intentional."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.bloom import build_filter_parts
from lotline.llm.corpus import read_table
from lotline.llm.queries import load_reference_sql
from lotline.llm.spelling import group_variants, extract_words
from tests.llm.brute_force import edit_distance
from tests.llm.samples import edge_case_texts
from tests.support.compare import assert_same_rows


def make_occurrences_df(spark, counts: dict):
    words = pa.array(Counter(counts).elements(), pa.string())
    return spark.createDataFrame(
        pa.table({name: words for name in ("word", "n", "key", "form")})
    )


def brute_force_corrections(counts: dict[str, int], ratio: int) -> list[tuple]:
    neighbors = {
        a: [b for b in counts if abs(len(a) - len(b)) < 2 and edit_distance(a, b) == 1]
        for a in counts
    }
    best_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in best_neighbor.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            a,
            corrections.get(a),
            find_root(a),
            n,
            len(neighbors[a]),
            counts.get(corrections.get(a)),
        )
        for a, n in counts.items()
    ]


@pytest.mark.parametrize("filter_bytes", [1 << 20, 600])
def test_dense_vocabulary_matches_brute_force_for_any_number_of_passes(
    spark, filter_bytes
):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("ab\x00é\uffee🙂", k=rng.randint(1, 4))) for _ in range(400)
    ]
    words += ["x" * n + suffix for n in (62, 63, 64, 65) for suffix in ("", "y")]
    counts = {word: 2 ** rng.randrange(7) for word in words}
    grouped = group_variants(make_occurrences_df(spark, counts), 1, 1, 2, filter_bytes)
    assert_same_rows(grouped, brute_force_corrections(counts, 2))


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"b" * n + "a" * (12 - n): 2**n for n in range(12)}
    assert {
        row.root
        for row in group_variants(make_occurrences_df(spark, counts), 1, 1, 2).collect()
    } == {"b" * 11 + "a"}


def test_handles_ties_thresholds_and_edge_case_words(spark):
    long_word = "".join(random.Random(2).choices("abc", k=20_000))
    counts = {
        "colourful": 20,
        "colorfull": 20,
        "colorful": 2,
        "colourfull": 3,
        "colourfu": 1,
        "colour": 50,
    }
    counts |= {None: 5, "": 5, long_word: 20, long_word[:9000] + long_word[9001:]: 2}
    expected = [
        ("colorful", "colorfull", "colorfull", 2, 2, 20),
        ("colourfull", None, "colourfull", 3, 2, None),
        *((word, None, word, 20, 2, None) for word in ("colourful", "colorfull")),
        (long_word, None, long_word, 20, 1, None),
        (long_word[:9000] + long_word[9001:], long_word, long_word, 2, 1, 20),
    ]
    assert_same_rows(group_variants(make_occurrences_df(spark, counts)), expected)


def test_extracts_words_from_edge_case_documents(spark, odd_corpus, empty_corpus):
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, text in edge_case_texts().items()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(word) >= 3
    ]
    assert_same_rows(
        extract_words(read_table(spark, odd_corpus), min_length=3), expected
    )
    assert (
        group_variants(extract_words(read_table(spark, empty_corpus))).collect() == []
    )


def test_sample_corpus_matches_reference_sql(spark, larger_sample):
    words = extract_words(read_table(spark, larger_sample))
    conn = duckdb.connect()
    conn.register("occurrences", words.toArrow())
    expected = conn.sql(load_reference_sql("spelling_variants")).fetchall()
    assert_same_rows(group_variants(words), expected)
    assert any(correction for _, correction, *_ in expected)


def test_bloom_filter_holds_each_key_in_one_part_with_few_false_positives(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(5, 8, 105_000)
    keys = rng.integers(0, 2**64, 105_000, np.uint64)
    words = spark.createDataFrame(
        pa.table({"length": lengths[:5000], "key": keys[:5000].view(np.int64)})
    )
    parts = list(build_filter_parts(words, 8000))
    hit_counts = sum(part.may_hold(lengths, keys) for part in parts)
    assert len(parts) == 3 and all(part.blocks[1:-1].nbytes <= 8000 for part in parts)
    assert (hit_counts[:5000] == 1).all() and 0 < hit_counts[5000:].mean() < 0.001
