from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.alignment import (
    banded_edit_distance,
    edit_distance_lower_bounds,
    is_within_edit_distance,
    build_word_bitmaps,
)
from lotline.llm.arrays import hash_words
from lotline.llm.buckets import bucket_by_rare_bigrams
from lotline.llm.corpus import Workspace
from lotline.llm.near_dedup import find_near_duplicates
from lotline.llm.order_minhash import OrderMinHash
from lotline.llm.queries import near_duplicate_report
from tests.llm.brute_force import connected_components, edit_distance
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents_df,
    replace_every_nth_word,
    edge_case_texts,
    prose,
)


def compute_sketches(texts, scheme: OrderMinHash) -> np.ndarray:
    return scheme.sketch(*hash_words(pa.array(texts), b",.\n"))


def test_edge_case_texts_form_expected_clusters(spark, odd_corpus):
    rows = collect_by_doc_id(near_duplicate_report(spark, odd_corpus))
    min_id = -(2**63)
    expected = {n: n for n in edge_case_texts()} | {
        0: -5,
        3: min_id,
        4: min_id,
        2**63 - 1: min_id,
    }
    assert {n: row.class_id for n, row in rows.items()} == expected
    assert (rows[min_id].class_size, rows[min_id].kept, rows[3].kept) == (
        4,
        True,
        False,
    )


def test_clusters_near_duplicates_but_not_texts_sharing_a_passage(spark):
    passage = prose(1000, 60)
    original = prose(2000, 150)
    texts = {n: f"{prose(n, 80)} {passage}" for n in range(40)}
    texts |= {100 + n: replace_every_nth_word(texts[n], 50) for n in range(20)}
    texts |= {
        1000 + n: replace_every_nth_word(original, 76 + n % 70, f"word{n}")
        for n in range(400)
    }
    class_ids = {
        n: row.class_id
        for n, row in collect_by_doc_id(
            find_near_duplicates(make_documents_df(spark, texts))
        ).items()
    }
    assert class_ids == {n: 1000 if n >= 1000 else n % 100 for n in texts}


def test_detects_scattered_edits_down_to_similarity_threshold(spark):
    # All texts are synthetic, and the copies are corrupted on purpose.
    rng, texts = random.Random(2), []
    for n, n_edits in enumerate([3, 4, 6, 8, 12] * 5):
        words = prose(n, 40).split()
        for pos in sorted(rng.sample(range(40), n_edits), reverse=True):
            words[pos : pos + 1] = rng.choice(
                [[], [f"new{pos}"], [f"new{pos}", words[pos]]]
            )
        texts += [prose(n, 40), " ".join(words)]
    for interval in (4, 5, 6, 7):
        texts += [
            prose(100 + interval, 40),
            replace_every_nth_word(prose(100 + interval, 40), interval),
        ]
    words = [re.findall(r"\w+", text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    rows = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert {n: row.class_id for n, row in rows.items()} == connected_components(
        range(len(texts)), edges
    )
    assert 23 <= len(edges) < len(texts) // 2


def test_clusters_match_brute_force_over_candidate_pairs(spark):
    """Edits accumulate across texts, so buckets contain transitive chains with no member similar to all the others."""
    rng = random.Random(1)
    scheme = OrderMinHash(sampled=2, n_sketches=8, min_agreeing=2)
    texts = [prose(3, 40)]
    for n in range(70):
        words = rng.choice(texts).split()
        for pos in rng.sample(range(24, 40), rng.randint(2, 6)):
            words[pos] = f"new{n}"
        texts.append(" ".join(words))
    sketches, words = compute_sketches(texts, scheme), [
        re.findall(r"\w+", text) for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (sketches[a] == sketches[b]).sum() >= 2
        and edit_distance(words[a], words[b]) <= 4
    ]
    rows = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), 0.9, scheme)
    )
    assert {n: row.class_id for n, row in rows.items()} == connected_components(
        range(len(texts)), edges
    )
    assert 5 < sum(row.kept for row in rows.values()) < 60


def test_oversized_mixed_buckets_preserve_clusters(spark):
    """Hundreds of texts share a passage. Some consist mostly of that passage, and some form near-duplicate chains."""
    rng = random.Random(5)
    passage = prose(0, 14)
    texts = []
    for n in range(400):
        words = (
            rng.choice(texts)
            if n % 3 == 2
            else f"{passage} {prose(n + 1, rng.randint(3, 18))}"
        ).split()
        for pos in rng.sample(range(len(words)), rng.randint(0, 4) * (n % 3 == 2)):
            words[pos : pos + 1] = rng.choice([[], [f"new{n}"], [f"new{n}", "the"]])
        texts.append(" ".join(words))
    sketches, words = compute_sketches(texts, OrderMinHash()), [
        re.findall(r"\w+", text) for text in texts
    ]
    word_counts = [*map(Counter, words)]
    edges = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * (word_counts[a] & word_counts[b]).total()
        >= 4 * (max_len := max(len(words[a]), len(words[b])))
        if 5 * edit_distance(words[a], words[b]) <= max_len
        and (sketches[a] == sketches[b]).any()
    }
    rows = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), crowd=20)
    )
    assert {n: row.class_id for n, row in rows.items()} == connected_components(
        range(len(texts)), edges
    )
    assert (
        Counter(sketches.ravel()).most_common(1)[0][1] > 200
        and 200 < sum(row.kept for row in rows.values()) < 350
    )
    for n, row in rows.items():
        assert (row.n_links > 0) == (row.class_size > 1) == (row.linked_id is not None)
        assert row.linked_id is None or tuple(sorted((n, row.linked_id))) in edges


def test_rare_bigram_bucketing_prunes_shared_passages_but_keeps_borderline_pairs(spark):
    texts = {
        n: f"{prose(0, 40)} {' '.join(f'w{n}x{pos}' for pos in range(40))}"
        for n in range(300)
    }
    # Three substitutions and one insertion in 19 words change as many bigrams as a near-duplicate pair allows.
    words = [f"v{pos}" for pos in range(19)]
    texts |= {
        300: " ".join(words),
        301: replace_every_nth_word(" ".join([words[0], "more", *words[1:]]), 6),
    }
    with Workspace() as workspace:
        docs = make_documents_df(spark, texts).selectExpr(
            "doc_id", "doc_id AS own", "text"
        )
        assert sorted(
            row.doc_id
            for row in bucket_by_rare_bigrams(docs, Fraction(4, 5), workspace).collect()
        ) == [300, 301]


@pytest.mark.parametrize("n_words", [5, 10, 25, 100, 1000])
def test_sketch_recall_is_high_at_threshold_for_all_lengths(n_words):
    texts = [[f"w{n}x{pos}" for pos in range(n_words)] for n in range(400)]
    copies = [
        [f"{word}new" if pos % 5 == 2 else word for pos, word in enumerate(words)]
        for words in texts
    ]
    text_sketches, copy_sketches = (
        compute_sketches([" ".join(words) for words in side], OrderMinHash())
        for side in (texts, copies)
    )
    assert (text_sketches == copy_sketches).any(axis=1).mean() > 0.97


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [prose(n, 100) for n in range(20)]
    original, identical, reordered, doubled = compute_sketches(
        [" ".join(order) for order in (parts, parts, parts[::-1], parts * 2)],
        OrderMinHash(5, 2, n_sketches=400),
    )
    assert (original == identical).all()
    assert (original == reordered).mean() < 0.15
    assert 0.15 < (original == doubled).mean() < 0.35


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.integers(0, 3), max_size=30)] * 2,
    st.integers(0, 30),
    st.integers(1, 9),
)
def test_banded_edit_distance_is_exact_within_band(a, b, band, strip_rows):
    distance = edit_distance(a, b)
    actual = banded_edit_distance(*sorted((a, b), key=len), band, strip_rows)
    assert actual == distance if distance <= band else actual >= distance
    assert is_within_edit_distance(np.array(a), np.array(b), band) == (distance <= band)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 70), *[st.lists(st.integers(0, 40), max_size=30)] * 2)
def test_bitmap_lower_bound_never_exceeds_edit_distance(n_shared, a, b):
    a, b = sorted(([*range(n_shared), *a], [*range(n_shared), *b]), key=len)
    bitmaps = build_word_bitmaps(np.array(a + b, np.uint64), np.array([len(a), len(b)]))
    assert (
        len(b) - len(a)
        <= edit_distance_lower_bounds(bitmaps[:1], bitmaps[1:], len(b) - len(a))
        <= edit_distance(a, b)
    )


def test_band_widens_for_large_shift():
    a = np.arange(5000)
    assert is_within_edit_distance(a, a + 400, 800) and not is_within_edit_distance(
        a, a + 400, 799
    )
