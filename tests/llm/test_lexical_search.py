from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotline.llm.fp_tree import Node, QueryBatch, TopKRankings, build_tree
from lotline.llm.lexical_search import BM25, search
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, make_documents_df, prose
from tests.support.compare import assert_same_rows
from tests.support.settings import changed_settings


def brute_force_search(
    texts: dict, items: dict, k: int, k1_tenths: int, b_percent: int
) -> list[tuple]:
    term_counts = {
        n: terms
        for n, text in texts.items()
        if (terms := Counter(re.findall(r"\w+", text or "")))
    }
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    total_terms = sum(map(Counter.total, term_counts.values()))

    def score_term(term: str, counts: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freqs[term] + 1))
        )
        norm = (
            100
            - b_percent
            + b_percent * counts.total() * len(term_counts) // total_terms
        )
        return (
            idf * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * norm))
            if term in counts
            else 0
        )

    rows = []
    for item_id, text in items.items():
        scores = {
            n: sum(score_term(term, counts) for term in re.findall(r"\w+", text))
            for n, counts in term_counts.items()
        }
        top_k = sorted(filter(scores.get, scores), key=lambda n: (-scores[n], n))[:k]
        rows += [(item_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return rows


def make_leaf(doc_id: int, counts: dict[int, int], norm: int = 100) -> Node:
    return Node(
        np.array(sorted(counts)),
        np.array([counts[term] for term in sorted(counts)]),
        norm,
        doc_id,
    )


def make_queries(*weights: dict[int, int]) -> QueryBatch:
    terms, values = np.array([entry for query in weights for entry in query.items()]).T
    return QueryBatch(
        np.arange(len(weights)),
        np.array([len(query) for query in weights]),
        terms,
        values,
    )


@pytest.mark.parametrize(
    "k, k1_tenths, b_percent, block_bytes",
    [(10, 8, 75, 1 << 20), (3, 12, 100, 900), (500, 0, 0, 5000)],
)
def test_search_matches_brute_force_across_blocks_trees_and_ties(
    spark, k, k1_tenths, b_percent, block_bytes
):
    texts = {n * 37 % 301 - 100: prose(n % 120, 5 + n % 120) for n in range(300)} | {
        500: None,
        501: "...",
    }
    items = {n: prose(n, 12) for n in range(20)} | {
        20: "the the the",
        21: "nowhere",
        22: "",
    }
    items_df = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        hits_df = search(
            make_documents_df(spark, texts),
            items_df,
            k,
            BM25(k1_tenths, b_percent),
            block_bytes,
        )
    assert_same_rows(hits_df, brute_force_search(texts, items, k, k1_tenths, b_percent))


def test_search_handles_edge_case_items(spark):
    docs = make_documents_df(spark, {1: "one two", 2: "two three"})
    items = make_documents_df(
        spark,
        [(7, "one"), (7, "one"), (8, "one"), (8, "three"), (None, "two"), (9, None)],
    )
    items = items.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
        | {"item_id": col("doc_id")}
    )
    assert_same_rows(search(docs, items).drop("score"), [(7, 1, 1), (8, 1, 2)])
    assert (
        search(docs, items.limit(0)).collect()
        == search(docs, items.where("item_id = 9")).collect()
        == []
    )


def test_tree_shares_prefixes_and_stores_bounds_in_internal_nodes():
    leaves = [
        make_leaf(1, {0: 1, 1: 5, 2: 1}, 90),
        make_leaf(2, {3: 1}),
        make_leaf(3, {0: 2, 1: 1, 3: 1}),
        make_leaf(4, {0: 7}, 30),
    ]
    root = build_tree(leaves)
    (shortest_leaf, branch), disjoint_leaf = root.children[0].children, root.children[1]
    assert (
        shortest_leaf.doc_id,
        [child.doc_id for child in branch.children],
        disjoint_leaf.doc_id,
    ) == (4, [1, 3], 2)
    assert (branch.terms.tolist(), branch.counts.tolist(), branch.norm) == (
        [0, 1, 2, 3],
        [2, 5, 1, 1],
        90,
    )
    assert (root.counts.tolist(), root.norm, root.doc_id) == ([7, 5, 1, 1], 30, 1)


def test_each_query_prunes_branches_that_cannot_reach_top_k():
    high_tf_leaves = [make_leaf(n, {0: 1, 2: 9}, 50) for n in range(3)]
    low_tf_leaves = [
        make_leaf(10 + n, {1: 1, 2: 1 + n % 3, 3 + n: 1}) for n in range(500)
    ]
    rankings = TopKRankings(make_queries({2: 1}, {1: 1}), 503, 3, BM25().gains)
    rankings.search(build_tree(high_tf_leaves + low_tf_leaves))
    assert sorted(hit[:2] for hit in rankings.hits()) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 10),
        (1, 11),
        (1, 12),
    ]
    assert rankings.n_scored == len(high_tf_leaves) + len(low_tf_leaves)


_VECTORS = st.dictionaries(st.integers(0, 5), st.integers(1, 3), min_size=1)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(_VECTORS, st.sampled_from([25, 100])), min_size=1, max_size=30),
    _VECTORS,
    st.integers(1, 4),
)
def test_pruning_preserves_top_k_hits(vectors, query, k):
    leaves = [
        make_leaf(n * 7 % 31, counts, norm) for n, (counts, norm) in enumerate(vectors)
    ]
    rankings = TopKRankings(make_queries(query), 6, k, BM25().gains)
    rankings.search(build_tree(leaves))
    scores = {
        leaf.doc_id: BM25().gains(leaf.counts, leaf.norm)
        @ [query.get(t, 0) for t in leaf.terms]
        for leaf in leaves
    }
    expected = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[:k]
    assert sorted((-score, doc_id) for _, doc_id, score in rankings.hits()) == expected
