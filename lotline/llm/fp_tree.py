"""An FP-tree of documents, with branch-and-bound search for each query's top-k documents.

Each document is a path of its terms, most frequent first, to maximize prefix sharing between documents
(Han, Pei and Yin, "Mining frequent patterns without candidate generation", 2000). Each subtree stores the maximum count
of each term and the minimum length norm. Scores increase with the counts and decrease with the norm, so scoring
these aggregates gives an upper bound for every document in the subtree.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from lotline.llm.arrays import run_start_mask
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass
class Node:
    """A leaf for one document, or an internal node that aggregates the documents in its subtree.

    An internal node holds the union of their ``terms`` as ascending ranks, the maximum ``counts`` per term, and the
    minimum ``norm`` and ``doc_id``. Non-branching paths are compressed and have no nodes of their own.
    """

    terms: np.ndarray
    counts: np.ndarray
    norm: int
    doc_id: int
    children: Sequence[Node] = ()


@dataclass
class QueryBatch:
    """The concatenated ``terms`` and ``weights`` of the queries identified by ``numbers``. No query may be empty."""

    numbers: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes) - self.sizes

    def where(self, mask: np.ndarray) -> QueryBatch:
        term_mask = np.repeat(mask, self.sizes)
        return QueryBatch(
            self.numbers[mask],
            self.sizes[mask],
            self.terms[term_mask],
            self.weights[term_mask],
        )


def build_tree(documents: Sequence[Node]) -> Node:
    """Build a tree from one or more documents and return its root.

    After sorting, the common prefix lengths of adjacent paths determine where the tree branches.
    """
    documents = sorted(
        documents,
        key=lambda document: (document.terms.astype(">u4").tobytes(), document.doc_id),
    )
    prefix_lengths = [*starmap(_common_prefix_length, pairwise(documents)), 0]
    branch_stack = [(0, [])]
    for node, prefix_length in zip(documents, prefix_lengths):
        while branch_stack[-1][0] > prefix_length:
            node = _make_parent_node([*branch_stack.pop()[1], node])
        if branch_stack[-1][0] < prefix_length:
            branch_stack.append((prefix_length, []))
        branch_stack[-1][1].append(node)
    return _make_parent_node(branch_stack[0][1])


class TopKRankings:
    """Tracks each query's top ``k`` documents across all trees searched so far. Ties are broken by ascending id.

    ``term_scorer`` maps a document's counts and norm to each term's score contribution per unit of weight. It must be
    non-decreasing in the counts and non-increasing in the norm. ``n_terms`` is the vocabulary size.
    """

    def __init__(
        self,
        queries: QueryBatch,
        n_terms: int,
        k: int,
        term_scorer: Callable[[np.ndarray, int], np.ndarray],
    ):
        self.queries = queries
        self.k = k
        self.gains = term_scorer
        self.n_scored = 0
        self._best = [[] for _ in queries.numbers]
        # The score and id a document must beat to enter the top k. Until the heap is full, any positive score qualifies.
        self._last_scores = np.zeros(len(queries.numbers), np.int64)
        self._last_ids = np.full(len(queries.numbers), np.iinfo(np.int64).min)
        self._by_term = np.zeros(n_terms, np.int64)

    def search(self, root: Node) -> None:
        """Search the tree depth-first for all queries at once, pruning each query where its upper bound is too low."""
        stack = [(root, self.queries)]
        while stack:
            node, queries = stack.pop()
            bounds = self._bounds(node, queries)
            wins_tie = node.doc_id < self._last_ids[queries.numbers]
            is_active = bounds + wins_tie > self._last_scores[queries.numbers]
            if not node.children:
                self.n_scored += len(bounds)
                for query_index, score in zip(
                    queries.numbers[is_active].tolist(), bounds[is_active].tolist()
                ):
                    self._admit(query_index, score, node.doc_id)
            elif n_active := np.count_nonzero(is_active):
                active_queries = (
                    queries if n_active == len(bounds) else queries.where(is_active)
                )
                stack.extend(
                    (child, active_queries) for child in reversed(node.children)
                )

    def hits(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query_index, doc_id, score)`` for every ranked document."""
        return (
            (query_index, -neg_id, score)
            for query_index, heap in enumerate(self._best)
            for score, neg_id in heap
        )

    def _bounds(self, node: Node, queries: QueryBatch) -> np.ndarray:
        self._by_term[node.terms] = self.gains(node.counts, node.norm)
        bounds = np.add.reduceat(
            self._by_term.take(queries.terms) * queries.weights, queries.starts
        )
        self._by_term[node.terms] = 0
        return bounds

    def _admit(self, query_index: int, score: int, doc_id: int) -> None:
        heap = self._best[query_index]
        (heapq.heapreplace if len(heap) == self.k else heapq.heappush)(
            heap, (score, -doc_id)
        )
        if len(heap) == self.k:
            self._last_scores[query_index], self._last_ids[query_index] = (
                heap[0][0],
                -heap[0][1],
            )


def _common_prefix_length(a: Node, b: Node) -> int:
    min_length = min(len(a.terms), len(b.terms))
    mismatches = np.flatnonzero(a.terms[:min_length] != b.terms[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _make_parent_node(children: Sequence[Node]) -> Node:
    terms = np.concatenate([child.terms for child in children])
    order = np.argsort(terms, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(terms[order]))
    counts = np.maximum.reduceat(
        np.concatenate([child.counts for child in children])[order], run_starts
    )
    norm = min(child.norm for child in children)
    doc_id = min(child.doc_id for child in children)
    return Node(terms[order[run_starts]], counts, norm, doc_id, children)
