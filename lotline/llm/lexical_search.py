"""Ranked lexical search: exact top-k BM25 retrieval for many queries.

Queries are processed in blocks of bounded size. For each block, one pass reduces every document to its frequencies of
the block's terms, from which Spark aggregates the corpus statistics. Each task then builds FP-trees over its own
documents and searches them by branch and bound. Posting lists are never shuffled, so a term found in every document
costs no more than a rare one. Only each task's top k documents per query are shuffled, then merged in two stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number

from lotline.llm.arrays import (
    NOT_ALPHANUMERIC,
    to_binary_array,
    to_list_array,
    find_words,
    counts_to_offsets,
    chunk_ranges,
    slice_batches,
)
from lotline.llm.corpus import (
    Workspace,
    broadcast,
    ensure_unique_ids,
    stored,
    select_texts,
)
from lotline.llm.fp_tree import Node, QueryBatch, TopKRankings, build_tree
from lotline.llm.ordering import running_total
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_VECTORS_SCHEMA = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

_READ_BYTES = 2 << 20
_ENTRIES_PER_TREE = 1 << 18
_TASKS_PER_MERGE = 1000


@dataclass(frozen=True)
class BM25:
    """BM25 in integer arithmetic, so scores do not depend on summation order. Defaults to k1 = 0.8 and b = 0.75.

    A document's score is the sum of ``weight`` times ``gains`` over the query's terms, including duplicates.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, length: int, n_documents: int, total_length: int) -> int:
        """Return the length normalization factor, which is 100 for a document of average length."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def gains(self, term_freqs: np.ndarray, norm: int) -> np.ndarray:
        """Return a document's saturated term frequencies, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norm)


@dataclass(frozen=True)
class _QueryBlock:
    """Broadcast state for one block of queries. ``ranks`` orders its terms by descending document frequency."""

    item_ids: np.ndarray
    queries: QueryBatch
    ranks: np.ndarray
    n_documents: int
    total_length: int


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25 = BM25(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` hits (1-based ``rank``, ``doc_id``, ``score``) per query (``item_id``, ``text``) in ``items``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Only positive scores are
    hits, and ties are broken by ascending ``doc_id``. Queries are broadcast in blocks of at most ``block_bytes`` plus
    the block's last query. Each block scans the documents once; the block size does not affect the results.

    Null and empty texts have no terms: such queries return no rows, and such documents are excluded from all
    statistics. Texts are never truncated, and extra columns are ignored. If either input is empty, so is the result.
    See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids in both inputs.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be at least 1")
    texts = select_texts(ensure_unique_ids(docs))
    queries = ensure_unique_ids(
        items.select(
            *named_columns(doc_id="bigint(item_id)", text="coalesce(string(text), '')")
        )
    )
    queries_with_offsets, n_bytes = running_total(
        queries, ["doc_id"], "octet_length(text) + 8"
    )
    hits = [empty_dataframe(docs.sparkSession, _HITS_SCHEMA)]
    for start in range(0, n_bytes, block_bytes):
        block = queries_with_offsets.where(
            col("before").between(start, start + block_bytes - 1)
        ).toArrow()
        hits.extend(_search_block(texts, block, k, scoring))
    task_hits = union_by_name(hits).withColumn(
        "merge", expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    )
    return _best(_best(task_hits, k, "item_id", "merge"), k, "item_id").select(
        "item_id", "rank", "doc_id", "score"
    )


def _best(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _search_block(
    texts: DataFrame, items: pa.Table, k: int, scoring: BM25
) -> list[DataFrame]:
    """Return a list with one DataFrame of each task's top hits, or an empty list if the queries have no terms."""
    words, lengths = _extract_terms(items["text"].combine_chunks())
    if not len(words):
        return []
    spark = texts.sparkSession
    encoded = words.dictionary_encode()
    query_indices, term_ids, query_term_freqs = _count_terms(
        np.repeat(np.arange(len(lengths)), lengths), encoded.indices.to_numpy()
    )
    with Workspace() as workspace:
        vocabulary = broadcast(spark, encoded.dictionary)
        workspace.callback(vocabulary.destroy)
        vectors = workspace.stored(
            texts.mapInArrow(
                partial(_vectorize_documents, vocabulary=vocabulary), _VECTORS_SCHEMA
            ),
            "term-vectors",
        )

        n_documents, total_length = (
            vectors.where("length > 0").agg(count("*"), F.sum("length")).first()
        )
        doc_freq_table = (
            vectors.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
        doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table[
            "count"
        ].to_numpy()
        ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        weights = np.array(
            [scoring.weight(doc_freq, n_documents) for doc_freq in doc_freqs.tolist()]
        )

        nonempty_indices, sizes = np.unique(query_indices, return_counts=True)
        queries = QueryBatch(
            np.arange(len(sizes)),
            sizes,
            ranks[term_ids],
            weights[term_ids] * query_term_freqs,
        )
        item_ids = items["doc_id"].to_numpy()[nonempty_indices]
        block_broadcast = broadcast(
            spark, _QueryBlock(item_ids, queries, ranks, n_documents, total_length)
        )
        workspace.callback(block_broadcast.destroy)
        rank_partition = partial(
            _rank_documents, shared=block_broadcast, k=k, scoring=scoring
        )
        return [
            stored(
                vectors.where("size(terms) > 0").mapInArrow(
                    rank_partition, _HITS_SCHEMA
                ),
                "hits",
            )
        ]


def _extract_terms(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the terms of all texts as a flat array, and the number of terms per text."""
    data, _, word_sizes, lengths = find_words(texts, NOT_ALPHANUMERIC)
    return (
        to_binary_array(
            np.frombuffer(data.tobytes().translate(None, b" "), np.uint8),
            counts_to_offsets(word_sizes),
        ),
        lengths,
    )


def _count_terms(
    row_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _vectorize_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length and its frequencies of the terms in ``vocabulary``."""
    for chunk in slice_batches(batches, _READ_BYTES):
        words, lengths = _extract_terms(chunk["text"])
        codes = pc.index_in(words, value_set=vocabulary.value).fill_null(-1).to_numpy()
        in_vocabulary = np.flatnonzero(codes >= 0)
        row_indices, term_ids, counts = _count_terms(
            np.repeat(np.arange(len(chunk)), lengths)[in_vocabulary],
            codes[in_vocabulary],
        )
        sizes = np.bincount(row_indices, minlength=len(chunk))
        columns = [
            chunk["doc_id"],
            lengths,
            to_list_array(term_ids, sizes),
            to_list_array(counts, sizes),
        ]
        yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


def _rank_documents(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast[_QueryBlock],
    k: int,
    scoring: BM25,
) -> Iterator[pa.RecordBatch]:
    """Search a sequence of bounded-size FP-trees, using hits from earlier trees to prune later ones."""
    block = shared.value
    rankings = TopKRankings(block.queries, len(block.ranks), k, scoring.gains)
    for batch in batches:
        for start, stop in chunk_ranges(
            batch["terms"].value_lengths().to_numpy(), _ENTRIES_PER_TREE
        ):
            rankings.search(
                build_tree(
                    _build_document_nodes(
                        batch.slice(start, stop - start), block, scoring
                    )
                )
            )
    query_indices, doc_ids, scores = (
        np.array(list(rankings.hits()), np.int64).reshape(-1, 3).T
    )
    yield pa.record_batch(
        [block.item_ids[query_indices], doc_ids, scores], ["item_id", "doc_id", "score"]
    )


def _build_document_nodes(
    vectors: pa.RecordBatch, block: _QueryBlock, scoring: BM25
) -> list[Node]:
    sizes = vectors["terms"].value_lengths().to_numpy()
    ranks = block.ranks[vectors["terms"].flatten().to_numpy()]
    order = np.argsort(np.repeat(np.arange(len(sizes)), sizes) << 32 | ranks)
    ranks, counts = ranks[order], vectors["counts"].flatten().to_numpy()[order].astype(
        np.int64
    )
    rows = zip(
        pairwise(counts_to_offsets(sizes).tolist()),
        vectors["length"].to_pylist(),
        vectors["doc_id"].to_pylist(),
    )
    return [
        Node(
            ranks[start:stop],
            counts[start:stop],
            scoring.norm(length, block.n_documents, block.total_length),
            doc_id,
        )
        for (start, stop), length, doc_id in rows
    ]
