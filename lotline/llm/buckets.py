"""Find near-duplicate candidate buckets that span several groups, and split oversized ones without losing matches.

Texts that share a passage collide in some sketches, however much they differ elsewhere. Comparing them pairwise would
take quadratic time. However, one edit changes at most two of a text's word bigrams. So if all texts sort their bigrams
in the same global order, two texts within e edits share a bigram among the first 2e + 1 of each (the prefix filter of
Chaudhuri, Ganti and Kaushik, 2006). Sorting rarest first fills the prefix with bigrams specific to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lotline.llm.alignment import max_edit_distance
from lotline.llm.arrays import (
    NOT_ALPHANUMERIC,
    to_list_array,
    blocks,
    expand_counts,
    hash_words,
    slice_batches,
)
from lotline.llm.corpus import Workspace, broadcast
from lotline.llm.order_minhash import hash_labelled_kmers
from lotline.operators.frames import named_columns
from lotline.operators.keyed import skew_safe_join
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bigrams are counted in 2 ** 22 hash cells (16 MB regardless of corpus size) and aggregated in 64 pages.
_CELL_BITS, _PAGE_BITS = 22, 16
_COUNT_BLOCK_BYTES = 8 << 20


def find_multi_group_buckets(members_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Filter rows of ``bucket``, ``doc_id`` and ``own`` (the group id) to buckets that contain multiple groups.

    Adds the bucket's ``size``, the number of members outside its largest group (``n_outside``), and whether the row
    is one of them (``outside``). Buckets with identical members are deduplicated.
    """
    group_aggs = named_columns(count="count(*)", signature="bit_xor(xxhash64(doc_id))")
    buckets_df = (
        members_df.groupBy("bucket", "own")
        .agg(*group_aggs)
        .groupBy("bucket")
        .agg(
            *named_columns(
                largest="max(struct(count, own))",
                size="sum(count)",
                signature="bit_xor(signature)",
            )
        )
        .where("largest.count < size")
        .groupBy("signature", "largest", "size")
        .agg(*named_columns(bucket="min(bucket)"))
    )
    multi_group_df = skew_safe_join(members_df, buckets_df, "bucket").selectExpr(
        "bucket",
        "doc_id",
        "own",
        "size",
        "size - largest.count AS n_outside",
        "own <> largest.own AS outside",
    )
    return workspace.stored(multi_group_df, "mixed-buckets")


def bucket_by_rare_bigrams(
    texts_df: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Bucket texts by their rarest word bigrams and apply ``find_multi_group_buckets``.

    Any two texts from different groups share a bucket if their similarity is at least ``threshold``, which must be
    0.5 or higher.
    """
    texts_df = workspace.stored(texts_df, "crowded-texts")
    counts_df = texts_df.mapInArrow(
        _count_bigrams, "page bigint, cells array<bigint>, counts array<bigint>"
    )
    frequencies = np.zeros((1 << _CELL_BITS - _PAGE_BITS, 1 << _PAGE_BITS), np.float32)
    for page, counts in (
        counts_df.repartition("page")
        .mapInArrow(_sum_count_pages, "page bigint, counts binary")
        .collect()
    ):
        frequencies[page] = np.frombuffer(counts, np.float32)
    frequencies_bc = broadcast(texts_df.sparkSession, frequencies.ravel())
    workspace.callback(frequencies_bc.destroy)
    select_rarest = partial(
        _select_rarest_bigrams, frequencies=frequencies_bc, threshold=threshold
    )
    prefixes_df = workspace.stored(
        texts_df.mapInArrow(select_rarest, "bucket bigint, doc_id bigint, own bigint"),
        "rare-pairs",
    )
    return find_multi_group_buckets(prefixes_df, workspace)


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all labelled word bigrams, their cell indices, and each text's bigram count."""
    bigrams, n_bigrams = hash_labelled_kmers(*hash_words(texts, NOT_ALPHANUMERIC), 2)
    return (
        bigrams.view(np.int64),
        (bigrams >> 64 - _CELL_BITS).view(np.int64),
        n_bigrams,
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _COUNT_BLOCK_BYTES):
        cells, counts = np.unique(
            np.concatenate([_extract_bigrams(batch["text"])[1] for batch in block]),
            return_counts=True,
        )
        pages, sizes = np.unique(cells >> _PAGE_BITS, return_counts=True)
        yield pa.record_batch(
            {
                "page": pages,
                "cells": to_list_array(cells, sizes),
                "counts": to_list_array(counts, sizes),
            }
        )


def _sum_count_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _CELL_BITS, np.int64)
    pages = set()
    for batch in batches:
        np.add.at(
            totals,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
        pages.update(batch["page"].to_pylist())
    for page in pages:
        counts = totals[page << _PAGE_BITS : page + 1 << _PAGE_BITS].astype(np.float32)
        yield pa.record_batch({"page": [page], "counts": [counts.tobytes()]})


def _select_rarest_bigrams(
    batches: Iterator[pa.RecordBatch],
    frequencies: Broadcast[np.ndarray],
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's prefix of rarest bigrams. Bigrams with a cell count of 1 cannot match and are skipped.

    The longer text of a matching pair may allow more edits than this text's budget. However, each extra word requires
    an insertion, which changes only one bigram here, so extending the prefix by one bigram is sufficient.
    """
    for batch in slice_batches(batches):
        bigrams, cells, n_bigrams = _extract_bigrams(batch["text"])
        (rows, positions), counts = expand_counts(n_bigrams), frequencies.value[cells]
        selected = np.lexsort((bigrams, counts, rows))[
            positions < 2 * max_edit_distance(n_bigrams - 1, threshold)[rows] + 2
        ]
        selected = selected[counts[selected] > 1]
        yield batch.select(["doc_id", "own"]).take(rows[selected]).add_column(
            0, "bucket", pa.array(bigrams[selected])
        )
