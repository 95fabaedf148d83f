"""Unsupervised language identification.

Texts in the same language have similar byte bigram frequencies, so clustering these frequencies groups them by
language. Languages are identified by cluster id rather than by name.
"""

from __future__ import annotations

import numpy as np

from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CELL_BITS = 10
_KMEANS_ITERATIONS = 12
# Clusters whose centroids exceed this cosine similarity are treated as one language.
_MERGE_SIMILARITY_THRESHOLD = 0.85


def byte_bigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the L2-normalized square roots of the hashed byte bigram counts of each text delimited by ``offsets``."""
    # 16-bit Fibonacci hashing.
    buckets = (data[:-1].astype(np.uint16) << 8 | data[1:]) * np.uint16(40503) >> (
        16 - _CELL_BITS
    )
    counts = np.zeros((len(offsets) - 1, 1 << _CELL_BITS), np.float32)
    for row, start, stop in zip(counts, offsets, offsets[1:]):
        row[:] = np.bincount(buckets[start : stop - 1], minlength=len(row))
    return _l2_normalize(np.sqrt(counts))


def cluster_languages(profiles: np.ndarray, max_languages: int) -> np.ndarray:
    """Run spherical k-means, merging similar clusters, and return the centroids with the largest cluster first."""
    initial_indices = np.random.default_rng(0).permutation(len(profiles))[
        : 4 * max_languages
    ]
    centroids = profiles[initial_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = predict_language(profiles, centroids)
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        ids_by_size = cluster_ids[np.argsort(-sizes, kind="stable")]
        centroids = _l2_normalize(
            np.array(
                [
                    profiles[assignments == cluster_id].sum(axis=0)
                    for cluster_id in ids_by_size
                ]
            )
        )
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _MERGE_SIMILARITY_THRESHOLD, -1).any(
                axis=1
            )
        ][:max_languages]
    return centroids


def predict_language(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (profiles @ centroids.T).argmax(axis=1).astype(np.int32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
