"""Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    mix64,
    occurrence_numbers,
    counts_to_offsets,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. A candidate pair must match in at least ``min_agreeing`` of ``n_sketches`` sketches.

    Each sketch selects the ``sampled`` smallest k-mers from ``hash_labelled_kmers`` under a random permutation and
    hashes them in text order. Texts whose k-mers have Jaccard similarity J and the same order match in a sketch with
    probability about ``J ** sampled``. One edit changes up to ``k`` k-mers, so ``k`` must be well below the number of
    words between edits: texts that differ in every fifth word share no 5-mer.

    The defaults suit an edit similarity of 0.8. J is then at least 3/7, at which one pair in 200 matches in no sketch.
    """

    k: int = 2
    sampled: int = 3
    n_sketches: int = 64
    min_agreeing: int = 1

    def __post_init__(self):
        if (
            min(self.k, self.sampled, self.min_agreeing) < 1
            or self.min_agreeing > self.n_sketches
        ):
            raise ValueError(
                "all settings must be positive, and min_agreeing at most n_sketches"
            )

    def sketch(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of sketches per text, given the concatenated word hashes and each text's word count."""
        kmer_hashes, n_kmers = hash_labelled_kmers(words, counts, self.k)
        kmer_hashes &= ~_POSITION_MASK
        positions = np.arange(len(kmer_hashes), dtype=np.uint64)
        offsets = counts_to_offsets(n_kmers)[:-1]
        seeds = mix64(
            np.arange(1, self.n_sketches + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)
        sampled_positions = np.empty(
            (self.sampled, self.n_sketches, len(counts)), np.int64
        )
        ranks = np.empty_like(kmer_hashes)
        for sketch_index, seed in enumerate(seeds):
            np.multiply(kmer_hashes, seed, out=ranks)
            ranks |= positions
            for sample in sampled_positions:
                sample[sketch_index] = (
                    np.minimum.reduceat(ranks, offsets) & _POSITION_MASK
                )
                ranks[sample[sketch_index]] |= ~_POSITION_MASK
        sketches = seeds[:, None]
        for sample in np.sort(sampled_positions, axis=0):
            sketches = mix64(sketches + kmer_hashes[sample])
        return sketches.T


def hash_labelled_kmers(
    words: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word k-mer with its occurrence number in the text. Return the hashes and the k-mer count per text.

    Each text is padded with ``k - 1`` tokens on both sides, so every word appears in ``k`` k-mers and an edit does not
    disproportionately affect short texts. A text without words is treated as a single padding token.
    """
    pad_counts = np.append(k - 1 + (counts == 0), k - 1)
    padded = np.insert(words, np.repeat(counts_to_offsets(counts), pad_counts), 0)
    n_windows = len(padded) - k + 1
    kmers = padded[:n_windows].copy()
    for shift in range(1, k):
        kmers *= GOLDEN_GAMMA
        kmers += padded[shift : shift + n_windows]
    n_kmers = np.maximum(counts, 1) + k - 1
    kmers, (text_indices, _) = mix64(kmers), expand_counts(n_kmers)
    labels = np.maximum(
        occurrence_numbers(kmers + text_indices.view(np.uint64) * GOLDEN_GAMMA), 1
    )
    return mix64(kmers + labels.astype(np.uint64)), n_kmers
