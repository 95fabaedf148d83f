"""Banded edit distance using a block-based version of Myers' bit-parallel algorithm."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    byte_view,
    expand_counts,
    mix64,
    occurrence_numbers,
    counts_to_offsets,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STRIP_ROWS = 512
_BITS_PER_WORD = 4


def build_word_bitmaps(words: np.ndarray, word_counts: np.ndarray) -> pa.BinaryArray:
    """Build one bitmap per document by hashing each word occurrence to a bit. Bitmap sizes are powers of two."""
    doc_idx, _ = expand_counts(word_counts)
    occurrences = np.maximum(
        occurrence_numbers(mix64(words) + doc_idx.view(np.uint64) * GOLDEN_GAMMA), 1
    )
    sizes = 1 << np.ceil(np.log2(np.maximum(word_counts * _BITS_PER_WORD, 64))).astype(
        np.int64
    )
    offsets = counts_to_offsets(sizes)
    bits = np.zeros(offsets[-1], bool)
    bits[
        offsets[doc_idx]
        + (
            mix64(words + occurrences.astype(np.uint64)).view(np.int64)
            & (sizes[doc_idx] - 1)
        )
    ] = True
    return to_binary_array(np.packbits(bits), offsets // 8)


def max_edit_distance(
    n_words: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the largest edit distance that meets the similarity threshold when the longer text has ``n_words``."""
    return (
        (threshold.denominator - threshold.numerator) * n_words // threshold.denominator
    )


def edit_distance_lower_bounds(
    shorter: pa.BinaryArray, longer: pa.BinaryArray, length_diffs: np.ndarray
) -> np.ndarray:
    """Compute edit distance lower bounds for text pairs from ``build_word_bitmaps`` output and length differences.

    A bit set in only one bitmap implies at least one word missing from the other text. The larger bitmap is first
    OR-folded to the size of the smaller one.
    """
    (a, offsets), (b, longer_offsets) = byte_view(shorter), byte_view(longer)
    a, b = a.view(np.uint64), b.view(np.uint64)
    sizes = np.diff(offsets) // 8
    longer_sizes = np.diff(longer_offsets) // 8
    pair_idx, position = expand_counts(sizes)
    folded = np.zeros_like(a)
    for fold in range((longer_sizes // sizes).max()):
        folded |= b[
            (longer_offsets[:-1] // 8 + fold * sizes % longer_sizes)[pair_idx]
            + position
        ]

    def popcount(bits: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.bitwise_count(bits), offsets[:-1] // 8, dtype=np.int64
        )

    return np.maximum(popcount(a) + length_diffs, popcount(folded)) - popcount(
        a & folded
    )


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_distance``.

    The band starts narrow and widens as needed, so long, similar sequences are cheap to compare.
    """
    a, b = sorted((a, b), key=len)
    length_diff = len(b) - len(a)
    if length_diff > max_distance:
        return False
    # Fast path: most near-duplicates pass with a single gap, placed to minimize substitutions.
    prefix_mismatches = a != b[: len(a)]
    suffix_mismatches = a != b[length_diff:]
    if (
        length_diff
        + suffix_mismatches.sum()
        + np.cumsum(prefix_mismatches.astype(np.int32) - suffix_mismatches).min(
            initial=0
        )
        <= max_distance
    ):
        return True
    # The common prefix and suffix need no edits, and each symbol missing from the other sequence needs one.
    prefix_len = prefix_mismatches.argmax()
    suffix_len = min(suffix_mismatches[::-1].argmax(), len(a) - prefix_len)
    rows = a[prefix_len : len(a) - suffix_len].tolist()
    columns = b[prefix_len : len(b) - suffix_len].tolist()
    if len(columns) - (Counter(rows) & Counter(columns)).total() > max_distance:
        return False
    band_width = length_diff + _STRIP_ROWS // 2
    while (
        banded_edit_distance(rows, columns, min(band_width, max_distance))
        > max_distance
    ):
        if band_width >= max_distance:
            return False
        band_width *= 4
    return True


def banded_edit_distance(
    rows: list, columns: list, band_width: int, block_size: int = _STRIP_ROWS
) -> int:
    """Return the edit distance if at most ``band_width``, else an upper bound. Needs ``len(rows) <= len(columns)``."""
    length_diff = len(columns) - len(rows)
    margin = max(band_width - length_diff, 0) // 2 + 1
    # Horizontal deltas along the bottom edge of the computed region of the dynamic programming matrix.
    deltas = [1] * len(columns)
    for block_start in range(0, len(rows), block_size):
        block = rows[block_start : block_start + block_size]
        match_masks = {}
        for position, symbol in enumerate(block):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
        block_mask = (1 << len(block)) - 1
        last_bit = len(block) - 1
        vertical_pos, vertical_neg = block_mask, 0
        for column in range(
            max(0, block_start - margin),
            min(len(columns), block_start + len(block) + length_diff + margin),
        ):
            delta_in = deltas[column]
            match_mask = match_masks.get(columns[column], 0)
            x_vertical = match_mask | vertical_neg
            match_mask |= delta_in < 0
            x_horizontal = (
                (match_mask & vertical_pos) + vertical_pos ^ vertical_pos | match_mask
            ) & block_mask
            horizontal_pos = vertical_neg | block_mask ^ (x_horizontal | vertical_pos)
            horizontal_neg = vertical_pos & x_horizontal
            deltas[column] = (horizontal_pos >> last_bit) - (horizontal_neg >> last_bit)
            horizontal_pos = horizontal_pos << 1 | (delta_in > 0)
            vertical_pos = (
                horizontal_neg << 1
                | (delta_in < 0)
                | block_mask ^ (x_vertical | horizontal_pos)
            ) & block_mask
            vertical_neg = horizontal_pos & x_vertical
    return len(rows) + sum(deltas)
