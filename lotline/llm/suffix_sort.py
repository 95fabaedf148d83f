"""Task-local steps of the depth-limited suffix sort. See ``repeats`` for the full algorithm.

Suffixes are compared on their first ``depth`` bytes only, called a window. Consecutive windows with the same leading
digit are shuffled together as a *run*. A run holds the ``bytes`` its windows cover, the ``start`` offset of its first
window in the document, and two bitmasks with one bit per window: ``open`` (still a candidate) and ``lost`` (already
marked as a duplicate of an earlier window).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64,
    expand_counts,
    mix64,
    run_lengths,
    run_start_mask,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

RUN_WINDOWS = 64

_CHUNK_SIZE = 1 << 16


def find_runs(texts: pa.Array, depth: int) -> Iterator[dict[str, np.ndarray]]:
    """Group all windows into runs and yield each run's source ``row``, ``start``, ``size`` and leading ``digit``.

    A window's leading digit comes from its minimizer, the fixed-length substring with the smallest hash. Identical
    windows therefore share a digit, as do most adjacent windows. A run is ``periodic`` if its minimizer occurs in it
    more than once; otherwise all of its windows are distinct.
    """
    data, offsets = byte_view(texts)
    max_run_size = min(RUN_WINDOWS, depth - depth // 3)
    start_limits = offsets[1:] - depth + 1
    for base in range(0, len(data) - depth + 1, _CHUNK_SIZE):
        hashes = substring_hashes(
            data[base : base + _CHUNK_SIZE + depth - 1], depth - max_run_size + 1
        )
        minimizers = _sliding_argmin(hashes, max_run_size)
        is_boundary = run_start_mask(minimizers)
        is_boundary[
            offsets[(offsets >= base) & (offsets < base + len(is_boundary))] - base
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        digits = hashes[minimizers[boundaries]]
        rows = np.searchsorted(offsets, base + boundaries, "right") - 1

        merged_idx = np.flatnonzero(run_start_mask(digits) | run_start_mask(rows))
        starts = base + boundaries[merged_idx]
        rows = rows[merged_idx]
        sizes = (
            np.minimum(
                np.append(starts[1:], base + len(is_boundary)), start_limits[rows]
            )
            - starts
        )
        run_idx, split_idx = expand_counts(-(-np.maximum(sizes, 0) // max_run_size))
        yield {
            "row": rows[run_idx],
            "start": (starts - offsets[rows])[run_idx] + split_idx * max_run_size,
            "size": np.minimum(sizes[run_idx] - split_idx * max_run_size, max_run_size),
            "digit": mix64(digits[merged_idx])[run_idx],
            "periodic": (np.diff(merged_idx, append=len(boundaries)) > 1)[run_idx],
        }


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at every position, using prefix doubling."""
    hashed_width = min(width, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - hashed_width + 1]
        << np.uint64(64 - 8 * hashed_width)
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        left = hashes[:-step] * (mix64(np.array([hashed_width], np.uint64)) | 1)
        hashes = np.add(left, hashes[step:], out=left)
        hashed_width += step
    return hashes


def find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes at ``starts`` whose first ``depth`` bytes match an earlier entry in their bucket.

    Uses a stable MSD radix sort within ``buckets``; each bucket's entries must be contiguous. Each pass reads the
    next few bytes and sorts only the groups that differ in them. Singleton groups are pruned.
    """
    packed_bytes = sliding_uint64(data, ">").astype(np.uint64)
    is_duplicate = np.zeros(len(starts), bool)
    order = np.arange(len(starts))
    is_group_start = run_start_mask(buckets)
    for offset in range(0, depth, 8):
        if (
            is_singleton := is_group_start & np.roll(is_group_start, -1)
        ).sum() * 8 > len(is_group_start):
            order = order[~is_singleton]
            starts = starts[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
        digits = packed_bytes[offset:][starts] >> np.uint64(
            8 * max(0, offset + 8 - depth)
        )
        splits = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if len(splits):
            boundaries = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            groups = np.searchsorted(boundaries, splits) - 1
            groups = groups[run_start_mask(groups)]
            group_idx, member_idx = expand_counts(
                boundaries[groups + 1] - boundaries[groups]
            )
            members = boundaries[groups][group_idx] + member_idx
            sorted_members = members[_argsort_within_groups(group_idx, digits[members])]
            order[members], starts[members] = (
                order[sorted_members],
                starts[sorted_members],
            )
            is_group_start[members] |= run_start_mask(digits[sorted_members])
    is_duplicate[order[~is_group_start]] = True
    return is_duplicate


def mark_duplicate_windows(
    runs: pa.RecordBatch, depth: int, skip_lone: bool = False
) -> pa.RecordBatch:
    """Move windows that duplicate an earlier window in ``runs`` from the ``open`` mask to the ``lost`` mask.

    The runs must be sorted by digit, then by corpus order. ``skip_lone`` saves work by skipping runs
    whose digit is unique.
    """
    digits = runs["digit"].to_numpy()
    masks = runs["open"].to_numpy()
    bucket_sizes = run_lengths(digits)
    run_idx, window_idx = _unpack_window_masks(
        masks * np.repeat(bucket_sizes > 1, bucket_sizes) if skip_lone else masks
    )
    data, offsets = byte_view(runs["bytes"])
    is_duplicate = find_duplicate_suffixes(
        data, offsets[run_idx] + window_idx, digits[run_idx], depth
    )
    duplicate_masks = _pack_window_masks(
        run_idx[is_duplicate], window_idx[is_duplicate], len(runs)
    )
    return replaced(
        runs,
        open=masks & ~duplicate_masks,
        lost=runs["lost"].to_numpy() | duplicate_masks,
    )


def split_skewed_buckets(
    runs: pa.RecordBatch, n_buckets: np.ndarray, depth: int
) -> pa.RecordBatch:
    """Distribute each run's open windows over ``n_buckets`` buckets, using the full window hash as a second digit."""
    run_idx, window_idx = _unpack_window_masks(runs["open"].to_numpy())
    data, offsets = byte_view(runs["bytes"])
    hashes = mix64(substring_hashes(data, depth)[offsets[run_idx] + window_idx])
    keys, replica_idx = np.unique(
        run_idx << 32 | (hashes >> 1).view(np.int64) % n_buckets[run_idx],
        return_inverse=True,
    )
    replicas = runs.take(keys >> 32)
    digits = replicas["digit"].to_numpy() + (keys & 0xFFFFFFFF) * GOLDEN_GAMMA.view(
        np.int64
    )
    return replaced(
        replicas,
        digit=digits,
        open=_pack_window_masks(replica_idx, window_idx, len(replicas)),
    )


def covered_spans(
    starts: np.ndarray, masks: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each mask's windows. A run's windows all overlap, so they form one span."""
    bits = np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(
        -1, RUN_WINDOWS
    )
    return (
        starts + bits.argmax(1),
        starts + RUN_WINDOWS - 1 - bits[:, ::-1].argmax(1) + depth,
    )


def replaced(batch: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.schema.names}
    )


def _argsort_within_groups(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return the stable sort order by ascending group, then digit, using only plain sorts of bit-packed keys."""
    index_bits = len(groups).bit_length()
    width = 64 - index_bits - int(groups[-1]).bit_length()
    order = np.arange(len(groups))
    base_keys = groups.view(np.uint64) << np.uint64(width) << np.uint64(
        index_bits
    ) | order.view(np.uint64)
    for shift in range(0, 64, width):
        digit_slice = digits[order] >> np.uint64(shift) & np.uint64((1 << width) - 1)
        order = order[
            np.sort(base_keys | digit_slice << np.uint64(index_bits)).view(np.int64)
            & (1 << index_bits) - 1
        ]
    return order


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.uint32)


def _unpack_window_masks(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    set_bits = np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
    )
    return set_bits >> 6, set_bits & 63


def _pack_window_masks(
    run_idx: np.ndarray, window_idx: np.ndarray, n_runs: int
) -> np.ndarray:
    bits = np.zeros(n_runs * RUN_WINDOWS, bool)
    bits[run_idx * RUN_WINDOWS + window_idx] = True
    return np.packbits(bits, bitorder="little").view(np.int64)
