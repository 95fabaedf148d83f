"""Vectorized NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Text is processed in slices small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# SplitMix64 multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# With these separators, words are runs of ASCII letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Parameters of mallopt(3).
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def configure_malloc() -> None:
    """Configure malloc to retain up to 128 MB of freed memory in this worker (glibc only).

    Otherwise each multi-megabyte array is allocated from the OS again, which can take longer than filling it.
    """
    if mallopt := getattr(ctypes.pythonapi, "mallopt", None):
        mallopt(_M_MMAP_THRESHOLD, 32 << 20)
        mallopt(_M_TRIM_THRESHOLD, 128 << 20)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator:
    """Split batches on row boundaries into non-empty slices with about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy() + 1, target_bytes
        ):
            yield batch.slice(start, stop - start)


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive slices from ``slice_batches`` into blocks of about ``target_bytes``."""
    block, block_bytes = [], 0
    for batch_slice in slice_batches(batches, min(target_bytes, SLICE_BYTES)):
        block.append(batch_slice)
        block_bytes += batch_slice.nbytes
        if block_bytes >= target_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes``, excluding each range's last, sum to less than ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - counts_to_offsets(counts)[list_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes. An approximate presort makes the exact sort very cheap."""
    order, _ = _approximate_argsort(hashes)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash among them.

    For arrays much larger than the CPU cache, sorting the values again is faster than gathering them by index.
    """
    (order, low_mask), sorted_hashes = _approximate_argsort(hashes), np.sort(hashes)
    is_run_start = run_start_mask(sorted_hashes)
    uniques = sorted_hashes[is_run_start]
    colliding_prefixes = np.unique(
        uniques[1:][uniques[1:] ^ uniques[:-1] <= low_mask] & ~low_mask
    )
    starts = np.searchsorted(sorted_hashes, colliding_prefixes)
    groups, positions = expand_counts(
        np.searchsorted(sorted_hashes, colliding_prefixes | low_mask, "right") - starts
    )
    colliding_indices = order[starts[groups] + positions]
    order[starts[groups] + positions] = colliding_indices[
        np.argsort(hashes[colliding_indices])
    ]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return uniques, inverse


def _approximate_argsort(hashes: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Return a stable ``argsort`` that ignores some low bits, and the mask of those bits.

    Sorting values is several times faster than sorting indices, so the indices are packed into the low bits.
    """
    low_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~low_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low_mask
    return packed.view(np.int64), low_mask


def occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """Number the occurrences of each duplicated hash from 1. Hashes that occur only once get 0."""
    order = stable_argsort(hashes)
    sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    duplicate_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    occurrences = np.zeros(len(hashes), np.int32)
    occurrences[order[duplicate_indices]] = (
        expand_counts(run_lengths(sorted_hashes[duplicate_indices]))[1] + 1
    )
    return occurrences


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def gather_lists(
    indices: pa.Array, counts: np.ndarray, lists: pa.ListArray
) -> pa.ListArray:
    """Split ``indices`` into rows of length ``counts`` and concatenate the ``lists`` that each row selects."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(counts_to_offsets(counts)), gathered.values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at every position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def find_words(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes of all texts, each word's start offset and length, and each text's word count.

    Words are runs of bytes delimited by spaces or other ASCII ``separators``. Normalization replaces separators with
    spaces, appends a space to each text, and lowercases A to Z.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    raw, offsets = byte_view(padded)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2]
    return (
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word from ``find_words``, in text order, and each text's word count."""
    *spans, counts = find_words(texts, separators)
    return hash_spans(*spans), counts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    long_indices, chunk_indices = expand_counts((lengths[long_spans] - 1) >> 3)
    span_indices = long_spans[long_indices]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        windows[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes
