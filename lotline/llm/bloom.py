"""Blocked Bloom filters, sharded by word length and built with Spark in parts of bounded size.

A key sets all its bits in one 64-bit block, so a probe needs one memory read (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). The filters are concatenated, and any range of blocks can be built
and probed independently: a key matches only in the part that contains its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, least, lit

from lotline.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer words are rare, so they share the shard for this length.
MAX_SHARD = 64

# Two keys per block, each setting eight bits, give about 3 false positives per 10,000 probes.
_KEYS_PER_BLOCK = 2
_BLOCK_BYTES = 8
_HALF_MASKS = np.bitwise_or.reduce(
    1
    << (
        mix64(np.arange(1, 4 * 4096 + 1, dtype=np.uint64) * GOLDEN_GAMMA) >> 58
    ).reshape(4, -1)
)


def shard_for_length(length: Column) -> Column:
    return least(length, lit(MAX_SHARD))


@dataclass(frozen=True)
class BloomFilterPart:
    """A range of blocks from index ``start``, padded with an empty block at each end.

    ``borders`` holds the block offsets of each shard's filter.
    """

    borders: np.ndarray
    start: int
    blocks: np.ndarray

    @property
    def shards(self) -> tuple[int, int]:
        """The first and last shards that have blocks in this part."""
        first, last = (
            np.searchsorted(
                self.borders, [self.start, self.start + len(self.blocks) - 3], "right"
            )
            - 1
        )
        return int(first), int(last)

    def may_hold(self, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the words, given by length and key, that map to this part and may be in the set."""
        masks = _bit_masks(keys)
        return (
            self.blocks.take(
                _block_indices(self.borders, lengths, keys) - (self.start - 1),
                mode="clip",
            )
            & masks
            == masks
        )


def build_filter_parts(
    words_df: DataFrame, max_bytes: int
) -> Iterator[BloomFilterPart]:
    """Build the filters from ``length`` and 64-bit ``key`` columns, yielding parts of at most ``max_bytes``.

    Parts are built lazily. Blocks are aggregated on the executors, so the driver collects only one row per block.
    ``words_df`` is scanned once per part and should be materialized.
    """
    shard_counts = np.zeros(MAX_SHARD + 1, np.int64)
    for shard, count in (
        words_df.groupBy(shard_for_length(col("length"))).count().collect()
    ):
        shard_counts[shard] = count
    shard_offsets = counts_to_offsets(shard_counts // _KEYS_PER_BLOCK + 1)

    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            block_indices = _block_indices(
                shard_offsets, batch["length"].to_numpy(), keys
            )
            yield pa.record_batch(
                {"place": block_indices, "bits": _bit_masks(keys).view(np.int64)}
            )

    n_blocks = int(shard_offsets[-1])
    blocks_per_part = max(max_bytes // _BLOCK_BYTES, 1)
    for start in range(0, n_blocks, blocks_per_part):
        stop = min(start + blocks_per_part, n_blocks)
        part = BloomFilterPart(
            shard_offsets, start, np.zeros(stop - start + 2, np.uint64)
        )
        block_bits = (
            words_df.where(shard_for_length(col("length")).between(*part.shards))
            .select("length", "key")
            .mapInArrow(compute_block_masks, "place bigint, bits bigint")
            .where(col("place").between(start, stop - 1))
            .groupBy("place")
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
        )
        part.blocks[block_bits["place"].to_numpy() - (start - 1)] = (
            block_bits["bits"].to_numpy().view(np.uint64)
        )
        yield part


def _block_indices(
    shard_offsets: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    shard_sizes = np.diff(shard_offsets).view(np.uint64).take(lengths, mode="clip")
    return shard_offsets[:-1].take(lengths, mode="clip") + (keys % shard_sizes).view(
        np.int64
    )


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    high_bits = (keys >> 40).view(np.int64)
    return _HALF_MASKS.take(high_bits >> 12) | _HALF_MASKS.take(high_bits & 4095)
