"""Sharding by Hilbert curve clustering over several metadata dimensions.

Adjacent points on the curve are close in every dimension. A contiguous segment therefore covers a narrow range of
each, so queries that filter on any dimension can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    struct,
    when,
)

from lotline.llm.corpus import ensure_unique_ids, stored
from lotline.llm.ordering import count_below, running_total
from lotline.operators.frames import named_columns
from lotline.operators.keyed import skew_safe_join
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

DIMENSIONS = ("lang", "source", "octet_length(text)")

# Per-row storage overhead in bytes, excluding the text.
ROW_BYTES = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Return each document's zero-based ``shard`` and ``slot`` within it, plus ``size``, ``text_crc32`` and ``curve``.

    ``dimensions`` are SQL expressions of any sortable primitive type. Each is binned by exact rank into ``2 ** bits``
    cells, so skewed values still span their axis. When balanced by 'rows', shard sizes differ by at most one row; by
    'bytes', each is within one document of the mean. A dense cell is split like any other segment of the curve,
    with identical texts adjacent. Identical texts are not otherwise co-located: those that differ in a dimension,
    or that straddle a shard boundary, end up in different shards.

    Null texts count as zero bytes, and null dimension values sort first. Ties are broken by ``doc_id``. Empty input
    returns no rows. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if (
        n_shards < 1
        or balance not in ("rows", "bytes")
        or not 0 < bits * len(dimensions) < 64
        or bits > 16
    ):
        raise ValueError(
            "needs a shard, a balance of 'rows' or 'bytes', at most 16 bits an axis and 1 to 63 in all"
        )
    axes = {f"axis_{n}": expr(dimension) for n, dimension in enumerate(dimensions)}
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    metadata_columns = named_columns(
        size=length(text_bytes).cast("bigint") + ROW_BYTES,
        text_crc32=crc32(text_bytes),
        **axes,
    )
    metadata = stored(
        ensure_unique_ids(docs).select(col("doc_id").cast("bigint"), *metadata_columns),
        "shard-metadata",
    )

    @arrow_udf("bigint")
    def hilbert_udf(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    indexed = metadata.withColumn(
        "curve", hilbert_udf(*(_quantile_cell(metadata, axis, bits) for axis in axes))
    ).drop(*axes)
    ranked, total = running_total(
        stored(indexed, "curve"), ["curve", "text_crc32", "doc_id"]
    )
    ranked = ranked.withColumn("rank", col("before"))
    if balance == "bytes":
        ranked, total = running_total(ranked, ["rank"], "size")
    assigned = stored(
        ranked.withColumn("shard", _bin_index("before", total, n_shards)), "shards"
    )
    shard_starts = assigned.groupBy("shard").agg(*named_columns(first_rank="min(rank)"))
    return skew_safe_join(assigned, shard_starts, "shard").selectExpr(
        "doc_id", "shard", "rank - first_rank AS slot", "size", "text_crc32", "curve"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the documents to a new folder, as one Parquet file per shard, in slot order.

    The output is partitioned into ``shard=N`` directories; an existing ``shard`` column in ``docs`` is replaced.
    The Parquet footers hold the min/max statistics used for file skipping.
    """
    rows = (
        ensure_unique_ids(docs).drop("shard").select("doc_id", struct("*").alias("row"))
    )
    ordered = (
        rows.join(assignment, "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(folder)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one coordinate array per axis (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = np.array(cells, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantile_cell(metadata: DataFrame, axis: str, bits: int) -> Column:
    """Map each value to a quantile cell by the midpoint of its rank range. Collects one row per cell to the driver."""
    histogram, total = running_total(metadata.groupBy(axis).count(), [axis], "count")
    cell = _bin_index("before + count div 2", total, 1 << bits).alias("cell")
    upper_bounds = sorted(
        histogram.where(col(axis).isNotNull()).groupBy(cell).agg(F.max(axis)).collect()
    )
    cell_ids = lit([cell_id for cell_id, _ in upper_bounds]).cast("array<int>")
    matched_cell = get(
        cell_ids, count_below(col(axis), [bound for _, bound in upper_bounds[:-1]])
    )
    return when(col(axis).isNull(), 0).otherwise(matched_cell)


def _bin_index(position: str, total: int, n_bins: int) -> Column:
    """Map a position to one of ``n_bins`` equal-width bins over ``total``, without rounding error or overflow."""
    return expr(f"int(CAST({position} AS DECIMAL(19)) * {n_bins} div {max(total, 1)})")
