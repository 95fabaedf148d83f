"""Cost-balanced packing of documents into training sequences.

With attention masked at document boundaries, the cost of a sequence is the sum of ``n + n² / parity_tokens`` over
its chunks (pieces): a linear term for the feed-forward layers and a quadratic term for attention. The most expensive
sequence determines the step time, so chunks are assigned longest first, each to the lowest-cost sequence with room.

Chunks are hash-partitioned into groups of bounded size, which are packed independently. Each group is a representative
sample of the corpus, so the cost per sequence is similar across groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    expand_counts,
    counts_to_offsets,
)
from lotline.llm.corpus import ensure_unique_ids, stored, select_texts
from lotline.llm.ordering import running_total
from lotline.llm.tokenizing import Encoder, load_encoder
from lotline.operators.frames import named_columns
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its ``ids``
    as little-endian 32-bit integers. Null and empty texts produce one chunk containing only ``end_id``. Empty input
    returns no rows. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    chunk_fn = partial(
        _chunk_batches,
        encoder=load_encoder(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )
    return select_texts(ensure_unique_ids(docs)).mapInArrow(chunk_fn, _PIECES_SCHEMA)


def pack_pieces(
    chunks: DataFrame,
    capacity: int,
    parity_tokens: float = 24_576,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` within that sequence, both zero-based and contiguous.

    ``chunks`` is the output of ``chunk_documents``; extra columns are preserved. ``parity_tokens`` is the length at
    which attention costs as much as the rest of the model, about six times the hidden size. Each group holds about
    ``group_pieces`` chunks. Length ties are broken by ``doc_id`` and ``start``, so the result is deterministic.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    n_groups = max(1, -(-chunks.count() // group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        sequence_ids, offsets = assign_sequences(
            group["length"].to_pylist(), capacity, parity_tokens
        )
        return (
            group.append_column("sequence", [sequence_ids])
            .append_column("offset", [offsets])
            .drop_columns("length")
        )

    keys = chunks.select(
        "doc_id",
        "start",
        "length",
        *named_columns(group=f"pmod(xxhash64(doc_id, start), {n_groups})"),
    )
    schema = "doc_id bigint, start bigint, group bigint, sequence bigint, offset bigint"
    assignments = stored(
        keys.groupBy("group").applyInArrow(pack_group, schema), "places"
    )
    group_sizes = assignments.groupBy("group").agg(
        *named_columns(n_sequences="max(sequence) + 1")
    )
    group_offsets, _ = running_total(group_sizes, ["group"], "n_sequences")
    indexed = assignments.join(group_offsets, "group").selectExpr(
        "doc_id", "start", "before + sequence AS sequence_id", "offset"
    )
    return chunks.join(indexed, ["doc_id", "start"])


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build training rows with ``sequence_id``, ``input_ids``, and the ``piece_lengths`` used for attention masking.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    grouped = packed.groupBy("sequence_id").agg(
        *named_columns(pieces="sort_array(collect_list(struct(offset, ids))).ids")
    )
    schema = "sequence_id bigint, input_ids array<int>, piece_lengths array<int>"
    return grouped.mapInArrow(
        partial(_assemble_batches, capacity=capacity, pad_id=pad_id), schema
    )


def assign_sequences(
    lengths: list[int], capacity: int, parity_tokens: float
) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset for each of ``lengths``, which must be sorted in descending order.

    Starts with the minimum number of sequences for the total token count and adds one only when a chunk fits nowhere.
    A sequence without room for the current chunk is deferred until the chunks are short enough to fit.
    """
    if lengths and not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    n_sequences = -(-sum(lengths) // capacity)
    available_heap = [(0.0, sequence_id, 0) for sequence_id in range(n_sequences)]
    deferred_heap = []
    sequence_ids, offsets = [], []
    for length in lengths:
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            heapq.heappush(available_heap, heapq.heappop(deferred_heap)[::-1])
        if not available_heap:
            available_heap.append((0.0, n_sequences, 0))
            n_sequences += 1
        cost, sequence_id, used_tokens = heapq.heappop(available_heap)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens)
        heapq.heappush(
            deferred_heap,
            (
                used_tokens + length,
                sequence_id,
                cost + length + length * length / parity_tokens,
            ),
        )
    return sequence_ids, offsets


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in encoder(batches):
        token_counts = batch["ids"].value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            batch["ids"].flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            np.cumsum(token_counts),
            end_id,
        )
        row_idx, chunk_idx = expand_counts(token_counts // capacity + 1)
        doc_tokens = token_counts[row_idx] + 1
        starts = chunk_idx * capacity
        lengths = np.minimum(doc_tokens - starts, capacity)
        id_bytes = to_binary_array(
            ids.view(np.uint8), _TOKEN_ID_DTYPE.itemsize * counts_to_offsets(lengths)
        )
        columns = [batch["doc_id"].take(row_idx), starts, lengths, doc_tokens, id_bytes]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _assemble_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, byte_offsets = byte_view(batch["pieces"].flatten())
        n_chunks = batch["pieces"].value_lengths().to_numpy()
        chunk_offsets = byte_offsets // _TOKEN_ID_DTYPE.itemsize
        sequence_offsets = chunk_offsets[counts_to_offsets(n_chunks)]
        lengths = np.diff(sequence_offsets)
        padding = np.where(lengths & (lengths - 1), capacity - lengths, 0)
        ids = np.insert(
            data.view(_TOKEN_ID_DTYPE).astype(np.int32),
            np.repeat(sequence_offsets[1:], padding),
            pad_id,
        )
        columns = [
            to_list_array(ids, lengths + padding),
            to_list_array(np.diff(chunk_offsets).astype(np.int32), n_chunks),
        ]
        yield pa.record_batch(
            [batch["sequence_id"], *columns],
            ["sequence_id", "input_ids", "piece_lengths"],
        )
