"""Substring deduplication using a depth-limited radix sort of all suffixes in the corpus.

A full suffix array compares entire suffixes. Finding repeats of ``depth`` bytes only requires sorting to that depth:
the groups that are still tied are exactly the duplicate windows. The sort processes the most significant digit
first, and drops a suffix as soon as it is the only one in its bucket.

1. The leading digit is a hash shared by identical windows and usually by adjacent ones. One row without any text
   therefore represents a run of about thirty suffixes. Most runs are in singleton buckets and are filtered out here.
2. The remaining runs are joined with their bytes. Duplicates within a task are resolved map-side, so a passage found
   in a third of all documents is reduced before the shuffle. A bucket too large for one task is split by a second digit.
3. Each bucket is sorted by the actual bytes. Hashes are used only for partitioning, never to decide equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, expr, struct

from lotline.llm.arrays import blocks, occurrence_numbers, run_start_mask, slice_batches
from lotline.llm.corpus import Workspace, ensure_unique_ids, stored, select_texts
from lotline.llm.suffix_sort import (
    RUN_WINDOWS,
    mark_duplicate_windows,
    covered_spans,
    find_runs,
    replaced,
    split_skewed_buckets,
)
from lotline.operators.frames import with_columns_no_pushdown, named_columns
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RUN_INDEX_SCHEMA = "digit bigint, doc_id bigint, place bigint, nth int"
_TRIMMED_TEXT_SCHEMA = "n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary, text string"
_RUNS_SCHEMA = (
    "digit bigint, doc_id bigint, start bigint, open bigint, lost bigint, bytes binary"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

_BLOCK_BYTES = 16 << 20
_RUNS_PER_SORT = 1 << 13


def remove_repeated_substrings(
    docs: DataFrame, depth: int = 100, bucket_windows: int = 1 << 19
) -> DataFrame:
    """Remove from each text every UTF-8 byte covered by a ``depth``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings never span documents,
    may overlap, and are matched against the original input. The result has ``doc_id``, the input ``row`` without its
    text, the original ``n_bytes``, the maximal ``removed`` spans, the ``kept`` bytes, and those bytes decoded as ``text``,
    omitting characters split by a removal. ``bucket_windows`` limits memory per task and does not affect the result.

    Null texts are treated as empty. Texts shorter than ``depth`` are unchanged, however often they occur. Empty input
    returns no rows. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if depth < 1:
        raise ValueError("the depth must be at least 1")
    docs = ensure_unique_ids(docs)
    with Workspace() as workspace:
        spans = _find_repeated_spans(
            select_texts(docs), depth, bucket_windows, workspace
        )
    rows = docs.select(
        *named_columns(
            doc_id="bigint(doc_id)",
            row=struct("*").dropFields("text"),
            text="coalesce(string(text), '')",
        )
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        *named_columns(spans="sort_array(collect_list(struct(start, stop)))")
    )
    # Keep the other input columns out of the Python UDF, since Arrow does not support every type they may have.
    trimmed = arrow_udf(_remove_spans, _TRIMMED_TEXT_SCHEMA)("text", "spans")
    return with_columns_no_pushdown(
        rows.join(spans_by_doc, "doc_id", "left"), cut=trimmed
    ).select("doc_id", "row", "cut.*")


def _find_repeated_spans(
    texts: DataFrame, depth: int, bucket_windows: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping byte spans (``doc_id``, ``start``, ``stop``) covering every occurrence after the first."""
    # A row's shuffle partition depends on its neighbors. Sort so that task retries partition rows deterministically.
    run_index = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_list_runs, depth=depth), _RUN_INDEX_SCHEMA
    )
    # Runs that repeat within a block need no global count. Their occurrence numbers act as a salt for hot digits.
    is_shared = "nth > 0 OR count(*) OVER (PARTITION BY digit, greatest(nth, 1)) > 1"
    candidates = (
        run_index.withColumn("shared", expr(is_shared))
        .where("shared")
        .drop("nth", "shared")
    )
    candidates = workspace.stored(candidates, "suffixes")

    n_splits = ceil(F.sum(col("place") % RUN_WINDOWS + 1) / bucket_windows).alias(
        "parts"
    )
    skewed_buckets = workspace.stored(
        candidates.groupBy("digit").agg(n_splits).where("parts > 1"), "crowded"
    )
    runs_by_doc = (
        candidates.join(skewed_buckets, "digit", "left")
        .groupBy("doc_id")
        .agg(
            *named_columns(
                runs="collect_list(struct(digit, place, coalesce(parts, 1) AS parts))"
            )
        )
    )
    spans = (
        texts.join(runs_by_doc, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_fetch_runs, depth=depth), _RUNS_SCHEMA)
        .repartition("digit")
        .sortWithinPartitions("digit", "doc_id", "start")
        .mapInArrow(
            partial(_sort_buckets, depth=depth),
            "doc_id bigint, start bigint, stop bigint",
        )
    )
    return stored(spans, "repeats")


def _list_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield every run, with start and size packed into ``place``. ``nth`` is positive if its digit repeats in the block."""
    for block in blocks(batches, _BLOCK_BYTES):
        run_chunks = [
            {**runs, "doc_id": batch["doc_id"].to_numpy()[runs["row"]]}
            for batch in block
            for runs in find_runs(batch["text"], depth)
        ]
        if run_chunks:
            runs = {
                name: np.concatenate([chunk[name] for chunk in run_chunks])
                for name in run_chunks[0]
            }
            packed_range = runs["start"] * RUN_WINDOWS + runs["size"] - 1
            occurrence = np.maximum(occurrence_numbers(runs["digit"]), runs["periodic"])
            digits = runs["digit"].view(np.int64)
            yield pa.record_batch(
                {
                    "digit": digits,
                    "doc_id": runs["doc_id"],
                    "place": packed_range,
                    "nth": occurrence,
                }
            )


def _fetch_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Attach bytes to the candidate runs, resolve local duplicates, and assign each run its shuffle key."""
    for batch in slice_batches(batches, _BLOCK_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        rows = pc.list_parent_indices(batch["runs"])
        candidates = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        candidates = candidates.append_column("row", rows).append_column(
            "doc_id", batch["doc_id"].take(rows)
        )
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("digit", "doc_id", "place")]
        )
        for offset in range(0, len(candidates), _RUNS_PER_SORT):
            chunk = candidates.slice(offset, _RUNS_PER_SORT)
            runs = mark_duplicate_windows(
                _attach_run_bytes(chunk, texts, depth), depth, skip_lone=True
            )
            is_unresolved = runs["open"].to_numpy() != 0
            n_splits = chunk["parts"].to_numpy()
            yield runs.filter(is_unresolved & (n_splits == 1))
            if (is_skewed := is_unresolved & (n_splits > 1)).any():
                yield split_skewed_buckets(
                    runs.filter(is_skewed), n_splits[is_skewed], depth
                )
            # Resolved runs only pass through the shuffle, so any key works. Use doc_id, which is never a hot key.
            resolved = runs.filter(~is_unresolved)
            yield replaced(
                resolved, digit=resolved["doc_id"], bytes=pa.repeat(b"", len(resolved))
            )


def _attach_run_bytes(
    candidates: pa.RecordBatch, texts: list[bytes], depth: int
) -> pa.RecordBatch:
    starts, last_window = np.divmod(candidates["place"].to_numpy(), RUN_WINDOWS)
    bounds = zip(
        candidates["row"].to_numpy().tolist(),
        starts.tolist(),
        (starts + last_window + depth).tolist(),
    )
    return pa.record_batch(
        {
            "digit": candidates["digit"],
            "doc_id": candidates["doc_id"],
            "start": starts,
            "open": ~(-2 << last_window),
            "lost": np.zeros_like(starts),
            "bytes": pa.array(
                [texts[row][start:stop] for row, start, stop in bounds], pa.binary()
            ),
        }
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, a few thousand runs at a time. Only first occurrences carry over from an unfinished bucket."""
    carryover = []
    for batch in batches:
        for offset in range(0, len(batch), _RUNS_PER_SORT):
            runs = mark_duplicate_windows(
                pa.concat_batches([*carryover, batch.slice(offset, _RUNS_PER_SORT)]),
                depth,
            )
            digits, doc_ids, starts, open_masks, dup_masks = (
                column.to_numpy() for column in runs.columns[:5]
            )
            spans = covered_spans(
                starts[dup_masks != 0], dup_masks[dup_masks != 0], depth
            )
            yield pa.record_batch(
                [doc_ids[dup_masks != 0], *spans], ["doc_id", "start", "stop"]
            )
            unfinished = replaced(runs, lost=np.zeros_like(dup_masks)).filter(
                (digits == digits[-1]) & (open_masks != 0)
            )
            carryover = [unfinished.cast(batch.schema)]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": texts, "spans": spans})], 1 << 20)
    return pa.concat_arrays(
        [_remove_spans_from_batch(batch).to_struct_array() for batch in batches]
    )


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed_spans = _merge_spans(batch["spans"])
    kept_bytes, valid_utf8 = list(texts), list(texts)
    for row, spans in enumerate(removed_spans):
        if spans:
            bounds = [0, *(bound for span in spans for bound in span), None]
            segments = [
                texts[row][start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            kept_bytes[row] = b"".join(segments)
            valid_utf8[row] = "".join(
                segment.decode(errors="ignore") for segment in segments
            ).encode()
    return pa.record_batch(
        {
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "kept": pa.array(kept_bytes, pa.binary()),
            "text": pa.array(valid_utf8, pa.binary()).view(pa.string()),
        }
    )


def _merge_spans(span_lists: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans within each row. The spans must be sorted."""
    spans = span_lists.flatten()
    rows = pc.list_parent_indices(span_lists).to_numpy()
    starts = spans.field("start").to_numpy()
    max_stops = (
        np.maximum.accumulate(rows << 32 | spans.field("stop").to_numpy()) & 0xFFFFFFFF
    )
    is_first = run_start_mask(rows) | (starts > np.roll(max_stops, 1))
    merged = [[] for _ in range(len(span_lists))]
    for row, start, stop in zip(
        rows[is_first],
        starts[is_first].tolist(),
        max_stops[np.roll(is_first, -1)].tolist(),
    ):
        merged[row].append((start, stop))
    return merged
