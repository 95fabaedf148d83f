"""Decode a DataFrame of files into a DataFrame of their contents, one file at a time within each task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A group of rows, stored as one Arrow array per column.
Chunk = Sequence[pa.Array]

_BATCH_BYTES = 4 << 20


def decode_files(
    files_df: DataFrame,
    decoder: Callable[..., Iterator[Chunk]],
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Apply ``decoder`` to the ``input_cols`` of each row, and replace them with the decoded rows.

    ``output_schema`` is the DDL schema of the decoder's chunks. The other columns of ``files_df`` are
    passed through to every output row.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name not in input_cols
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])
    passthrough_cols = [field.name for field in passthrough_fields]
    column_names = schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (
                (row_index, chunk)
                for row_index, values in enumerate(
                    zip(*(batch[name] for name in input_cols), strict=True)
                )
                for chunk in decoder(*(value.as_py() for value in values))
            )
            for row_indices, chunks in _batch_chunks(decoded):
                source_indices = np.repeat(
                    row_indices, [len(chunk[0]) for chunk in chunks]
                )
                columns = [
                    pa.concat_arrays(arrays) for arrays in zip(*chunks, strict=True)
                ]
                yield pa.record_batch(
                    [
                        *(
                            batch[name].take(source_indices)
                            for name in passthrough_cols
                        ),
                        *columns,
                    ],
                    column_names,
                )

    return files_df.mapInArrow(decode_batches, schema)


def _batch_chunks(
    decoded: Iterable[tuple[int, Chunk]],
) -> Iterator[tuple[list[int], list[Chunk]]]:
    """Buffer small chunks into larger batches, since each batch returned to the JVM has a fixed overhead."""
    row_indices, chunks, buffered_bytes = [], [], 0
    for row_index, chunk in decoded:
        row_indices.append(row_index)
        chunks.append(chunk)
        buffered_bytes += sum(column.get_total_buffer_size() for column in chunk)
        if buffered_bytes >= _BATCH_BYTES:
            yield row_indices, chunks
            row_indices, chunks, buffered_bytes = [], [], 0
    if row_indices:
        yield row_indices, chunks
