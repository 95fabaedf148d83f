"""Parser for dBase III tables, the attribute files of shapefiles: a header followed by fixed-width records."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_HEADER_BYTES = 0xFFFF

# File header: version, record count, header length and record length. Field descriptor: name and width.
_HEADER_FORMAT = "<B3xIHH20x"
_FIELD_DESCRIPTOR_FORMAT = "<11s5xB15x"
_ENTRY_BYTES, _TYPE_BYTE = 32, 12
_END_OF_FIELDS = b"\r"
_DELETED_FLAG = ord("*")
_UTF8_BYTE_LENGTHS = np.array(
    [len(char.encode()) for char in bytes(range(256)).decode("cp1252", "replace")],
    np.uint8,
)


def parse_dbase_layout(prefix: bytes, file_size: int) -> tuple[bytes, int, int] | None:
    """Parse the header, record count and record length from a file's leading bytes. Return None if invalid."""
    if len(prefix) <= _ENTRY_BYTES:
        return None
    version, record_count, header_length, record_length = struct.unpack_from(
        _HEADER_FORMAT, prefix
    )
    header = prefix[:header_length]
    data_end = header_length + record_count * record_length
    used_length = max((span.stop for _, span in _field_spans(header)), default=1)
    is_valid = (
        version & 0b111 == 3
        and header_length > _ENTRY_BYTES
        and used_length <= record_length
    )
    return (
        (header, record_count, record_length)
        if is_valid and data_end <= file_size
        else None
    )


def declared_types_expr(content: str) -> str:
    """Build a SQL expression for a file's type codes, in field order. It may include extra trailing characters."""

    def byte_at(position: int | str) -> str:
        return f"int(conv('0' || hex(substring({content}, {position}, 1)), 16, 10))"

    descriptor_indices = (
        f"sequence(1, int(({byte_at(9)} + 256 * {byte_at(10)}) / {_ENTRY_BYTES}) + 1)"
    )
    return f"array_join(transform({descriptor_indices}, entry -> char({byte_at(f'entry * {_ENTRY_BYTES} + {_TYPE_BYTE}')})), '')"


def split_dbase(content: bytes, n_records: int) -> Iterator[bytes]:
    """Yield splits of up to ``n_records`` records, each with the header. A malformed or truncated file yields none."""
    if layout := parse_dbase_layout(content, len(content)):
        header, record_count, record_length = layout
        for first_record in range(0, max(record_count, 1), n_records):
            start = len(header) + first_record * record_length
            yield header + content[
                start : start
                + min(n_records, record_count - first_record) * record_length
            ]


def parse_dbase_records(
    split: bytes, columns: list[str] | None
) -> tuple[np.ndarray, pa.ListArray]:
    """Parse a split into record numbers and raw fields. The header is record 0; deleted records leave gaps.

    Returns the fields in ``columns``, or all fields if it is None, as padded text decoded from Windows-1252.
    Columns missing from the file are null.
    """
    _, _, header_length, record_length = struct.unpack_from(_HEADER_FORMAT, split)
    spans = _field_spans(split[:header_length])
    if columns is not None:
        spans = [(name, dict(reversed(spans)).get(name)) for name in columns]
    records = np.frombuffer(split[header_length:], np.uint8).reshape(-1, record_length)
    active_indices = np.flatnonzero(records[:, 0] != _DELETED_FLAG)
    n_rows = len(active_indices) + 1
    arrays = [
        (
            _decode_column(name, records[active_indices, span])
            if span
            else pa.nulls(n_rows, pa.string())
        )
        for name, span in spans
    ]
    column_major = pa.chunked_array(arrays, pa.string()).combine_chunks()
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(len(spans), n_rows).T.ravel()
    )
    return np.append(0, active_indices + 1), pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * len(spans), row_major
    )


def _decode_column(name: str, cells: np.ndarray) -> pa.Array:
    """Return the field name followed by the field's decoded text for each record."""
    offsets = np.append(
        0, np.cumsum(_UTF8_BYTE_LENGTHS[cells].sum(axis=1, dtype=np.int64))
    ).astype(np.int32)
    utf8_bytes = cells.tobytes().decode("cp1252", "replace").encode()
    values = pa.StringArray.from_buffers(
        len(cells), pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
    )
    return pa.concat_arrays([pa.array([name]), values])


def _field_spans(header: bytes) -> list[tuple[str, slice]]:
    """Return each field's name and byte range within a record. Fields start after the deletion flag byte."""
    spans = []
    descriptor_offset = _ENTRY_BYTES
    field_offset = 1
    while descriptor_offset + _ENTRY_BYTES <= len(header) and not header.startswith(
        _END_OF_FIELDS, descriptor_offset
    ):
        name, width = struct.unpack_from(
            _FIELD_DESCRIPTOR_FORMAT, header, descriptor_offset
        )
        spans.append(
            (
                name.split(b"\0")[0].decode("latin-1").strip(),
                slice(field_offset, field_offset + width),
            )
        )
        descriptor_offset = descriptor_offset + _ENTRY_BYTES
        field_offset = field_offset + width
    return spans
