"""Parser for the CSV dialect used in deliveries: UTF-8, a header row, and double-quoted text.

Spark's CSV reader takes paths, applies one header to all files and provides no record numbers. Delivered
files are stored as column values, differ in column order, and rely on record order for precedence.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Match a record, skipping leading empty lines. A quote opens only at the start of a field and may be unterminated.
# Lines end in LF or CRLF; a bare CR is field content.
_QUOTED_PATTERN = rb'"(?:[^"]++|"")*+"?+'
_FIELD_PATTERN = rb"(?:%b)?+(?:[^,\r\n]++|\r(?!\n))*+" % _QUOTED_PATTERN
_UNQUOTED_LINE_PATTERN = rb'[^"\r\n]++(?=\r?\n)'
_RECORD_PATTERN = rb"(?:\r?\n)*+(?:%b|(?!\Z)%b(?:,%b)*+)" % (
    _UNQUOTED_LINE_PATTERN,
    _FIELD_PATTERN,
    _FIELD_PATTERN,
)

# csv.reader treats a bare CR as a line ending, so it is masked with a surrogate that cannot occur in decoded text.
_CR_PLACEHOLDER = "\udc0d"


def csv_pieces(content: bytes, n_records: int, padded: bool = False) -> Iterator[bytes]:
    """Yield splits of up to ``n_records`` records, each with the header. A file without a header yields none.

    If ``padded`` is set, spaces and tabs before opening quotes are stripped.
    """
    content = content.removeprefix(codecs.BOM_UTF8)
    if padded:
        content = re.sub(rb"(?m)(^|,)[ \t]*(%b)" % _QUOTED_PATTERN, rb"\1\2", content)
    if header := re.match(_RECORD_PATTERN, content):
        matches = re.compile(rb"(?:%b){0,%d}+" % (_RECORD_PATTERN, n_records)).finditer(
            content, header.end()
        )
        yield header[0] + next(matches)[0]
        yield from (
            header[0] + b"\r\n" + match[0]
            for match in matches
            if match.end() > match.start()
        )


def parse_csv_records(
    split: bytes, columns: list[str] | None, padded: bool = False
) -> tuple[np.ndarray, pa.ListArray]:
    """Parse a split into record numbers and raw fields. The header is record 0.

    Returns the fields in ``columns``, or all header fields if it is None. Fields missing from a record or
    the file are null. Spaces and dots in header names match underscores; ``padded`` trims the names first.
    """
    csv.field_size_limit(2**31 - 1)
    text, n_masked = re.subn(
        r"\r(?!\n)", _CR_PLACEHOLDER, split.decode(errors="replace")
    )
    records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    if n_masked:
        records = [
            [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
            for record in records
        ]
    header_names = [
        re.sub("[ .]", "_", name.strip(" \t") if padded else name)
        for name in records[0]
    ]
    if columns is None:
        positions = np.arange(len(header_names))
    else:
        positions = np.array(
            [
                header_names.index(column) if column in header_names else -1
                for column in columns
            ]
        )

    record_array = pa.array(records, pa.list_(pa.string()))
    offsets = record_array.offsets.to_numpy()
    value_indices = offsets[:-1, None] + positions
    is_missing = (positions < 0) | (value_indices >= offsets[1:, None])
    fields = record_array.values.take(
        pa.array(value_indices.ravel(), mask=is_missing.ravel())
    )
    return np.arange(len(records)), pa.ListArray.from_arrays(
        np.arange(len(records) + 1) * len(positions), fields
    )
