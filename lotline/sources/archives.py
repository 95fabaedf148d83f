"""Validate and extract ZIP archives stored in a binary column."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lotline.session import register_pickle_by_value
from lotline.sources.decoding import Chunk, decode_files

register_pickle_by_value(__name__)

# Exceptions that zipfile raises on corrupt input, depending on which part of the archive is corrupt.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_READ_BYTES = 1 << 20


def is_valid_archive(payload: Column) -> Column:
    """Check whether the payload is a ZIP archive whose members all extract with correct checksums."""
    return arrow_udf(_validate_archives, "boolean")(payload)


def expand_archives(archives_df: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per member, with ``member_no``, ``member_name`` and ``content``.

    Directory entries are skipped, and a corrupt archive produces no rows.
    """
    return decode_files(
        archives_df,
        _extract_all_members,
        ["payload"],
        "member_no int, member_name string, content binary",
    )


def read_members(
    content: bytes,
    members: Sequence[str | None],
    aliases: Mapping[str, str] | None = None,
) -> Iterator[bytes]:
    """Yield the requested members of a valid archive, or empty bytes for a missing one. For use within a task.

    ``aliases`` renames the archive's entries. If names collide, the last entry is used, as when extracting
    to a folder. If ``members`` is ``[None]``, the content is not an archive and is yielded unchanged.
    """
    if list(members) == [None]:
        yield content
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = {
            (aliases or {}).get(entry.filename, entry.filename): entry
            for entry in archive.infolist()
        }
        for member in members:
            yield archive.read(entries[member]) if member in entries else b""


def _validate_archives(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [payload.is_valid and _is_valid_zip(payload.as_py()) for payload in payloads],
        pa.bool_(),
    )


def _is_valid_zip(payload: bytes) -> bool:
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            for entry in archive.infolist():
                with archive.open(entry) as member:
                    while member.read(_READ_BYTES):
                        pass
    except CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def _extract_all_members(payload: bytes | None) -> Iterator[Chunk]:
    if not payload or not _is_valid_zip(payload):
        return
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        entries = [entry for entry in archive.infolist() if not entry.is_dir()]
        for member_no, entry in enumerate(entries, 1):
            yield [
                pa.array([member_no], pa.int32()),
                pa.array([entry.filename]),
                pa.array([archive.read(entry)]),
            ]
