"""Split CSV and dBase files into numbered records, distributing large files across tasks.

The task that extracts a file only finds split points, which is far cheaper than parsing. The
pieces are then shuffled into balanced partitions and parsed there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from lotline.session import register_pickle_by_value
from lotline.sources.archives import read_members
from lotline.sources.dbase import split_dbase, parse_dbase_records
from lotline.sources.decoding import Chunk, decode_files
from lotline.sources.delimited import csv_pieces, parse_csv_records

register_pickle_by_value(__name__)

RECORDS_PER_PIECE = 20_000

# SQL template per format that converts a raw field to text, or to null if the value is missing. In a
# dBase field, U+FFFD marks a byte that is not valid Windows-1252.
FIELD_TEXT_TEMPLATES = {
    "csv": "nullif({0}, 'NA')",
    "padded_csv": r"nullif(nullif(btrim({0}, ' \t'), 'NA'), '')",
    "dbase": r"if(contains({0}, '\uFFFD'), NULL, nullif(trim({0}), ''))",
}


def split_whole_files(files_df: DataFrame) -> DataFrame:
    """Apply ``split_records`` to single-table files, reading all columns according to each file's ``format``."""
    spec_sql = "struct(format AS name, string(NULL) AS member, format, CAST(NULL AS array<string>) AS columns)"
    with_specs_df = files_df.withColumn("tables", array(expr(spec_sql))).drop("format")
    return split_records(with_specs_df).withColumnRenamed("source_table", "format")


def split_records(
    files_df: DataFrame,
    require_columns: bool = False,
    aliases: Mapping[str, str] | None = None,
    piece_records: int = RECORDS_PER_PIECE,
) -> DataFrame:
    """Split each file into one row per record, with its ``source_table``, ``record_no`` and raw ``fields``.

    These columns replace the file's ``content`` and the list of ``tables`` to read from it. Each table spec
    has a ``name``, a ``member`` if the file is an archive, a ``format`` and the ``columns`` to select (null
    for all). ``aliases`` renames archive members. ``files_df`` must also have a ``file_id`` column.

    Record 0 is the header of a readable table, with null for each missing column. With
    ``require_columns``, a table with a missing column yields only its header.
    """

    def split_file(content: bytes, tables: list[dict]) -> Iterator[Chunk]:
        for table, table_content in zip(
            tables,
            read_members(content, [table["member"] for table in tables], aliases),
        ):
            if table["format"] == "dbase":
                pieces = split_dbase(table_content, piece_records)
            else:
                pieces = csv_pieces(
                    table_content, piece_records, padded=table["format"] == "padded_csv"
                )
            columns = pa.array([table["columns"]], pa.list_(pa.string()))
            for piece_no, piece in enumerate(pieces):
                yield *(
                    pa.array([value])
                    for value in (table["name"], table["format"], piece_no, piece)
                ), columns

    def parse_piece(
        file_format: str, piece_no: int, piece: bytes, columns: list[str] | None
    ) -> Iterator[Chunk]:
        if file_format == "dbase":
            record_nos, fields = parse_dbase_records(piece, columns)
        else:
            record_nos, fields = parse_csv_records(
                piece, columns, padded=file_format == "padded_csv"
            )
        is_rejected = require_columns and None in fields[0].as_py()
        row_slice = slice(1 if piece_no else 0, 1 if is_rejected else None)
        yield pa.array(record_nos[row_slice] + piece_no * piece_records), fields[
            row_slice
        ]

    pieces_schema = "source_table string, format string, piece_no bigint, piece binary, columns array<string>"
    pieces = decode_files(files_df, split_file, ["content", "tables"], pieces_schema)
    return decode_files(
        pieces.hint("rebalance", col("file_id"), col("piece_no")),
        parse_piece,
        ["format", "piece_no", "piece", "columns"],
        "record_no bigint, fields array<string>",
    )
