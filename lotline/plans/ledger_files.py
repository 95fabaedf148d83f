"""Import the service ledger from a single large CSV file, and export it as an encrypted extract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.sinks.files import write_parquet
from lotline.sinks.sealed import SEGMENT_BYTES, read_encrypted, write_encrypted
from lotline.sources.large_csv import read_large_csv
from lotline.sources.protected import require_passphrase
from lotline.sources.tables import SCHEMAS, Source, read_table


def import_ledger_file(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    types: Mapping[str, str] | None = None,
    quoted_na_is_text: bool = True,
) -> DataFrame:
    """Load the ledger from the CSV file ``source``, of any size, into the typed table ``output/services.parquet``.

    Many tasks read the file, although remarks may hold line breaks. ``record_no`` counts the records from 1.
    ``types`` names the columns that the header must have, by default the ledger's. A bare NA is null, and so is a
    value that does not fit its type. A rerun replaces the table.
    """
    records = read_large_csv(
        spark, source, types or SCHEMAS["services"], quoted_na_is_text
    )
    return write_parquet(
        records.drop("file"),
        f"{output or storage.new_folder_path(spark, 'ledger')}/services.parquet",
    )


def seal_service_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    passphrase: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Encrypt the full ledger to ``output/sealed_ledger``, and return the rows read back from the extract.

    Each row includes its segment number; a segment holds at most ``segment_bytes``. To decrypt the extract, pass the
    passphrase to ``sinks.sealed.read_encrypted``, which rejects missing or modified data. A rerun overwrites
    the extract.
    """
    passphrase = require_passphrase(passphrase)
    ledger = read_table(spark, source, "services")
    extract_path = f"{output or storage.new_folder_path(spark, 'ledger')}/sealed_ledger"
    schema_columns = [name for name in SCHEMAS["services"] if name in ledger.columns]
    write_encrypted(
        ledger.select(*schema_columns), extract_path, passphrase, segment_bytes
    )
    return read_encrypted(spark, extract_path, passphrase)
