"""Helpers for reading tables as file streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline import storage
from lotline.sources.tables import (
    SCHEMAS,
    SchemaError,
    to_ddl,
    conform_to_schema,
    read_raw_table,
)

BatchHandler = Callable[[DataFrame, int], None]

FILES_PER_BATCH = 1000
_ROWS_PER_PARTITION = 100_000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``folder/NAME.parquet``, either a single file or a directory of incoming files, as a stream.

    Existing data is validated first, because reading with the declared schema would turn a missing column into nulls.
    """
    path = f"{folder}/{name}.parquet"
    if not storage.exists(spark, path):
        raise SchemaError(f"table {name} is missing")
    column_types = dict(SCHEMAS[name])
    if storage.contains_data(spark, path):
        existing_df = read_raw_table(spark, folder, name)
        conform_to_schema(existing_df, name)
        if "handle" in column_types:
            column_types["handle"] = dict(existing_df.dtypes)["handle"]
    # The file stream source accepts a single file only if the path is a glob pattern.
    path_glob = f"{storage.escape_glob(folder)}/{name}[.]parquet"
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files a week older than the newest one. Raise the limit so late input is never dropped.
    return conform_to_schema(
        reader.option("maxFileAge", "36500d").parquet(path_glob), name
    )


def pin_settings(spark: SparkSession, folder: str, settings: object) -> None:
    """Store a stream's settings with its table on the first run, and raise if a later run's settings differ.

    Changed settings would apply only to rows updated by new input, leaving the table inconsistent.
    """
    settings_path = f"{folder}/_SETTINGS"
    pinned_settings = storage.read_text_file(spark, settings_path)
    if not pinned_settings:
        storage.write_note(spark, settings_path, repr(settings))
    elif pinned_settings != repr(settings):
        raise ValueError(
            f"{folder} was started with the settings in {settings_path}; keep those or use a new output folder"
        )


def read_once(on_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, computing it fully and exactly once however the handler reads it.

    Small batches are also coalesced to avoid writing many small files.
    """

    def on_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            n_rows = batch_df.persist().count()
            on_batch(batch_df.coalesce(n_rows // _ROWS_PER_PARTITION + 1), batch_id)
        finally:
            batch_df.unpersist()

    return on_cached_batch


def run_available_now(
    stream_df: DataFrame,
    checkpoint_path: str,
    on_batch: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Pass all rows that arrived since the last run with this ``checkpoint_path`` to ``on_batch``.

    After an interruption, the last micro-batch may be replayed with the same batch ID and rows.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer.foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()


def run_aggregation_available_now(
    aggregated_df: DataFrame, checkpoint_path: str, on_batch: BatchHandler
) -> None:
    """Run an aggregation with ``run_available_now`` in update mode: each batch holds the new totals of changed keys.

    The state store has one row per key. The settings in ``session.py`` keep it on disk, in RocksDB.
    """
    # A partition commits its state only when fully consumed, which a join does not guarantee.
    run_available_now(aggregated_df, checkpoint_path, read_once(on_batch), "update")
