"""Incremental ingestion of landed files and delivery completeness tracking.

Each of the 14 tables is a plain Parquet dataset. A micro-batch adds a few partitions to it, regardless of
how many deliveries it contains. A newer copy of a file deletes the older copy's records from their partition.
A batch is committed to the file registry last, so an interrupted batch is simply rewritten on restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from lotline import storage
from lotline.functions.lookups import is_in
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.sinks.files import replace_partitions, write_parquet
from lotline.sinks.tables import read_batches, read_parquet_if_exists
from lotline.sources.extracts import DELIVERY_FILES, EXTRACTS, filter_table_copies
from lotline.sources.landed import (
    INSPECTION_SCHEMA,
    filter_corrupt_files,
    inspect_files,
    used_file_ids,
)
from lotline.sources.protected import derive_decryption_key
from lotline.sources.snapshot import write_tables
from lotline.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

# Trade-off: the driver lists and commits every partition, but superseding a file rewrites a whole partition.
PARTS_PER_BATCH = 8


def read_delivered_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the current records of the 14 tables that ``stream_landed_files`` maintains in ``output``."""
    return {
        name: read_parquet_if_exists(
            spark, f"{output}/delivered/{name}", extract.stored_schema
        )
        for name, extract in EXTRACTS.items()
    }


def stream_landed_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    passphrase: str | None = None,
) -> DataFrame:
    """Parse newly landed files into ``output/delivered`` and return each delivery's progress.

    Corrupt files go to ``output/delivered/quarantine``. A delivery is ``complete``, as of
    ``ready_at``, once each of its nine files has a valid copy.
    """
    output = output or storage.new_folder_path(spark, "stream")
    decryption_key = derive_decryption_key(spark, passphrase)

    def on_batch(files_df: DataFrame, batch_id: int) -> None:
        def get_batch_path(name: str) -> str:
            return f"{output}/delivered/{name}/batch_id={batch_id}"

        with storage.scratch_folder(spark, "inspection") as scratch_dir:
            inspected_df = write_parquet(
                inspect_files(files_df, decryption_key), f"{scratch_dir}/files"
            )
            registry_df = _read_file_registry(spark, output).where(
                col("batch_id") < batch_id
            )
            selected_df = inspected_df.join(
                used_file_ids(union_by_name([registry_df, inspected_df])),
                "file_id",
                "left_semi",
            )
            ingested_df = registry_df.join(
                used_file_ids(registry_df), "file_id", "left_semi"
            )
            outdated_df = ingested_df.join(
                selected_df, ["delivery_id", "file_name"], "left_semi"
            )
            outdated_df = write_parquet(
                _with_part_column(outdated_df, col("batch_id")),
                f"{scratch_dir}/outdated",
            )
            stale_parts_by_file = dict(
                outdated_df.groupBy("file_name").agg(collect_set("part")).collect()
            )

            def write_table(name: str, df: DataFrame) -> None:
                if name not in EXTRACTS:
                    write_parquet(df, get_batch_path(name))
                    return
                df = _with_part_column(df, lit(batch_id)).hint("rebalance", "part")
                replace_partitions(df, f"{output}/delivered/{name}", "part")
                if parts := stale_parts_by_file.get(EXTRACTS[name].file_name):
                    _delete_outdated_records(
                        filter_table_copies(outdated_df, name),
                        parts,
                        output,
                        name,
                        batch_id,
                    )

            write_parquet(
                filter_corrupt_files(files_df, inspected_df),
                get_batch_path("quarantine"),
            )
            write_tables(
                files_df.join(selected_df.select("file_id"), "file_id", "left_semi"),
                decryption_key,
                write_table,
            )
            write_parquet(inspected_df, get_batch_path("files"))

    landed_df = read_table_stream(spark, source, "landed_files", files_per_batch)
    run_available_now(landed_df, f"{output}/checkpoints/landed_files", on_batch)
    return _compute_delivery_progress(spark, output)


def _with_part_column(df: DataFrame, batch_id: Column) -> DataFrame:
    bucket = pmod(xxhash64("delivery_id"), lit(PARTS_PER_BATCH))
    return df.withColumn("part", batch_id.cast("bigint") * PARTS_PER_BATCH + bucket)


def _delete_outdated_records(
    outdated_df: DataFrame, parts: list[int], output: str, name: str, batch_id: int
) -> None:
    """Rewrite the given partitions of a table without the records of the files in ``outdated_df``.

    A failure can leave a partition partially overwritten, so the retained records are staged first for a restart to reuse.
    """
    spark = outdated_df.sparkSession
    schema = f"{EXTRACTS[name].stored_schema}, part bigint"
    table_path = f"{output}/delivered/{name}"
    staging_path = f"{output}/checkpoints/staying/{name}"
    if storage.read_text_file(spark, f"{staging_path}/_BATCH") != f"{batch_id}\n":
        existing_df = read_parquet_if_exists(spark, table_path, schema).where(
            col("part").isin(parts)
        )
        write_parquet(
            existing_df.join(
                outdated_df.select("file_id"), "file_id", "left_anti"
            ).hint("rebalance", "part"),
            staging_path,
        )
        storage.write_note(spark, f"{staging_path}/_BATCH", f"{batch_id}\n")
    retained_df = spark.read.schema(schema).parquet(staging_path)
    replace_partitions(retained_df, table_path, "part")
    for part in set(parts) - {
        part for (part,) in retained_df.select("part").distinct().collect()
    }:
        write_parquet(
            empty_dataframe(spark, EXTRACTS[name].stored_schema),
            f"{table_path}/part={part:d}",
        )


def _read_file_registry(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/delivered/files", INSPECTION_SCHEMA)


def _compute_delivery_progress(spark: SparkSession, output: str) -> DataFrame:
    is_usable = f"damage IS NULL AND {is_in('file_name', DELIVERY_FILES)}"
    file_stats_df = (
        _read_file_registry(spark, output)
        .groupBy("delivery_id", "file_name")
        .agg(
            *named_columns(
                n_files="count(*)",
                n_damaged="count(damage)",
                usable_at=f"min(landed_at) FILTER (WHERE {is_usable})",
            )
        )
    )
    record_dfs = (
        table.select("delivery_id", "record_no")
        for table in read_delivered_tables(spark, output).values()
    )
    is_complete = f"count(usable_at) = {len(DELIVERY_FILES)}"
    return (
        union_by_name([file_stats_df, *record_dfs])
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                n_files="sum(n_files)",
                n_damaged="sum(n_damaged)",
                n_superseded="sum(greatest(n_files - n_damaged - 1, 0))",
                complete=is_complete,
                ready_at=f"if({is_complete}, max(usable_at), NULL)",
                n_records="count(record_no)",
            )
        )
    )
