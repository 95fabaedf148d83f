"""Parquet tables that are updated incrementally.

Every write has a version or batch ID, and rewriting the same ID overwrites only that write. Writes are
therefore idempotent: an interrupted job can retry its last step without losing or duplicating rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from lotline import storage
from lotline.operators.frames import empty_dataframe, union_by_name
from lotline.operators.keyed import skew_safe_join
from lotline.sinks.files import is_write_complete, write_parquet

_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-(full|changes)")

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per key, stored as versioned folders that hold a full snapshot or a delta.

    Readers skip incomplete folders, so they always see a consistent version. The cost of an upsert is
    proportional to its delta, and after ``max_changes`` deltas the next upsert compacts them into a new
    snapshot. This class never deletes data; folders older than the latest snapshot are only history and
    may be expired.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    max_changes: int = 10

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none yet."""
        folders = self._folders()
        return _parse_version(folders[-1]) if folders else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        folders = self._folders(before)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        snapshot_df, *delta_dfs = map(self._open, folders)
        return self._apply(snapshot_df, delta_dfs) if delta_dfs else snapshot_df

    def written(self) -> dict[int, DataFrame]:
        """Return the delta or snapshot written by each committed version, oldest first."""
        names = filter(
            _VERSION_FOLDER_PATTERN.fullmatch,
            storage.list_names(self.spark, self.folder),
        )
        committed = (
            name
            for name in names
            if is_write_complete(self.spark, f"{self.folder}/{name}")
        )
        return {_parse_version(name): self._open(name) for name in committed}

    def replace(self, df: DataFrame, version: int) -> None:
        write_parquet(df, f"{self.folder}/v{version:010d}-full")

    def upsert(self, delta_df: DataFrame, version: int) -> None:
        """Insert or update rows by key. ``delta_df`` must have one row per key."""
        if len(self._folders(version)) > self.max_changes:
            self.replace(self._apply(self.read(version), [delta_df]), version)
        else:
            write_parquet(delta_df, f"{self.folder}/v{version:010d}-changes")

    def _folders(self, before: int | None = None) -> list[str]:
        """List the committed folders from the latest snapshot onward, oldest first."""
        folders = []
        for name in reversed(storage.list_names(self.spark, self.folder)):
            in_range = _VERSION_FOLDER_PATTERN.fullmatch(name) and (
                before is None or _parse_version(name) < before
            )
            if in_range and is_write_complete(self.spark, f"{self.folder}/{name}"):
                folders.append(name)
                if name.endswith("full"):
                    break
        return folders[::-1]

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")

    def _apply(self, base_df: DataFrame, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        latest_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            combined_df = union_by_name(
                df.withColumn("_step", lit(step)) for step, df in enumerate(delta_dfs)
            )
            latest_row = max_by(struct(*base_df.columns), "_step").alias("_row")
            latest_df = combined_df.groupBy(*self.key).agg(latest_row).select("_row.*")
        return skew_safe_join(
            base_df, latest_df.select(*self.key), self.key, "left_anti"
        ).unionByName(latest_df)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable rows, stored under ``<partition>=<value>/batch_id=<number>``.

    Each partition is a time period, given as a date or a number. New rows are deduplicated against the
    table itself, so a stream need not keep every key in its state, however late a duplicate arrives.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    partition: str

    def read(self, partitions: Iterable[str | int] | None = None) -> DataFrame:
        """Read the rows with their ``batch_id``. If ``partitions`` is given, only those folders are listed."""
        names = {
            name
            for name in storage.list_names(self.spark, self.folder)
            if name.startswith(self.partition)
        }
        if partitions is not None:
            names &= {f"{self.partition}={value}" for value in partitions}
        empty_df = empty_dataframe(self.spark, f"{self.schema}, batch_id bigint")
        if not names:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/{name}" for name in sorted(names))
        ).select(*empty_df.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. They are time periods, so cardinality is low."""
        values_df = df.select(
            coalesce(col(self.partition).cast("string"), lit(_NULL_PARTITION))
        )
        return [value for (value,) in values_df.distinct().collect()]

    def append(self, df: DataFrame, batch_id: int) -> None:
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        writer = (
            df.hint("rebalance", self.partition)
            .withColumn("batch_id", lit(batch_id))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=[self.partition, "batch_id"]
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows whose key does not appear in any batch before ``batch_id``.

        Keys must be non-null, and rows with the same key must be exact duplicates. Duplicates then always
        share a partition, so existing keys are read only from the partitions present in ``df``.
        """
        if storage.exists(self.spark, self.folder):
            key_cols = list(self.key)
            existing_keys_df = (
                self.read(self.partitions_of(df))
                .where(col("batch_id") < batch_id)
                .select(*key_cols)
            )
            # Semi-joining first lets Spark broadcast a small batch instead of shuffling the historical data.
            df = df.join(
                existing_keys_df.join(df.select(*key_cols), key_cols, "left_semi"),
                key_cols,
                "left_anti",
            )
        return df.distinct()

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        self.append(self.unseen(df, batch_id), batch_id)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder of ``batch_id=<number>`` partitions, including ``batch_id``. The folder may not exist yet."""
    return read_parquet_if_exists(spark, folder, f"{schema}, batch_id bigint")


def read_parquet_if_exists(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(folder)
        if storage.exists(spark, folder)
        else empty_dataframe(spark, schema)
    )


def _parse_version(folder_name: str) -> int:
    return int(_VERSION_FOLDER_PATTERN.fullmatch(folder_name)[1])
