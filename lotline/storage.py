"""Utilities for the cluster's shared work folder and for file operations that Spark's writers do not provide.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage that Spark can access.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Parquet options for megabyte-sized rows. By default the writer buffers 100 rows before checking their size. The
# reader loads thousands of rows per batch, but never more than one row group.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 16 << 20,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder,
    which is removed when the application ends.
    """
    context = spark.sparkContext
    if configured_dir := spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None):
        file_system, path = _locate(spark, configured_dir)
        # Spark itself reads the setting only at application startup.
        if not (context.getCheckpointDir() or "").startswith(
            f"{file_system.makeQualified(path)}/"
        ):
            context.setCheckpointDir(configured_dir)
        return configured_dir
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="lotline-")
        context.setCheckpointDir(temp_dir)
        _delete_on_exit(spark, temp_dir)
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Jobs use this as their default output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder for data backing returned DataFrames. It is deleted when the application exits."""
    folder = new_folder_path(spark, purpose)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    _delete_on_exit(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder for intermediate data, and delete it when the block exits."""
    folder = new_folder_path(spark, purpose)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


class OwnedFolder:
    """A uniquely named folder created by this run, which can therefore safely delete its contents."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.location = f"{parent}/{self.name}"
        self._file_system, self._path = _locate(spark, self.location)
        self._file_system.mkdirs(self._path)

    def keep_only(self, names: Container[str]) -> None:
        """Delete all entries not in ``names``. If ``names`` is empty, delete the folder itself too."""
        if not names:
            self._file_system.delete(self._path, True)
            return
        for status in self._file_system.listStatus(self._path):
            if status.getPath().getName() not in names:
                self._file_system.delete(status.getPath(), True)


@contextmanager
def catalog_entry(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique name for an external table. The table is dropped when the block exits; its files are kept."""
    table_name = f"lotline_{purpose}_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(
    frame: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    large_rows: bool = False,
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet. Set ``large_rows`` if a row can be megabytes in size.

    This enables column and partition pruning downstream, and lets Spark plan broadcast joins from the actual size.
    """
    spark = frame.sparkSession
    folder = create_temp_folder(spark, purpose)
    frame.write.options(**(LARGE_ROW_PARQUET_OPTIONS if large_rows else {})).parquet(
        folder, mode="append", partitionBy=partition_by
    )
    return spark.read.schema(frame.schema).parquet(folder)


def count_files(frame: DataFrame) -> int:
    """Count a plan's input files without fetching each file name from the JVM."""
    return len(frame._jdf.inputFiles())


def estimate_input_splits(frame: DataFrame) -> float:
    """Estimate how many full input splits a plan's source tables would fill, using Spark's size statistics."""
    relations = frame._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(relations.apply(i).stats().sizeInBytes()))
        for i in range(relations.size())
    )
    return n_bytes / frame.sparkSession._jconf.filesMaxPartitionBytes()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def contains_data(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file, or a folder with at least one non-hidden entry."""
    file_system, path = _locate(spark, location)
    return (
        file_system.getFileStatus(path).isFile()
        or _count_glob_matches(spark, location, "[^_.]*") > 0
    )


def contains_only_spark_files(
    spark: SparkSession, location: str, partition_by: str | None = None
) -> bool:
    """Return whether ``location`` is missing, or holds only a dataset's part files or partitions and marker files."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return True
    data_prefix = f"{partition_by}=" if partition_by else "part-"
    return len(file_system.listStatus(path)) == _count_glob_matches(
        spark, location, f"{{{data_prefix},_,.}}*"
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _locate(spark, location)
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    write_note(spark, temp_location, text)
    if file_system.exists(path) or not file_system.rename(
        _locate(spark, temp_location)[1], path
    ):
        raise FileExistsError(f"{location} has been written by another job")


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, path = _locate(spark, own_folder)
    file_system.deleteOnExit(path)


def _count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    file_system, path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    return len(file_system.globStatus(path))


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
