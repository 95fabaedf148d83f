"""Input schema, edge-case handling and shared helpers for operators on document tables.

A table needs an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Long texts are processed
whole, so each must fit in a task's memory. Other columns may have any name without colliding with an operator's
internal columns, and may contain nulls.

Row-wise operators return one result per row, even for null or duplicate ids. Operators that compare
documents first pass the table through ``ensure_unique_ids``.
"""

from __future__ import annotations

import pickle
import string
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    sequence,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from lotline import storage
from lotline.operators.frames import repartition_if_small

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active writes in each session where shuffle cleanup is temporarily enabled.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()

_deduplicated_dfs: WeakSet[DataFrame] = WeakSet()
_parent_workspace: ContextVar[Workspace | None] = ContextVar("adopter", default=None)


def read_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def ensure_unique_ids(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Rows that share an id are
    deduplicated, keeping the row whose text sorts last.

    The check shuffles all ids. It is skipped for DataFrames marked by ``mark_unique_ids``, including the result.
    """
    return (
        docs_df
        if docs_df in _deduplicated_dfs
        else mark_unique_ids(_deduplicate_by_id(docs_df))
    )


def mark_unique_ids(docs_df: DataFrame) -> DataFrame:
    """Mark this DataFrame instance as having unique, non-null ``doc_id`` values, without validating it."""
    _deduplicated_dfs.add(docs_df)
    return docs_df


def _deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    non_null_df = docs_df.where(col("doc_id").isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return non_null_df
    packed_df = non_null_df.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated_df = (
        packed_df.join(duplicate_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        packed_df.join(duplicate_ids_df, "doc_id", "anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning small inputs to use every core."""
    text = coalesce(col("text").cast("string"), lit(""))
    return repartition_if_small(
        docs_df.select(
            col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
        ),
        "doc_id",
    )


def exclude_docs(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``doc_id``, leaving its columns unchanged.

    The ids are materialized first so Spark knows their size and can broadcast a small set instead of shuffling text.
    """
    ids_df = stored(excluded_df.select("doc_id"), "dropped")
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], "anti")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses Spark's much faster ``lower``, which gives the same result."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def slice_array(values: Column, start: Column, stop: Column) -> Column:
    """Return the elements in ``[start, stop)``, clamped to the array bounds. The clamped range must not be empty.

    Inside a lambda, Spark's ``slice`` copies the whole array first, which makes a loop over it quadratic.
    """
    indices = sequence(greatest(start, lit(0)), least(stop, size(values)) - 1)
    return transform(indices, lambda i: values[i])


def assign_fold(n_folds: int) -> Column:
    """Assign each document a holdout fold: the CRC-32 of its decimal id, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size using cloudpickle, so executors need not be able to import its classes."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, so the result survives executor loss.

    The table persists until the application ends, unless it is created inside ``Workspace.adopting``.
    """
    if (workspace := _parent_workspace.get()) is not None:
        return workspace.stored(df, label)
    with freeing_shuffles(df.sparkSession):
        return storage.materialize(df, label)


class Workspace(ExitStack):
    """Manages temporary tables that are deleted on exit. Use the module-level ``stored`` for longer-lived results."""

    def __init__(self) -> None:
        super().__init__()
        self._tables: dict[DataFrame, ExitStack] = {}

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        spark = df.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        path = cleanup_stack.enter_context(storage.scratch_folder(spark, label))
        with freeing_shuffles(spark):
            df.write.parquet(path, mode="append")
        materialized_df = spark.read.schema(df.schema).parquet(path)
        self._tables[materialized_df] = cleanup_stack
        return materialized_df

    @contextmanager
    def adopting(self) -> Iterator[None]:
        """Take ownership of the result tables that operators materialize within this context."""
        token = _parent_workspace.set(self)
        try:
            yield
        finally:
            _parent_workspace.reset(token)

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given workspace tables early. Call only after everything that reads them has been written."""
        for df in dfs:
            self._tables.pop(df).close()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes, instead of at a later garbage collection.

    The setting is session-wide, so it is restored only after the last concurrent write finishes.
    """
    with _shuffle_cleanup_lock:
        is_overridden = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if is_overridden:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if is_overridden:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
