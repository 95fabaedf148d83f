"""DataFrame helpers for building query plans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, struct

from lotline import storage

# A Column or a Spark SQL expression string.
Expression = Column | str


def named_columns(**expressions: Expression) -> list[Column]:
    """Return the expressions as columns aliased to their keyword names, for ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )


def with_blank_row(frame: DataFrame) -> DataFrame:
    """Append an all-null row, so that a rollup produces its grand total even on empty input."""
    return union_by_name([frame, frame.sparkSession.range(1, numPartitions=1).select()])


def with_columns_no_pushdown(frame: DataFrame, **expressions: Expression) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that later filters reuse their values.

    Spark would otherwise inline an expression into every filter on it and infer further filters from
    each copy; for a long rule list that takes longer than the job itself. Filters cannot be pushed
    through a generator, so the values are emitted by one that yields exactly one row.
    """
    computed = frame.withColumn(
        "_computed", array(struct(*named_columns(**expressions)))
    )
    return computed.selectExpr("*", "inline_outer(_computed)").drop("_computed")


def repartition_by_row_count(
    frame: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition on a near-unique key to about ``rows_per_task`` rows each, with at least one partition per core.

    Adaptive query execution sizes tasks by bytes. Use this for rows that are small but expensive to process.
    ``frame`` is read twice and should be materialized.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(cores, -(-frame.count() // rows_per_task)), key)


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small table with few files across all cores, ahead of expensive per-row work.

    A table with at least one file or full input split per core is returned unchanged, without a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < storage.count_files(frame) < cores
        and storage.estimate_input_splits(frame) < cores
    )
    return frame.repartition(cores, key) if is_small else frame
