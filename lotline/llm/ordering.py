"""Globally ordered operations that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    expr,
    first,
    get,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lotline.llm.corpus import stored
from lotline.operators.frames import named_columns


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: str = "1"
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``before``, the sum of the integer ``weight`` over all preceding rows, and the grand total.

    ``order_by`` must be a unique key, so that range partitions are balanced. ``df`` is read twice. The unpartitioned
    window processes only one row per range, and only the grand total is collected to the driver.
    """
    partitioned = _range_partition(df, order_by)
    row_weight = expr(weight)
    totals = partitioned.groupBy("_range").agg(F.sum(row_weight).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    offsets = stored(totals.withColumn("_start", offset), "range-starts")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.join(offsets, "_range").withColumn(
        "before", col("_start") + F.sum(row_weight).over(running_window) - row_weight
    )
    return result.drop(*offsets.columns), offsets.agg(F.sum("_total")).first()[0] or 0


def with_next_row(
    df: DataFrame, key: str, descending: bool = False, **derived: Column
) -> DataFrame:
    """Add a ``next`` struct holding the following row by the unique ``key``. The last row wraps around to the first.

    A single row is its own successor. Rows are range-partitioned, and the first row of each range is also copied into
    the preceding range. ``derived`` columns are computed once per row, after the shuffle, and are included in ``next``.
    ``df`` is read twice.
    """
    sort_order = desc(key) if descending else asc(key)
    partitioned = _range_partition(df, [sort_order])
    range_window = Window.orderBy(desc("_range"))
    previous_range = coalesce(
        lead("_range").over(range_window), first("_range").over(range_window)
    )
    previous_ranges = (
        partitioned.select("_range").distinct().withColumn("_host", previous_range)
    )
    first_row = (max_by if descending else min_by)(struct(*df.columns), key)
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(first_row.alias("_first"))
        .join(previous_ranges, "_range")
        .select("_first.*", "_host")
    )
    next_row = lead(struct(*df.columns, *derived)).over(
        Window.partitionBy("_range").orderBy("_is_guest", sort_order)
    )
    return (
        partitioned.withColumn("_is_guest", lit(False))
        .union(boundary_rows.withColumn("_is_guest", lit(True)))
        .repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .select("*", *named_columns(**derived))
        .withColumn("next", next_row)
        .where("NOT _is_guest")
        .drop("_range", "_is_guest")
    )


def count_below(value: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search. Returns 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``_range``.

    The result is materialized because range boundaries are sampled and would change on recomputation.
    """
    return stored(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
