"""Aggregations and joins for skewed data, where one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, row_number, spark_partition_id

from lotline import storage

_BLOCK_ROWS = 256
_BLOCK_COPIES = 10_000


def first_by_aggs(order_by: str, *columns: str) -> dict[str, str]:
    """Return aggregates that take each column, even if null, from the row with the lowest ``order_by``.

    ``order_by`` must be unique. Rows where it is null are ignored. Partial aggregation reduces a
    hot key before the shuffle.
    """
    return {name: f"min_by({name}, {order_by})" for name in columns}


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on columns of the same name, using null-safe equality.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come directly
    from a shuffle. A plain join to a lookup that was just grouped by the key reuses that aggregation's
    partitioning and so is never split. The null-safe condition hashes differently, which forces a
    separate shuffle of the lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per ``keys`` group as ``output_col``, and optionally the group size as ``count_col``.

    Unlike ``row_number`` over the keys, this spreads a large group across tasks: rows are range
    partitioned, and a group's window sees only one count per range. ``order_by`` must be unique within
    a group. ``df`` is read twice and should be materialized.
    """
    range_keys = [*keys, "_range"]
    partitioned = storage.checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    totals = [F.sum("count").over(group_window).alias(count_col)] if count_col else []
    offset = (F.sum("count").over(group_window.orderBy("_range")) - col("count")).alias(
        "_before"
    )
    offsets = (
        partitioned.groupBy(*range_keys).count().select(*range_keys, offset, *totals)
    )
    numbered = partitioned.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
    )
    return (
        skew_safe_join(numbered, offsets, range_keys)
        .withColumn(output_col, col("_before") + col(output_col))
        .drop("_range", "_before")
    )


def replicate_rows(
    df: DataFrame, count_col: str, copy_no_col: str = "_copy_no"
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy_no_col``.

    Copies are generated in blocks that are rebalanced first, so no single task has to generate all of a row's copies.
    """
    block_end = f"least(_first + {_BLOCK_COPIES - 1}, {count_col})"
    return (
        df.where(f"{count_col} > 0")
        .withColumn(
            "_first", expr(f"explode(sequence(1L, {count_col}, {_BLOCK_COPIES}L))")
        )
        .hint("rebalance")
        .withColumn(copy_no_col, expr(f"explode(sequence(_first, {block_end}))"))
        .drop("_first", "_copy_no", count_col)
    )


def self_join_pairs(
    df: DataFrame, on: Sequence[str], order_by: str, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Return each pair of rows that match on ``on``, once. Use only when the result needs every such pair.

    Non-key columns get the suffix ``_a`` for the row with the lower ``order_by`` and ``_b`` for the other.
    A hot key is salted into blocks, and each pair of blocks gets its own join key, so the key's
    pairs are generated by many tasks.
    """
    df = storage.checkpoint(df)
    hot_keys = (
        df.groupBy(*on)
        .agg(ceil(count("*") / block_rows).alias("_blocks"))
        .where("_blocks > 1")
    )
    join_keys = [*on, "_low", "_high"]
    salted = (
        df.join(storage.materialize(hot_keys, "crowded"), list(on), "left")
        .fillna({"_blocks": 1})
        .selectExpr(
            "*",
            f"pmod(xxhash64({order_by}), _blocks) AS _own",
            "explode(sequence(0, _blocks - 1)) AS _other",
        )
        .selectExpr(
            *df.columns,
            "_own",
            "least(_own, _other) AS _low",
            "greatest(_own, _other) AS _high",
        )
    )
    left, right = (
        salted.toDF(
            *(
                name if name in join_keys else f"{name}_{side}"
                for name in salted.columns
            )
        )
        for side in "ab"
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .where(f"{order_by}_a < {order_by}_b AND (_low = _high OR _own_a <> _own_b)")
        .drop("_low", "_high", "_own_a", "_own_b")
    )
