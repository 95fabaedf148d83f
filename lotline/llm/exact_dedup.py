"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition starts as one run. Each round merges the runs whose ids differ only in their lowest
bits, as in a binomial reduction, until one run remains. A merge sorts by digest and keeps one entry per
text: the smallest id and the duplicate count. This handles skew: a text that makes up a third of the table
is reduced to one entry per partition, and later steps see at most one entry for it per run being merged.
Merged runs are partitioned by digest across all tasks, so the final run is not a bottleneck. Everything
runs as Spark SQL, and the merge shuffles no text.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from lotline.llm.corpus import ascii_lower, ensure_unique_ids, stored, select_texts
from lotline.operators.frames import named_columns
from lotline.operators.keyed import skew_safe_join

# To guard against digest collisions, the text length and a second, independent hash must also match.
_DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "checksum")


def exact_duplicates(
    docs_df: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = False,
    round_bits: int = 4,
) -> DataFrame:
    """Return each document's ``digest``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    ``keep`` selects which ``doc_id`` to retain in each group. ``ignore_case`` lowercases A to Z first. The digest
    is the SHA-256 of the compared text. Each round merges ``2 ** round_bits`` runs at a time.

    Null and empty texts are treated as equal. Empty input yields no rows. For null and duplicate ids, see
    ``corpus.ensure_unique_ids``.
    """
    if keep not in ("smallest", "largest") or round_bits < 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and round_bits at least 1"
        )
    digests_df = stored(
        _compute_digests(select_texts(ensure_unique_ids(docs_df)), ignore_case),
        "digests",
    )
    max_run_id = digests_df.agg(F.max("run")).first()[0] or 0

    # Bitwise NOT reverses the order of ids without overflow.
    rank_expr = "doc_id" if keep == "smallest" else "~doc_id"
    runs_df = digests_df.select(
        "run",
        *_DEDUP_KEY_COLUMNS,
        *named_columns(keeper=f"struct({rank_expr} AS rank, doc_id)", copies="1L"),
    )
    for _ in range(0, max(max_run_id.bit_length(), 1), round_bits):
        runs_df = _merge_round(runs_df, round_bits)

    duplicate_groups_df = runs_df.where("copies > 1").drop("run")
    return skew_safe_join(
        digests_df, duplicate_groups_df, _DEDUP_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(keeper.doc_id = doc_id, true) AS kept",
        "digest",
    )


def _compute_digests(texts_df: DataFrame, ignore_case: bool) -> DataFrame:
    normalized_df = (
        texts_df.withColumn("text", ascii_lower(col("text")))
        if ignore_case
        else texts_df
    )
    return normalized_df.select(
        "doc_id",
        *named_columns(
            run="spark_partition_id()",
            digest="unhex(sha2(text, 256))",
            n_bytes="octet_length(text)",
            checksum="xxhash64(text)",
        ),
    )


def _merge_round(runs_df: DataFrame, round_bits: int) -> DataFrame:
    """Merge one level of the tree. Spark computes the minimum of a struct with a sort-based aggregation."""
    parent_run = shiftright("run", round_bits).alias("run")
    return runs_df.groupBy(*_DEDUP_KEY_COLUMNS, parent_run).agg(
        *named_columns(keeper="min(keeper)", copies="sum(copies)")
    )
