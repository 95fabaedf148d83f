"""Read landed downloads, detect corrupt files and select the latest valid copy of each file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, raise_error, when

from lotline import storage
from lotline.functions.lookups import resolve_alias
from lotline.operators.frames import named_columns, repartition_if_small
from lotline.operators.keyed import skew_safe_join
from lotline.sources.archives import is_valid_archive
from lotline.sources.protected import decrypt

IS_ARCHIVE = "endswith(file_name, '.zip')"
IS_ENCRYPTED = "endswith(file_name, '.encrypted')"

DELIVERY_PREFIX = "delivery_id="
LANDING_COLUMNS = ("file_id", "delivery_id", "file_name", "landed_at")

INSPECTION_SCHEMA = (
    "file_id bigint, delivery_id bigint, file_name string, landed_at timestamp_ntz, "
    "n_bytes bigint, sha256 string, damage string"
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of downloads as a ``landed_files`` table.

    Each delivery has its own subfolder, ``delivery_id=<number>``. Repeated downloads may be in
    nested folders and are ordered by modification time.
    """
    files_df = spark.read.load(
        f"{folder}/{DELIVERY_PREFIX}*", "binaryFile", recursiveFileLookup=True
    )
    listing_df = build_landing_listing(
        files_df.selectExpr(
            "path", "_metadata.file_path AS url", "length", "modificationTime"
        )
    )
    return files_df.join(listing_df, "path").selectExpr(
        *LANDING_COLUMNS, "content AS payload"
    )


def build_landing_listing(files_df: DataFrame) -> DataFrame:
    """Materialize a listing like ``read_landing_folder``, with ``path``, ``url`` and ``n_bytes`` instead of a payload."""
    arrival_order = (
        "row_number() OVER (PARTITION BY delivery_id ORDER BY landed_at, path)"
    )
    listing_df = files_df.selectExpr(
        "path",
        "url",
        "length AS n_bytes",
        "bigint(regexp_extract(path, '.*/delivery_id=([0-9]+)/')) AS delivery_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
    )
    return storage.materialize(
        listing_df.selectExpr(
            "*", f"delivery_id * {1 << 32} + {arrival_order} AS file_id"
        ),
        "listing",
    )


def apply_file_aliases(
    landed_df: DataFrame, aliases: Mapping[str, str] | None
) -> DataFrame:
    """Resolve aliases in ``file_name``, so copies of a file supersede each other regardless of their original names."""
    return landed_df.withColumn("file_name", expr(resolve_alias("file_name", aliases)))


def inspect_files(landed_df: DataFrame, key: Column | None) -> DataFrame:
    """Replace each file's payload with its size, SHA-256 digest and ``damage`` reason, which is null if valid.

    ``key`` is required only if there are encrypted files.
    """
    payload = col("payload")
    is_archive = expr(IS_ARCHIVE)
    plaintext = (
        raise_error("a protected file needs a key")
        if key is None
        else decrypt(payload, key)
    )
    damage = (
        when(payload.isNull(), "no payload")
        .when(length(payload) == 0, "empty payload")
        .when(
            is_archive & ~is_valid_archive(when(is_archive, payload)),
            "not a sound archive",
        )
        .when(expr(IS_ENCRYPTED) & plaintext.isNull(), "fails authentication")
    )
    return landed_df.select(
        "file_id",
        "delivery_id",
        "file_name",
        "landed_at",
        *named_columns(
            n_bytes="bigint(length(payload))",
            sha256="sha2(payload, 256)",
            damage=damage,
        ),
    )


def with_verdicts(inspected_df: DataFrame) -> DataFrame:
    """Add ``verdict``. Within a delivery, a file's latest valid copy is used and earlier valid copies are superseded.

    ``inspected_df`` is read twice and should be materialized.
    """
    file_keys = ["delivery_id", "file_name"]
    latest_valid_df = inspected_df.groupBy(*file_keys).agg(
        *named_columns(used_id="max(if(damage IS NULL, file_id, NULL))")
    )
    verdict = "CASE WHEN damage IS NOT NULL THEN 'damaged' WHEN file_id = used_id THEN 'used' ELSE 'superseded' END"
    return skew_safe_join(inspected_df, latest_valid_df, file_keys).selectExpr(
        *inspected_df.columns, f"{verdict} AS verdict"
    )


def inspect_and_materialize(
    landed_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Inspect the files once and materialize the results.

    Spark then knows the results are small and can join them to the payloads without shuffling the payloads.
    """
    return storage.materialize(
        inspect_files(repartition_if_small(landed_df, "file_id"), key), "inspection"
    )


def used_file_ids(inspected_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each copy that ``with_verdicts`` marks as used."""
    valid_df = inspected_df.where("damage IS NULL")
    return (
        valid_df.groupBy("delivery_id", "file_name")
        .agg(*named_columns(file_id="max(file_id)"))
        .select("file_id")
    )


def filter_used_files(landed_df: DataFrame, inspected_df: DataFrame) -> DataFrame:
    return repartition_if_small(landed_df, "file_id").join(
        used_file_ids(inspected_df), "file_id", "left_semi"
    )


def filter_corrupt_files(landed_df: DataFrame, inspected_df: DataFrame) -> DataFrame:
    """Return the corrupt files, including their payloads, with their ``damage`` reason."""
    return landed_df.join(
        inspected_df.where("damage IS NOT NULL").select("file_id", "damage"), "file_id"
    )
