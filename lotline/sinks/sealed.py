"""Encrypted, tamper-evident extracts for sharing tables of any size.

Rows are split into numbered segments, which Spark encrypts in parallel with AES-256-GCM. The segment number is used as
additional authenticated data (AAD), so segments cannot be swapped. The key is derived from the passphrase and a random
per-extract salt, so a segment is not valid in any other extract. A manifest, signed with a second key, records the
segment count and checksum, so missing or extra segments are detected. Only the schema and the segment sizes are
visible without the passphrase.

    manifest.json    salt, schema, segment count, checksum and signature
    segments/        Parquet: segment_no and the encrypted segment (nonce, ciphertext and tag)
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from collections.abc import Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    split,
    struct,
    to_json,
    try_aes_decrypt,
)
from pyspark.sql.types import StructType

from lotline import storage
from lotline.operators.frames import with_columns_no_pushdown, named_columns
from lotline.sinks.files import write_parquet
from lotline.sources.protected import secret_column

SEGMENT_BYTES = 4 << 20

_SEGMENTS_SCHEMA = "segment_no bigint, sealed binary"

# scrypt cost parameters: each passphrase guess requires 32 MB of memory.
_SCRYPT_PARAMS = {"n": 1 << 15, "r": 8, "p": 1, "maxmem": 1 << 26}

# The defaults would truncate timestamps to milliseconds and reject strings over 20 million characters.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}

_INTEGRITY_AGGS = {
    "n_segments": "count(*)",
    "checksum": "coalesce(bit_xor(xxhash64(segment_no, sealed)), 0)",
}


class IntegrityError(ValueError):
    """Raised when an extract is incomplete or modified, or the passphrase is incorrect."""


def write_encrypted(
    df: DataFrame, path: str, passphrase: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Overwrite the encrypted extract at ``path``. A segment holds up to ``segment_bytes`` of rows, or one oversized row.

    Each task encrypts its own partition as it streams. There is no shuffle, so plaintext is never written to disk.
    """
    if segment_bytes < 1:
        raise ValueError("a segment needs at least one byte")
    spark = df.sparkSession
    salt = secrets.token_hex(16)
    encryption_key, signing_key = _derive_keys(passphrase, salt)
    ciphertext = aes_encrypt(
        "plain", secret_column(spark, encryption_key), lit("GCM"), aad=_segment_aad()
    ).alias("sealed")
    segments = write_parquet(
        _build_segments(df, segment_bytes).select("segment_no", ciphertext),
        f"{path}/segments",
    )
    segment_stats = segments.agg(*named_columns(**_INTEGRITY_AGGS)).first().asDict()
    manifest = {"salt": salt, "schema": df.schema.jsonValue(), **segment_stats}
    storage.write_note(
        spark,
        f"{path}/manifest.json",
        json.dumps(manifest | {"signature": _sign_manifest(manifest, signing_key)}),
    )


def read_encrypted(spark: SparkSession, path: str, passphrase: str) -> DataFrame:
    """Decrypt an extract and return its rows with a ``segment_no`` column.

    All segments are verified eagerly, so a corrupt extract raises ``IntegrityError`` instead of returning partial data.
    """
    try:
        manifest = dict(
            json.loads(storage.read_text_file(spark, f"{path}/manifest.json"))
        )
        signature, (encryption_key, signing_key) = manifest.pop(
            "signature"
        ).encode(), _derive_keys(passphrase, manifest["salt"])
    except (AttributeError, KeyError, Py4JJavaError, TypeError, ValueError):
        raise IntegrityError(f"{path} has no readable manifest") from None
    if not hmac.compare_digest(
        signature, _sign_manifest(manifest, signing_key).encode()
    ):
        raise IntegrityError(
            f"the passphrase is not that of {path}, or its manifest was changed"
        )

    decrypt_args = (
        "sealed",
        secret_column(spark, encryption_key),
        lit("GCM"),
        lit("DEFAULT"),
        _segment_aad(),
    )
    validation_aggs = named_columns(
        n_numbers="count(DISTINCT segment_no)",
        n_false=count_if(try_aes_decrypt(*decrypt_args).isNull()),
    )
    try:
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
        actual = segments.agg(
            *named_columns(**_INTEGRITY_AGGS), *validation_aggs
        ).first()
    except (Py4JJavaError, PySparkException) as error:
        raise IntegrityError(f"the segments of {path} cannot be read") from error
    error_conditions = {
        f"{actual.n_false} segments were changed, swapped or taken from another extract": actual.n_false
        > 0,
        f"{actual.n_segments - actual.n_numbers} segments are doubled": actual.n_segments
        > actual.n_numbers,
        f"{manifest['n_segments'] - actual.n_numbers} segments are missing": actual.n_numbers
        < manifest["n_segments"],
        "the segments are not those of the manifest": any(
            actual[name] != manifest[name] for name in _INTEGRITY_AGGS
        ),
    }
    if reason := next(filter(error_conditions.get, error_conditions), None):
        raise IntegrityError(f"{path}: {reason}")
    json_lines = segments.select(
        "segment_no",
        explode(split(aes_decrypt(*decrypt_args).cast("string"), "\n")).alias("line"),
    )
    parsed_row = from_json(
        "line", StructType.fromJson(manifest["schema"]), _JSON_OPTIONS
    )
    return with_columns_no_pushdown(json_lines, row=parsed_row).select(
        "row.*", "segment_no"
    )


def _build_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Serialize rows into segments of JSON lines (``plain``). The upper 32 bits of ``segment_no`` are the partition ID."""

    def split_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        buffer = bytearray()
        for batch in batches:
            buffer += b"\n".join([*batch["line"].to_pylist(), b""])
            while len(buffer) > segment_bytes:
                end = max(buffer.rfind(b"\n", 0, segment_bytes + 1), buffer.find(b"\n"))
                yield bytes(buffer[:end])
                del buffer[: end + 1]
        if buffer:
            yield bytes(buffer[:-1])

    def enumerate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment_no, plaintext in enumerate(
            split_into_segments(batches), TaskContext.get().partitionId() << 32
        ):
            yield pa.record_batch({"segment_no": [segment_no], "plain": [plaintext]})

    json_lines = df.select(
        to_json(struct("*"), _JSON_OPTIONS).cast("binary").alias("line")
    )
    return json_lines.mapInArrow(enumerate_segments, "segment_no bigint, plain binary")


def _segment_aad() -> Column:
    return expr("'segment ' || segment_no")


def _derive_keys(passphrase: str, salt: str) -> tuple[bytes, bytes]:
    key_material = hashlib.scrypt(
        passphrase.encode(), salt=bytes.fromhex(salt), dklen=64, **_SCRYPT_PARAMS
    )
    return key_material[:32], key_material[32:]


def _sign_manifest(manifest: dict, signing_key: bytes) -> str:
    return hmac.new(
        signing_key, json.dumps(manifest, sort_keys=True).encode(), "sha256"
    ).hexdigest()
