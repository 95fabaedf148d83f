"""Decrypt protected extracts, which consist of a 12-byte nonce, AES-256-GCM ciphertext and a 16-byte tag."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, try_aes_decrypt

PASSPHRASE_ENV_VAR = "LOTLINE_PASSPHRASE"


def derive_decryption_key(spark: SparkSession, passphrase: str | None = None) -> Column:
    """Derive the key as the SHA-256 digest of the passphrase, which is read from the environment by default."""
    return secret_column(
        spark, hashlib.sha256(require_passphrase(passphrase).encode()).digest()
    )


def require_passphrase(explicit_passphrase: str | None) -> str:
    passphrase = (
        os.environ.get(PASSPHRASE_ENV_VAR)
        if explicit_passphrase is None
        else explicit_passphrase
    )
    if passphrase is None:
        raise RuntimeError(
            f"set {PASSPHRASE_ENV_VAR} or pass the passphrase of the protected extracts"
        )
    return passphrase


def secret_column(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a column without exposing it in query plans.

    Spark prints literals in query plans, and plans end up in logs. The secret is therefore passed as
    a scalar subquery, whose value is never printed.
    """
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()


def decrypt(payload: Column, key: Column) -> Column:
    """Return the decrypted bytes, or null if the payload fails authentication."""
    return try_aes_decrypt(payload, key, lit("GCM"))
