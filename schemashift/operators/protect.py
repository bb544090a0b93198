"""Protecting a sensitive column: encryption, decryption and keyed lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.functions.crypto import decrypt, encrypt, hmac_pads, hmac_sha256_hex


def _with_keys(df: DataFrame, **keys: bytes) -> DataFrame:
    """``df`` with each key as a binary column, from a table of one row: plans and logs show its columns, not its values."""
    row = df.sparkSession.createDataFrame([tuple(map(bytearray, keys.values()))], ", ".join(f"{name} binary" for name in keys))
    return df.crossJoin(F.broadcast(row))


def encrypt_column(df: DataFrame, src: str, dst: str, key: bytes) -> DataFrame:
    """Add ``dst`` = AES-GCM ciphertext of ``src`` where ``dst`` is NULL or absent.

    An existing ciphertext is kept, so a rerun changes nothing."""
    fresh = encrypt(F.col(src), F.col("_key"))
    value = F.coalesce(F.col(dst), fresh) if dst in df.columns else fresh
    return _with_keys(df, _key=key).withColumn(dst, value).drop("_key")


def decrypt_column(df: DataFrame, src: str, dst: str, key: bytes) -> DataFrame:
    """Add ``dst`` = plaintext of ``src``; NULL on a wrong key, never an error."""
    return _with_keys(df, _key=key).withColumn(dst, decrypt(F.col(src), F.col("_key"))).drop("_key")


def rotate_column(df: DataFrame, col: str, old: bytes, new: bytes, action: str = "action") -> DataFrame:
    """Re-encrypt ``col`` under the new key, from its ciphertext alone.

    ``action`` is 'rotated', 'already' (the new key reads it, as after a stopped run), 'none' (NULL) or
    'failed' (neither key reads it).  Only rotated values change; they get a fresh random part each time
    they are computed, so write the result before using it twice."""
    keyed = _with_keys(df, _old=old, _new=new).withColumn("_plain", decrypt(F.col(col), F.col("_old")))
    outcome = (F.when(F.col(col).isNull(), "none").when(F.col("_plain").isNotNull(), "rotated")
               .when(decrypt(F.col(col), F.col("_new")).isNotNull(), "already").otherwise("failed"))
    value = F.when(F.col("_plain").isNotNull(), encrypt(F.col("_plain"), F.col("_new"))).otherwise(F.col(col))
    return keyed.withColumn(action, outcome).withColumn(col, value).drop("_old", "_new", "_plain")


def blind_index(df: DataFrame, src: str, dst: str, key: bytes) -> DataFrame:
    """Add ``dst`` = deterministic keyed token of ``src`` for equality lookups."""
    inner, outer = hmac_pads(key)
    keyed = _with_keys(df, _inner=inner, _outer=outer)
    return keyed.withColumn(dst, hmac_sha256_hex(F.col(src), F.col("_inner"), F.col("_outer"))).drop("_inner", "_outer")


def shared_token_pairs(df: DataFrame, key: str, token: str, other: str = "match_id") -> DataFrame:
    """Ordered pairs of distinct rows holding the same non-NULL token (``key``
    must be unique, so no pair repeats).

    The output is the pairs themselves, so its size is the sum of squared group
    sizes; the self equi-join on the token is the plan for it (skewed tokens
    are split by adaptive skew-join handling)."""
    left = df.select(F.col(key).alias("id"), F.col(token).alias("_tok")).where(F.col("_tok").isNotNull())
    right = left.select(F.col("id").alias(other), F.col("_tok").alias("_tok2"))
    return (left.join(right, left["_tok"] == right["_tok2"])
            .where(F.col("id") != F.col(other))
            .select("id", other))
