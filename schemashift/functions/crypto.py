"""Column encryption and keyed equality tokens, all as built-in expressions.

* Encryption is AES-GCM (``aes_encrypt``): random IV per row, authenticated, so
  equal plaintexts give different ciphertexts and a wrong key fails to decrypt.
* The equality token is HMAC-SHA-256 composed from ``sha2``: deterministic for
  one key, so equal values can be joined without decrypting anything.
* Keys are columns, never literals: plans and event logs spell literals out. The
  operators in :mod:`schemashift.operators.protect` join them as one row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes, for HMAC


def derive_key(secret: str | bytes) -> bytes:
    """A 32-byte AES key from a caller's secret (already 16/24/32 bytes: kept)."""
    if isinstance(secret, bytes) and len(secret) in (16, 24, 32):
        return secret
    raw = secret.encode("utf-8") if isinstance(secret, str) else secret
    return hashlib.sha256(raw).digest()


def encrypt(c: Column, key: Column) -> Column:
    """AES-GCM ciphertext of the UTF-8 bytes of a string column; NULL stays NULL."""
    return F.aes_encrypt(F.encode(c, "UTF-8"), key, F.lit("GCM"))


def decrypt(c: Column, key: Column) -> Column:
    """Plaintext string, or NULL when the key or the ciphertext is wrong."""
    return F.try_aes_decrypt(c, key, F.lit("GCM")).cast("string")


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer key block of HMAC-SHA-256; as secret as the key itself."""
    k = hashlib.sha256(key).digest() if len(key) > _BLOCK else key
    k = k.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256_hex(c: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """HMAC-SHA-256 of the UTF-8 bytes of ``c`` under the key of the two blocks, as lowercase hex."""
    inner = F.unhex(F.sha2(F.concat(inner_pad, F.encode(c, "UTF-8")), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)
